"""Issuing sequential IDs. They have no gaps, and do not depend on how the input is partitioned."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.identifiers import IdFormat
from caseloom.operators.columns import union_by_name
from caseloom.operators.duplicates import deduplicate_keep_first
from caseloom.operators.joins import build_hot_key_filter, left_join
from caseloom.operators.ordering import number_rows
from caseloom.sources.workspace import checkpoint


class IdUsage(NamedTuple):
    """How far an ID column is filled. ``highest`` is 0 if no ID is well-formed."""

    n_rows: int
    n_filled: int
    highest: int


def get_id_usage(df: DataFrame, column: str, id_format: IdFormat) -> IdUsage:
    """Find the numerically highest ID, which text order gets wrong once IDs outgrow their width."""
    highest = F.coalesce(F.max(id_format.parse(column)), F.lit(0))
    return IdUsage(*df.agg(F.count("*"), F.count(column), highest).first())


def assign_row_ids(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    id_format: IdFormat,
    after: int = 0,
) -> DataFrame:
    """Give every row its own ID, counting from ``after + 1`` in the given order."""
    numbered = number_rows(df, "_number", order_by)
    return numbered.withColumn(column, id_format.render(F.col("_number") + after)).drop(
        "_number"
    )


def append_with_ids(
    base: DataFrame,
    additions: Sequence[DataFrame],
    column: str,
    key: str,
    order_by: str,
    id_format: IdFormat,
    ties_by: Sequence[str] = (),
    after: int = 0,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Stack tables without IDs under ``base`` by column name, and fill in the ID ``column``.

    IDs in ``base`` stay as they are. The other rows get one ID per table and non-null ``key``, after
    the highest ID in use and the number ``after``, table by table in the order of each key's first row.
    Keys mean nothing across tables, and no row inherits an existing ID. If ``base`` has no ID at all,
    each of its rows first gets its own, by ``order_by`` and then ``ties_by``.

    ``combine`` is an aggregate to apply to the result. It must group by ``column``, ``key`` and perhaps more, and
    then shares the shuffle that brings the rows to their IDs. Only the rows of hot keys are shuffled twice.
    """
    usage = get_id_usage(base, column, id_format)
    highest = max(after, usage.highest if usage.n_filled else usage.n_rows)
    if not usage.n_filled:
        base = assign_row_ids(base, column, [order_by, *ties_by], id_format)

    rows = union_by_name(
        table.selectExpr("*", f"{rank} AS _table")
        for rank, table in enumerate([base, *additions])
    )
    is_waiting = F.isnull(column) & F.isnotnull(key)
    keys = checkpoint(
        deduplicate_keep_first(rows.filter(is_waiting), ["_table", key], order_by)
    )
    issued = assign_row_ids(
        keys, column, ["_table", order_by], id_format, after=highest
    ).drop(order_by)
    settled = rows.filter(~is_waiting)
    waiting = rows.filter(is_waiting).drop(column)
    if combine is None:
        return settled.unionByName(left_join(waiting, issued, ["_table", key])).drop(
            "_table"
        )

    parts = [settled]
    if (is_hot := build_hot_key_filter(waiting, key)) is not None:
        parts.append(
            left_join(waiting.filter(is_hot), issued.filter(is_hot), ["_table", key])
        )
        waiting = waiting.filter(~is_hot)
    # The tables are compared by their difference, so that the rows are partitioned by the key alone.
    is_own = (F.col(key) == F.col("_key")) & (F.col("_table") - F.col("_issuer") == 0)
    offered = issued.withColumnsRenamed({key: "_key", "_table": "_issuer"})
    parts.append(waiting.join(offered, is_own, "left").drop("_key", "_issuer"))
    return union_by_name(combine(part.drop("_table")) for part in parts)


def fill_missing_ids(
    df: DataFrame, column: str, key: str, order_by: str, id_format: IdFormat
) -> DataFrame:
    """Fill in the missing IDs of one table, by the rules of :func:`append_with_ids`."""
    return append_with_ids(df, [], column, key, order_by, id_format)
