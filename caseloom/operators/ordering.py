"""Scalable row numbers, running sums, lag and forward fill for tables and groups of any size.

A plain window sends a whole group, or the whole table, to one task. Here the rows are first
range-partitioned by (group, order) into roughly equal ranges, so a large group spans many of them.
The window runs within each range. Only groups on a boundary need state from earlier ranges, so each
range produces at most two partial aggregates, which are accumulated and broadcast back.

The boundaries are sampled and embedded in the plan as a literal. They affect only how the work is
distributed, never the result, and a retried task assigns every row to the same range.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import WindowSpec

from caseloom.functions.dates import ISO_TIMESTAMP_FORMAT
from caseloom.functions.text import quoted, to_sql_literal

ROWS_PER_RANGE = 2_000_000
RANGES_PER_CORE = 4
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 16

_SORT_KEY = "_place"
_RANGE = "_range"
_SPLIT_GROUP = "_split_group"
_CARRY = "_carry"


@dataclass(frozen=True)
class OrderedRows:
    """A range-partitioned DataFrame. Its methods add columns and can be chained to share one shuffle."""

    ranged: DataFrame
    order_by: Sequence[str]
    partition_by: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = ()
    ) -> OrderedRows:
        """Order ``df`` ascending, nulls first. ``order_by`` must be unique within each group.

        The ordering columns are read more than once, so checkpoint an input that is expensive to compute.
        """
        columns = [*partition_by, *order_by]
        sort_key_type = StructType(
            [StructField(name, df.schema[name].dataType) for name in columns]
        )
        keyed_df = df.withColumn(_SORT_KEY, F.struct(*columns).cast(sort_key_type))
        boundaries = _RangeBoundaries(_sample_sort_keys(keyed_df), sort_key_type)
        ranged_df = boundaries.with_range(keyed_df).withColumn(
            _SPLIT_GROUP, boundaries.split_group(partition_by)
        )
        return cls(ranged_df, order_by, partition_by)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the columns added so far, without the internal range columns."""
        return self.ranged.drop(_RANGE, _SPLIT_GROUP)

    def with_row_number(self, name: str) -> OrderedRows:
        """Add consecutive row numbers within each group, starting at 1."""
        return self.with_running_sum(name, F.lit(1))

    def with_running_sum(self, name: str, amount: Column) -> OrderedRows:
        """Add the running sum of a non-null ``amount`` within each group, including the current row."""
        total = F.sum(amount).over(self._so_far) + F.coalesce(_CARRY, F.lit(0))
        return self._with_carry(name, total, F.sum(amount), F.sum)

    def with_previous(self, name: str, value: Column) -> OrderedRows:
        """Add the previous row's value (lag), or null for the first row of a group."""
        wrapped = F.struct(value.alias("value"))
        previous = F.coalesce(F.lag(wrapped).over(self._window), _CARRY)["value"]
        return self._with_carry(
            name, previous, F.max_by(wrapped, F.struct(*self.order_by)), F.last
        )

    def with_last_known(self, name: str, value: Column) -> OrderedRows:
        """Add the last non-null value up to and including the current row (forward fill)."""
        last_in_range = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order_by))
        )
        filled = F.coalesce(_last_non_null(value).over(self._so_far), _CARRY)
        return self._with_carry(name, filled, last_in_range, _last_non_null)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(_RANGE, *self.partition_by, _SPLIT_GROUP).orderBy(
            *self.order_by
        )

    @property
    def _so_far(self) -> WindowSpec:
        return self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _with_carry(
        self,
        name: str,
        result: Column,
        partial_agg: Column,
        accumulate: Callable[[str], Column],
    ) -> OrderedRows:
        """Add ``result``, which may read ``_CARRY``: ``partial_agg`` accumulated over the group's earlier ranges."""
        preceding = (
            Window.partitionBy(_SPLIT_GROUP)
            .orderBy(_RANGE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            self.ranged.filter(F.col(_SPLIT_GROUP).isNotNull())
            .groupBy(_SPLIT_GROUP, _RANGE)
            .agg(partial_agg.alias(_CARRY))
            .withColumn(_CARRY, accumulate(_CARRY).over(preceding))
        )
        joined_df = self.ranged.join(
            F.broadcast(carry_df), [_SPLIT_GROUP, _RANGE], "left"
        )
        return replace(self, ranged=joined_df.withColumn(name, result).drop(_CARRY))


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def _sample_sort_keys(keyed_df: DataFrame) -> list[str]:
    """Return evenly spaced sort keys from a bounded sample, as JSON strings in ascending key order."""
    sort_keys_df = keyed_df.select(_SORT_KEY)
    n_rows = sort_keys_df.count()
    cores = keyed_df.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(
        MAX_RANGES, max(RANGES_PER_CORE * cores, math.ceil(n_rows / ROWS_PER_RANGE))
    )
    n_samples = SAMPLES_PER_RANGE * n_ranges
    sample = (
        sort_keys_df.sample(min(1.0, n_samples / max(n_rows, 1)), seed=0)
        .orderBy(_SORT_KEY)
        .limit(2 * n_samples)
        .select(F.to_json(_SORT_KEY, {"timestampFormat": ISO_TIMESTAMP_FORMAT}))
        .collect()
    )
    return [row[0] for row in sample[:: max(1, math.ceil(len(sample) / n_ranges))]]


@dataclass(frozen=True)
class _RangeBoundaries:
    """The sort keys at which ranges start. A row's range index is the number of boundaries at or below its key."""

    places: list[str]
    place_type: StructType

    def with_range(self, keyed_df: DataFrame) -> DataFrame:
        """Replace each row's sort key with its range index, found by binary search.

        Each step is a separate projection, which Spark compiles; a loop in a higher-order function
        would be interpreted, at twenty times the cost. The final ``explode`` blocks predicate pushdown:
        a filter on the result would otherwise be pushed through the steps, doubling in size at each.
        """
        search_df = keyed_df.withColumn("_found", F.lit(0))
        for bit in reversed(range(len(self.places).bit_length())):
            midpoints = self._literal(self.places[2**bit - 1 :: 2 ** (bit + 1)])
            step = f"2 * _found + IF(get({midpoints}, _found) <= {_SORT_KEY}, 1, 0)"
            search_df = search_df.withColumn("_found", F.expr(step))
        return search_df.selectExpr(
            f"* EXCEPT ({_SORT_KEY}, _found)", f"explode(array(_found)) AS {_RANGE}"
        )

    def split_group(self, partition_by: Sequence[str]) -> Column:
        """Return a row's group ID if a boundary of its range falls within that group, otherwise null."""
        groups = [
            json.dumps([json.loads(key).get(name) for name in partition_by])
            for key in self.places
        ]
        group_ids = {group: index for index, group in enumerate(groups)}
        group_ids_sql = (
            f"from_json('{[group_ids[group] for group in groups]}', 'array<int>')"
        )

        def get_matching_group_id(boundary_index: str) -> str:
            key = f"get({self._literal(self.places)}, {boundary_index})"
            same_group = " AND ".join(
                [
                    "true",
                    *(f"{key}.{name} <=> {name}" for name in map(quoted, partition_by)),
                ]
            )
            return f"IF({same_group}, get({group_ids_sql}, {boundary_index}), NULL)"

        return F.expr(
            f"coalesce({get_matching_group_id(f'{_RANGE} - 1')}, {get_matching_group_id(_RANGE)})"
        )

    def _literal(self, sort_keys: list[str]) -> str:
        json_array = f"[{','.join(sort_keys)}]"
        return f"from_json({to_sql_literal(json_array)}, {to_sql_literal(ArrayType(self.place_type).json())})"


def with_range_number(
    df: DataFrame, name: str, column: str, starts: Sequence[int]
) -> DataFrame:
    """Add each row's range index: how many of the ascending ``starts`` are at or below the integer ``column``."""
    sort_key_type = StructType([StructField("value", LongType())])
    boundaries = _RangeBoundaries(
        [json.dumps({"value": start}) for start in starts], sort_key_type
    )
    keyed_df = df.withColumn(_SORT_KEY, F.struct(column).cast(sort_key_type))
    return boundaries.with_range(keyed_df).withColumnRenamed(_RANGE, name)


def number_rows(
    df: DataFrame, name: str, order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows from 1 in the given order, globally or within each group."""
    return OrderedRows.of(df, order_by, partition_by).with_row_number(name).rows


def forward_fill(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value, with no lookback limit."""
    return (
        OrderedRows.of(df, order_by, partition_by)
        .with_last_known(column, F.col(column))
        .rows
    )


def with_position_nulls_last(
    df: DataFrame, name: str, column: str, ties_by: Sequence[str]
) -> DataFrame:
    """Add a row number ordered by ``column``, nulls last, using ``ties_by`` to break ties."""
    flagged_df = df.withColumn("_is_null", F.col(column).isNull())
    return number_rows(flagged_df, name, ["_is_null", column, *ties_by]).drop(
        "_is_null"
    )
