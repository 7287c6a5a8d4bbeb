"""Recode columns using rules and lookup tables. Matching is exact and null-safe."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.coding import CodeMap, decode, recode
from caseloom.functions.text import quoted
from caseloom.operators.columns import rename_columns, get_string_columns
from caseloom.operators.joins import left_join
from caseloom.sources.workspace import create_literal_df

# Inline rules are evaluated sequentially, so larger mappings use a broadcast hash join instead.
MAX_INLINE_RULES = 32


def map_column(
    df: DataFrame, column: str, mapping: CodeMap, keep_unmapped: bool
) -> DataFrame:
    """Replace a column's values using ``mapping``. Unmapped values become null unless ``keep_unmapped`` is set."""
    if len(mapping) <= MAX_INLINE_RULES:
        return df.withColumn(
            column, (recode if keep_unmapped else decode)(column, mapping)
        )
    lookup_df = create_literal_df(
        df.sparkSession, mapping.items(), "code string, value string"
    )
    return _join_lookup(df, column, F.broadcast(lookup_df), keep_unmapped)


def look_up(
    df: DataFrame,
    column: str,
    lookup_df: DataFrame,
    value: str,
    order_by: str,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Like :func:`map_column`, for a lookup table of any size whose key is also named ``column``.

    Duplicate lookup keys resolve to the last entry by ``order_by``, so the join never duplicates rows.
    """
    latest_entries = lookup_df.groupBy(quoted(column)).agg(
        F.max_by(quoted(value), quoted(order_by))
    )
    return _join_lookup(df, column, latest_entries, keep_unmapped)


def deduplicate_lookup(
    lookup_df: DataFrame, key: str, value: str, order_by: str
) -> DataFrame:
    """Return one row per key with the last ``value``, its ``lookup_row`` and the distinct count ``n_values``."""
    distinct_pairs = lookup_df.groupBy(quoted(key), quoted(value)).agg(
        F.max(quoted(order_by)).alias("lookup_row")
    )
    return distinct_pairs.groupBy(quoted(key)).agg(
        F.max_by(quoted(value), "lookup_row").alias(value),
        F.max("lookup_row").alias("lookup_row"),
        F.count(quoted(value)).alias("n_values"),
    )


def _join_lookup(
    df: DataFrame, column: str, lookup_df: DataFrame, keep_unmapped: bool
) -> DataFrame:
    lookup_df = lookup_df.toDF(column, "_value").withColumn("_listed", F.lit(True))
    value = F.when(F.col("_listed"), F.col("_value"))
    if keep_unmapped:
        value = value.otherwise(F.col(quoted(column)))
    return (
        left_join(df, lookup_df, column)
        .withColumn(column, value)
        .drop("_value", "_listed")
    )


def apply_rules(
    df: DataFrame,
    rules: Mapping[str, CodeMap],
    new_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recode every string column that has rules, keeping unmapped values, then rename columns.

    Rules for missing columns are ignored.
    """
    for column in get_string_columns(df):
        if column in rules:
            df = map_column(df, column, rules[column], keep_unmapped=True)
    return rename_columns(df, new_names) if new_names else df
