"""Detect, remove and disambiguate duplicate rows and keys. All comparisons are null-safe.

Group sizes are aggregated and joined back instead of computed over a window, so that a hot key or a
large group of duplicates never has to be processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.coding import set_where
from caseloom.operators.joins import left_join
from caseloom.operators.ordering import number_rows


def with_key_count(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add a column with the number of rows that share each row's key."""
    return left_join(df, df.groupBy(*keys).agg(F.count("*").alias(output_col)), keys)


def deduplicate_keep_first(
    df: DataFrame, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return each distinct combination of ``columns`` with its minimum ``order_by`` value."""
    return df.groupBy(*columns).agg(F.min(order_by).alias(order_by))


def with_duplicate_of(
    df: DataFrame, columns: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add the ``order_by`` value of the first row that matches on ``columns``; null for the first row itself."""
    first_rows = deduplicate_keep_first(df, columns, order_by).withColumnRenamed(
        order_by, output_col
    )
    return left_join(df, first_rows, columns).withColumn(
        output_col, F.nullif(F.col(output_col), F.col(order_by))
    )


def collapse_duplicates(df: DataFrame, key: str, column: str, label: str) -> DataFrame:
    """Set ``column`` to ``label`` for keys with multiple rows, then deduplicate.

    Rows are counted before deduplication, so two identical rows also collapse to the label.
    """
    # any_value is safe here because the label overwrites the value of any group with multiple rows.
    deduplicated = df.groupBy(*df.drop(column).columns).agg(
        F.any_value(column).alias(column)
    )
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("_n_rows")).filter("_n_rows > 1")
    )
    collapsed_value = set_where(F.col(column), [(F.isnotnull("_n_rows"), F.lit(label))])
    return (
        left_join(deduplicated, duplicate_keys, key)
        .withColumn(column, collapsed_value)
        .select(*df.columns)
    )


def suffix_duplicate_ids(
    df: DataFrame, column: str, order_by: Sequence[str], suffix: str, output_col: str
) -> DataFrame:
    """Add an ``occurrence`` number per ID, and a suffixed ID in ``output_col``: X, X<suffix>2, X<suffix>3.

    Both columns are null when the ID is null.
    """
    numbered = number_rows(df, "occurrence", order_by, [column])
    occurrence = F.when(F.col(column).isNotNull(), F.col("occurrence"))
    suffixed_id = F.concat(column, F.lit(suffix), occurrence.cast("string"))
    return numbered.withColumns(
        {
            "occurrence": occurrence,
            output_col: F.when(occurrence > 1, suffixed_id).otherwise(F.col(column)),
        }
    )
