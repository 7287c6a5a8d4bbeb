"""Aggregates over many columns at once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.text import quoted


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], dict[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``column_name``, with the aggregates that ``build_aggs`` defines for that column.

    The table is aggregated in wide format, and only the result is unpivoted.
    """
    if not columns:
        return summarize_columns(df, df.columns[:1], build_aggs, by).filter(
            F.lit(False)
        )

    def build_summary(column: str) -> Column:
        aggs = (agg.alias(name) for name, agg in build_aggs(column).items())
        return F.struct(F.lit(column).alias("column_name"), *aggs)

    summary_df = df.groupBy(*by).agg(
        F.array(*map(build_summary, columns)).alias("_summaries")
    )
    return summary_df.select(*by, F.inline("_summaries"))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into (``column_name``, ``value``) rows, including nulls."""
    if not columns:
        return df.selectExpr(
            *keep, "'' AS column_name", "CAST(NULL AS string) AS value"
        ).filter(F.lit(False))
    return df.unpivot(
        list(keep), [quoted(name) for name in columns], "column_name", "value"
    )
