"""Detect drift in a source's coded values between deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.joins import inner_join
from caseloom.operators.ordering import OrderedRows
from caseloom.operators.summaries import unpivot_columns
from caseloom.plans.core import CODED_COLUMNS
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.workspace import checkpoint


def _pair_consecutive_deliveries(df: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive deliveries, one for each ``delivery`` with its row count.

    The earlier count is negated so that summing a value's two relative frequencies yields their difference.
    """
    row_counts_df = checkpoint(df.groupBy("delivery").count())
    paired_df = (
        OrderedRows.of(row_counts_df, ["delivery"])
        .with_previous("earlier", F.struct("delivery", "count"))
        .rows
    )
    return paired_df.filter(F.isnotnull("earlier")).selectExpr(
        "delivery AS source_file",
        "earlier.delivery AS previous_file",
        "stack(2, delivery, count, earlier.delivery, -earlier.count) AS (delivery, signed_size)",
    )


def delivery_value_drift(
    spark: SparkSession,
    input_folder: InputFolders,
    columns: Sequence[str] = CODED_COLUMNS,
) -> DataFrame:
    """Compare each column's value distribution between consecutive core deliveries.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for no values in common.
    """
    df = (
        Exports(spark, input_folder)
        .read("core_patients")
        .withColumnRenamed("source_file", "delivery")
    )
    df = df.filter(F.isnotnull("delivery"))
    value_counts_df = (
        unpivot_columns(df, columns, keep=["delivery"])
        .groupBy("delivery", "column_name", "value")
        .count()
    )
    group_keys = ["source_file", "column_name", "previous_file"]
    changes_df = (
        inner_join(value_counts_df, _pair_consecutive_deliveries(df), "delivery")
        .groupBy(*group_keys, "value")
        .agg(
            F.expr("sum(count / signed_size) AS change"),
            F.expr("every(signed_size > 0) AS is_new"),
            F.expr("every(signed_size < 0) AS is_lost"),
        )
    )
    return changes_df.groupBy(*group_keys).agg(
        F.expr("sum(abs(change)) / 2 AS drift"),
        F.expr("count_if(is_new AND value IS NOT NULL) AS n_new_values"),
        F.expr("count_if(is_lost AND value IS NOT NULL) AS n_lost_values"),
    )
