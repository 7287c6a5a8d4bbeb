"""Column-level profiling of the exports and the registry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.parsing import read_number
from caseloom.functions.text import NULL_SENTINEL, strip
from caseloom.operators.columns import union_by_name, get_string_columns
from caseloom.operators.summaries import unpivot_columns, summarize_columns
from caseloom.plans.core import CORE
from caseloom.plans.registry import SOURCES, load_or_build_registry
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.workspace import create_literal_df

PATIENT_EXPORTS = tuple(source.export for source in (*SOURCES, CORE))

# Placeholder values that are non-null but carry no information.
UNINFORMATIVE_VALUES = ("Unknown", NULL_SENTINEL, "")


def profile_source_columns(
    spark: SparkSession,
    input_folder: InputFolders,
    export_names: Sequence[str] = PATIENT_EXPORTS,
) -> DataFrame:
    """Profile each string column: null, distinct, padded and numeric counts, max length and most frequent value.

    Value counts are aggregated first, so each distinct value is evaluated only once.
    """
    exports = Exports(spark, input_folder)
    tables = {name: exports.read(name) for name in export_names}
    zero_count_rows = [
        (name, column, None, 0)
        for name, table in tables.items()
        for column in get_string_columns(table)
    ]
    value_dfs = [
        create_literal_df(
            spark,
            zero_count_rows,
            "input_name string, column_name string, value string, n int",
        )
    ]
    for name, table in tables.items():
        value_dfs.append(
            unpivot_columns(table, get_string_columns(table)).withColumns(
                {"input_name": F.lit(name), "n": F.lit(1)}
            )
        )
    value_counts = (
        union_by_name(value_dfs)
        .groupBy("input_name", "column_name", "value")
        .agg(F.sum("n").alias("n"))
    )

    def count_matching(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    is_not_null = F.isnotnull("value")
    return value_counts.groupBy("input_name", "column_name").agg(
        F.sum("n").alias("n_rows"),
        count_matching(~is_not_null).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        count_matching(strip("value") != F.col("value")).alias("n_padded"),
        count_matching(read_number("value").isNotNull()).alias("n_numbers"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.when(is_not_null, F.struct(-F.col("n"), "value")))["value"].alias(
            "top_value"
        ),
        F.max(F.when(is_not_null, F.col("n")).otherwise(0)).alias("top_count"),
    )


def registry_completeness(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Count the rows and patients with an informative value, per source and registry column."""
    registry = load_or_build_registry(Exports(spark, input_folder))
    string_columns = set(get_string_columns(registry))

    def build_count_exprs(name: str) -> list[Column]:
        informative_count_sql = (
            f"count_if({name} NOT IN {UNINFORMATIVE_VALUES})"
            if name in string_columns
            else f"count({name})"
        )
        return [
            F.expr(f"count({name}) AS filled_{name}"),
            F.expr(f"{informative_count_sql} AS informative_{name}"),
        ]

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "n_rows": F.expr("sum(n_rows)"),
            "n_filled": F.expr(f"sum(filled_{name})"),
            "n_informative": F.expr(f"sum(informative_{name})"),
            "informative_share": F.expr(f"sum(informative_{name}) / sum(n_rows)"),
            "n_patients_informative": F.expr(
                f"count_if(informative_{name} > 0 AND system_patient_id IS NOT NULL)"
            ),
        }

    counts_by_patient = registry.groupBy("source_project", "system_patient_id").agg(
        F.count("*").alias("n_rows"),
        *(
            count_expr
            for name in registry.columns
            for count_expr in build_count_exprs(name)
        ),
    )
    return summarize_columns(
        counts_by_patient, registry.columns, build_metrics, by=["source_project"]
    )
