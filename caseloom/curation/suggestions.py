"""Suggest lookup entries for misspelt diagnoses using fuzzy matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.joins import anti_join, count_by_key
from caseloom.operators.spelling import match_by_edit_distance
from caseloom.plans.pdx import NO_TUMOUR, get_diagnosis_groups
from caseloom.plans.solid import HISTOLOGY_SHEET
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.workspace import create_literal_df


def _find_nearest_matches(
    df: DataFrame, column: str, lookup_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the row count and closest match for each value not in ``lookup_df``, breaking ties lexicographically."""
    unmatched_df = anti_join(
        count_by_key(df, column), lookup_df, {column: "suggestion"}
    )
    return (
        match_by_edit_distance(
            unmatched_df, column, F.broadcast(lookup_df), "suggestion", max_distance
        )
        .groupBy(column, "n_rows")
        .agg(F.min(F.struct("distance", "suggestion", "dx_group")).alias("best"))
        .select(column, "n_rows", "best.suggestion", "best.distance", "best.dx_group")
    )


def suggest_diagnosis_mappings(
    spark: SparkSession, input_folder: InputFolders, max_distance: int = 3
) -> DataFrame:
    """Suggest the closest entry and its group for each unmapped histology, or null if none is within ``max_distance``."""
    exports = Exports(spark, input_folder)
    lookup_df = create_literal_df(
        spark,
        exports.rules.lookup(HISTOLOGY_SHEET).items(),
        "suggestion string, dx_group string",
    )
    return _find_nearest_matches(
        exports.read("solid_clinical"), "histology", lookup_df, max_distance
    )


def ungrouped_donor_diagnoses(
    spark: SparkSession, input_folder: InputFolders, max_distance: int = 3
) -> DataFrame:
    """Return tissue bank diagnoses missing from the diagnosis group lookup, each with its closest match.

    The stage keeps patients with an unmapped diagnosis, so a typo can let a donor without a
    tumour into the registry. ``probably_no_tumour`` flags these cases.
    """
    exports = Exports(spark, input_folder)
    lookup_df = get_diagnosis_groups(exports).withColumnRenamed(
        "diagnosis", "suggestion"
    )
    matches_df = _find_nearest_matches(
        exports.read("pdx_patients"), "diagnosis_final", lookup_df, max_distance
    )
    return matches_df.withColumn(
        "probably_no_tumour", F.col("dx_group").eqNullSafe(NO_TUMOUR)
    )
