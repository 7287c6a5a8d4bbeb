"""Quarantine registry rows that fail validation so that they are not published."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.coding import concat_matching_names
from caseloom.operators.checks import (
    codebook_checks,
    fails_any,
    required_checks,
    find_shared_keys,
)
from caseloom.operators.columns import union_by_name, with_constants
from caseloom.operators.joins import left_join
from caseloom.plans.registry import materialize_registry
from caseloom.plans.stage import Release
from caseloom.quality.report import age_order_checks
from caseloom.settings import RUN_DATE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.workspace import checkpoint_to_parquet

# Required by the data dictionary, but only the registry's own hospital provides it.
# Enforcing it would quarantine all other records.
EXEMPT_COLUMNS = {"upi"}


def with_quarantine_reasons(registry: DataFrame, exports: Exports) -> DataFrame:
    """Add a ``reasons`` column with each row's failed checks, comma-separated, or '' for a valid row."""
    conflicting_ids = find_shared_keys(
        registry.filter(F.isnotnull("record_id")), ["record_id"], "system_patient_id"
    )
    reasons = concat_matching_names(
        {
            "age_order": fails_any(age_order_checks()),
            "codebook": fails_any(codebook_checks(registry, exports.rules.codebook)),
            "id_conflict": F.isnotnull("n_rows"),
            "required": fails_any(
                required_checks(
                    registry, set(exports.dictionary.required) - EXEMPT_COLUMNS
                )
            ),
        }
    )
    return (
        left_join(registry, checkpoint_to_parquet(conflicting_ids), "record_id")
        .withColumn("reasons", reasons)
        .drop("n_rows")
    )


def quarantine_invalid_records(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write each registry row to ``publishable`` or ``quarantine``, and return its validity and failure reasons."""
    exports = Exports(spark, input_folder)
    release = Release(spark, output_folder, run_date)
    checked_df = with_quarantine_reasons(
        materialize_registry(exports, release), exports
    )
    is_valid = F.col("reasons") == ""
    with release.output("screened").new_version() as version:
        publishable_df = version.write(
            "publishable", checked_df.filter(is_valid).drop("reasons")
        )
        quarantine_df = version.write("quarantine", checked_df.filter(~is_valid))
    return union_by_name(
        [with_constants(publishable_df, reasons=""), quarantine_df]
    ).select(
        "source_project",
        "system_patient_id",
        "record_id",
        "age_last_followup",
        "reasons",
        is_valid.alias("is_valid"),
    )
