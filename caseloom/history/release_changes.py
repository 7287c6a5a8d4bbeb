"""Compute the diff between two registry releases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.identifiers import fingerprint
from caseloom.operators.columns import union_by_name, with_constants
from caseloom.plans.registry import rebuilt_registry, find_registry_versions
from caseloom.plans.stage import RECORDS_TABLE, Release
from caseloom.session import map_concurrently
from caseloom.settings import PREVIOUS_RUN_DATE, RUN_DATE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.schemas import PATIENT_KEY, REGISTRY_SCHEMA

# Columns that can differ between releases even when the patient's data is unchanged.
METADATA_COLUMNS = ("system_patient_id", "record_id", "data_version")


def compare_registries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Classify each source patient as added, removed, changed or same, and flag renumbered IDs.

    A single aggregation counts both releases' rows by content hash. A patient is unchanged if all their
    hashes appear in both. Only the hashes are sorted and shuffled, not the full row contents.
    """
    df = union_by_name(
        [with_constants(old_df, is_new=False), with_constants(new_df, is_new=True)]
    ).dropna(subset=PATIENT_KEY)
    content_hash = fingerprint(
        *new_df.drop(*METADATA_COLUMNS, *PATIENT_KEY).columns
    ).alias("content")
    hash_counts_df = df.groupBy(*PATIENT_KEY, content_hash).agg(
        F.expr("count_if(NOT is_new) AS in_old"),
        F.expr("count_if(is_new) AS in_new"),
        F.expr("min(system_patient_id) FILTER (WHERE NOT is_new) AS old_id"),
        F.expr("min(system_patient_id) FILTER (WHERE is_new) AS new_id"),
    )
    patients_df = hash_counts_df.groupBy(*PATIENT_KEY).agg(
        F.expr("every(in_old > 0 AND in_new > 0) AS is_same"),
        F.sum("in_old").alias("n_old"),
        F.sum("in_new").alias("n_new"),
        F.min("old_id").alias("old_id"),
        F.min("new_id").alias("new_id"),
    )
    return patients_df.selectExpr(
        *PATIENT_KEY,
        """CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed'
                WHEN is_same THEN 'same' ELSE 'changed' END AS change_type""",
        "n_old",
        "n_new",
        "old_id",
        "new_id",
        "coalesce(old_id != new_id, false) AS renumbered",
    )


def release_diff(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
    previous_run_date: date = PREVIOUS_RUN_DATE,
) -> DataFrame:
    """Compare the current registry with the one built from rows received before ``previous_run_date``.

    Each registry is read from its stored release if that is among the input folders, and rebuilt otherwise.
    The diff is written to the new release's folder.
    """
    exports = Exports(spark, input_folder)
    release = Release(spark, output_folder, run_date)
    stored_versions = find_registry_versions(exports)
    withdrawn = release.withdrawn

    def load_registry(snapshot: Exports, release_date: date) -> DataFrame:
        if release_date in stored_versions:
            return withdrawn.without(
                stored_versions[release_date]
                .read(RECORDS_TABLE)
                .select(REGISTRY_SCHEMA.names)
            )
        return rebuilt_registry(snapshot, release_date, withdrawn)

    registry_args = [
        (exports.as_of(previous_run_date), previous_run_date),
        (exports, run_date),
    ]
    changes_df = compare_registries(
        *map_concurrently(spark, lambda args: load_registry(*args), registry_args)
    )
    return release.output("changes").store(
        "changes", changes_df, compared_with=previous_run_date.isoformat()
    )
