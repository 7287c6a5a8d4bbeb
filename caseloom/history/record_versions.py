"""Slowly changing dimension (SCD Type 2) history of the in-house hospital's records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.ordering import OrderedRows
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.outputs import VersionedOutput
from caseloom.sources.workspace import checkpoint

TRACKED_COLUMNS = ("sex", "race", "last_vital_status", "age_last_followup", "dx_group")


def build_record_versions(df: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Build each record's versions in arrival order, starting a new version whenever a tracked column changes."""
    states_df = df.select(
        "record_id", "received_at", "row_no", F.struct(*tracked).alias("state")
    )
    ordered_states = (
        OrderedRows.of(states_df, ["received_at", "row_no"], partition_by=["record_id"])
        .with_previous("previous_state", F.col("state"))
        .with_running_sum("version_no", F.expr("IF(state <=> previous_state, 0, 1)"))
    )
    versions_df = checkpoint(
        ordered_states.rows.groupBy("record_id", "version_no", "state").agg(
            F.min("received_at").alias("valid_from"), F.count("*").alias("n_rows")
        )
    )
    valid_to_df = versions_df.filter("version_no > 1").selectExpr(
        "record_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions_df.join(valid_to_df, ["record_id", "version_no"], "left").select(
        "record_id", "version_no", "state.*", "valid_from", "valid_to", "n_rows"
    )


def core_record_history(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Write each record's versions with their validity intervals. The current version has a null ``valid_to``."""
    df = (
        Exports(spark, input_folder)
        .read("core_patients")
        .filter(F.isnotnull("record_id"))
    )
    return VersionedOutput.under(spark, output_folder, "core_history").store(
        "versions", build_record_versions(df, tracked)
    )
