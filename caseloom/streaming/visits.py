"""Streaming jobs for diagnoses and follow-ups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.followup.visits import (
    is_valid_visit,
    latest_vital_status,
    with_visit_time,
)
from caseloom.plans.gct import DEAD
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.outputs import VersionedOutput, OutputVersion
from caseloom.streaming.progress import (
    process_available_data,
    build_parquet_writer,
    build_upsert_writer,
    build_versioned_writer,
)


def pass_visits_once(visits: DataFrame, output_folder: str) -> DataFrame:
    """Deduplicate visits, appending each one to the output in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate of a visit to one task. Partial aggregation collapses
    duplicates before the shuffle instead. A visit is new if its earliest and latest batch times are equal.
    """
    dedup_columns = visits.drop("received_at").columns
    distinct_visits = (
        visits.withColumn("batch_time", F.current_timestamp())
        .groupBy(*dedup_columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def write_batch(version: OutputVersion, batch_df: DataFrame) -> None:
        version.write("visits", batch_df.filter("is_new").drop("is_new"))

    output = VersionedOutput.under(
        visits.sparkSession, output_folder, "distinct_visits"
    )
    process_available_data(
        build_versioned_writer(distinct_visits, output, write_batch, mode="update")
    )
    return output.read_all("visits")


def track_vital_status(visits: DataFrame, output_folder: str) -> DataFrame:
    """Maintain each patient's latest follow-up, vital status and first report of death, regardless of arrival order.

    Follow-ups without a patient ID or a parseable date are quarantined in ``unusable_followups``.
    """
    followups = with_visit_time(visits.filter("kind = 'followup'"))
    visit_time = F.col("visit_time")
    statuses = (
        followups.filter(is_valid_visit())
        .groupBy("patient_id")
        .agg(
            F.max(visit_time).alias("last_followup_at"),
            latest_vital_status(visit_time).alias("last_vital_status"),
            F.min(F.when(F.col("death") == DEAD, visit_time)).alias("first_death_at"),
        )
    )
    table = KeyedTable(
        VersionedOutput.under(visits.sparkSession, output_folder, "vital_status"),
        ["patient_id"],
    )
    invalid_followups = followups.filter(~is_valid_visit()).drop("visit_time")
    process_available_data(
        build_upsert_writer(statuses, table),
        build_parquet_writer(invalid_followups, f"{output_folder}/unusable_followups"),
    )
    return table.read()
