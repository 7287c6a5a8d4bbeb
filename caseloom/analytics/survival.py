"""Survival curves and cumulative incidence of first events.

Times are integer tenths of a year. Patients are aggregated by time before any window function runs, so
window partition size is bounded by the number of tenths in a lifetime.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.analytics.cohorts import PATIENT_ID_COLUMN, get_records_with_patient_id
from caseloom.functions.ages import years_to_tenths
from caseloom.plans.ose import ose_records
from caseloom.settings import MAX_PLAUSIBLE_AGE
from caseloom.sources.exports import Exports, InputFolders

# Event type for censored patients, whose observation ended without an event.
EVENT_FREE = "Event-free"


def with_survival_time(records: DataFrame, end_age_column: str) -> DataFrame:
    """Filter to rows with plausible ages and add the time from diagnosis to ``end_age_column`` as ``tenths``."""
    start = F.col("age_diagnosis")
    end = F.col(end_age_column)
    valid_records = records.filter(start.between(0, end) & (end <= MAX_PLAUSIBLE_AGE))
    return valid_records.withColumn("tenths", years_to_tenths(end - start))


def with_survival_outcome(records: DataFrame) -> DataFrame:
    """Filter to rows with a known vital status at last follow-up and add ``tenths`` and ``died``."""
    valid_records = with_survival_time(
        records.filter("last_vital_status IN ('Alive', 'Dead')"), "age_last_followup"
    )
    return valid_records.withColumn("died", F.col("last_vital_status") == "Dead")


def _count_at_risk(group: str, n_removed: Column) -> Column:
    return F.sum(n_removed).over(Window.partitionBy(group).orderBy(F.desc("tenths")))


def overall_survival_curves(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    """Compute the Kaplan-Meier curve per diagnosis group, using only each patient's longest follow-up."""
    patients = (
        with_survival_outcome(get_records_with_patient_id(Exports(spark, input_folder)))
        .groupBy("dx_group", PATIENT_ID_COLUMN)
        .agg(F.max(F.struct("tenths", "died")).alias("last"))
        .select("dx_group", "last.*")
    )
    event_table = patients.groupBy("dx_group", "tenths").agg(
        F.count_if("died").alias("n_deaths"),
        F.count_if(~F.col("died")).alias("n_censored"),
    )
    event_table = event_table.withColumn(
        "n_at_risk", _count_at_risk("dx_group", F.expr("n_deaths + n_censored"))
    )
    survival = F.product(F.expr("1 - n_deaths / n_at_risk")).over(
        Window.partitionBy("dx_group").orderBy("tenths")
    )
    return event_table.select(
        "dx_group",
        "tenths",
        "n_at_risk",
        "n_deaths",
        "n_censored",
        survival.alias("survival"),
    )


def _count_first_events(exports: Exports) -> DataFrame:
    """Count bone tumour patients by metastasis status and the time and type of their earliest recorded event."""
    allowed_event_types = exports.rules.codebook.get("first_event_type", [])
    records = ose_records(exports).filter(
        F.isnotnull("source_project_patient_id")
        & F.col("metastasis_diagnosis").isin("Yes", "No")
        & F.col("first_event_type").isin(*allowed_event_types)
    )
    earliest_event = F.min(
        F.struct("tenths", "source_row", "metastasis_diagnosis", "first_event_type")
    )
    return (
        with_survival_time(records, "age_first_event")
        .groupBy("source_project_patient_id")
        .agg(earliest_event.alias("first"))
        .groupBy("first.metastasis_diagnosis", "first.tenths", "first.first_event_type")
        .agg(F.count("*").alias("n"))
    )


def first_event_incidence(
    spark: SparkSession,
    input_folder: InputFolders,
    horizons: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Compute the cumulative incidence of each first event type in bone tumour patients, by metastasis status.

    ``horizons`` are in years. Uses the Aalen-Johansen estimator, which treats other event types as competing
    risks instead of censoring them.
    """
    group = "metastasis_diagnosis"
    counts = _count_first_events(Exports(spark, input_folder)).withColumn(
        "n_at_risk", _count_at_risk(group, F.col("n"))
    )
    events = counts.filter(F.col("first_event_type") != EVENT_FREE)

    # Remove tied events from the risk set one type at a time; the factors multiply to that time's survival factor.
    time_window = Window.partitionBy(group).orderBy("tenths")
    n_remaining = F.col("n_at_risk") - F.sum("n").over(
        Window.partitionBy(group, "tenths").orderBy("first_event_type")
    )
    survival_factors = events.withColumn(
        "step", n_remaining / (n_remaining + F.col("n"))
    )
    event_free_survival = F.product("step").over(
        time_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    increments = survival_factors.withColumn(
        "risk",
        F.coalesce(event_free_survival, F.lit(1.0)) * F.col("n") / F.col("n_at_risk"),
    )
    return (
        increments.withColumn("horizon_years", F.explode(F.lit(list(horizons))))
        .groupBy(group, "first_event_type", "horizon_years")
        .agg(
            F.expr("sum(IF(tenths <= 10 * horizon_years, n, 0)) AS n_events"),
            F.expr("sum(IF(tenths <= 10 * horizon_years, risk, 0)) AS incidence"),
        )
    )
