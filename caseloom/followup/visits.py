"""Per-patient summaries and checks of diagnosis and follow-up visits in the germ cell tumour database."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.functions.ages import age_after_interval, round_half_even
from caseloom.functions.parsing import raise_if_unparsed, read_number, read_time
from caseloom.plans.gct import ALIVE, DEAD
from caseloom.settings import RUN_DATE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.outputs import VersionedOutput

# Tie-breaker for reports with the same timestamp, from lowest to highest precedence.
STATUS_PRECEDENCE = ["Unknown", "Alive", "Dead"]


def with_visit_time(visits_df: DataFrame) -> DataFrame:
    """Parse ``visit_date`` into a ``visit_time`` column, which is null for missing or unparseable dates."""
    return visits_df.withColumn("visit_time", read_time("visit_date"))


def is_valid_visit() -> Column:
    """Return a predicate for visits with a non-null patient ID and visit time."""
    return F.isnotnull("patient_id") & F.isnotnull("visit_time")


def latest_vital_status(followup_time: Column) -> Column:
    """Return an aggregate expression for the vital status at the latest follow-up, defaulting to 'Unknown'."""
    rank = (
        F.when(F.col("death") == DEAD, 2).when(F.col("death") == ALIVE, 1).otherwise(0)
    )
    latest_report = F.max(
        F.when(followup_time.isNotNull(), F.struct(followup_time, rank.alias("rank")))
    )
    return F.get(F.lit(STATUS_PRECEDENCE), F.coalesce(latest_report["rank"], F.lit(0)))


def _read_valid_visits(exports: Exports, **part: str) -> DataFrame:
    return with_visit_time(exports.read("gct_visits", **part)).filter(is_valid_visit())


def _aggregate_visits_by_day(visits_df: DataFrame) -> DataFrame:
    """Aggregate visits to one row per patient and day to bound the size of per-patient window partitions."""
    reported_status = F.when(F.col("kind") == "followup", F.col("death"))
    return visits_df.groupBy(
        "patient_id", F.col("visit_time").cast("date").alias("day")
    ).agg(
        F.bool_or(reported_status.eqNullSafe(DEAD)).alias("dead"),
        F.bool_or(reported_status.eqNullSafe(ALIVE)).alias("alive"),
    )


def parse_visit_dates(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse manually entered visit dates and write all visits, copying unparseable rows to a quarantine table.

    With ``strict``, the job fails on the first unparseable date instead, and nothing is stored.
    """
    visits_df = with_visit_time(Exports(spark, input_folder).read("gct_visits"))
    if strict:
        visits_df = visits_df.withColumn(
            "visit_time",
            raise_if_unparsed(F.col("visit_time"), F.col("visit_date"), "visit_date"),
        )
    status = (
        F.when(F.isnull("visit_date"), "missing")
        .when(F.isnull("visit_time"), "unreadable")
        .otherwise("ok")
    )
    with VersionedOutput.under(
        spark, output_folder, "visit_dates"
    ).new_version() as version:
        parsed_df = version.write("visits", visits_df.withColumn("status", status))
        version.write(
            "quarantine",
            parsed_df.filter("status = 'unreadable'").drop("visit_time", "status"),
        )
    return parsed_df.select(
        "visit_id", "kind", "patient_id", "visit_date", "visit_time", "status"
    )


def latest_followup_per_patient(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    """Return one row per patient summarising their first diagnosis and latest follow-up."""
    exports = Exports(spark, input_folder)
    patients_df = (
        exports.read("gct_patients")
        .filter(F.isnotnull("patient_id"))
        .groupBy("patient_id")
        .agg(F.max_by(read_number("age_at_diagnosis_year"), "row_no").alias("age"))
    )
    diagnosis_time, followup_time = (
        F.when(F.col("kind") == kind, F.col("visit_time"))
        for kind in ("diagnosis", "followup")
    )
    visit_summary_df = (
        _read_valid_visits(exports)
        .groupBy("patient_id")
        .agg(
            F.min(diagnosis_time).alias("diagnosed_at"),
            F.max(followup_time).alias("last_followup_at"),
            F.count_distinct(followup_time).alias("n_followups"),
            latest_vital_status(followup_time).alias("last_vital_status"),
        )
    )
    age = F.col("age")
    return patients_df.join(visit_summary_df, "patient_id", "left").select(
        "patient_id",
        round_half_even(age).alias("age_diagnosis"),
        "diagnosed_at",
        "last_followup_at",
        F.coalesce("n_followups", F.lit(0)).alias("n_followups"),
        F.coalesce("last_vital_status", F.lit("Unknown")).alias("last_vital_status"),
        age_after_interval(age, F.col("diagnosed_at"), F.col("last_followup_at")).alias(
            "age_last_followup"
        ),
    )


def followup_gaps(
    spark: SparkSession,
    input_folder: InputFolders,
    run_date: date = RUN_DATE,
    max_days: int = 730,
) -> DataFrame:
    """Return gaps of more than ``max_days`` without a visit.

    The gap after the last visit is open-ended and measured to the run date. It is excluded if the patient died.
    """
    visits_df = _read_valid_visits(Exports(spark, input_folder)).filter(
        F.col("kind").isin("diagnosis", "followup")
    )
    patient_window = Window.partitionBy("patient_id")
    gaps_df = _aggregate_visits_by_day(visits_df).select(
        "patient_id",
        F.col("day").alias("gap_start"),
        F.lead("day").over(patient_window.orderBy("day")).alias("gap_end"),
        F.bool_or("dead").over(patient_window).alias("died"),
    )
    return (
        gaps_df.filter("gap_end IS NOT NULL OR NOT died")
        .withColumn(
            "gap_days", F.datediff(F.coalesce("gap_end", F.lit(run_date)), "gap_start")
        )
        .filter(F.col("gap_days") > max_days)
        .drop("died")
    )


def check_alive_after_death(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    """Find patients who are reported alive on a day after the first report of their death."""
    daily_df = _aggregate_visits_by_day(
        _read_valid_visits(Exports(spark, input_folder), kind="followup")
    )
    death_day = F.min(F.when(F.col("dead"), F.col("day"))).over(
        Window.partitionBy("patient_id")
    )
    return (
        daily_df.withColumn("death_day", death_day)
        .filter("alive AND day > death_day")
        .groupBy("patient_id", "death_day")
        .agg(F.count("*").alias("n_alive_days"), F.max("day").alias("last_alive_day"))
    )
