"""First events of the pooled muscle tumour cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.ages import days_to_years
from caseloom.plans.rms import MULTIPLE_EVENTS_LABEL, get_pooled_events
from caseloom.sources.exports import Exports, InputFolders


def first_event_per_patient(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    """Return each patient's earliest event by age, resolving cases the registry only labels as multiple events.

    Events with a null age sort last. Different event types tied at the earliest
    age still yield 'Event, NOS'.
    """
    events_df = get_pooled_events(Exports(spark, input_folder)).filter(
        F.isnotnull("patient_usi")
    )
    min_type = F.min("first_event_type")
    max_type = F.max("first_event_type")
    events_by_age_df = (
        events_df.select("patient_usi", "event_age_days", "first_event_type")
        .distinct()
        .groupBy("patient_usi", "event_age_days")
        .agg(
            F.count("*").alias("n_events"),
            F.when(min_type < max_type, MULTIPLE_EVENTS_LABEL)
            .otherwise(min_type)
            .alias("type"),
        )
    )
    sort_key = F.struct(F.isnull("event_age_days"), "event_age_days")
    return events_by_age_df.groupBy("patient_usi").agg(
        F.sum("n_events").alias("n_events"),
        F.min_by("type", sort_key).alias("first_event_type"),
        days_to_years(F.min("event_age_days")).alias("age_first_event"),
    )
