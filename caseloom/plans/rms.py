"""The muscle tumour source: a trial cohort and a pooled cohort, each with its own mapping rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.ages import days_to_years
from caseloom.functions.coding import label_condition
from caseloom.functions.text import strip
from caseloom.operators.columns import union_by_name, with_constants
from caseloom.operators.duplicates import collapse_duplicates
from caseloom.operators.joins import count_by_key, left_join
from caseloom.operators.mapping import apply_rules
from caseloom.plans.ose import COLUMNS
from caseloom.plans.stage import (
    DX_VOCABULARY,
    Source,
    to_stage_records,
    run_stage,
    with_image_counts,
)
from caseloom.settings import RUN_DATE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.metadata import RuleBook

COHORTS = ("trial", "pooled")

# Maps coded export columns to their target registry columns.
CODED_COLUMNS = {
    "event_type": "first_event_type",
    "metastasis_status": "metastasis_diagnosis",
}

# The diagnosis group for all patients in this source, and the event type used for multiple events.
DX_GROUP = "Rhabdomyosarcoma"
MULTIPLE_EVENTS_LABEL = "Event, NOS"


def _recode_cohort(df: DataFrame, rules: RuleBook, cohort: str) -> DataFrame:
    code_maps = {
        name: codes
        for name, codes in rules.code_maps(cohort).items()
        if name in CODED_COLUMNS
    }
    return apply_rules(df, code_maps, CODED_COLUMNS)


def get_pooled_events(exports: Exports) -> DataFrame:
    """Return the pooled cohort's events, with patient keys trimmed and the type recoded as ``first_event_type``."""
    events = exports.read("rms_events").withColumn("patient_usi", strip("patient_usi"))
    return _recode_cohort(events, exports.rules, "pooled")


def _harmonize_trial_cohort(exports: Exports) -> DataFrame:
    """Recode the trial cohort and use age at enrollment as age at diagnosis.

    The trial enrolled patients at diagnosis, and its clinical records already include the first event.
    """
    records = _recode_cohort(
        exports.read("rms_clinical", cohort="trial"), exports.rules, "trial"
    )
    return records.withColumn("age_at_diagnosis", F.col("age_at_enrollment_days"))


def _harmonize_pooled_cohort(exports: Exports) -> DataFrame:
    """Recode the pooled cohort and join its events, which arrive in a separate, unordered file."""
    records = _recode_cohort(
        exports.read("rms_clinical", cohort="pooled").drop("event_type"),
        exports.rules,
        "pooled",
    )
    events = get_pooled_events(exports).select(
        "record_id", "patient_usi", "first_event_type"
    )
    deduplicated_events = collapse_duplicates(
        events, "patient_usi", "first_event_type", MULTIPLE_EVENTS_LABEL
    )
    return left_join(records, deduplicated_events, ["record_id", "patient_usi"])


def _get_histology_lookup(exports: Exports) -> DataFrame:
    """Return the histology-to-diagnosis lookup. Mixed histologies have one row per diagnosis, so joins fan out."""
    lookup_df = exports.lookup_sheet("rms_histology")
    return lookup_df.selectExpr(
        "source_value AS patient_histology",
        "dest_value AS dx_code",
        "dest_label AS dx_name",
    )


def rms_records(exports: Exports, run_date: date = RUN_DATE) -> DataFrame:
    """Return the muscle tumour source's registry records."""
    images = exports.read("path_images", source_name="rms").select(
        strip("owner_id").alias("owner_id")
    )
    records = union_by_name(
        [_harmonize_trial_cohort(exports), _harmonize_pooled_cohort(exports)]
    )
    records = with_image_counts(
        records, "patient_usi", count_by_key(images, "owner_id", "n_pathimg")
    )
    records = left_join(
        records, _get_histology_lookup(exports), "patient_histology"
    ).withColumns(
        {
            "source_project_patient_id": F.col("patient_usi"),
            "age_diagnosis": days_to_years(F.col("age_at_diagnosis")),
            "age_first_event": days_to_years(F.col("age_at_event")),
            "age_last_followup": days_to_years(F.col("age_at_follow_up")),
            "last_vital_status": label_condition(
                F.isnotnull("age_at_death"), "Dead", "Alive"
            ),
        }
    )
    return to_stage_records(
        with_constants(records, dx_vocab=DX_VOCABULARY, dx_group=DX_GROUP),
        "rms",
        run_date,
        COLUMNS,
    )


RMS = Source(
    "rms",
    "rms_clinical",
    "patient_usi",
    rms_records,
    other_exports=("rms_events", "path_images"),
)


def harmonize_rms(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the muscle tumour stage: both cohorts with their events, diagnoses and image counts."""
    return run_stage(spark, RMS, input_folder, output_folder, run_date)
