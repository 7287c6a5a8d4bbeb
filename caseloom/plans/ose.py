"""The bone tumour source: one flat export of coded records with ages in days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.ages import age_at_offset, days_to_years
from caseloom.functions.coding import label_condition
from caseloom.operators.columns import with_constants
from caseloom.operators.mapping import apply_rules
from caseloom.plans.stage import DX_VOCABULARY, Source, to_stage_records, run_stage
from caseloom.settings import RUN_DATE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.metadata import RuleBook

# Maps the export's coded columns to their registry columns.
CODED_COLUMNS = {
    "gender": "sex",
    "race": "race",
    "ethnicity": "ethnicity",
    "first_event": "first_event_type",
    "vital_status": "last_vital_status",
    "disease_at_diagnosis": "metastasis_diagnosis",
}

# All patients in this source have the same diagnosis.
DIAGNOSIS = {
    "dx_vocab": DX_VOCABULARY,
    "dx_group": "Osteosarcoma",
    "dx_code": "9180/3",
    "dx_name": "Osteosarcoma, NOS",
}

# Records from the registry's own hospital have exactly one slide; the others have none.
OWN_RECORD_PREFIX = "HOME_"

COLUMNS = (
    "record_id",
    "source_project_patient_id",
    "sex",
    "race",
    "ethnicity",
    "age_diagnosis",
    "age_last_followup",
    "age_first_event",
    "first_event_type",
    "last_vital_status",
    "metastasis_diagnosis",
    *DIAGNOSIS,
    "pathimg",
    "n_pathimg",
)


def harmonize_clinical(
    clinical_df: DataFrame, rules: RuleBook, run_date: date
) -> DataFrame:
    """Map each cleaned export row to one registry record. Needs no shuffle, so it also works on streams."""
    code_maps = {
        name: codes
        for name, codes in rules.code_maps("ose").items()
        if name in CODED_COLUMNS
    }
    diagnosis_age_days = F.coalesce("age_diagnosis_days", "age_enrollment_days")
    is_own_hospital = F.col("record_id").startswith(OWN_RECORD_PREFIX)
    records_df = apply_rules(clinical_df, code_maps, CODED_COLUMNS).withColumns(
        {
            "source_project_patient_id": F.col("system_patient_id"),
            "age_diagnosis": days_to_years(diagnosis_age_days),
            "age_first_event": age_at_offset(
                diagnosis_age_days, F.col("time_first_event_days")
            ),
            "age_last_followup": age_at_offset(
                diagnosis_age_days, F.col("survival_time_days")
            ),
            "pathimg": label_condition(is_own_hospital),
            "n_pathimg": F.when(is_own_hospital, 1).otherwise(0),
        }
    )
    return to_stage_records(
        with_constants(records_df, **DIAGNOSIS), "ose", run_date, COLUMNS
    )


def ose_records(exports: Exports, run_date: date = RUN_DATE) -> DataFrame:
    """Return the source's registry records."""
    return harmonize_clinical(exports.read("ose_clinical"), exports.rules, run_date)


OSE = Source("ose", "ose_clinical", "system_patient_id", ose_records)


def harmonize_ose(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the bone tumour stage: recoded values, ages in years and an image flag."""
    return run_stage(spark, OSE, input_folder, output_folder, run_date)
