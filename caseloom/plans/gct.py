"""The germ cell tumour source: a database of patients, diagnoses and follow-ups, exported as text."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.ages import age_after_interval, round_half_even
from caseloom.functions.coding import CodeMap, decode
from caseloom.functions.identifiers import prefix_key
from caseloom.functions.parsing import read_number, read_time
from caseloom.operators.checks import parse_checks
from caseloom.operators.joins import salted_left_join
from caseloom.operators.mapping import look_up
from caseloom.plans.stage import (
    Source,
    to_stage_records,
    run_stage,
    find_unparseable_values,
)
from caseloom.settings import RUN_DATE
from caseloom.sources.exports import Exports, InputFolders

RECORD_PREFIX = "REG_GCT_"
DX_GROUP = "Germ cell tumor"

# The source system's codes for the follow-up column ``death``. Despite the column name, 0 means dead.
DEAD, ALIVE = "0", "1"
VITAL_STATUS = {DEAD: "Dead", ALIVE: "Alive", None: "Unknown"}

COLUMNS = (
    "record_id",
    "source_project_patient_id",
    "sex",
    "race",
    "ethnicity",
    "age_last_followup",
    "last_vital_status",
    "age_diagnosis",
    "dx_group",
    "metastasis_diagnosis",
    "pathimg",
    "n_pathimg",
)


def gct_records(
    exports: Exports, run_date: date = RUN_DATE, vital_status: CodeMap = VITAL_STATUS
) -> DataFrame:
    """Return the source's registry records, one per combination of patient row, follow-up and diagnosis."""
    gender_lookup_df = exports.lookup_sheet("gender").withColumnRenamed(
        "source_value", "gender"
    )
    patients_df = look_up(
        exports.read("gct_patients"), "gender", gender_lookup_df, "dest_value", "row_no"
    ).select(
        "row_no",
        "patient_id",
        "race",
        F.coalesce("gender", F.lit("Unknown")).alias("sex"),
        read_number("age_at_diagnosis_year").alias("age"),
    )
    visit_time = read_time("visit_date")
    diagnoses_df = exports.read("gct_visits", kind="diagnosis").select(
        "patient_id", visit_time.alias("diagnosed_at")
    )
    followups_df = exports.read("gct_visits", kind="followup").select(
        "patient_id", "death", visit_time.alias("seen_at")
    )
    records_df = salted_left_join(
        patients_df, [diagnoses_df, followups_df], "patient_id"
    ).withColumns(
        {
            "record_id": prefix_key(RECORD_PREFIX, F.col("patient_id")),
            "source_project_patient_id": F.col("patient_id"),
            "last_vital_status": decode("death", vital_status),
            "age_diagnosis": round_half_even(F.col("age")),
            "age_last_followup": age_after_interval(
                F.col("age"), F.col("diagnosed_at"), F.col("seen_at")
            ),
            "dx_group": F.lit(DX_GROUP),
        }
    )
    return to_stage_records(records_df, "gct", run_date, COLUMNS)


def _build_reports(exports: Exports) -> dict[str, DataFrame]:
    age_checks = parse_checks("number", ["age_at_diagnosis_year"], read_number)
    date_checks = parse_checks("date", ["visit_date"], read_time)
    unparseable_df = find_unparseable_values(exports, "gct_patients", age_checks).union(
        find_unparseable_values(exports, "gct_visits", date_checks)
    )
    return {"unreadable": unparseable_df}


GCT = Source(
    "gct",
    "gct_patients",
    "patient_id",
    gct_records,
    other_exports=("gct_visits",),
    reports=_build_reports,
)


def harmonize_gct(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the germ cell tumour stage: vital status and age at every follow-up of every diagnosis."""
    return run_stage(spark, GCT, input_folder, output_folder, run_date)
