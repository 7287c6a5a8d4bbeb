"""The solid tumour source: a single flat export with only string columns and no record IDs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseloom.functions.coding import decode
from caseloom.functions.identifiers import IdFormat
from caseloom.functions.parsing import read_number
from caseloom.operators.checks import parse_checks
from caseloom.operators.ids import assign_row_ids
from caseloom.operators.mapping import apply_rules, look_up
from caseloom.plans.gct import COLUMNS
from caseloom.plans.stage import (
    Source,
    to_stage_records,
    run_stage,
    find_unparseable_values,
)
from caseloom.settings import RUN_DATE
from caseloom.sources.exports import Exports, InputFolders

RECORD_ID = IdFormat("REG_SOL")
HISTOLOGY_SHEET = "solid_histology"

# Map source-specific spellings and disease stage names to registry codes.
SPELLING_CORRECTIONS = {
    "race": {"White or Caucasian": "White"},
    "ethnicity": {
        "non-hispanic": "Not Hispanic or Latino",
        "Hispanic": "Hispanic or Latino",
        "Patient refused": "Unknown",
    },
    "vital_status": {"Null": "Unknown"},
}
METASTASIS_BY_STAGE = {"Localized": "No", "Metastatic": "Yes"}

COLUMN_RENAMES = {
    "peds_id": "source_project_patient_id",
    "vital_status": "last_vital_status",
    "histology": "dx_group",
}


def solid_records(exports: Exports, run_date: date = RUN_DATE) -> DataFrame:
    """Return the solid tumour source's registry records, with sequential record IDs in export row order."""
    records = assign_row_ids(
        exports.read("solid_clinical"), "record_id", ["row_no"], RECORD_ID
    )
    dx_group_lookup = exports.lookup_sheet(HISTOLOGY_SHEET).withColumnRenamed(
        "source_value", "histology"
    )
    records = look_up(records, "histology", dx_group_lookup, "dest_value", "row_no")
    records = apply_rules(records, SPELLING_CORRECTIONS, COLUMN_RENAMES).withColumns(
        {
            "metastasis_diagnosis": decode("stage_at_dx", METASTASIS_BY_STAGE),
            "age_diagnosis": read_number("age_primary_diagnosis"),
        }
    )
    return to_stage_records(records, "solid", run_date, COLUMNS)


def _build_reports(exports: Exports) -> dict[str, DataFrame]:
    age_checks = parse_checks("number", ["age_primary_diagnosis"], read_number)
    return {
        "unreadable": find_unparseable_values(exports, "solid_clinical", age_checks)
    }


SOLID = Source(
    "solid", "solid_clinical", "peds_id", solid_records, reports=_build_reports
)


def harmonize_solid(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the solid tumour stage: sequential record IDs, corrected spellings and diagnosis groups."""
    return run_stage(spark, SOLID, input_folder, output_folder, run_date)
