"""The tissue bank source: a hierarchy of patients, procedures, samples and scanned slides."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.identifiers import prefix_key
from caseloom.functions.text import strip
from caseloom.operators.joins import left_join, roll_up_counts
from caseloom.plans.stage import Source, to_stage_records, run_stage, with_image_counts
from caseloom.settings import RUN_DATE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.workspace import create_literal_df

RECORD_PREFIX = "REG_PDX_"

# Donors in this diagnosis group are excluded from the tumour registry.
NO_TUMOUR = "Normal tissue/no tumor"

COLUMNS = (
    "record_id",
    "source_project_patient_id",
    "sex",
    "race",
    "ethnicity",
    "age_diagnosis",
    "metastasis_diagnosis",
    "dx_group",
    "pathimg",
    "n_pathimg",
)


def get_specimen_links(exports: Exports, kind: str) -> DataFrame:
    """Return the (item_id, parent_id) rows for one kind of specimen."""
    return exports.read("specimens", kind=kind).select("item_id", "parent_id")


def _count_images_per_patient(exports: Exports) -> DataFrame:
    """Count images per patient, pre-aggregating by sample to avoid skew from control samples with many slides."""
    images_df = exports.read("path_images", source_name="pdx")
    counts_df = images_df.groupBy("owner_id").agg(F.count("*").alias("n_pathimg"))
    for kind in ("sample", "procedure"):
        counts_df = roll_up_counts(
            counts_df, get_specimen_links(exports, kind), "owner_id", "n_pathimg"
        )
    return counts_df


def get_diagnosis_groups(exports: Exports) -> DataFrame:
    """Return the curated diagnosis outline as (diagnosis, dx_group) rows."""
    outline_df = create_literal_df(
        exports.spark,
        exports.rules.outline("dx_outline"),
        "diagnosis string, heading string",
    )
    return outline_df.select("diagnosis", strip("heading").alias("dx_group"))


def _get_tumour_patients(exports: Exports) -> DataFrame:
    """Join diagnosis groups and exclude non-tumour donors. Unmatched diagnoses are kept with a null group."""
    groups_df = F.broadcast(get_diagnosis_groups(exports))
    patients_df = left_join(
        exports.read("pdx_patients"), groups_df, {"diagnosis_final": "diagnosis"}
    )
    return patients_df.filter(~F.col("dx_group").eqNullSafe(NO_TUMOUR))


def pdx_records(exports: Exports, run_date: date = RUN_DATE) -> DataFrame:
    """Return the source's registry records."""
    records_df = with_image_counts(
        _get_tumour_patients(exports), "patient_id", _count_images_per_patient(exports)
    )
    records_df = records_df.withColumns(
        {
            "record_id": prefix_key(RECORD_PREFIX, F.col("patient_id")),
            "source_project_patient_id": F.col("patient_id"),
            "age_diagnosis": F.col("age_diagnosis_year"),
            "metastasis_diagnosis": F.col("metastasis_at_diagnosis"),
        }
    )
    return to_stage_records(records_df, "pdx", run_date, COLUMNS)


PDX = Source(
    "pdx",
    "pdx_patients",
    "patient_id",
    pdx_records,
    other_exports=("specimens", "path_images"),
)


def harmonize_pdx(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the tissue bank stage: tumour patients with their diagnosis groups and image counts."""
    return run_stage(spark, PDX, input_folder, output_folder, run_date)
