"""Flag and consolidate duplicate patients within a single export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.coding import concat_matching_names
from caseloom.functions.parsing import read_number
from caseloom.operators.duplicates import with_duplicate_of, with_key_count
from caseloom.sources.exports import Exports, InputFolders

# These columns have one correct value per patient, so the latest reported value is the best estimate.
LATEST_VALUE_COLUMNS = ("sex", "race", "ethnicity", "dx_group", "last_vital_status")


def flag_repeated_patients(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    """Flag solid tumour rows with a duplicate patient ID, and link exact duplicates to their first occurrence."""
    records = Exports(spark, input_folder).read("solid_clinical").drop("received_at")
    content_columns = [name for name in records.columns if name != "row_no"]
    flagged = with_duplicate_of(
        with_key_count(records, ["peds_id"], "n_key_rows"),
        content_columns,
        "row_no",
        "copy_of",
    )
    return flagged.selectExpr(
        "row_no", "peds_id", "n_key_rows", "n_key_rows > 1 AS is_repeated", "copy_of"
    )


def consolidate_core_patients(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    """Build one golden record per in-house registry patient, listing the columns with conflicting values."""

    def get_latest_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.isnotnull(name), F.struct("received_at", "row_no"))
        ).alias(name)

    records = (
        Exports(spark, input_folder)
        .read("core_patients")
        .filter(F.isnotnull("system_patient_id"))
    )
    return records.groupBy("system_patient_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("record_id").alias("n_records"),
        *map(get_latest_non_null, LATEST_VALUE_COLUMNS),
        F.min(read_number("age_diagnosis")).alias("age_diagnosis"),
        F.max(read_number("age_last_followup")).alias("age_last_followup"),
        concat_matching_names(
            {name: F.min(name) < F.max(name) for name in LATEST_VALUE_COLUMNS}
        ).alias("conflicts"),
    )
