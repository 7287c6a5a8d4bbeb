"""Jobs for the patient and record IDs in the in-house hospital's export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.duplicates import suffix_duplicate_ids
from caseloom.operators.ids import fill_missing_ids
from caseloom.operators.joins import count_by_key
from caseloom.operators.ordering import OrderedRows, with_position_nulls_last
from caseloom.settings import PATIENT_ID
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.workspace import checkpoint


def _read_core_ids(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    return (
        Exports(spark, input_folder)
        .read("core_patients")
        .select("row_no", "record_id", "system_patient_id")
    )


def extend_patient_ids(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Assign the next available registry ID to each record without one, and flag those rows with ``is_new``."""
    records = _read_core_ids(spark, input_folder).withColumn(
        "is_new", F.isnull("system_patient_id")
    )
    with_ids = fill_missing_ids(
        records, "system_patient_id", "record_id", "row_no", PATIENT_ID
    )
    return with_ids.withColumn(
        "is_new", F.col("is_new") & F.isnotnull("system_patient_id")
    )


def patient_id_ranges(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """List the contiguous ranges of registry numbers in use, with the size of the gap before each."""
    numbers = _read_core_ids(spark, input_folder).select(
        PATIENT_ID.parse("system_patient_id").alias("number")
    )
    number_counts = checkpoint(count_by_key(numbers, "number"))
    ranked = (
        OrderedRows.of(number_counts, ["number"])
        .with_row_number("rank")
        .with_previous("before", F.col("number"))
    )
    ranges = ranked.rows.groupBy(F.expr("number - rank AS run")).agg(
        F.min("number").alias("first_number"),
        F.max("number").alias("last_number"),
        F.sum("n_rows").alias("n_rows"),
        F.expr("max(nullif(number - before - 1, 0))").alias("unused_before"),
    )
    return ranges.drop("run").withColumn(
        "is_highest",
        F.col("last_number") == number_counts.agg(F.max("number")).scalar(),
    )


def suffix_repeated_record_ids(
    spark: SparkSession, input_folder: InputFolders, suffix: str = "_Dx"
) -> DataFrame:
    """Disambiguate duplicate record IDs as X, X_Dx2, X_Dx3, in export order."""
    records = _read_core_ids(spark, input_folder).drop("system_patient_id")
    return suffix_duplicate_ids(
        records, "record_id", ["row_no"], suffix, "new_record_id"
    )


def sort_by_patient_id(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Add each record's position in lexicographic order of registry ID, with nulls last."""
    return with_position_nulls_last(
        _read_core_ids(spark, input_folder),
        "sort_position",
        "system_patient_id",
        ["row_no"],
    )
