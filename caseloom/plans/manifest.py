"""The manifest of a release's input files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.parsing import parse_as
from caseloom.functions.text import parent_folder
from caseloom.plans.stage import Release
from caseloom.settings import RUN_DATE
from caseloom.sources.csv_files import FILE_PATH, scan_csv
from caseloom.sources.files import HadoopFiles
from caseloom.sources.schemas import EXPORT_SCHEMAS, INSTANT


def _find_delivery_folders(spark: SparkSession, input_folder: str) -> list[str]:
    """Find the folders that are named after an export and a version, like ``specimens_v202403``."""
    names = [
        name
        for name in HadoopFiles(spark).subfolders(input_folder)
        if name.rpartition("_v")[0] in EXPORT_SCHEMAS
    ]
    return [f"{input_folder}/{name}" for name in names]


def _files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """List the files, and count their records rather than lines, since a field may contain a line break."""
    received_at = parse_as("received_at", INSTANT)
    file_stats_df = (
        scan_csv(spark, folders, ["received_at"])
        .groupBy(F.col(FILE_PATH).alias("path"))
        .agg(
            F.count("*").alias("n"),
            F.min(received_at).alias("first_received"),
            F.max(received_at).alias("last_received"),
        )
    )
    listing_df = spark.read.format("binaryFile").load(folders)
    return listing_df.join(file_stats_df, "path", "left").select(
        F.regexp_extract(parent_folder("path"), "(.*)_v", 1).alias("input_name"),
        parent_folder("path").alias("folder"),
        "path",
        F.col("length").alias("n_bytes"),
        F.coalesce("n", F.lit(0)).alias("n_rows"),
        "first_received",
        "last_received",
    )


def write_manifest(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the path, size and row count of every file in the delivery folders; return totals per folder."""
    output = Release(spark, output_folder, run_date).output("input_manifest")
    files_df = output.store(
        "files", _files(spark, _find_delivery_folders(spark, input_folder))
    )
    return files_df.groupBy("input_name", "folder").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
    )
