"""Jobs that clean, validate and summarize the listing of scanned slides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.coding import label_condition
from caseloom.functions.dates import utc_month
from caseloom.functions.text import strip
from caseloom.operators.columns import union_by_name
from caseloom.operators.ordering import forward_fill
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.outputs import VersionedOutput

# A HyperLogLog sketch of 2**14 registers: at most 16 KB, with a standard error below 1%.
SKETCH_BITS = 14


def _read_images_with_owners(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    images = (
        Exports(spark, input_folder).read("path_images").filter(F.isnotnull("owner_id"))
    )
    return images.withColumn("owner_id", strip("owner_id"))


def fill_down_batch_labels(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    """Forward-fill each slide's batch label, which the export sets only on the first row of a scan tray."""
    tray_label = F.when(
        F.isnotnull("batch_label"),
        F.struct("batch_label", F.col("row_no").alias("label_row")),
    )
    images = (
        Exports(spark, input_folder).read("path_images").withColumn("tray", tray_label)
    )
    return forward_fill(images, "tray", ["row_no"]).select(
        "row_no", "source_filename", "tray.*"
    )


def misfiled_images(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Find duplicate filenames and label them 'misfiled' if they have multiple owners, otherwise 'repeated'."""
    images = (
        Exports(spark, input_folder)
        .read("path_images")
        .filter(F.isnotnull("source_filename"))
    )
    file_stats = images.groupBy(strip("source_filename").alias("source_filename")).agg(
        F.count("*").alias("n_rows"),
        F.min("row_no").alias("first_row"),
        F.count_distinct(F.struct("source_name"), strip("owner_id")).alias("n_owners"),
    )
    return file_stats.filter("n_rows > 1").withColumn(
        "verdict", label_condition(F.col("n_owners") > 1, "misfiled", "repeated")
    )


def frequent_image_owners(
    spark: SparkSession, input_folder: InputFolders, one_in: int = 200
) -> DataFrame:
    """Find the owners, such as control samples, that account for at least ``1 / one_in`` of all slides with an owner.

    Counts are exact. With partial aggregation, a hot key shuffles only one row per task.
    """
    images = _read_images_with_owners(spark, input_folder)
    counts = images.groupBy("source_name", "owner_id").agg(
        F.count("*").alias("approx_images")
    )
    n_total = F.lit(images.count()).cast("long")
    return counts.filter(F.col("approx_images") * one_in >= n_total).withColumn(
        "n_total", n_total
    )


def approx_imaged_owners(
    spark: SparkSession, input_folder: InputFolders, output_folder: str | None = None
) -> DataFrame:
    """Write one HyperLogLog sketch per source and month, and estimate distinct owners from the stored sketches."""
    images = _read_images_with_owners(spark, input_folder).filter(
        F.isnotnull("source_name")
    )
    sketches = images.groupBy(
        "source_name", utc_month("received_at").alias("received_month")
    ).agg(
        F.count("*").alias("n_images"),
        F.hll_sketch_agg(F.xxhash64("source_name", "owner_id"), SKETCH_BITS).alias(
            "owners"
        ),
    )
    return owner_estimates(
        VersionedOutput.under(spark, output_folder, "owner_sketches").store(
            "sketches", sketches
        )
    )


def owner_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct owners per source and month, per source, and overall."""
    aggregations = [
        F.coalesce(F.sum("n_images"), F.lit(0)).alias("n_images"),
        F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("approx_owners"),
    ]
    grouping_sets = (["source_name", "received_month"], ["source_name"], [])
    return union_by_name(
        sketches.groupBy(*group_keys).agg(*aggregations) for group_keys in grouping_sets
    )
