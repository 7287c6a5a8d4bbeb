"""Streaming jobs for scanned slides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.text import strip
from caseloom.operators.columns import union_by_name
from caseloom.operators.joins import anti_join, salted_left_join
from caseloom.session import run_concurrently
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.outputs import VersionedOutput, OutputVersion
from caseloom.sources.workspace import checkpoint_to_parquet
from caseloom.streaming.progress import (
    process_available_data,
    build_upsert_writer,
    build_versioned_writer,
)


def count_arriving_images(images: DataFrame, output_folder: str) -> DataFrame:
    """Maintain a table of slide counts and first and last scan times per owner.

    As in the staging tables, owner IDs are trimmed only for the muscle tumour (``rms``) source.
    """
    owner_id = F.when(F.col("source_name") == "rms", strip("owner_id")).otherwise(
        F.col("owner_id")
    )
    counts = (
        images.filter(F.isnotnull("owner_id"))
        .groupBy("source_name", owner_id.alias("owner_id"))
        .agg(
            F.count("*").alias("n_pathimg"),
            F.min("scanned_at").alias("first_scanned"),
            F.max("scanned_at").alias("last_scanned"),
        )
    )
    table = KeyedTable(
        VersionedOutput.under(images.sparkSession, output_folder, "image_counts"),
        ["source_name", "owner_id"],
    )
    process_available_data(build_upsert_writer(counts, table))
    return table.read()


def join_slides_to_samples(slides: DataFrame, samples: DataFrame) -> DataFrame:
    """Join each slide to every row for its sample. Salting spreads samples with many slides across tasks."""
    pairs = salted_left_join(samples, [slides], "sample_id").filter(
        F.isnotnull("image_row")
    )
    return pairs.selectExpr(
        "image_row",
        "sample_row",
        "sample_id",
        "procedure_id",
        "image_received < sample_received AS image_first",
    )


def match_images_to_samples(
    images: DataFrame, specimens: DataFrame, output_folder: str
) -> DataFrame:
    """Append each tissue bank slide-sample pair once both sides have arrived, regardless of the delay.

    Both sides are persisted in keyed tables instead of stream-stream join state, where a control sample's slides
    would accumulate. Each micro-batch looks up only the sample IDs it contains, and is committed atomically with
    its ``pairs`` and the slides that remain unmatched (``waiting``).
    """
    output = VersionedOutput.under(images.sparkSession, output_folder, "image_samples")
    slides = images.filter("source_name = 'pdx'").selectExpr(
        "row_no AS image_row", "owner_id AS sample_id", "received_at AS image_received"
    )
    samples = specimens.filter("kind = 'sample' AND item_id IS NOT NULL").selectExpr(
        "row_no AS sample_row",
        "item_id AS sample_id",
        "parent_id AS procedure_id",
        "received_at AS sample_received",
    )
    slides_table = KeyedTable(
        output, ["image_row"], name="slides", found_by=["sample_id"]
    )
    samples_table = KeyedTable(
        output, ["sample_row"], name="samples", found_by=["sample_id"]
    )

    def write_batch(version: OutputVersion, batch_df: DataFrame) -> None:
        checkpointed_df = checkpoint_to_parquet(batch_df)
        new_slides = checkpointed_df.filter(F.isnotnull("image_row")).select(
            slides.columns
        )
        new_samples = checkpointed_df.filter(F.isnotnull("sample_row")).select(
            samples.columns
        )
        known_samples, pending_slides, pair_dfs = new_samples, new_slides, []
        if previous_version := output.latest():
            known_samples, existing_slides = run_concurrently(
                batch_df.sparkSession,
                lambda: new_samples.union(
                    checkpoint_to_parquet(samples_table.look_up(new_slides))
                ),
                lambda: checkpoint_to_parquet(slides_table.look_up(new_samples)),
            )
            pending_slides, pair_dfs = pending_slides.union(
                previous_version.read("waiting")
            ), [join_slides_to_samples(existing_slides, new_samples)]
        run_concurrently(
            batch_df.sparkSession,
            lambda: version.write(
                "pairs",
                union_by_name(
                    [*pair_dfs, join_slides_to_samples(new_slides, known_samples)]
                ),
            ),
            lambda: version.write(
                "waiting",
                anti_join(
                    pending_slides, known_samples[["sample_id"]].distinct(), "sample_id"
                ),
            ),
            lambda: slides_table.upsert(version, new_slides),
            lambda: samples_table.upsert(version, new_samples),
        )

    process_available_data(
        build_versioned_writer(union_by_name([slides, samples]), output, write_batch)
    )
    return output.read_all("pairs")
