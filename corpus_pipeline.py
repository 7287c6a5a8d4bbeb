"""Build training sequences from raw documents: quality filtering, line and document deduplication, decontamination, packing.

Each stage takes the Spark session, the previous stage's output, and the folder containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve their input columns. The first stage drops null and empty
texts. Rows with the same ID and text are kept or dropped together, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm.boilerplate import remove_boilerplate
from caseloom.llm.decontamination import find_leaks, flag_contamination
from caseloom.llm.frames import ColumnIsolator, read_table
from caseloom.llm.jobs import sequence_layout
from caseloom.llm.near_duplicates import drop_near_duplicates
from caseloom.llm.quality import evaluate_quality, select_trusted_documents
from caseloom.sources.workspace import checkpoint_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are dissimilar to those labelled as good."""
    isolator = ColumnIsolator(docs)
    evaluated_df = evaluate_quality(
        isolator.hide(text="text"),
        select_trusted_documents(docs, read_table(spark, sf_dir, "labels")),
    )
    return isolator.restore(evaluated_df.filter("kept"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and drop documents left blank."""
    isolator = ColumnIsolator(docs)
    cleaned_df = remove_boilerplate(
        isolator.hide(doc_id="doc_id", text="text", source="source"), keep_first=True
    )
    filtered_df = cleaned_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    updated_columns = [name for name in ("text", "n_chars") if name in docs.columns]
    return isolator.restore(
        filtered_df.withColumn("n_chars", F.length("text").cast("long")),
        *updated_columns
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    isolator = ColumnIsolator(docs)
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return isolator.restore(
        flag_contamination(isolator.hide(doc_id="doc_id", text="text"), leaks).filter(
            "NOT contaminated"
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per document chunk."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
