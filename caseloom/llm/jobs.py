"""Job entry points for the corpus operators. Each takes a SparkSession and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``files`` (doc_id, path, text). A job reads its input tables in
full and does not require the others.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm.boilerplate import remove_boilerplate
from caseloom.llm.decontamination import find_leaks, flag_contamination
from caseloom.llm.frames import null_to_empty, read_table
from caseloom.llm.host_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    looks_like_junk,
)
from caseloom.llm.licenses import scan_licenses
from caseloom.llm.near_duplicates import cluster_near_duplicates
from caseloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from caseloom.llm.pseudonyms import pseudonymize
from caseloom.llm.quality import evaluate_quality, select_trusted_documents
from caseloom.llm.sharding import shard_documents, stored_size
from caseloom.llm.toxicity import sample_labelled_documents, train_toxicity

SECRET_CONFIG_KEY = "spark.caseloom.pseudonym.secret"
# For demos only: anyone can reverse pseudonyms made with this secret. Set your own before publishing any data.
DEMO_SECRET = "caseloom trial"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
N_SHARDS = 8
N_FOLDS = 5


def pseudonymized_documents(spark: SparkSession, input_folder: str) -> DataFrame:
    """Pseudonymize the PII in each document using the secret from the session config."""
    docs = read_table(spark, input_folder, "documents").select("doc_id", "text")
    pseudonymized_df = pseudonymize(
        docs, spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)
    )
    return pseudonymized_df.select(
        "doc_id", "text", F.size("pseudonyms").cast("long").alias("n_pseudonyms")
    )


def url_verdicts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to host reputation."""
    classified_df = classify_urls(
        read_table(spark, input_folder, "pages"),
        looks_like_junk(F.col("html")),
        URL_RULES,
    )
    return classified_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "domain",
        "bad_rate",
        "bad_rate_low",
    )


def _tokenize_documents(docs: DataFrame, tokenizer_folder: str | None) -> DataFrame:
    return tokenize_and_chunk(
        docs,
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )


def sequence_layout(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each chunk's position, with a checksum in place of its token IDs."""
    chunks = _tokenize_documents(docs, tokenizer_folder)
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_documents(
    spark: SparkSession, input_folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the training sequence layout for all documents. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    return sequence_layout(
        read_table(spark, input_folder, "documents"), tokenizer_folder
    )


def training_sequences(
    spark: SparkSession, input_folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the token IDs of the packed sequences, padded with the end token."""
    chunks = _tokenize_documents(
        read_table(spark, input_folder, "documents"), tokenizer_folder
    )
    return assemble_sequences(pack_chunks(chunks), END_ID)


def file_licenses(spark: SparkSession, input_folder: str) -> DataFrame:
    """Detect each file's license from its own notice or the nearest license file up the directory tree."""
    return scan_licenses(read_table(spark, input_folder, "files"))


def documents_without_boilerplate(spark: SparkSession, input_folder: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    return remove_boilerplate(read_table(spark, input_folder, "documents")).select(
        "doc_id", "text", "n_removed_lines"
    )


def document_classes(spark: SparkSession, input_folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and mark the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, input_folder, "documents")).drop(
        "digest"
    )


def quality_verdicts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Evaluate each document's quality using the base rules and its similarity to documents labelled as good."""
    docs = read_table(spark, input_folder, "documents").select("doc_id", "text")
    return evaluate_quality(
        docs, select_trusted_documents(docs, read_table(spark, input_folder, "labels"))
    ).drop("text")


def shard_layout(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return each document's position in byte-balanced shards, with its size and checksum in place of its text."""
    sharded_df = shard_documents(
        read_table(spark, input_folder, "documents").select("doc_id", "text"), N_SHARDS
    )
    return sharded_df.withColumns(
        {"size": stored_size("text"), "text_crc32": F.crc32(null_to_empty("text"))}
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def toxicity_scores(spark: SparkSession, input_folder: str) -> DataFrame:
    """Score each document for toxicity. One fold of labels is held out from training to measure accuracy."""
    docs, labels = (
        read_table(spark, input_folder, name) for name in ("documents", "labels")
    )
    scores = train_toxicity(
        sample_labelled_documents(docs, labels.filter(~_is_held_out()))
    ).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def contamination_flags(spark: SparkSession, input_folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report which item matched."""
    docs = read_table(spark, input_folder, "documents").select("doc_id", "text")
    return flag_contamination(
        docs, find_leaks(docs, read_table(spark, input_folder, "benchmark"))
    ).drop("text")
