import zlib
from collections import Counter

from pyspark.sql import functions as F

from caseloom.llm.frames import read_table
from caseloom.llm.jobs import shard_layout
from caseloom.llm.sharding import shard_by_size, shard_documents, write_shards
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows


def assert_contiguous_slots(sharded):
    shard_slots = rows(sharded, "shard", "slot")
    assert shard_slots == [
        (shard, slot)
        for shard, n in Counter(shard for shard, _ in shard_slots).items()
        for slot in range(n)
    ]


def shard_sizes(sharded, size_col):
    return [total for _, total in rows(sharded.groupBy("shard").agg(F.sum(size_col)))]


def test_skewed_keys_are_sorted_into_balanced_shards_with_one_shuffle(spark):
    df = spark.range(-500, 20_000).selectExpr(
        "id", "id * id * id AS cube", "1 + pmod(id, 7) AS bytes"
    )
    sharded = shard_by_size(
        df, F.col("cube"), F.col("bytes"), 5, F.col("id"), tolerance=0.001
    )
    assert_no_python_udfs(sharded)
    assert get_executed_plan(sharded).count("Exchange") == 1
    assert_contiguous_slots(sharded)
    assert [row[-1] for row in rows(sharded, "shard", "slot", "id")] == list(
        range(-500, 20_000)
    )
    sizes = shard_sizes(sharded, "bytes")
    assert len(sizes) == 5 and all(
        abs(5 * size / sum(sizes) - 1) <= 0.001 for size in sizes
    )


def test_only_hot_key_duplicates_are_split_across_shards(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'copied', concat('t', id DIV 9)) AS text"
    )
    sharded = shard_documents(docs, 8)
    sizes = shard_sizes(sharded, F.length("text") + 1)
    assert all(abs(8 * size / sum(sizes) - 1) <= 0.01 for size in sizes)
    split_groups = (
        sharded.groupBy("text")
        .agg(F.count_distinct("shard").alias("n"))
        .filter("n > 1")
    )
    assert rows(split_groups, "text") == [("copied",)]
    assert rows(shard_documents(docs.repartition(3), 8)) == rows(sharded)


def test_handles_extreme_and_tied_keys(table):
    df = table(
        "id int, k long",
        *enumerate([None, -(2**63), -1, 0, 0, 0, 2**63 - 2, 2**63 - 1]),
    )
    actual = rows(
        shard_by_size(df, F.col("k"), F.lit(1), 4, F.col("id")), "id", "shard", "slot"
    )
    assert [row[1:] for row in actual] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
        (3, 0),
        (3, 1),
    ]


def test_layout_matches_sample_document_sizes_and_checksums(spark, sample_folder):
    layout = shard_layout(spark, sample_folder)
    texts = rows(read_table(spark, sample_folder, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts
    ]
    assert_rows_equal(layout.drop("shard", "slot"), expected)
    assert_contiguous_slots(layout)


def test_layout_is_computed_from_sharded_output(spark, table, tmp_path, monkeypatch):
    def shard_and_truncate(docs, n_shards):
        # Truncate the text to simulate data corruption during sharding.
        return shard_documents(docs, n_shards).withColumn(
            "text", F.substring("text", 1, 3)
        )

    monkeypatch.setattr("caseloom.llm.jobs.shard_documents", shard_and_truncate)
    table(DOCS_SCHEMA, (1, "abcdef")).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(shard_layout(spark, str(tmp_path)), "size", "text_crc32") == [
        (4, zlib.crc32(b"abc"))
    ]


def test_edge_case_rows_round_trip_through_parquet(spark, table, tmp_path):
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, *EDGE_CASE_ROWS), "key", "size", "stretch", "slot"
    )
    write_shards(shard_documents(docs, 8), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(stored)
    assert_rows_equal(stored.drop("shard", "slot"), rows(docs.drop("slot")))
    assert shard_documents(table(DOCS_SCHEMA), 8).count() == 0
