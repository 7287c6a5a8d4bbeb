"""Tests for column packing in shuffles and compression on disk. Edge-case and corrupt values are synthetic."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caseloom.operators.packing import StringColumnPacker
from caseloom.plans.core import core_records
from caseloom.plans.registry import rebuilt_registry
from caseloom.sources.exports import Exports
from caseloom.sources.outputs import VersionedOutput
from caseloom.sources.workspace import checkpoint_to_parquet
from tests.support import assert_rows_equal, get_shuffle_columns

CELLS = (
    None,
    b"",
    b" a ",
    "größe 🔬".encode(),
    b"\x1e",
    b"\x1f",
    b"a\x1f",
    b"\x1fa",
    b"a",
    b"\xc3",
    b"\xa4",
    b"\0\n",
)


def test_packing_round_trips_bytes_without_collisions(table):
    pairs = list(product(CELLS, repeat=2))
    packer = StringColumnPacker(["a", "b"])
    strings_df = table("a binary, b binary", *pairs, *pairs).selectExpr(
        "string(a) AS a", "string(b) AS b"
    )
    deduplicated_df = packer.unpack(packer.pack(strings_df).distinct())
    assert_rows_equal(
        deduplicated_df.select(F.col("a").cast("binary"), F.col("b").cast("binary")),
        pairs,
    )


def test_missing_column_is_packed_as_null(table):
    packer = StringColumnPacker(["absent", "a"])
    assert_rows_equal(
        packer.unpack(packer.pack(table("a string, n int", ["x", 1]))), [(1, None, "x")]
    )


@pytest.mark.parametrize("records", [core_records, rebuilt_registry])
def test_descriptive_columns_are_not_shuffled_individually(
    spark, settings, messy_folder, records
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_columns = set().union(
        *get_shuffle_columns(records(Exports(spark, messy_folder)))
    )
    assert "age_diagnosis" in shuffled_columns and not shuffled_columns & {
        "sex",
        "race",
        "dx_name",
        "data_version",
    }


def test_outputs_and_checkpoints_use_zstd_compression(spark, tmp_path):
    for stored_df in (
        VersionedOutput(spark, str(tmp_path)).store("numbers", spark.range(3)),
        checkpoint_to_parquet(spark.range(3)),
    ):
        assert {Path(path).suffixes[-2] for path in stored_df.inputFiles()} == {".zstd"}
