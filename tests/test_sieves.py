"""Tests for Bloom filters and their use in filtering withdrawn patients. All patient data is synthetic."""

import pytest
from pyspark.sql import functions as F

from caseloom.operators import sieves
from caseloom.plans.withdrawn import BARRED, ISSUED, WithdrawalList, write_bloom_filter
from caseloom.sources.outputs import VersionedOutput
from tests.support import rows, get_shuffle_columns


@pytest.mark.parametrize(
    ("max_blocks", "most_passed"), [(sieves.MAX_BLOCKS, 1_200), (2, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_or_shuffle(
    spark, monkeypatch, max_blocks, most_passed
):
    monkeypatch.setattr(sieves, "MAX_BLOCKS", max_blocks)
    keyed_df = spark.range(10_000).selectExpr("id", "string(nullif(id, 9999)) AS key")
    unmatched_df, candidates_df = sieves.BloomFilter.of(
        keyed_df.filter("id < 1000").select("key")
    ).split(keyed_df, F.col("key"))
    assert not get_shuffle_columns(unmatched_df) + get_shuffle_columns(candidates_df)
    candidate_ids = rows(candidates_df, "id")
    assert (
        candidate_ids[:1_000] == [(i,) for i in range(1_000)]
        and len(candidate_ids) < most_passed
    )
    assert sorted(candidate_ids + rows(unmatched_df, "id")) == rows(keyed_df, "id")


@pytest.mark.parametrize("with_sieve", [True, False])
def test_withdrawn_id_excludes_patient_even_with_blank_key(
    spark, table, tmp_path, with_sieve
):
    key_schema = "source_project string, source_project_patient_id string"
    with VersionedOutput(spark, str(tmp_path)).new_version() as version:
        version.write(
            BARRED, table("identifier string", ["system_patient_id|P1"], ["ose|named"])
        )
        version.write(
            ISSUED,
            table(
                f"{key_schema}, system_patient_id string",
                ("ose", " ", "P1"),
                ("ose", "kept", "P2"),
            ),
        )
        if with_sieve:
            write_bloom_filter(version)
    staged_df = table(
        key_schema, *(("ose", key) for key in (" ", "kept", " named", None))
    )
    assert rows(WithdrawalList(version).without(staged_df)) == [
        ("ose", "kept"),
        ("ose", None),
    ]
