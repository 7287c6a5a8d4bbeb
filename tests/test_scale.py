"""Test that query plans stay distributed, even when one key or set of duplicates accounts for a third of all rows."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from caseloom.analytics.extracts import audit_sample
from caseloom.operators.columns import conform_to_schema
from caseloom.operators.joins import attach_count, count_by_key, salted_left_join
from caseloom.operators.ordering import number_rows
from caseloom.plans.core import CORE
from caseloom.plans.ose import ose_records
from caseloom.plans.pdx import PDX, pdx_records
from caseloom.plans.registry import SOURCES, rebuilt_registry
from caseloom.plans.rms import RMS
from caseloom.settings import RUN_DATE
from caseloom.sources.exports import Exports
from caseloom.sources.schemas import EXPORT_SCHEMAS
from caseloom.streaming.images import join_slides_to_samples
from tests.support import rows

N_ROWS = 60_000


@pytest.fixture
def like_a_cluster(settings):
    """Simulate large tables by disabling automatic broadcast joins and partition coalescing."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.minPartitionNum": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.fixture
def skewed(spark):
    return spark.range(0, N_ROWS, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def get_max_partition_fraction(df, required_col):
    """Return the fraction of rows in the largest partition, aggregating ``required_col`` so it is not pruned."""
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(required_col))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_number_rows_distributes_skewed_group(like_a_cluster, skewed, partition_by):
    assert (
        get_max_partition_fraction(number_rows(skewed, "n", ["id"], partition_by), "n")
        < 0.2
    )


def test_attach_count_distributes_skewed_key(like_a_cluster, skewed):
    assert (
        get_max_partition_fraction(
            attach_count(skewed, count_by_key(skewed, "key", "n"), "key", "n"),
            F.expr("id + n"),
        )
        < 0.1
    )


def test_salted_join_distributes_duplicate_child_rows(spark, like_a_cluster, skewed):
    child_df = skewed.selectExpr("key", "key AS payload")
    assert (
        get_max_partition_fraction(
            salted_left_join(spark.range(N_ROWS).toDF("key"), [child_df], "key"),
            "payload",
        )
        < 0.1
    )


@pytest.mark.parametrize("source", [CORE, RMS, PDX], ids=lambda source: source.name)
def test_staging_distributes_skewed_patient_key(
    spark, like_a_cluster, skewed, sample_folder, tmp_path, source
):
    export_df = skewed.toDF("row_no", source.patient_key).selectExpr(
        "*", "'pooled' AS cohort", "hex(row_no) AS sex"
    )
    conform_to_schema(export_df, EXPORT_SCHEMAS[source.export]).write.parquet(
        str(tmp_path / f"{source.export}.parquet")
    )
    records_df = source.records(
        Exports(spark, [str(tmp_path), sample_folder]), RUN_DATE
    )
    assert get_max_partition_fraction(records_df, F.hash("*")) < 0.2


def test_slide_join_distributes_skewed_control_sample(spark, like_a_cluster, skewed):
    slides_df = skewed.selectExpr(
        "id AS image_row", "key AS sample_id", "0 AS image_received"
    )
    samples_df = spark.range(N_ROWS).selectExpr("id", "id", "0", "1")
    samples_df = samples_df.toDF(
        "sample_row", "sample_id", "procedure_id", "sample_received"
    )
    assert (
        get_max_partition_fraction(
            join_slides_to_samples(slides_df, samples_df), "image_row"
        )
        < 0.1
    )


def test_flat_source_requires_no_shuffle(spark, sample_folder):
    assert "Exchange" not in get_query_plan(ose_records(Exports(spark, sample_folder)))


def test_slide_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_folder):
    records_df = pdx_records(Exports(spark, sample_folder))
    scan = re.search(
        r"PushedFilters: .*source_name.*\nReadSchema: .*", get_query_plan(records_df)
    )
    assert (
        "EqualTo(source_name,pdx)" in scan[0]
        and "struct<source_name:string,owner_id:string>" in scan[0]
    )


def test_release_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_folder
):
    exports = Exports(spark, sample_folder)
    for records_df in [
        *(source.records(exports, RUN_DATE) for source in SOURCES),
        rebuilt_registry(exports),
    ]:
        assert not re.search(
            "Python|Cartesian|NestedLoop|SinglePartition", get_query_plan(records_df)
        )
