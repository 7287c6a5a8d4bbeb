import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseloom.operators import ordering
from caseloom.operators.ordering import (
    OrderedRows,
    forward_fill,
    number_rows,
    with_position_nulls_last,
)
from tests.support import assert_rows_equal, rows

GROUP_KEYS = st.sampled_from([None, "hot", "hot", "hot", "", "é", "\U0001f52c", 'q"'])


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    cells=st.lists(
        st.tuples(GROUP_KEYS, st.sampled_from([None, None, None, 1, 2])),
        min_size=60,
        max_size=300,
    )
)
def test_window_columns_match_python_reference(table, cells):
    values_by_group, expected = defaultdict(list), []
    for position, (group, value) in enumerate(cells):
        previous = values_by_group[group][-1] if values_by_group[group] else None
        values_by_group[group].append(value)
        non_null = [v for v in values_by_group[group] if v is not None]
        expected.append(
            (
                position,
                group,
                value,
                len(values_by_group[group]),
                previous,
                non_null[-1] if non_null else None,
                sum(non_null),
            )
        )

    df = table(
        "position int, g string, v int", *(row[:3] for row in expected)
    ).repartition(5)
    ordered = (
        OrderedRows.of(df, ["position"], ["g"])
        .with_row_number("number")
        .with_previous("previous", F.col("v"))
        .with_last_known("known", F.col("v"))
        .with_running_sum("total", F.coalesce("v", F.lit(0)))
    )
    assert_rows_equal(ordered.rows, expected)


@pytest.mark.parametrize("n_partitions", [1, 7, 64])
def test_row_numbers_are_consecutive_regardless_of_partitioning(table, n_partitions):
    positions = random.Random(0).sample(
        [*range(2000), *range(2**40, 2**40 + 2000)], 3000
    )
    df = table("position bigint", *([position] for position in positions)).repartition(
        n_partitions
    )
    assert_rows_equal(
        number_rows(df, "n", ["position"]), zip(sorted(positions), range(1, 3001))
    )


def test_number_rows_handles_thousands_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 4)
    assert (
        number_rows(spark.range(40_000), "n", ["id"]).filter("n = id + 1").count()
        == 40_000
    )


@pytest.mark.parametrize("positions", [[], [5]])
def test_number_rows_handles_empty_and_single_row_inputs(table, positions):
    df = table("position int", *([position] for position in positions))
    assert_rows_equal(
        number_rows(df, "n", ["position"]), [(position, 1) for position in positions]
    )


def test_forward_fill_crosses_range_boundaries_and_is_idempotent(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE id WHEN 3 THEN 'G1' WHEN 4990 THEN 'G2' END AS label"
    )
    filled_df = forward_fill(df, "label", ["id"])
    assert_rows_equal(
        filled_df.groupBy("label").count(), [(None, 3), ("G1", 4987), ("G2", 10)]
    )
    assert_rows_equal(forward_fill(filled_df, "label", ["id"]), rows(filled_df))


def test_strings_sort_stably_by_code_point_with_nulls_last(table):
    ids = [None, "P999", "\U0001f52c", "p1", "P1000", None, "ｚ", "P999"]
    ranked_df = with_position_nulls_last(
        table("row int, id string", *enumerate(ids)), "place", "id", ["row"]
    )
    assert [row_no for _, row_no in rows(ranked_df, "place", "row")] == [
        4,
        1,
        7,
        3,
        6,
        2,
        0,
        5,
    ]
