import random

import pytest

from caseloom.operators.joins import (
    attach_count,
    count_by_key,
    salted_left_join,
    left_join,
    roll_up_counts,
    semi_join_any,
    count_unmatched_keys,
)
from tests.support import assert_rows_equal


def test_left_join_is_null_safe_unless_disabled(table):
    left_df = table("k string", ["a"], [None])
    right_df = table("k string, v int", [None, 9])
    assert_rows_equal(left_join(left_df, right_df, "k"), [("a", None), (None, 9)])
    assert_rows_equal(
        left_join(left_df, right_df, "k", match_nulls=False),
        [("a", None), (None, None)],
    )


def test_left_join_fans_out_on_duplicate_right_keys(table):
    joined_df = left_join(
        table("code int", [1], [9]),
        table("id int, sex string", [1, "M"], [1, "F"]),
        {"code": "id"},
    )
    assert_rows_equal(joined_df, [(1, "M"), (1, "F"), (9, None)])


def test_composite_key_join_suffixes_overlapping_columns(table):
    schema = "a int, b int, sex string"
    joined_df = left_join(
        table(schema, [1, None, "M"], [1, 2, "M"]),
        table(schema, [1, None, "F"]),
        ["a", "b"],
    )
    assert joined_df.columns == ["a", "b", "sex_x", "sex_y"]
    assert_rows_equal(joined_df, [(1, None, "M", "F"), (1, 2, "M", None)])


def test_semi_join_does_not_duplicate_rows_with_multiple_matches(table):
    key_dfs = [table("x int", [1], [1]), table("y int", [1], [None])]
    assert_rows_equal(
        semi_join_any(table("k int", [1], [1], [2], [None]), "k", key_dfs),
        [[1], [1], [None]],
    )


def test_count_unmatched_keys_treats_null_as_unmatched(table):
    unmatched_df = count_unmatched_keys(
        table("k int", [1], [1], [2], [None]), table("k int", [2], [None]), ["k"]
    )
    assert_rows_equal(unmatched_df, [(1, 2), (None, 1)])


def test_attach_count_returns_zero_for_unmatched_or_null_keys(table):
    counts_df = count_by_key(table("k string", ["a"], ["a"], [None]), "k", "n")
    assert_rows_equal(counts_df, [("a", 2)])
    parents_df = table("k string", ["a"], ["b"], [None])
    assert_rows_equal(
        attach_count(parents_df, counts_df, "k", "n"), [("a", 2), ("b", 0), (None, 0)]
    )


def test_roll_up_counts_includes_duplicate_links(table):
    links_df = table(
        "child string, parent string",
        ["s1", "p"],
        ["s1", "p"],
        ["s2", "p"],
        ["s3", "q"],
    )
    assert_rows_equal(
        roll_up_counts(
            table("k string, n bigint", ["s1", 3], ["s2", 1], ["lost", 5]),
            links_df,
            "k",
            "n",
        ),
        [("p", 7)],
    )


@pytest.mark.parametrize("rows_per_block", [1, 4, 1000])
def test_salted_left_join_returns_all_combinations_for_any_block_size(
    table, rows_per_block
):
    rng = random.Random(rows_per_block)
    parent_rows = [
        (key, rng.randrange(3))
        for key in ["hot"] * 5 + ["only left"] * 6 + ["childless"] * 6 + [None, "a"]
    ]
    left_rows = [
        (key, rng.randrange(3))
        for key in ["hot"] * 20 + ["only left"] * 9 + [None, None, "a", "orphan"]
    ]
    right_rows = [
        (key, rng.choice([None, 1])) for key in ["hot"] * 7 + ["orphan"] * 9 + ["a"]
    ]

    def get_matches(child_rows, key):
        return [value for child_key, value in child_rows if child_key == key] or [None]

    child_dfs = [
        table("k string, x int", *left_rows),
        table("k string, y int", *right_rows),
    ]
    assert_rows_equal(
        salted_left_join(
            table("k string, p int", *parent_rows), child_dfs, "k", rows_per_block
        ),
        [
            (key, p, x, y)
            for key, p in parent_rows
            for x in get_matches(left_rows, key)
            for y in get_matches(right_rows, key)
        ],
    )
