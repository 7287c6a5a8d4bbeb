from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseloom.operators.checks import (
    codebook_checks,
    summarize_check_failures,
    find_one_to_many_violations,
    order_checks,
    required_checks,
    find_shared_keys,
    type_checks,
    find_unlisted_columns,
)
from caseloom.operators.summaries import unpivot_columns, summarize_columns
from tests.support import assert_rows_equal, rows, get_shuffle_columns


def test_codebook_check_allows_nulls_and_skips_unlisted_columns(table):
    df = table(
        "sex string, free string, barred string",
        *([sex, "x", None] for sex in ["Male", "M", "M", None])
    )
    checks = codebook_checks(df, {"sex": ["Male"], "barred": [], "absent": ["a"]})
    assert_rows_equal(
        summarize_check_failures(df, checks), [("codebook", "sex", "M", 2)]
    )


def test_required_check_skips_missing_columns(table):
    df = table("a string, c int", [None, 1], [None, 1], ["", 1])
    assert_rows_equal(
        summarize_check_failures(df, required_checks(df, ["a", "a", "b", "c"])),
        [("required", "a", None, 2)],
    )


def test_order_check_allows_ties_and_nulls(table):
    df = table(
        "id string, later double, earlier double",
        ["a", 5.0, 6.0],
        ["b", 6.0, 6.0],
        ["c", None, 6.0],
    )
    assert_rows_equal(
        summarize_check_failures(df, order_checks("later", ["earlier"], "id")),
        [("earlier", "later", "a", 1)],
    )


def test_type_check_requires_whole_numbers_only_in_integer_columns(table):
    df = table(
        "n string, age string", ["2.5", "2.5"], ["3.0", " -1"], ["Null", "Null "]
    )
    checks = type_checks(df, StructType.fromDDL("n bigint, age double, absent double"))
    assert_rows_equal(
        summarize_check_failures(df, checks),
        [("type", "n", "2.5", 1), ("type", "age", "Null ", 1)],
    )


def test_find_unlisted_columns_reports_only_extra_columns(table):
    assert_rows_equal(
        find_unlisted_columns(table("a int, b int"), ["a", "c"]),
        [("columns", "b", None, None)],
    )


def test_one_to_many_check_treats_null_ids_and_keys_as_values(table):
    pairs = [
        (1, "x"),
        (2, "x"),
        (3, "y"),
        (3, "y"),
        (3, "z"),
        (4, None),
        (5, None),
        (6, "w"),
        (None, "w"),
        (None, "v"),
    ]
    violations_df = find_one_to_many_violations(
        table("id int, key string", *pairs), "id", {"ids": "key"}
    )
    assert_rows_equal(
        violations_df.select("bad_value", "n_rows"), [("x", 2), (None, 2), ("w", 2)]
    )


def test_composite_key_does_not_collide_across_sources(table):
    df = table("source string, key int, id int", ["a", 7, 1], ["b", 7, 2])
    assert find_shared_keys(df, ["source", "key"], "id").isEmpty()


def test_empty_column_list_returns_no_rows(table):
    df = table("a string", ["x"])
    assert unpivot_columns(df, [], keep=["a"]).isEmpty()
    assert summarize_columns(df, [], lambda name: {"n": F.count(name)}).isEmpty()


def test_find_shared_keys_uses_one_shuffle_without_owner_column(table):
    df = table(
        "key int, owner string",
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, None),
        (3, ""),
        (3, None),
        (4, None),
    )
    shared_keys_df = find_shared_keys(df, ["key"], "owner")
    assert ["owner" in columns for columns in get_shuffle_columns(shared_keys_df)] == [
        False
    ]
    assert rows(shared_keys_df) == [(2, 2), (3, 2)]
