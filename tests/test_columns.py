import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from caseloom.functions.text import MISSING_MARKERS
from caseloom.operators.columns import (
    MissingColumnsError,
    conform_to_schema_strict,
    cast_string_columns,
    conform_to_schema,
    nullify_missing_values,
    rename_columns,
    select_existing_columns,
    union_by_name,
    trim_string_columns,
    with_constants,
)
from tests.support import assert_rows_equal


def test_nullifies_missing_markers_and_nan_but_preserves_similar_strings(table):
    preserved_values = ["007", "Null", "None", " ", "NA "]
    df = table(
        "`a.b c` string, n double",
        *([text, float("nan")] for text in [*MISSING_MARKERS, *preserved_values])
    )
    assert_rows_equal(
        nullify_missing_values(df),
        [(None, None)] * len(MISSING_MARKERS)
        + [(text, None) for text in preserved_values],
    )


def test_trim_string_columns_ignores_other_types_and_is_idempotent(table):
    trimmed_df = trim_string_columns(table("a string, n int", ["\tx ", 1], ["  ", 2]))
    assert_rows_equal(trimmed_df, [("x", 1), ("", 2)])
    assert_rows_equal(trim_string_columns(trimmed_df), [("x", 1), ("", 2)])


def test_with_constants(table):
    assert_rows_equal(
        with_constants(table("a int", [1]), source="x", rank=2), [(1, "x", 2)]
    )


def test_select_existing_columns_preserves_dataframe_order_and_ignores_missing_names(
    table,
):
    assert select_existing_columns(
        table("a int, b int, c int"), ["c", "z", "a", "B", "a"]
    ).columns == ["a", "c"]


def test_renames_do_not_chain(table):
    assert rename_columns(
        table("a int, b int"), {"a": "b", "b": "c", "z": "a"}
    ).columns == ["b", "c"]


def test_conform_to_schema_adds_drops_reorders_and_casts(table):
    schema = StructType.fromDDL("b double, added string, a string")
    conformed_df = conform_to_schema(
        table("a int, extra int, b int", [1, 2, 3]), schema
    )
    assert (
        conformed_df.schema == conform_to_schema(conformed_df, schema).schema == schema
    )
    assert_rows_equal(conformed_df, [(3.0, None, "1")])


def test_conform_to_schema_strict_reports_missing_columns(table):
    with pytest.raises(MissingColumnsError, match="lacks the columns: b, c"):
        conform_to_schema_strict(
            table("a int"), StructType.fromDDL("a int, b int, c int")
        )


def test_cast_string_columns_raises_on_unparseable_values(table):
    schema = StructType.fromDDL("id string, n bigint, age double")
    assert_rows_equal(
        cast_string_columns(
            table("id string, n string, age string", ["007", "3.0", None]), schema
        ),
        [("007", 3, None)],
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable age: Null"):
        cast_string_columns(table("age string", ["Null"]), schema).collect()


def test_union_matches_columns_by_name(table):
    assert_rows_equal(
        union_by_name([table("a int, b int", [1, 2]), table("c int, a int", [3, 4])]),
        [(1, 2, None), (4, None, 3)],
    )


def test_union_with_schema_combines_string_and_numeric_keys(table):
    dfs = [table("key string", ["x"]), table("key int, extra int", [7, 0])]
    assert_rows_equal(
        union_by_name(dfs, StructType.fromDDL("key string, empty double")),
        [("x", None), ("7", None)],
    )
