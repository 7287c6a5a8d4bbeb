import pytest

from caseloom.operators import mapping
from caseloom.operators.mapping import apply_rules, look_up, map_column
from caseloom.sources import metadata
from caseloom.sources.exports import Exports
from tests.support import assert_rows_equal, write_inputs


@pytest.mark.parametrize("max_inline_rules", [0, 100])
def test_map_column_result_is_independent_of_inline_threshold(
    table, monkeypatch, max_inline_rules
):
    monkeypatch.setattr(mapping, "MAX_INLINE_RULES", max_inline_rules)
    df = table("row int, v string", *enumerate(["a", "b", "d", "A", None]))
    code_map = {"a": "b", "b": "c", "d": None, None: "none"}
    assert_rows_equal(
        map_column(df, "v", code_map, keep_unmapped=True),
        enumerate(["b", "c", None, "A", "none"]),
    )
    assert_rows_equal(
        map_column(df, "v", code_map, keep_unmapped=False),
        enumerate(["b", "c", None, None, "none"]),
    )


def test_look_up_uses_last_entry_per_key_even_if_null(table):
    lookup_df = table(
        "row int, code string, sex string",
        [2, "1", "F"],
        [1, "1", "M"],
        [3, "2", "F"],
        [4, "2", None],
    )
    codes_df = table("code string", ["1"], ["2"], ["9"])
    assert_rows_equal(
        look_up(codes_df, "code", lookup_df, "sex", "row"), [["F"], [None], [None]]
    )
    assert_rows_equal(
        look_up(codes_df, "code", lookup_df, "sex", "row", keep_unmapped=True),
        [["F"], [None], ["9"]],
    )


def test_apply_rules_recodes_values_and_renames_columns(spark, table, tmp_path):
    columns = [
        "row_no",
        "sheet",
        "source_var",
        "source_value",
        "dest_var",
        "dest_value",
    ]
    rule_rows = [
        (9, "s", "gender", "M", "sex", "Male"),
        (1, "s", "gender", "M", "sex", "overridden"),
        (2, "s", "usi", None, "patient", None),
        (3, "s", "absent", "M", "race", None),
        (4, "other", "gender", "F", "sex", "Female"),
    ]
    sheet = [dict(zip(columns, row)) for row in rule_rows]
    rules = Exports(spark, write_inputs(tmp_path, map_rules=sheet)).rules
    df = table("usi string, gender string", ["M", "M"], [None, "F"])
    recoded_df = apply_rules(df, rules.code_maps("s"), rules.new_names("s"))
    assert recoded_df.columns == ["patient", "sex"]
    assert_rows_equal(recoded_df, [("M", "Male"), (None, "F")])


def test_outline_skips_legend_row_when_forward_filling_headings(spark, tmp_path):
    outline_rows = [
        ("(legend)", "(heading)"),
        ("a", None),
        ("b", "G1"),
        ("c", "NA"),
        ("d", "G2 "),
    ]
    sheet = [
        {"sheet": "o", "source_value": value, "dest_value": heading}
        for value, heading in outline_rows
    ]
    rules = Exports(spark, write_inputs(tmp_path, map_rules=sheet)).rules
    assert rules.outline("o") == [("a", None), ("b", "G1"), ("c", "G1"), ("d", "G2 ")]


def test_data_dictionary_defines_schema_and_column_order(spark, tmp_path):
    variables = [
        ("t", "n", "Integer", "No"),
        ("t", "n", "Float"),
        ("t", "sex", "Code"),
        ("u", "x", None, "No"),
    ]
    dictionary_rows = [
        dict(zip(["target_table", "variable_name", "data_type", "is_nullable"], row))
        for row in variables
    ]
    dictionary = Exports(
        spark, write_inputs(tmp_path, data_dictionary=dictionary_rows)
    ).dictionary
    assert dictionary.schema("t").simpleString() == "struct<n:bigint,sex:string>"
    assert dictionary.required == ["n", "x"]
    assert dictionary.in_order("t", ["x", "sex", "n"]) == ["n", "sex", "x"]


def test_oversized_rule_table_raises_instead_of_truncating(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(metadata, "MAX_METADATA_ROWS", 2)
    exports = Exports(spark, write_inputs(tmp_path, map_rules=[{"sheet": "s"}] * 3))
    with pytest.raises(ValueError, match="more than 2 rows"):
        exports.rules.sheet("s")
