import math
import sys
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from caseloom.functions.ages import (
    age_after_interval,
    age_at_offset,
    days_to_years,
    round_half_even,
    years_between,
)
from caseloom.functions.coding import (
    decode,
    label_condition,
    concat_matching_names,
    recode,
    set_where,
)
from caseloom.functions.dates import utc_day, utc_midnight, utc_month, version_label
from caseloom.functions.identifiers import IdFormat, prefix_key
from caseloom.functions.parsing import (
    raise_if_unparsed,
    parse_as,
    read_number,
    read_time,
)
from caseloom.functions.text import (
    WHITE_SPACE,
    normalize_column,
    parent_folder,
    sentinel_to_null,
    strip,
)
from tests.support import records


@pytest.fixture
def x(spark):
    return F.col("x")


@pytest.fixture
def check(table):
    """Return a helper that checks an expression over column ``x`` against ``{input: expected}`` cases."""

    def assert_cases(expression, cases, x_type="string"):
        result_df = table(f"x {x_type}", *([value] for value in cases)).select(
            expression.alias("y")
        )
        assert dict(zip(cases, (row["y"] for row in records(result_df)))) == cases

    return assert_cases


def test_white_space_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


def test_strip_removes_only_leading_and_trailing_whitespace(check):
    padded = {f"{char}a{char}b{char}": f"a{char}b" for char in WHITE_SPACE}
    check(
        strip("x"),
        padded
        | {
            WHITE_SPACE: "",
            "": "",
            "à": "à",
            " é": "é",
            "a\xa0": "a",
            "\x00": "\x00",
            None: None,
        },
    )


def test_normalize_column_lowercases_only_ascii(check):
    check(normalize_column("x"), {" ÉTUDE I\t": "Étude i"})


def test_sentinel_to_null_requires_exact_match(check, x):
    check(sentinel_to_null(x), {"Null": None, "Null ": "Null ", "None": "None"})


def test_parent_folder(check, x):
    check(
        parent_folder(x),
        {"in/core_v1/a.csv": "core_v1", "v2/a.csv": "v2", "/a.csv": "", "a.csv": None},
    )


def test_read_number_parses_only_valid_formats(check, x):
    valid = {
        "8.25": 8.25,
        " -3\xa0": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1E2": 100.0,
        "007": 7.0,
    }
    check(
        read_number(x),
        valid
        | dict.fromkeys(
            ["3,5", "<1", "Null", "Infinity", "1d", "0x1p3", ".", "1 2", "٣"]
        ),
    )


def test_read_time_parses_iso_and_us_formats_regardless_of_time_zone(check, x):
    valid = {
        "2019-03-04": datetime(2019, 3, 4),
        " 3/4/2019 05:06:07\n": datetime(2019, 3, 4, 5, 6, 7),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "02/29/2020": datetime(2020, 2, 29),
        "1582-10-10": datetime(1582, 10, 10),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid = [
        "2019-02-30",
        "3/4/19",
        "2019-3-4",
        "13/1/2019",
        "0000-01-01",
        "2019",
        "2019-03-04T05:06:07",
    ]
    out_of_range_times = ["2019-03-04 24:00:00", "2019-03-04 23:59:60"]
    check(read_time(x), valid | dict.fromkeys(invalid + out_of_range_times))


def test_parse_as_long_accepts_zero_fractional_part(check):
    check(
        parse_as("x", LongType()),
        {"3.0": 3, " 30 ": 30, "9007199254740993": 9007199254740993, "3.5": None},
    )


def test_raise_if_unparsed_reports_invalid_value(check, x):
    check(raise_if_unparsed(read_number(x), x, "age"), {"1": 1.0, None: None})
    with pytest.raises(SparkRuntimeException, match="Unreadable age: <1"):
        check(raise_if_unparsed(read_number(x), x, "age"), {"<1": None})


def test_ties_round_to_even(check, x):
    check(round_half_even(x), {8.25: 8.2, 8.35: 8.4, -8.25: -8.2, None: None}, "double")


def test_round_half_even_avoids_negative_zero(table, x):
    assert (
        math.copysign(
            1, table("x double", [-0.01]).select(round_half_even(x)).first()[0]
        )
        == 1
    )


def test_days_to_years(check, x):
    check(
        days_to_years(x),
        {5000.0: 13.7, 3650.0: 10.0, -365.0: -1.0, None: None},
        "double",
    )


def test_age_at_offset_adds_offset_before_rounding(check, x):
    check(age_at_offset(F.lit(380.0), x), {15.0: 1.1, None: None}, "double")


def test_years_between_returns_zero_for_small_negative_intervals(check, x):
    start = datetime(2020, 1, 1)
    cases = {
        start + timedelta(days): years
        for days, years in {731: 2.0, 0: 0.0, -18: 0.0, -19: None}.items()
    }
    check(
        years_between(F.expr("TIMESTAMP_NTZ '2020-01-01'"), x), cases, "timestamp_ntz"
    )


def test_age_after_interval_rounds_operands_before_adding(check, x):
    start = F.expr("TIMESTAMP_NTZ '2020-01-01'")
    end = F.expr("TIMESTAMP_NTZ '2022-03-15'")
    check(
        age_after_interval(x, start, end),
        {1.1: 1.1 + 2.2, 8.25: 8.2 + 2.2, None: None},
        "double",
    )


def test_day_and_month_boundaries_use_utc(check, x):
    june_end = datetime(2024, 6, 30, 23, 59, 59, 999_999, UTC)
    july_start = datetime(2024, 7, 1, tzinfo=UTC)
    check(
        utc_day(x),
        {june_end: date(2024, 6, 30), july_start: date(2024, 7, 1)},
        "timestamp",
    )
    check(utc_month(x), {june_end: "2024-06", july_start: "2024-07"}, "timestamp")
    check(
        x < utc_midnight(date(2024, 7, 1)),
        {june_end: True, july_start: False},
        "timestamp",
    )


def test_version_label():
    assert version_label("reg_v", date(2025, 1, 5)) == "reg_v20250105"


def test_recode_keeps_unmapped_values_and_does_not_chain_rules(check):
    check(
        recode("x", {"a": "b", "b": "c", "d": None}),
        {"a": "b", "b": "c", "d": None, "A": "A", None: None},
    )
    check(
        recode("x", {None: "Unknown", 'q"\\': "${x}"}),
        {None: "Unknown", 'q"\\': "${x}"},
    )
    check(recode("x", {}), {"a": "a"})


def test_decode_handles_special_characters_in_rules(check):
    special_strings = [
        "it's",
        "''",
        "\\",
        "\\'",
        "\\n",
        "\\%_",
        "${env:HOME}",
        "a\r\nb",
        "\x00",
        "-- /*",
        "\U0001f52c",
    ]
    rules = dict(zip(special_strings, reversed(special_strings)))
    check(decode("x", rules), rules)


def test_decode_returns_null_for_unmapped_values(check):
    check(
        decode("x", {"0": "Dead", "1": "Alive", None: "Unknown"}),
        {"0": "Dead", None: "Unknown", "2": None},
    )


def test_set_where_applies_last_matching_assignment(check, x):
    assignments = [
        (x.startswith("a"), F.lit("first")),
        (x.endswith("z"), F.lit("last")),
    ]
    check(
        set_where(x, assignments), {"ab": "first", "az": "last", "b": "b", None: None}
    )


def test_null_condition_is_treated_as_false(check, x):
    check(
        label_condition(x.startswith("HOME_")),
        {"HOME_1": "Yes", "HOME-1": "No", None: "No"},
    )
    check(
        concat_matching_names({"a": x.contains("a"), "b": x.contains("b")}),
        {"ba": "a,b", "c": "", None: ""},
    )


def test_id_format_zero_pads_without_truncating(check, x):
    check(IdFormat("P", 3).render(x), {7: "P007", 1234: "P1234", None: None}, "bigint")


def test_id_format_parses_only_well_formed_ids(check, x):
    malformed = dict.fromkeys(
        ["P.", "p.7", "Px7", "P.P.7", "P.7a", "P.1234567890123456", None]
    )
    check(IdFormat("P.").parse(x), {"P.007": 7, " P.1000\n": 1000} | malformed)


def test_prefix_key_returns_null_for_null_key(check, x):
    check(prefix_key("R_", x), {"007": "R_007", None: None})
