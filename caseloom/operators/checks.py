"""Data quality checks that report violations as rows and never fail the job.

Findings have the columns ``check_name``, ``column_name``, ``bad_value`` and ``n_rows``; a valid table
produces none. Row-level checks are defined first and then evaluated together in a single scan.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructType

from caseloom.functions.identifiers import fingerprint
from caseloom.functions.parsing import read_number
from caseloom.functions.text import (
    normalize_column,
    normalize_text,
    quoted,
    sentinel_to_null,
)
from caseloom.operators.columns import get_string_columns
from caseloom.sources.workspace import create_literal_df

FINDINGS_SCHEMA = (
    "check_name string, column_name string, bad_value string, n_rows bigint"
)


class RowCheck(NamedTuple):
    """A row-level failure condition and the value to report when it is met."""

    check_name: str
    column_name: str
    fails: Column
    bad_value: Column


def codebook_checks(
    df: DataFrame, codebook: Mapping[str, Sequence[str]]
) -> list[RowCheck]:
    """Build checks that flag non-null values not allowed by the codebook. Unlisted columns are not checked."""
    coded_columns = {
        name: F.col(quoted(name)) for name in get_string_columns(df) if name in codebook
    }
    return [
        RowCheck(
            "codebook", name, value.isNotNull() & ~value.isin(*codebook[name]), value
        )
        for name, value in coded_columns.items()
    ]


def nullify_invalid_codes(
    df: DataFrame, codebook: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace values not allowed by the codebook with null."""
    checks = codebook_checks(df, codebook)
    return df.withColumns(
        {check.column_name: F.when(~check.fails, check.bad_value) for check in checks}
    )


def normalize_code_spellings(
    df: DataFrame, codebook: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each invalid value with the first valid code, if any, that differs only in case or padding."""

    def normalize_spelling(check: RowCheck) -> Column:
        codes = {
            normalize_text(code): code for code in reversed(codebook[check.column_name])
        }
        code_map = F.map_from_arrays(
            F.lit(list(codes)), F.lit(list(codes.values()))
        ).cast("map<string, string>")
        canonical_code = F.try_element_at(code_map, normalize_column(check.column_name))
        return F.coalesce(F.when(check.fails, canonical_code), check.bad_value)

    return df.withColumns(
        {
            check.column_name: normalize_spelling(check)
            for check in codebook_checks(df, codebook)
        }
    )


def required_checks(df: DataFrame, required: Iterable[str]) -> list[RowCheck]:
    """Build not-null checks for the required columns, skipping any that are missing from the DataFrame."""
    names = sorted(set(required) & set(df.columns))
    return [
        RowCheck("required", name, F.isnull(quoted(name)), F.lit(None))
        for name in names
    ]


def order_checks(
    later: str, earlier: Iterable[str], report_column: str
) -> list[RowCheck]:
    """Build checks that flag rows where ``later`` is less than an ``earlier`` column. Ties and nulls pass."""
    return [
        RowCheck(name, later, F.col(later) < F.col(name), F.col(report_column))
        for name in earlier
    ]


def parse_checks(
    check_name: str, columns: Iterable[str], parser: Callable[[str], Column]
) -> list[RowCheck]:
    """Build checks that flag non-null strings that ``parser`` cannot parse."""
    return [
        RowCheck(
            check_name, name, F.isnotnull(name) & parser(name).isNull(), F.col(name)
        )
        for name in columns
    ]


def type_checks(df: DataFrame, schema: StructType) -> list[RowCheck]:
    """Build checks that flag strings that cannot be converted to the schema's numeric type. 'Null' passes."""
    checks = []
    string_columns = set(get_string_columns(df))
    for field in schema:
        if field.name in string_columns and isinstance(field.dataType, NumericType):
            text = F.col(quoted(field.name))
            number = read_number(text)
            is_invalid = number.isNull()
            if isinstance(field.dataType, IntegralType):
                is_invalid |= number != F.rint(number)
            checks.append(
                RowCheck(
                    "type",
                    field.name,
                    sentinel_to_null(text).isNotNull() & is_invalid,
                    text,
                )
            )
    return checks


def fails_any(checks: Iterable[RowCheck]) -> Column:
    """Return a condition that is true for rows that fail at least one check."""
    return reduce(or_, (check.fails for check in checks), F.lit(False))


def get_check_failures(
    df: DataFrame, checks: Sequence[RowCheck], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and failed check, including the columns in ``keep``."""

    def build_failure(check: RowCheck) -> Column:
        names = F.lit(check.check_name).alias("check_name"), F.lit(
            check.column_name
        ).alias("column_name")
        return F.when(
            check.fails,
            F.struct(*names, check.bad_value.cast("string").alias("bad_value")),
        )

    checks = checks or [RowCheck("", "", fails=F.lit(False), bad_value=F.lit(None))]
    results = df.select(
        *keep,
        *(
            build_failure(check).alias(f"_check_{index}")
            for index, check in enumerate(checks)
        ),
    )
    failures = results.unpivot(list(keep), None, "_check", "_failure").filter(
        "_failure IS NOT NULL"
    )
    return failures.select(*keep, "_failure.*")


def summarize_check_failures(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Count the failures of each check by reported value."""
    return (
        get_check_failures(df, checks)
        .groupBy("check_name", "column_name", "bad_value")
        .agg(F.count("*").alias("n_rows"))
    )


def find_unlisted_columns(df: DataFrame, expected_columns: Iterable[str]) -> DataFrame:
    """Report columns that are not in ``expected_columns``, without scanning the data."""
    expected_columns = set(expected_columns)
    rows = [
        ("columns", name, None, None)
        for name in df.columns
        if name not in expected_columns
    ]
    return create_literal_df(df.sparkSession, rows, FINDINGS_SCHEMA)


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if the group has more than one distinct value, including null."""
    name = quoted(column)
    return F.expr(
        f"count({name}) > 0 AND (count({name}) < count(*) OR min({name}) < max({name}))"
    )


def undisputed(column: str) -> Column:
    """Return an aggregate for the group's only distinct non-null value, or null if the values conflict."""
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)


def find_shared_keys(df: DataFrame, keys: Sequence[str], owner: str) -> DataFrame:
    """Return keys with multiple ``owner`` values, and their row counts. Null keys and owners count as values."""
    digest = fingerprint(owner)
    groups = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        (F.min(digest) < F.max(digest)).alias("_is_shared"),
    )
    return groups.filter("_is_shared").drop("_is_shared")


def find_one_to_many_violations(
    df: DataFrame, owner: str, keys: Mapping[str, str]
) -> DataFrame:
    """Report key values that map to more than one ``owner``, in a single scan.

    ``keys`` maps check names to key columns.
    """
    exploded_keys = F.posexplode(
        F.array(*(F.col(quoted(key)).cast("string") for key in keys.values()))
    )
    key_values = df.select(
        exploded_keys.alias("check", "bad_value"), F.col(owner).alias("_owner")
    )
    return find_shared_keys(key_values, ["check", "bad_value"], "_owner").select(
        F.lit(list(keys))[F.col("check")].alias("check_name"),
        F.lit(list(keys.values()))[F.col("check")].alias("column_name"),
        "bad_value",
        "n_rows",
    )
