"""Select, rename, clean and cast columns, and union DataFrames. None of these operations shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from caseloom.functions.parsing import raise_if_unparsed, parse_as, read_number
from caseloom.functions.text import MISSING_MARKERS, quoted, strip

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_LONGEST_MARKER = max(map(len, MISSING_MARKERS))


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing. Names must match exactly."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the columns: {', '.join(missing)}"
        )


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def nullify_missing_values(df: DataFrame) -> DataFrame:
    """Replace missing-value markers and NaNs with null."""

    def build_nullify_expr(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, StringType):
            is_marker = f"octet_length({name}) <= {_LONGEST_MARKER} AND {name} IN ({_MARKER_LIST})"
            return f"IF({is_marker}, NULL, {name}) AS {name}"
        if isinstance(field.dataType, DoubleType | FloatType):
            return f"nanvl({name}, NULL) AS {name}"
        return name

    return df.selectExpr(*map(build_nullify_expr, df.schema))


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace in all string columns."""
    return df.withColumns({name: strip(name) for name in get_string_columns(df)})


def with_constants(df: DataFrame, **constants: object) -> DataFrame:
    """Add a literal column for each keyword argument."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def select_existing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the requested columns in schema order, ignoring any that do not exist."""
    requested = set(names)
    return df.selectExpr(*(quoted(name) for name in df.columns if name in requested))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so that names can be swapped. Missing columns are ignored."""
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema. Missing columns are filled with null."""
    if df.schema == schema:
        return df
    existing_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        value = quoted(field.name) if field.name in existing_columns else "NULL"
        return (
            f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )

    return df.selectExpr(*map(build_cast_expr, schema))


def conform_to_schema_strict(
    df: DataFrame, schema: StructType, source_name: str = "The table"
) -> DataFrame:
    """Like :func:`conform_to_schema`, but raise if a column is missing."""
    require_columns(df.columns, schema.names, source_name)
    return conform_to_schema(df, schema)


def cast_string_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their schema types. Unparseable values fail the job."""
    casts = {}
    string_columns = set(get_string_columns(df))
    for field in schema:
        if field.name in string_columns and not isinstance(field.dataType, StringType):
            casts[field.name] = raise_if_unparsed(
                parse_as(field.name, field.dataType),
                F.col(quoted(field.name)),
                field.name,
            )
    return df.withColumns(casts)


def try_cast_field(df: DataFrame, field: StructField) -> Column:
    """Cast a manually entered column to the field's string, float or integer type; null if missing or invalid."""
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType)
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, NumericType) and not isinstance(
        df.schema[field.name].dataType, NumericType
    ):
        value = read_number(value.cast("string"))
    if isinstance(field.dataType, IntegralType):
        value = F.when(value == F.rint(value), value)
    return value.try_cast(field.dataType)


def try_cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply :func:`try_cast_field` to every field in the schema."""
    return df.withColumns({field.name: try_cast_field(df, field) for field in schema})


def union_by_name(
    dfs: Iterable[DataFrame], schema: StructType | None = None
) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    If a schema is given, each input is conformed to it first, so string and numeric keys can be combined.
    """
    if schema is not None:
        return reduce(
            lambda acc, df: acc.union(df), (conform_to_schema(df, schema) for df in dfs)
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
