"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from caseloom.plans.stage import RECORDS_TABLE
from caseloom.settings import RUN_DATE
from caseloom.sources.outputs import VersionedOutput
from caseloom.sources.schemas import INPUT_SCHEMAS, REGISTRY_SCHEMA, REGISTRY_TABLE

EARLY_TIMESTAMP = datetime(2023, 3, 1, tzinfo=UTC)
LATE_TIMESTAMP = datetime(2024, 9, 1, tzinfo=UTC)


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


def stop(*arguments: object) -> None:
    """Raise SimulatedFailure. Patch this over a step to make the job fail there."""
    raise SimulatedFailure


def rows_to_dicts(columns: str, *tuples: Sequence) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names. Trailing columns may be omitted."""
    return [dict(zip(columns.split(), row)) for row in tuples]


def sheet(name: str, *rules: Sequence) -> list[dict]:
    """Build a mapping sheet from (source_var, source_value, dest_var, dest_value) rules."""
    return rows_to_dicts(
        "sheet source_var source_value dest_var dest_value",
        *((name, *rule) for rule in rules),
    )


def dictionary(table: str, *columns: Sequence) -> list[dict]:
    """Build a target table's data dictionary from (variable_name, data_type, is_nullable, primary_key) rows."""
    return rows_to_dicts(
        "target_table variable_name data_type is_nullable primary_key",
        *((table, *row) for row in columns),
    )


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write an input table as Parquet.

    row_no defaults to the row's position, received_at to EARLY_TIMESTAMP and other fields to null.
    """
    rows_with_defaults = [
        {"row_no": row_no, "received_at": EARLY_TIMESTAMP, **row}
        for row_no, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(INPUT_SCHEMAS[name])),
        path,
    )


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to a folder, leaving unspecified tables empty."""
    for name in INPUT_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_inputs_with_registry(
    spark: SparkSession,
    folder: Path,
    registry: Sequence[Mapping],
    **tables: Sequence[Mapping],
) -> str:
    """Write an input folder that also contains a versioned registry table with the given rows."""
    registry_df = spark.createDataFrame(
        pa.Table.from_pylist(registry, to_arrow_schema(REGISTRY_SCHEMA))
    )
    VersionedOutput.under(spark, str(folder), REGISTRY_TABLE).store(
        RECORDS_TABLE, registry_df, run_date=RUN_DATE.isoformat()
    )
    return write_inputs(folder, **tables)


def read_csv_records(folder: Path | str) -> list[dict]:
    """Read a local folder of CSV files with Python's csv module."""
    csv_records = []
    for path in sorted(Path(str(folder).removeprefix("file:")).glob("*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            csv_records += csv.DictReader(file)
    return csv_records


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def sort_rows(tuples: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with a null-safe key that tolerates floating-point error."""

    def sort_key(row: Sequence) -> tuple:
        non_float_keys = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return (
            [value is None for value in row],
            non_float_keys,
            [round(v, 7) for v in row if isinstance(v, float)],
        )

    return sorted(map(tuple, tuples), key=sort_key)


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows([row[name] for name in columns or row] for row in records(table))


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the tables in an input folder."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that a DataFrame's column names and rows match the result of a DuckDB query."""
    expected = run_sql(sql, folder)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, rows(expected))


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in a DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", explain_output.getvalue()
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
