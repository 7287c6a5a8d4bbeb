"""Locate and read the input tables for a run."""

from __future__ import annotations

import copy
import threading
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import utc_midnight
from caseloom.operators.columns import (
    conform_to_schema,
    nullify_missing_values,
    require_columns,
)
from caseloom.sources.csv_files import read_csv
from caseloom.sources.files import HadoopFiles
from caseloom.sources.metadata import Dictionary, RuleBook
from caseloom.sources.outputs import VersionedOutput
from caseloom.sources.schemas import BASE_EXPORT_SCHEMA, EXPORT_SCHEMAS, INPUT_SCHEMAS
from caseloom.sources.workspace import checkpoint_to_parquet

# One folder that holds all inputs, or several that are searched in order.
InputFolders = str | Sequence[str]

# The table that each landed delivery appends to.
LANDED_ROWS = "rows"


class Exports:
    """Reader for the input tables in one or more folders, stored as ``<name>.parquet`` or ``<name>.csv``.

    Either may be a single file or a folder of files; landed deliveries are stored under ``<name>``. Declared
    schemas are enforced: a missing table or column fails the job before anything is written.
    """

    def __init__(self, spark: SparkSession, folders: InputFolders) -> None:
        self.spark = spark
        self.folders = [folders] if isinstance(folders, str) else list(folders)
        self._received_before: date | None = None
        self._loaded: dict[str, Any] = {}
        self._loading: dict[str, threading.Lock] = {}

    def as_of(self, cutoff_date: date) -> Exports:
        """Return a view of the export rows received before 00:00 UTC on ``cutoff_date``. Metadata is not filtered."""
        view = copy.copy(self)
        view._received_before = cutoff_date
        return view

    def with_table(self, name: str, df: DataFrame) -> Exports:
        """Return a view of the same inputs with the named table replaced by ``df``."""
        view = copy.copy(self)
        view._loaded, view._loading = {name: df}, {}
        return view

    def path(self, name: str) -> str:
        """Resolve the path of an input table."""
        files = HadoopFiles(self.spark)
        for folder in self.folders:
            for extension in (".parquet", ".csv", ""):
                if files.exists(path := f"{folder.rstrip('/')}/{name}{extension}"):
                    return path
        raise FileNotFoundError(
            f"Neither {name}.parquet nor {name}.csv is in {', '.join(self.folders)}"
        )

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table as delivered, including any undeclared columns."""
        df = self._once(name, lambda: self._open(name))
        if self._received_before and name in EXPORT_SCHEMAS:
            return df.filter(F.col("received_at") < utc_midnight(self._received_before))
        return df

    def read(self, name: str, **filters: str) -> DataFrame:
        """Read a table's declared columns, converting missing values to null.

        Keyword arguments are equality filters on a combined table, as in ``read("specimens", kind="sample")``.
        They are applied before cleaning to allow predicate pushdown.
        """
        return _clean_table(
            conform_to_schema(self.as_delivered(name), INPUT_SCHEMAS[name]), filters
        )

    def read_whole(self, name: str, **filters: str) -> DataFrame:
        """Like :meth:`read`, but keep all delivered columns. Also supports exports with no declared schema."""
        return _clean_table(self.as_delivered(name), filters)

    def lookup_sheet(self, name: str) -> DataFrame:
        """Return a mapping sheet as a DataFrame, with a broadcast hint if it is known to be small."""
        sheet = self.read("map_rules", sheet=name)
        return sheet if name in self.rules.left_out else F.broadcast(sheet)

    @property
    def rules(self) -> RuleBook:
        """The mapping sheets."""
        return self._once("rules", lambda: RuleBook.from_table(self.read("map_rules")))

    @property
    def dictionary(self) -> Dictionary:
        """The data dictionary."""
        return self._once(
            "dictionary", lambda: Dictionary.from_table(self.read("data_dictionary"))
        )

    def _once(self, key: str, loader: Callable[[], Any]) -> Any:
        """Load and cache a value under a per-key lock, so concurrent stages share file listings and metadata."""
        with self._loading.setdefault(key, threading.Lock()):
            if key not in self._loaded:
                self._loaded[key] = loader()
        return self._loaded[key]

    def _open(self, name: str) -> DataFrame:
        path = self.path(name)
        schema = INPUT_SCHEMAS.get(name, BASE_EXPORT_SCHEMA)
        if path.endswith(".csv"):
            # Checkpoint to parse the CSV only once: jobs scan an export repeatedly, usually for just a few columns.
            return checkpoint_to_parquet(
                read_csv(self.spark, [path], schema, keep_others=True)
            )
        if not path.endswith(".parquet"):
            return VersionedOutput(self.spark, path).read_all(LANDED_ROWS)
        df = self.spark.read.parquet(path)
        require_columns(df.columns, schema.names, path)
        return df


def _clean_table(df: DataFrame, filters: dict[str, str]) -> DataFrame:
    for column, value in filters.items():
        df = df.filter(F.col(column) == value)
    return nullify_missing_values(df)
