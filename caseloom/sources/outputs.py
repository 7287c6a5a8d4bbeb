"""Versioned outputs with atomic commits.

Every write goes to a new numbered folder (``v000001``, ``v000002`` and so on) and is committed by adding a
small marker file. Readers use the latest committed version. As a result, a rerun replaces an output
atomically, an interrupted run leaves the previous version readable, and no data is ever overwritten
or deleted. Only one job may write to an output at a time.

For external readers, the ``CURRENT`` text file next to the version folders names the latest committed version.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseloom.sources.csv_files import write_csv
from caseloom.sources.files import HadoopFiles
from caseloom.sources.workspace import PARQUET_CODEC, new_work_folder

COMMIT_MARKER = "_FINISHED.json"
CURRENT_VERSION_FILE = "CURRENT"


class UnfinishedOutputError(FileNotFoundError):
    """Raised when a requested output has no committed version."""


@dataclass
class OutputVersion:
    """A single version of an output: its named tables, plus run metadata in ``facts``."""

    spark: SparkSession
    path: str
    number: int
    facts: dict[str, Any]
    schemas: dict[str, dict] = field(default_factory=dict)

    def table_path(self, name: str) -> str:
        """Return the path of a table's Parquet files."""
        return f"{self.path}/{name}.parquet"

    def csv_path(self, name: str) -> str:
        """Return the path of a table's CSV files."""
        return f"{self.path}/{name}.csv"

    def schema(self, name: str) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self.schemas[name])

    def read(self, name: str) -> DataFrame:
        """Read a table that was stored with :meth:`write`."""
        return self.spark.read.schema(self.schema(name)).parquet(self.table_path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files."""
        self.schemas[name] = df.schema.jsonValue()
        df.write.parquet(self.table_path(name), compression=PARQUET_CODEC)
        return self.read(name)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a table as CSV files with headers."""
        self.schemas.setdefault(name, df.schema.jsonValue())
        write_csv(df, self.csv_path(name))


class VersionedOutput:
    """An output stored as a folder of numbered versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = HadoopFiles(spark)
        self._finished: dict[int, OutputVersion] = {}

    @classmethod
    def under(
        cls, spark: SparkSession, folder: str | None, name: str
    ) -> VersionedOutput:
        """Return the named output in ``folder``, or in a new work folder if none is given."""
        return cls(spark, f"{folder or new_work_folder(spark, 'output')}/{name}")

    @contextmanager
    def new_version(self, **facts: Any) -> Iterator[OutputVersion]:
        """Yield the next version for writing, and commit it only if the block exits without an error."""
        number = max(self._numbers(), default=0) + 1
        version = OutputVersion(self.spark, self._version_path(number), number, facts)
        yield version
        marker = json.dumps({"facts": version.facts, "schemas": version.schemas})
        self._files.publish(f"{version.path}/{COMMIT_MARKER}", marker.encode())
        self._files.write(
            f"{self.path}/{CURRENT_VERSION_FILE}",
            version.path.rpartition("/")[2].encode(),
            overwrite=True,
        )

    def store(self, name: str, df: DataFrame, **facts: Any) -> DataFrame:
        """Commit a new version with a single table and return a DataFrame backed by the written files."""
        with self.new_version(**facts) as version:
            return version.write(name, df)

    def newest_first(self) -> Iterator[OutputVersion]:
        """Yield committed versions from newest to oldest, reading their commit markers lazily."""
        for number in sorted(self._numbers(), reverse=True):
            path = self._version_path(number)
            if number not in self._finished and self._files.exists(
                f"{path}/{COMMIT_MARKER}"
            ):
                marker = json.loads(self._files.read(f"{path}/{COMMIT_MARKER}"))
                self._finished[number] = OutputVersion(
                    self.spark, path, number, **marker
                )
            if number in self._finished:
                yield self._finished[number]

    def latest(self) -> OutputVersion | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.newest_first(), None)

    def current(self) -> OutputVersion:
        """Return the latest committed version, or raise :class:`UnfinishedOutputError` if there is none."""
        version = self.latest()
        if version is None:
            raise UnfinishedOutputError(f"No run has finished {self.path}")
        return version

    def read_all(self, name: str) -> DataFrame:
        """Read an append-only table across all committed versions."""
        paths = [version.table_path(name) for version in self.newest_first()]
        return self.spark.read.schema(self.current().schema(name)).parquet(*paths)

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._files.subfolders(self.path)
            if re.fullmatch(r"v\d+", name)
        ]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"
