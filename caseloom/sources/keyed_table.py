"""A merge-on-read table with one row per key, supporting upserts without a full rewrite each time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.sources.outputs import VersionedOutput, OutputVersion

# Lookups of up to this many values are pushed down to the Parquet scan; larger ones need a full scan.
MAX_PUSHDOWN_VALUES = 1_000

_VERSION = "stored_in_version"
_HASH = "lookup_hash"


class KeyedTable:
    """A table that stores the changed rows in each output version and reads the latest row per key.

    Every ``compact_every`` versions the table is compacted into a full snapshot, which limits both the versions
    and the rows per key that a read must scan. Files are sorted by a hash of the ``found_by`` columns
    (the keys by default), so that small lookups can skip most Parquet pages.
    """

    def __init__(
        self,
        output: VersionedOutput,
        keys: Sequence[str],
        compact_every: int = 16,
        name: str = "rows",
        found_by: Sequence[str] = (),
    ) -> None:
        self.output = output
        self.keys = keys
        self.compact_every = compact_every
        self.name = name
        self.found_by = list(found_by or keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._stored(self._live_versions())).drop(_VERSION, _HASH)

    def look_up(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows whose non-null ``found_by`` values appear in ``lookup_keys``."""
        stored = self._stored(self._live_versions())
        distinct_keys = lookup_keys.select(*self.found_by).distinct()
        hashes = [
            row[0]
            for row in distinct_keys.select(self._hash()).take(MAX_PUSHDOWN_VALUES + 1)
        ]
        if len(hashes) <= MAX_PUSHDOWN_VALUES:
            stored = stored.filter(
                f"{_HASH} IN ({', '.join(map(str, hashes)) or 'NULL'})"
            )
        matched = stored.join(distinct_keys, self.found_by, "left_semi").select(
            stored.columns
        )
        return self._latest(matched).drop(_VERSION, _HASH)

    def upsert(self, version: OutputVersion, updates: DataFrame) -> None:
        """Insert or replace rows as part of a new output version. ``updates`` must have at most one row per key."""
        live_versions = self._live_versions()
        rows = updates.withColumns(
            {_VERSION: F.lit(version.number), _HASH: self._hash()}
        )
        if should_compact := len(live_versions) >= self.compact_every:
            rows = self._latest(self._stored(live_versions).unionByName(rows))
        version.facts[f"whole_{self.name}"] = should_compact or not live_versions
        version.write(self.name, rows.sortWithinPartitions(_HASH))

    def _hash(self) -> Column:
        return F.hash(*self.found_by)

    def _live_versions(self) -> list[OutputVersion]:
        live_versions = []
        for version in self.output.newest_first():
            live_versions.append(version)
            if version.facts[f"whole_{self.name}"]:
                break
        return live_versions

    def _stored(self, versions: Sequence[OutputVersion]) -> DataFrame:
        reader = self.output.spark.read.schema(self.output.current().schema(self.name))
        return reader.parquet(*(version.table_path(self.name) for version in versions))

    def _latest(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
