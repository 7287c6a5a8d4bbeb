"""Consent withdrawal state, persisted per output folder so that later runs keep enforcing it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.text import quoted, strip
from caseloom.operators.joins import left_join
from caseloom.operators.sieves import BloomFilter
from caseloom.sources.outputs import OutputVersion
from caseloom.sources.schemas import PATIENT_KEY

BARRED = "barred_identifiers"
ISSUED = "issued_ids"
RETIRED = "retired_ids"

# Derived tables for finding the few affected records: the issued IDs that are blocked, and a Bloom filter.
BARRED_ISSUED = "barred_issued_ids"
SIEVE = "sieve"


def build_identifier(namespace: Column, column: str) -> Column:
    """Return the column's trimmed value prefixed with ``namespace``, or null if the value is null or empty."""
    return F.concat(namespace, F.lit("|"), F.nullif(strip(column), F.lit("")))


def build_identifiers(columns: Sequence[str]) -> list[Column]:
    """Build identifier expressions for the given registry columns. The first is the source-scoped patient key."""
    identifiers = [
        build_identifier(F.col("source_project"), "source_project_patient_id")
    ]
    identifiers += [
        build_identifier(F.lit(name), name)
        for name in ("system_patient_id", "record_id")
        if name in columns
    ]
    return identifiers + [
        F.concat(F.lit("upi|"), F.col("upi").cast("double").cast("string"))
    ] * ("upi" in columns)


def _raw_patient_key() -> Column:
    """Return the untrimmed patient key used to issue IDs."""
    return F.concat("source_project", F.lit("|"), "source_project_patient_id")


def _with_issued_ids(records: DataFrame, issued_ids: DataFrame) -> DataFrame:
    joined_df = left_join(
        records, issued_ids.toDF(*PATIENT_KEY, "_issued"), PATIENT_KEY
    )
    existing_id_columns = (
        ["system_patient_id"] if "system_patient_id" in records.columns else []
    )
    return joined_df.withColumn(
        "system_patient_id", F.coalesce(*existing_id_columns, "_issued")
    ).drop("_issued")


def write_bloom_filter(version: OutputVersion) -> BloomFilter:
    """Write a version's blocked issued IDs and Bloom filter, and return the filter.

    The version must already contain the ``BARRED`` and ``ISSUED`` tables.
    """
    blocklist = version.read(BARRED).select("identifier")
    issued_ids = version.read(ISSUED).withColumn(
        "identifier", build_identifier(F.lit("system_patient_id"), "system_patient_id")
    )
    blocked_issued_ids = (
        BloomFilter.of(blocklist)
        .passing(issued_ids, "identifier")
        .join(blocklist, "identifier", "left_semi")
    )
    patient_keys = version.write(
        BARRED_ISSUED, blocked_issued_ids.drop("identifier")
    ).select(_raw_patient_key())
    bloom_filter = BloomFilter.of(blocklist.union(patient_keys))
    version.facts["n_sieve_blocks"] = bloom_filter.n_blocks
    return BloomFilter(version.write(SIEVE, bloom_filter.blocks), bloom_filter.n_blocks)


@dataclass(frozen=True)
class WithdrawalList:
    """The identifiers blocked from publication, and all IDs issued so far. Empty if ``version`` is None.

    Contains no clinical data.
    """

    version: OutputVersion | None = None

    @property
    def highest_number(self) -> int:
        """The high-water mark of the ID sequence; new IDs must start after it."""
        return self.version.facts["highest_number"] if self.version else 0

    def with_issued_ids(self, records: DataFrame) -> DataFrame:
        """Fill missing patient IDs with the ID each patient had when the withdrawals were applied."""
        if not self.version:
            return records
        return _with_issued_ids(records, self.version.read(ISSUED))

    def without(self, records: DataFrame) -> DataFrame:
        """Drop records with a blocked identifier. If a Bloom filter exists, only candidate matches are shuffled."""
        if not self.version:
            return records
        if SIEVE not in self.version.schemas:
            return self._unbarred(records, ISSUED)
        bloom_filter = BloomFilter(
            self.version.read(SIEVE), self.version.facts["n_sieve_blocks"]
        )
        unmatched_df, candidates_df = bloom_filter.split(
            records, _raw_patient_key(), *build_identifiers(records.columns)
        )
        return unmatched_df.union(self._unbarred(candidates_df, BARRED_ISSUED))

    def _unbarred(self, records: DataFrame, issued_table: str) -> DataFrame:
        allowed_df = _with_issued_ids(records, self.version.read(issued_table))
        blocklist = self.version.read(BARRED).select("identifier")
        for identifier in build_identifiers(allowed_df.columns):
            allowed_df = allowed_df.join(
                blocklist, identifier == F.col("identifier"), "left_anti"
            )
        return allowed_df.select(*map(quoted, records.columns))


NO_WITHDRAWALS = WithdrawalList()
