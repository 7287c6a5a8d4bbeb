"""Logic shared by all source stages: schema conformance, validation and release layout."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom import __version__
from caseloom.functions.coding import label_condition
from caseloom.functions.dates import version_label
from caseloom.operators.checks import (
    RowCheck,
    codebook_checks,
    fails_any,
    get_check_failures,
    summarize_check_failures,
    required_checks,
)
from caseloom.operators.columns import conform_to_schema, with_constants
from caseloom.operators.joins import attach_count
from caseloom.plans.withdrawn import WithdrawalList
from caseloom.session import run_concurrently
from caseloom.settings import VERSION_PREFIX
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.metadata import Dictionary, RuleBook
from caseloom.sources.outputs import VersionedOutput, OutputVersion
from caseloom.sources.schemas import METADATA_SCHEMAS, STAGE_SCHEMA, select_fields
from caseloom.sources.workspace import new_work_folder

RECORDS_TABLE = "records"

# The vocabulary of the diagnosis codes in the bone and muscle tumour sources.
DX_VOCABULARY = "ICD-O-3.1 (customized)"


def _no_reports(exports: Exports) -> dict[str, DataFrame]:
    return {}


@dataclass(frozen=True)
class Source:
    """A source of patient records. To add one, define an instance and list it in ``registry.SOURCES``."""

    name: str
    export: str
    patient_key: str
    records: Callable[[Exports, date], DataFrame]
    other_exports: Sequence[str] = ()
    reports: Callable[[Exports], dict[str, DataFrame]] = _no_reports

    def input_paths(self, exports: Exports) -> dict[str, str]:
        """Return the paths of all inputs to this source's stage, keyed by name."""
        return {
            name: exports.path(name)
            for name in (self.export, *self.other_exports, *METADATA_SCHEMAS)
        }


class Release:
    """The folder for one run date, such as ``20250115_registry_output``, with one output per stage."""

    FOLDER_FORMAT = "%Y%m%d_registry_output"

    def __init__(
        self, spark: SparkSession, output_folder: str | None, run_date: date
    ) -> None:
        self.spark = spark
        self.run_date = run_date
        folder = output_folder or new_work_folder(spark, "releases")
        self.path = f"{folder}/{run_date:{self.FOLDER_FORMAT}}"
        self.withdrawals = VersionedOutput(spark, f"{folder}/withdrawals")

    @property
    def withdrawn(self) -> WithdrawalList:
        """The patients who must be excluded from every release in the output folder."""
        return WithdrawalList(self.withdrawals.latest())

    def output(self, name: str) -> VersionedOutput:
        """Return the release's versioned output with the given name."""
        return VersionedOutput(self.spark, f"{self.path}/{name}")

    def records(self, stage: str) -> DataFrame:
        """Read the records of a completed stage or the registry, without accessing other outputs."""
        return self.output(stage).current().read(RECORDS_TABLE)

    @property
    def attempt(self) -> int:
        """The latest attempt number for the whole release, or 0 before the first attempt."""
        latest = self.output("attempts").latest()
        return latest.number if latest else 0

    def begin_attempt(self, resume: bool) -> None:
        """Record a new attempt that either starts from scratch or resumes earlier attempts."""
        initial_attempt = self._started_by()
        with self.output("attempts").new_version() as attempt:
            attempt.facts["started_by"] = initial_attempt if resume else attempt.number

    def finished(self, stage: str) -> OutputVersion | None:
        """Return a stage's output if it has completed since the release was last started from scratch."""
        version = self.output(stage).latest()
        return (
            version
            if version and version.facts["attempt"] >= self._started_by()
            else None
        )

    def new_stage(
        self, stage: str, inputs: dict[str, str]
    ) -> AbstractContextManager[OutputVersion]:
        """Open a new stage version for writing, recording its inputs, run date, code version and attempt."""
        metadata = {
            "run_date": self.run_date.isoformat(),
            "made_by": __version__,
            "attempt": self.attempt,
        }
        return self.output(stage).new_version(inputs=inputs, **metadata)

    def _started_by(self) -> int:
        latest = self.output("attempts").latest()
        return latest.facts["started_by"] if latest else 0


def to_stage_records(
    df: DataFrame, source: str, run_date: date, columns: Iterable[str]
) -> DataFrame:
    """Add the source name and data version to harmonized rows and conform them to the stage schema."""
    tagged_df = with_constants(
        df, source_project=source, data_version=version_label(VERSION_PREFIX, run_date)
    )
    schema = select_fields(
        STAGE_SCHEMA, "source_row", *columns, "source_project", "data_version"
    )
    return conform_to_schema(
        tagged_df.withColumnRenamed("row_no", "source_row"), schema
    )


def with_image_counts(
    records: DataFrame, key: str, image_counts: DataFrame
) -> DataFrame:
    """Add ``n_pathimg`` and the ``pathimg`` flag from (owner_id, n_pathimg) rows."""
    joined_df = attach_count(records, image_counts, {key: "owner_id"}, "n_pathimg")
    return joined_df.withColumn("pathimg", label_condition(F.col("n_pathimg") > 0))


def find_unparseable_values(
    exports: Exports, export: str, checks: Sequence[RowCheck]
) -> DataFrame:
    """Report values that failed to parse and were read as null, each with its source row as JSON."""
    invalid_df = exports.read(export).filter(fails_any(checks))
    annotated_df = invalid_df.withColumns(
        {"input_name": F.lit(export), "row": F.to_json(F.struct("*"))}
    )
    return get_check_failures(annotated_df, checks, keep=["input_name", "row"])


def build_source_reports(
    source: Source, exports: Exports, withdrawn: WithdrawalList
) -> dict[str, DataFrame]:
    """Build the source-specific reports, excluding entries that contain a withdrawn patient's export row."""

    def exclude_withdrawn(report: DataFrame) -> DataFrame:
        if not withdrawn.version or "row" not in report.columns:
            return report
        id_fields = {"source_project_patient_id": source.patient_key}
        id_fields |= {name: name for name in ("system_patient_id", "upi")}
        report_with_ids = report.withColumns(
            {
                name: F.get_json_object("row", f"$.{source_field}")
                for name, source_field in id_fields.items()
            }
        )
        return withdrawn.without(
            with_constants(report_with_ids, source_project=source.name)
        ).select(report.columns)

    return {
        name: exclude_withdrawn(report)
        for name, report in source.reports(exports).items()
    }


def validate_stage(
    records: DataFrame, rules: RuleBook, dictionary: Dictionary
) -> DataFrame:
    """Check a stage for invalid codes and missing required values in a single scan."""
    checks = codebook_checks(records, rules.codebook) + required_checks(
        records, dictionary.required
    )
    return summarize_check_failures(records, checks)


def write_stage(
    release: Release, source: Source, exports: Exports, records: DataFrame | None = None
) -> OutputVersion:
    """Harmonize one source and write its records, validation findings, reports and input paths to the release.

    Unless provided, the records are computed once. The CSV files and findings are derived from their Parquet output.
    Replaces any earlier write of this stage and run date, and leaves other outputs unchanged.
    """
    inputs = source.input_paths(exports)
    dictionary = exports.dictionary
    withdrawn = release.withdrawn
    records = withdrawn.without(records or source.records(exports, release.run_date))
    with release.new_stage(source.name, inputs) as stage:
        stored_df = stage.write(RECORDS_TABLE, records)
        reports = {"findings": validate_stage(stored_df, exports.rules, dictionary)}
        reports |= build_source_reports(source, exports, withdrawn)
        run_concurrently(
            release.spark,
            partial(stage.write_csv, RECORDS_TABLE, stored_df),
            *(partial(stage.write, name, report) for name, report in reports.items()),
        )
    return stage


def run_stage(
    spark: SparkSession,
    source: Source,
    input_folder: InputFolders,
    output_folder: str | None,
    run_date: date,
) -> DataFrame:
    """Write one source's stage from an input folder, and return its stored records."""
    release = Release(spark, output_folder, run_date)
    return write_stage(release, source, Exports(spark, input_folder)).read(
        RECORDS_TABLE
    )
