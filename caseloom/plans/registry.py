"""Build the registry by merging the core and five harmonized sources under one schema and ID sequence."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caseloom.functions.text import quoted
from caseloom.operators.columns import (
    conform_to_schema_strict,
    union_by_name,
    trim_string_columns,
)
from caseloom.operators.ids import append_with_ids
from caseloom.operators.packing import StringColumnPacker
from caseloom.plans.core import (
    CORE,
    FLAG_ROW,
    get_extra_columns_schema,
    ordered_core_records,
)
from caseloom.plans.gct import GCT
from caseloom.plans.ose import OSE
from caseloom.plans.pdx import PDX
from caseloom.plans.rms import RMS
from caseloom.plans.solid import SOLID
from caseloom.plans.stage import RECORDS_TABLE, Release, Source
from caseloom.plans.withdrawn import NO_WITHDRAWALS, WithdrawalList
from caseloom.session import map_concurrently
from caseloom.settings import PATIENT_ID, RUN_DATE
from caseloom.sources.exports import Exports
from caseloom.sources.outputs import VersionedOutput, OutputVersion
from caseloom.sources.schemas import (
    DESCRIPTIVE_COLUMNS,
    REGISTRY_SCHEMA,
    REGISTRY_TABLE,
    STAGE_SCHEMA,
)
from caseloom.sources.workspace import checkpoint_to_parquet

# Sources appended to the core, in patient ID assignment order.
SOURCES = (OSE, RMS, PDX, GCT, SOLID)
SOURCE_NAMES = [source.name for source in (CORE, *SOURCES)]

# A release has no core stage, so this table is stored with the registry to track which core rows were merged.
CORE_ROWS = "core_rows"
LINEAGE_COLUMNS = ["source_project", "source_row"]

# The merge only compares these string columns, so they can be packed into one value for the shuffle.
DEDUP_COLUMN_PACKER = StringColumnPacker([*DESCRIPTIVE_COLUMNS, "record_id"])


class RunDateError(ValueError):
    """Raised when a stored registry's run date does not match the job's."""


def assign_patient_ids(
    core: DataFrame,
    stages: Sequence[DataFrame],
    withdrawn: WithdrawalList = NO_WITHDRAWALS,
    combine: Callable[[DataFrame], DataFrame] = DEDUP_COLUMN_PACKER.unpack,
) -> DataFrame:
    """Append the stages to the core, assign IDs to each source's new patients, and ``combine`` each patient's rows.

    ``combine`` receives rows packed by ``DEDUP_COLUMN_PACKER`` and must unpack them.
    """
    return append_with_ids(
        DEDUP_COLUMN_PACKER.pack(withdrawn.with_issued_ids(core)),
        [
            DEDUP_COLUMN_PACKER.pack(withdrawn.with_issued_ids(stage))
            for stage in stages
        ],
        column="system_patient_id",
        key="source_project_patient_id",
        order_by="source_row",
        id_format=PATIENT_ID,
        ties_by=[FLAG_ROW],
        after=withdrawn.highest_number,
        combine=combine,
    )


def deduplicate_records(
    numbered: DataFrame,
    further: Sequence[StructField] = (),
    flag_columns: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate packed rows on the standard columns and unpack the result.

    The extra columns in ``further`` come from the duplicate with the highest ``source_row``.
    Each flag in ``flag_columns`` is set if any duplicate has it set.
    """
    standard_schema = DEDUP_COLUMN_PACKER.packed_schema(REGISTRY_SCHEMA)
    if not further and not flag_columns:
        return DEDUP_COLUMN_PACKER.unpack(
            conform_to_schema_strict(numbered, standard_schema).distinct()
        ).select(REGISTRY_SCHEMA.names)
    non_key_fields = [
        STAGE_SCHEMA["source_row"],
        *further,
        *(numbered.schema[flag] for flag in flag_columns),
    ]
    conformed_df = conform_to_schema_strict(
        numbered, StructType([*standard_schema, *non_key_fields])
    )
    latest_extra_values = F.max_by(
        F.struct(*(quoted(field.name) for field in further)), "source_row"
    ).alias("_further")
    deduplicated_df = conformed_df.groupBy(standard_schema.names).agg(
        latest_extra_values, *(F.max(flag).alias(flag) for flag in flag_columns)
    )
    return DEDUP_COLUMN_PACKER.unpack(deduplicated_df).select(
        *REGISTRY_SCHEMA.names, "_further.*", *flag_columns
    )


def as_registry(numbered: DataFrame, further: Sequence[StructField] = ()) -> DataFrame:
    """Deduplicate rows and trim all string columns.

    Trimming runs last, so rows that differ only in whitespace padding are retained for the key check to detect.
    """
    return trim_string_columns(deduplicate_records(numbered, further))


def merge_records(
    core: DataFrame,
    stages: Sequence[DataFrame],
    withdrawn: WithdrawalList = NO_WITHDRAWALS,
    further: Sequence[StructField] = (),
) -> DataFrame:
    """Merge the core and the stages into the registry, excluding withdrawn patients."""
    return withdrawn.without(
        assign_patient_ids(
            core, stages, withdrawn, partial(as_registry, further=further)
        )
    )


def materialize_stages(
    exports: Exports, run_date: date = RUN_DATE
) -> tuple[DataFrame, list[DataFrame]]:
    """Compute the core and each stage once and checkpoint them to the shared work folder."""

    def materialize_source(source: Source) -> DataFrame:
        return checkpoint_to_parquet(
            ordered_core_records(exports)
            if source is CORE
            else source.records(exports, run_date)
        )

    core, *stages = map_concurrently(
        exports.spark, materialize_source, [CORE, *SOURCES]
    )
    return core, stages


def get_unmerged_records(exports: Exports) -> DataFrame:
    """Return the registry records before ID assignment and deduplication."""
    core, stages = materialize_stages(exports)
    return trim_string_columns(union_by_name([core, *stages], REGISTRY_SCHEMA))


def rebuilt_registry(
    exports: Exports,
    run_date: date = RUN_DATE,
    withdrawn: WithdrawalList = NO_WITHDRAWALS,
) -> DataFrame:
    """Build the registry's standard columns directly from the exports, without writing a release."""
    return merge_records(*materialize_stages(exports, run_date), withdrawn)


def find_registry_versions(exports: Exports) -> dict[date, OutputVersion]:
    """Return the latest registry version of each release among the input folders, keyed by run date."""
    versions = (
        VersionedOutput.under(exports.spark, folder, REGISTRY_TABLE).latest()
        for folder in reversed(exports.folders)
    )
    return {
        date.fromisoformat(version.facts["run_date"]): version
        for version in versions
        if version
    }


def get_registry_lineage(registry: OutputVersion) -> DataFrame:
    """Return ``LINEAGE_COLUMNS`` for each input row of a stored registry, even if its stage has since been rerun."""
    stage_paths = (
        f"{registry.facts['inputs'][source.name]}/{RECORDS_TABLE}.parquet"
        for source in SOURCES
    )
    return registry.spark.read.schema(registry.schema(CORE_ROWS)).parquet(
        registry.table_path(CORE_ROWS), *stage_paths
    )


def load_or_build_registry(exports: Exports) -> DataFrame:
    """Load the latest stored registry if the input folders include a release; otherwise rebuild it."""
    if versions := find_registry_versions(exports):
        return versions[max(versions)].read(RECORDS_TABLE).select(REGISTRY_SCHEMA.names)
    return rebuilt_registry(exports)


def materialize_registry(
    exports: Exports, release: Release, include_extra_columns: bool = False
) -> DataFrame:
    """Like :func:`load_or_build_registry`, for jobs that write to a release and read the registry more than once.

    Excludes withdrawn patients. Raises :class:`RunDateError` if stored registries exist but none matches the run date.
    """
    versions = find_registry_versions(exports)
    extra_fields = get_extra_columns_schema(exports) if include_extra_columns else ()
    if not versions:
        return checkpoint_to_parquet(
            merge_records(
                *materialize_stages(exports, release.run_date),
                release.withdrawn,
                extra_fields,
            )
        )
    if release.run_date not in versions:
        raise RunDateError(
            f"The stored registry is of {max(versions)}, but the run date is {release.run_date}"
        )
    registry = release.withdrawn.without(versions[release.run_date].read(RECORDS_TABLE))
    return registry if include_extra_columns else registry.select(REGISTRY_SCHEMA.names)
