"""Stable patient IDs across releases.

The merge renumbers source patients in every release, so one late-arriving row can shift all subsequent
IDs. A persisted, append-only crosswalk keeps them stable.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.columns import union_by_name, with_constants
from caseloom.operators.duplicates import deduplicate_keep_first
from caseloom.operators.ids import assign_row_ids
from caseloom.plans.registry import SOURCES
from caseloom.settings import PATIENT_ID, PREVIOUS_RUN_DATE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.outputs import VersionedOutput, OutputVersion
from caseloom.sources.schemas import PATIENT_KEY
from caseloom.sources.workspace import checkpoint


class Crosswalk:
    """Maps source patients to registry IDs. Each output version appends its newly assigned IDs.

    The new IDs and the high-water mark are committed atomically, so an interrupted run assigns no IDs.
    """

    def __init__(
        self, output: VersionedOutput, start_after: int = 0, compact_every: int = 16
    ) -> None:
        self.output = output
        self.start_after = start_after
        self.table = KeyedTable(output, PATIENT_KEY, compact_every, name="issued")

    def read(self) -> DataFrame:
        """Return all assigned IDs, with the release that assigned each one as ``first_release``."""
        return self.table.read()

    def extend(
        self, version: OutputVersion, occurrences_df: DataFrame, release: int
    ) -> DataFrame:
        """Assign IDs to new patients as part of ``version`` and return the IDs of all input patients.

        ``occurrences_df`` must contain the ``PATIENT_KEY`` columns. New patients are numbered in order of
        ``source_rank``, then their minimum ``row_no``.
        """
        previous_version = self.output.latest()
        max_id = max(
            self.start_after,
            previous_version.facts["highest_number"] if previous_version else 0,
        )
        valid_df = occurrences_df.dropna(subset=PATIENT_KEY)
        new_df = checkpoint(
            deduplicate_keep_first(valid_df, ["source_rank", *PATIENT_KEY], "row_no")
        )
        existing_dfs = []
        if previous_version:
            existing_dfs = [checkpoint(self.table.look_up(new_df))]
            new_df = checkpoint(new_df.join(existing_dfs[0], PATIENT_KEY, "left_anti"))
        numbered_df = assign_row_ids(
            new_df,
            "system_patient_id",
            ["source_rank", "row_no"],
            PATIENT_ID,
            after=max_id,
        )
        assigned_df = checkpoint(
            numbered_df.select(
                *PATIENT_KEY, "system_patient_id", F.lit(release).alias("first_release")
            )
        )
        self.table.upsert(version, assigned_df)
        version.facts["highest_number"] = max_id + assigned_df.count()
        return union_by_name([*existing_dfs, assigned_df])


def _get_patient_occurrences(exports: Exports) -> DataFrame:
    return union_by_name(
        with_constants(
            exports.read(source.export), source_project=source.name, source_rank=rank
        ).select(
            "source_rank",
            "source_project",
            F.col(source.patient_key).alias("source_project_patient_id"),
            "row_no",
        )
        for rank, source in enumerate(SOURCES)
    )


def carry_ids_across_releases(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    earlier_run_dates: Sequence[date] = (PREVIOUS_RUN_DATE,),
) -> DataFrame:
    """Update the stored crosswalk to the current release and return it.

    Releases are numbered from 1. Unprocessed earlier releases are backfilled first, each from the rows
    received before its run date; the current release uses all rows. Rerunning on the same exports
    assigns no new IDs. IDs are only persisted if ``output_folder`` is set; otherwise this is a dry run.
    """
    exports = Exports(spark, input_folder)
    crosswalk = Crosswalk(VersionedOutput.under(spark, output_folder, "crosswalk"))
    latest_version = crosswalk.output.latest()
    last_applied_release = latest_version.facts["release"] if latest_version else 0
    releases = list(
        enumerate([*map(exports.as_of, earlier_run_dates), exports], start=1)
    )
    for release, snapshot in releases[last_applied_release:] or releases[-1:]:
        with crosswalk.output.new_version(release=release) as version:
            crosswalk.extend(version, _get_patient_occurrences(snapshot), release)
    return crosswalk.read()
