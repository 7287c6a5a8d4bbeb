"""Maintain a table of the in-house hospital's current records by incrementally upserting deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.columns import union_by_name
from caseloom.session import run_concurrently
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.outputs import VersionedOutput
from caseloom.sources.workspace import checkpoint_to_parquet

# Maximum number of pending deliveries merged individually. The rest are merged in one final batch.
MAX_STEPS = 32


class CurrentRecords:
    """Table with one row per ``record_id``: its latest values, first arrival time and number of times received.

    Each merge commits atomically with the ``row_no`` values it processed. Replayed and late-arriving rows are
    therefore counted exactly once, and a failed commit leaves the table unchanged. Deliveries may arrive out of order.
    """

    def __init__(self, output: VersionedOutput) -> None:
        self.output = output
        self._table = KeyedTable(output, ["record_id"])

    def read(self) -> DataFrame:
        """Return the current records."""
        return self._table.read()

    def set_aside(self) -> DataFrame:
        """Return the rows quarantined for having a null record ID."""
        return self.output.read_all("set_aside")

    def merge(self, df: DataFrame, max_steps: int = MAX_STEPS) -> None:
        """Merge unprocessed rows, batched by delivery. The input is scanned once, regardless of the batch count."""
        if self.output.latest():
            df = df.join(self.output.read_all("merged"), "row_no", "left_anti")
        pending_df = checkpoint_to_parquet(df)
        source_files = (
            pending_df.select("source_file")
            .dropna()
            .distinct()
            .orderBy("source_file")
            .take(max_steps)
        )
        file_position = F.array_position(
            F.lit([name for (name,) in source_files]).cast("array<string>"),
            F.col("source_file"),
        )
        batch_id_expr = F.coalesce(F.nullifzero(file_position), F.lit(max_steps + 1))
        batches_df = checkpoint_to_parquet(
            pending_df.withColumn("_step", batch_id_expr), partition_by=["_step"]
        )
        for (batch_id,) in sorted(batches_df.select("_step").distinct().collect()):
            self._merge_step(
                batches_df.filter(F.col("_step") == batch_id).drop("_step")
            )
        if not self.output.latest():
            self._merge_step(pending_df)

    def _merge_step(self, batch_df: DataFrame) -> None:
        """Upsert one batch, writing only the inserted and updated records."""
        valid_df = batch_df.filter(F.isnotnull("record_id"))
        candidate_dfs = [
            valid_df.selectExpr(
                "*", "received_at AS first_received_at", "1L AS n_versions"
            )
        ]
        if self.output.latest():
            candidate_dfs.append(self._table.look_up(valid_df))
        upserts_df = _get_latest_records(
            union_by_name(candidate_dfs), batch_df.drop("record_id").columns
        )
        with self.output.new_version() as version:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self._table.upsert(version, upserts_df),
                lambda: version.write(
                    "set_aside", batch_df.filter(F.isnull("record_id"))
                ),
                lambda: version.write(
                    "merged", batch_df.select("row_no", "source_file")
                ),
            )


def _get_latest_records(candidates_df: DataFrame, columns: list[str]) -> DataFrame:
    latest_df = candidates_df.groupBy("record_id").agg(
        F.max_by(F.struct(*columns), F.struct("received_at", "row_no")).alias("latest"),
        F.min("first_received_at").alias("first_received_at"),
        F.sum("n_versions").alias("n_versions"),
    )
    return latest_df.select("record_id", "latest.*", "first_received_at", "n_versions")


def upsert_core_deliveries(
    spark: SparkSession, input_folder: InputFolders, output_folder: str | None = None
) -> DataFrame:
    """Upsert unprocessed core export rows into the current records table and return the table."""
    table = CurrentRecords(VersionedOutput.under(spark, output_folder, "core_current"))
    table.merge(Exports(spark, input_folder).read("core_patients"))
    return table.read()
