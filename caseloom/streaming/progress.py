"""Streaming file readers and writers with exactly-once output across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from caseloom.operators.columns import nullify_missing_values
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.outputs import VersionedOutput, OutputVersion
from caseloom.sources.schemas import EXPORT_SCHEMAS


def read_inbox(
    spark: SparkSession,
    folder: str,
    export_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using an export's schema, converting missing values to null."""
    reader = spark.readStream.schema(EXPORT_SCHEMAS[export_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nullify_missing_values(reader.parquet(folder))


def build_versioned_writer(
    stream_df: DataFrame,
    output: VersionedOutput,
    write_batch: Callable[[OutputVersion, DataFrame], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that uses ``write_batch`` to commit each micro-batch as one output version.

    Spark can replay the last micro-batch after a restart; it is skipped if it was already committed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = output.latest()
        if latest_version and latest_version.facts["batch"] >= batch_id:
            # Aggregation state is only committed once the batch has been fully evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.new_version(batch=batch_id) as version:
            write_batch(version, batch_df)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{output.path}.progress")


def build_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that upserts the rows of a streaming aggregation updated by each micro-batch."""
    return build_versioned_writer(
        aggregated_df, table.output, table.upsert, mode="update"
    )


def build_parquet_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends each micro-batch to a Parquet table."""
    return stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}.progress"
    )


def process_available_data(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all available data has been processed."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
