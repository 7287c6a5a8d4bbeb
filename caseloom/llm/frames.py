"""DataFrame utilities shared by the corpus operators."""

import io
import json
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseloom.sources.files import HadoopFiles
from caseloom.sources.workspace import get_shared_folder, checkpoint_to_parquet

MAX_BROADCAST_KEYS = 500_000

# Approximate bytes of text a Python task processes at a time. Each row adds a fixed overhead to its text size.
SLICE_BYTES = 2**20
ROW_BYTES = 2**10

_ship_lock = threading.Lock()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class ColumnIsolator:
    """Temporarily renames a DataFrame's columns to avoid collisions with an operator's intermediate columns."""

    def __init__(self, df: DataFrame) -> None:
        self._df = df
        self._hidden = {f"_own_{index}": name for index, name in enumerate(df.columns)}

    def hide(self, **inputs: Column | str) -> DataFrame:
        """Rename the original columns to temporary aliases and append ``inputs`` as named columns."""
        return self._df.select("*", *inputs.values()).toDF(*self._hidden, *inputs)

    def restore(self, result_df: DataFrame, *outputs: str) -> DataFrame:
        """Restore the original columns and append ``outputs``. An output replaces a column of the same name."""
        original_columns = [
            (
                F.col(name.lower())
                if name.lower() in outputs
                else F.col(temp_name).alias(name)
            )
            for temp_name, name in self._hidden.items()
        ]
        original_names = {name.lower() for name in self._hidden.values()}
        return result_df.select(
            *original_columns, *(name for name in outputs if name not in original_names)
        )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per use, even in loops."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once even if a downstream filter uses them."""
    return df.select("*", F.inline(F.array(struct)))


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Embed a large numeric array in the query plan as a single literal."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Checkpoint a narrow key table and add a broadcast hint if it is small, so joins avoid shuffling text."""
    checkpointed_df = checkpoint_to_parquet(keys_df)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= MAX_BROADCAST_KEYS
        else checkpointed_df
    )


def hash_to_unit_interval(*columns: str) -> Column:
    """Hash the given columns to a deterministic value in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) / 2**52


def sample_by_doc_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by ``doc_id`` hash and add a broadcast hint.

    An oversampling prefilter runs first to limit the input to the task that selects the lowest hashes.
    """
    valid_df = df.filter(F.col("doc_id").isNotNull())
    sample_key = hash_to_unit_interval("doc_id")
    candidates = valid_df.filter(
        sample_key < (4 * max_rows + 100) / max(valid_df.count(), 1)
    )
    return F.broadcast(
        candidates.distinct().orderBy(sample_key, *df.columns).limit(max_rows)
    )


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors' Python workers, once per application."""
    package_dir = Path(__file__).parents[1]
    fs = HadoopFiles(spark)
    path = f"{get_shared_folder(spark)}/{package_dir.name}-{spark.sparkContext.applicationId}.zip"
    with _ship_lock:
        if not package_dir.is_dir() or any(
            Path(file).name == Path(path).name for file in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        fs.publish(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow`` to batches of bounded ``text`` size. Null texts become empty strings."""
    ship_library(df.sparkSession)
    texts = df.withColumn("text", null_to_empty("text"))
    return texts.mapInArrow(
        lambda batches: func(_slice_batches(batches, slice_bytes)), schema
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES)
            // slice_bytes
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
            # Workers are reused across jobs, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()
