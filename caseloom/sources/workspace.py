"""Intermediate results, persisted to the cluster's shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseloom.sources.files import HadoopFiles

# Output is about a third smaller than with Snappy, Spark's default.
PARQUET_CODEC = "zstd"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Give this application's folder under ``spark.checkpoint.dir``.

    Only a local session may do without the setting: on a cluster, a temporary folder would be a
    different one on every machine.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="caseloom-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for narrow tables that are read in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet. Best for wide tables that benefit from column or partition pruning.

    Writes to a new folder that is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, "spool")
    df.write.partitionBy(*partition_by).parquet(path, compression=PARQUET_CODEC)
    fs, hadoop_path = HadoopFiles(spark).locate(path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, with size statistics available to the optimizer."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
