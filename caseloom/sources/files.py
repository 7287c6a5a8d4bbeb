"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """A file's full path, size in bytes and modification time in milliseconds. A modified file counts as new."""

    path: str
    size: int
    modified: int


class HadoopFiles:
    """Lists folders and handles small marker files through Hadoop's file system API."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of immediate subfolders, or an empty list if ``path`` does not exist."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in fs.listStatus(hadoop_path)
            if status.isDirectory()
        )

    def data_files(self, path: str) -> list[DataFile]:
        """Return the sorted, non-empty files Spark would read at ``path``, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(path)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        files = (
            DataFile(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in statuses
        )
        return sorted(
            file
            for file, status in zip(files, statuses)
            if file.size
            and not file.path.rpartition("/")[2].startswith(("_", "."))
            and status.isFile()
        )

    def read(self, path: str, max_bytes: int = 2**26) -> bytes:
        """Read up to ``max_bytes`` from the start of a file."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def write(self, path: str, content: bytes, overwrite: bool = False) -> None:
        """Write a small file."""
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        fs, hadoop_path = self.locate(path)
        self.write(f"{path}.unfinished", content)
        if fs.exists(hadoop_path) or not fs.rename(
            hadoop_path.suffix(".unfinished"), hadoop_path
        ):
            raise FileExistsError(path)
