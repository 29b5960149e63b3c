"""Lightweight metadata operations on any file system accessible to Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tallygate.session import get_shared_folder


class Folder:
    """A directory identified by a path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Create a temporary directory under the shared checkpoint directory, deleted when the application exits."""
        folder = cls(spark, f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}")
        hadoop_path = folder._new_path(folder.uri)
        folder._fs.mkdirs(hadoop_path)
        folder._fs.deleteOnExit(hadoop_path)
        return folder

    def names(self, pattern: str) -> Iterator[str]:
        """Return the names of the entries matching the glob `pattern`, in reverse listing order."""
        statuses = self._fs.globStatus(self._new_path(f"{self.uri}/{pattern}")) or []
        return (statuses[i].getPath().getName() for i in reversed(range(len(statuses))))

    def paths(self, pattern: str) -> list[str]:
        """Return the full paths of the files and directories matching the glob `pattern`."""
        statuses = self._fs.globStatus(self._new_path(f"{self.uri}/{pattern}")) or []
        return [status.getPath().toString() for status in statuses]

    def holds(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._new_path(f"{self.uri}/{name}"))

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        temp_path = self._new_path(f"{self.uri}/{name}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._new_path(f"{self.uri}/{name}")):
            raise OSError(f"Could not create {self.uri}/{name}")

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._new_path(f"{self.uri}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `df` as a temporary Parquet table that survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column and partition pruning.
    """
    spark = df.sparkSession
    path = f"{Folder.scratch(spark).uri}/rows"
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    return (
        spark.read.schema(df.schema)
        .parquet(path)
        .select(*(f"`{name}`" for name in df.columns))
    )
