"""File utilities for any file system Spark is configured for: HDFS, object storage or local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that processes every new file regardless of its modification time."""
    # By default Spark silently skips files more than a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class Folder:
    """A folder accessed using the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def contains(self, name: str) -> bool:
        return self._file_system.exists(self._new_path(self._path, name))

    def matches(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern."""
        statuses = self._file_system.globStatus(self._new_path(self._path, pattern))
        return [status.getPath().getName() for status in statuses or []]

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        statuses = self._file_system.globStatus(self._new_path(self._path, pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> str:
        """Write a file atomically and return its URI. Existing files are never overwritten."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self.contains(name) or not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())
        return self._file_system.makeQualified(target_path).toUri().toString()
