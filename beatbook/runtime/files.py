"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so paths resolve the same way as in Spark, whether they are
local, on HDFS or in an object store.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._given = self._path(path)
        self._hadoop = self._given.getFileSystem(spark._jsc.hadoopConfiguration())

    @cached_property
    def qualified(self) -> str:
        """The fully qualified form of the given path, including its scheme."""
        return self._hadoop.makeQualified(self._given).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching every match from the JVM."""
        sorted_statuses = self._hadoop.globStatus(self._path(pattern))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob."""
        return [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or ()
        ]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create a small text file. Return False if the path already exists."""
        temp_path = self._path(f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(path) and self._hadoop.rename(
            temp_path, self._path(path)
        )

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named directory under ``parent``."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
        self._hadoop.mkdirs(self._path(path))
        return ManagedFolder(path, self._hadoop, self._path(path))


class ManagedFolder:
    """A directory created by this run. These are the only paths the library can delete."""

    def __init__(self, path: str, hadoop_fs, hadoop_path):
        self.path = path
        self._hadoop = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._hadoop.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._hadoop.deleteOnExit(self._hadoop_path)
