"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result written there survives the loss of any executor, has no lineage to recompute, and has a size that
Spark knows when it plans the next join.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from beatbook.errors import BeatbookError
from beatbook.runtime.files import FileSystem, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet options for full tables. Zstandard's fastest level gives much smaller files than Spark's default codec.
# Parquet v2 delta-encodes integers, so sorted ids and keys take almost no space.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise BeatbookError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="beatbook-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this Spark application's subdirectory of the shared directory. It is deleted on application exit."""
    with _lock:
        shared_dir = get_shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, shared_dir)
        if cache_key not in _application_folders:
            folder = FileSystem(spark, shared_dir).new_folder(
                shared_dir.rstrip("/"), "beatbook"
            )
            folder.remove_at_exit()
            _application_folders[cache_key] = folder.path
        return _application_folders[cache_key]


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up on application exit."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so it can be reused without recomputation."""
    return _write_and_read(rows, new_temp_path(rows.sparkSession, "rows"))


class ScratchSpace:
    """Context manager that stores intermediate results and deletes them when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[ManagedFolder] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Call :meth:`materialise` with ``COMPACT_PARQUET_OPTIONS``, for large or wide DataFrames."""
        return self.materialise(rows, **COMPACT_PARQUET_OPTIONS)

    def materialise(self, rows: DataFrame, **options: str) -> DataFrame:
        """Write the DataFrame with the given Parquet options and read it back, so it is computed only once."""
        parent = get_application_folder(self._spark)
        folder = FileSystem(self._spark, parent).new_folder(parent, "scratch")
        self._folders.append(folder)
        return _write_and_read(rows, f"{folder.path}/rows", **options)


def _write_and_read(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
