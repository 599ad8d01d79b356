"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance. Every job produces the same rows with Spark's defaults.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark retains completed query plans in memory even with the UI disabled, and a load runs hundreds of queries.
    "spark.sql.ui.retainedExecutions": "50",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of rows a task can sort or aggregate in memory. The sizes below approximate that many rows when compressed.
_ROWS_PER_TASK = 500_000
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_default_ref_counts: dict[tuple[SparkSession, str], int] = {}
_defaults_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("beatbook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly.

    The setting is reference-counted across threads and unset when the last context exits.
    """
    key = (spark, name)
    with _defaults_lock:
        use_default = key in _default_ref_counts or spark.conf.get(name, None) is None
        if use_default:
            spark.conf.set(name, value)
            _default_ref_counts[key] = _default_ref_counts.get(key, 0) + 1
    try:
        yield
    finally:
        if use_default:
            with _defaults_lock:
                _default_ref_counts[key] -= 1
                if not _default_ref_counts[key]:
                    del _default_ref_counts[key]
                    spark.conf.unset(name)


@contextmanager
def tasks_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Scale the partition count with the row count within this context, so tasks stay small enough not to spill.

    Settings configured explicitly on the session are not overridden.
    """
    with ExitStack() as stack:
        if rows > _ROWS_PER_TASK:
            num_partitions = max(get_shuffle_partitions(spark), rows // _ROWS_PER_TASK)
            for name, value in {
                **_PARTITION_SIZE_SETTINGS,
                _INITIAL_PARTITIONS_SETTING: str(num_partitions),
            }.items():
                stack.enter_context(default_setting(spark, name, value))
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that reading them needs no Spark job."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs concurrently so they share the cluster instead of queueing, and return their results in order.

    All jobs run to completion before the first exception, if any, is raised.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item using :func:`run_concurrently`."""
    return run_concurrently(spark, *[partial(job, item) for item in items])
