"""A packed shuffle for records that are much smaller than a Spark row.

A corpus has about as many shingles or postings as words, so shuffling one row each would be dominated by Spark's
per-row overhead. Instead, each task sorts its records by bucket and sends each bucket's as one row of packed arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beatbook.llm.arrays import (
    group_batches_by_key,
    is_run_start,
    get_bytes_and_offsets,
)
from beatbook.runtime.session import get_shuffle_partitions

Records = dict[str, np.ndarray]


def bucket_count(
    spark: SparkSession, num_records: float, records_per_bucket: int
) -> int:
    """Return enough buckets to hold at most about ``records_per_bucket`` each and keep every shuffle task busy."""
    return max(
        math.ceil(num_records / records_per_bucket), 2 * get_shuffle_partitions(spark)
    )


def exchange(
    df: DataFrame,
    record_dtypes: Mapping[str, str],
    scatter: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, Records]]],
    gather: Callable[
        [Iterator[Records]], Iterable[Mapping[str, np.ndarray | pa.Array]]
    ],
    schema: str,
) -> DataFrame:
    """Shuffle records by bucket.

    ``scatter`` maps a partition's rows to bucket IDs and records with the fields and NumPy types in ``record_dtypes``.
    ``gather`` receives one bucket's records in batches and yields batches of columns matching ``schema``.

    A retried task must send the same records to each bucket. If they depend on row order, sort the input first.
    """
    dtypes = {name: np.dtype(dtype) for name, dtype in record_dtypes.items()}

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack(bucket_ids, records, dtypes)
            for bucket_ids, records in scatter(batches)
            if len(bucket_ids)
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_batches in group_batches_by_key(batches, "bucket"):
            yield from map(
                pa.record_batch,
                gather(_unpack(batch, dtypes) for batch in bucket_batches),
            )

    packed = df.mapInArrow(
        map_partition,
        ", ".join(["bucket int", *(f"{name} binary" for name in record_dtypes)]),
    )
    return (
        packed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(reduce_partition, schema)
    )


def concatenate(batches: Iterable[Records]) -> Records:
    batches = list(batches)
    if len(batches) == 1:
        return dict(batches[0])
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def select(records: Records, indices: np.ndarray) -> Records:
    """Return the records at the given indices."""
    return {name: np.take(values, indices, axis=0) for name, values in records.items()}


def rebatch(batches: Iterable[Records], batch_size: int) -> Iterator[Records]:
    """Merge batches to about ``batch_size`` records each, so a skewed bucket is never fully loaded into memory."""
    buffered, count = [], 0
    for batch in batches:
        buffered.append(batch)
        count += len(next(iter(batch.values())))
        if count >= batch_size:
            yield _concatenate_and_clear(buffered)
            count = 0
    if buffered:
        yield _concatenate_and_clear(buffered)


def combine_incrementally(
    batches: Iterable[Records], combine: Callable[[Records], Records], batch_size: int
) -> Records:
    """Reduce all batches with ``combine``, applied every ``batch_size`` records so duplicates don't fill memory."""
    acc = []
    for batch in rebatch(batches, batch_size):
        acc = [combine(concatenate([*acc, batch]))]
    return acc[0]


def _concatenate_and_clear(batches: list[Records]) -> Records:
    records = concatenate(batches)
    batches.clear()
    return records


def _pack(
    bucket_ids: np.ndarray, records: Records, dtypes: Mapping[str, np.dtype]
) -> pa.RecordBatch:
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max()))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    columns = {"bucket": bucket_ids[order[bucket_starts]].astype(np.int32)}
    for name, dtype in dtypes.items():
        values = np.take(records[name].astype(dtype.base, copy=False), order, axis=0)
        offsets = (np.append(bucket_starts, len(order)) * dtype.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers)
    return pa.record_batch(columns)


def _unpack(batch: pa.RecordBatch, dtypes: Mapping[str, np.dtype]) -> Records:
    return {
        name: np.frombuffer(get_bytes_and_offsets(batch.column(name))[0], dtype)
        for name, dtype in dtypes.items()
    }
