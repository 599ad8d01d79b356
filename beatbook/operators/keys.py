"""Assign surrogate keys in parallel, without sorting, shuffling or moving the rows to a single partition."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from beatbook.functions.literals import array_literal
from beatbook.runtime.scratch import ScratchSpace
from beatbook.runtime.session import default_setting

# monotonically_increasing_id() stores the row index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def with_dense_keys(
    rows: DataFrame, key: str, scratch: ScratchSpace, after: int = 0
) -> DataFrame:
    """Add consecutive surrogate keys starting at ``after + 1``.

    Each partition numbers its own rows, offset by the row counts of the preceding partitions. The rows are
    written to scratch storage first, so that a task retry cannot make the counts and rows inconsistent.
    """
    indexed_df = scratch.store(rows.withColumn(key, monotonically_increasing_id()))
    return _assign_keys_from_offsets(indexed_df, key, after)


@contextmanager
def scan_with_dense_keys(
    rows: DataFrame, key: str, after: int = 0
) -> Iterator[DataFrame]:
    """Like :func:`with_dense_keys` but without the scratch copy, for rows read from files with no shuffle.

    Such rows are partitioned deterministically as long as the file splits stay the same. This context manager
    keeps the splits stable, even if executors are added or removed.
    """
    spark = rows.sparkSession
    with default_setting(
        spark,
        "spark.sql.files.minPartitionNum",
        str(spark.sparkContext.defaultParallelism),
    ):
        yield _assign_keys_from_offsets(
            rows.withColumn(key, monotonically_increasing_id()),
            key,
            after,
            is_copy=False,
        )


def _assign_keys_from_offsets(
    indexed_df: DataFrame, key: str, after: int, is_copy: bool = True
) -> DataFrame:
    partition_id = shiftright(key, _ROW_INDEX_BITS).cast("int")
    row_index = col(key) % (1 << _ROW_INDEX_BITS)
    if is_copy and len(indexed_df.inputFiles()) <= 1:
        return indexed_df.withColumn(key, row_index + (after + 1))
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    offset = array_literal(offsets, "bigint")[partition_id]
    return indexed_df.withColumn(key, offset + row_index)
