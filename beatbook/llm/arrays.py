"""NumPy helpers that tasks apply to one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit hashes.

    Packs each index into the low bits of its hash and sorts the values, which is much faster than ``np.argsort``.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    reordered = hashes[order]
    return (
        order[np.argsort(reordered, kind="stable")]
        if (reordered[1:] < reordered[:-1]).any()
        else order
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row, including the first row."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def run_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, sorted by hash, and each element's integer code."""
    order = argsort_hashes(hashes)
    is_first = is_run_start(hashes[order])
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return order[is_first], codes


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split consecutive items into slices whose total size exceeds ``limit`` by less than one item."""
    starts = np.flatnonzero(
        is_run_start((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def get_bytes_and_offsets(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the bytes of a binary or string array, and each value's start offset plus the final end offset."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches sorted by ``key`` into one lazy iterator per value, without buffering a group in memory."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch.column(key)).run_ends.to_pylist()]
            ):
                yield batch.slice(start, end - start)

    return (
        group
        for _, group in groupby(iter_runs(), lambda run: run.column(key)[0].as_py())
    )
