"""Hashed token sets, and the size and overlap bounds implied by a Jaccard similarity threshold.

Tokens and whole sets are identified by 64-bit hashes, so any given pair collides with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, lit

from beatbook.llm.arrays import (
    argsort_hashes,
    is_run_start,
    lengths_to_run_ids,
    ranges,
    mix64,
)
from beatbook.llm.corpus import DOC_KEY_COLUMNS, texts
from beatbook.llm.frequent import summed
from beatbook.llm.packing import Records, concatenate
from beatbook.llm.words import chunk_batches
from beatbook.runtime.scratch import ScratchSpace

_SET_COLUMNS = (*DOC_KEY_COLUMNS, "number", "digest", "size")
_COUNT_COLUMNS = ("token", "count")
_MAX_BUFFERED_COUNTS = 2 << 20


class TokenSets(NamedTuple):
    """A batch of non-empty token sets, stored contiguously in one flat array."""

    tokens: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray  # The index of each set's source row.

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @property
    def digests(self) -> np.ndarray:
        return mix64(np.add.reduceat(self.tokens, self.starts))

    def take(self, indices: np.ndarray) -> TokenSets:
        sizes = self.sizes[indices]
        return self._make(
            (
                self.tokens[ranges(self.starts[indices], sizes)],
                sizes,
                self.rows[indices],
            )
        )

    def without_copies(self) -> TokenSets:
        """Deduplicate the sets, keeping the first occurrence of each."""
        is_first = np.zeros(len(self.sizes), bool)
        is_first[np.unique(self.digests, return_index=True)[1]] = True
        return self._make(
            (
                self.tokens[np.repeat(is_first, self.sizes)],
                self.sizes[is_first],
                self.rows[is_first],
            )
        )

    def as_lists(self) -> pa.Array:
        offsets = np.append(self.starts, len(self.tokens)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.tokens.view(np.int64))


def from_lists(lists: pa.Array) -> TokenSets:
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    return TokenSets(
        lists.flatten().to_numpy().view(np.uint64), sizes, np.arange(len(sizes))
    )


def build_token_sets(tokens: np.ndarray, counts: np.ndarray) -> TokenSets:
    """Build a set of distinct tokens per row, where row i has the next ``counts[i]`` tokens. Empty rows are skipped."""
    row_ids = lengths_to_run_ids(counts)
    order = argsort_hashes(tokens)
    duplicates = order[~is_run_start(tokens[order], row_ids[order])]
    sizes = counts - np.bincount(row_ids[duplicates], minlength=len(counts))
    return TokenSets(
        np.delete(tokens, duplicates), sizes[sizes > 0], np.flatnonzero(sizes)
    )


# Splits texts into token sets. Returns the sets, each set's source text index, and its number within that text.
Splitter = Callable[[pa.Array], tuple[TokenSets, np.ndarray, np.ndarray]]


def compute_set_stats(
    docs: DataFrame, splitter: Splitter, scratch: ScratchSpace, min_count: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Compute set metadata (``doc, variant, number, digest, size``) and token counts (``token, count``) in one pass.

    The counts are partial aggregates over the distinct sets in each chunk of text. A chunk emits only the tokens
    that occur in at least ``min_count`` of those sets.
    """

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunk_batches(batches):
            sets, text_idx, set_numbers = splitter(chunk.column("text"))
            doc_keys = {
                name: chunk.column(name).to_numpy()[text_idx]
                for name in DOC_KEY_COLUMNS
            }
            yield _to_stats_batch(
                {
                    **doc_keys,
                    "number": set_numbers,
                    "digest": sets.digests,
                    "size": sets.sizes,
                }
            )
            tokens, counts = np.unique(sets.without_copies().tokens, return_counts=True)
            buffer.append(
                {
                    "token": tokens[counts >= min_count],
                    "count": counts[counts >= min_count],
                }
            )
            if sum(len(partial["token"]) for partial in buffer) >= _MAX_BUFFERED_COUNTS:
                yield _to_stats_batch(summed(concatenate(buffer)))
                buffer = []
        if buffer:
            yield _to_stats_batch(summed(concatenate(buffer)))

    schema = ", ".join(f"{name} bigint" for name in (*_SET_COLUMNS, *_COUNT_COLUMNS))
    stats = scratch.materialise(texts(docs).mapInArrow(compute_partition_stats, schema))
    return stats.select(*_SET_COLUMNS).filter("size > 0"), stats.select(
        *_COUNT_COLUMNS
    ).filter("count > 0")


class JaccardThreshold:
    """A minimum Jaccard similarity, stored as a fraction so rounding cannot drop a pair exactly at the threshold.

    Sizes and overlaps may be numpy arrays or Spark columns.
    """

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError(
                f"A similarity threshold lies above 0 and up to 1, not at {similarity}"
            )
        self.part, self.whole = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def is_met(self, overlap, size, other_size):
        """Return whether two sets of these sizes that share ``overlap`` tokens meet the threshold."""
        return overlap * (self.whole + self.part) >= (size + other_size) * self.part

    def spare(self, size):
        """Return the maximum number of a set's tokens that can be missing from a similar set."""
        return _integer_divide(size * (self.whole - self.part), self.whole)

    def allows_difference(self, difference, total_size):
        """Return whether two sets with this combined size and symmetric difference size meet the threshold."""
        return difference * (self.whole + self.part) <= total_size * (
            self.whole - self.part
        )

    def largest_partner(self, size, overlap):
        """Return the maximum size of a set that is similar to one of ``size``, given ``overlap`` shared tokens."""
        return _integer_divide(overlap * (self.whole + self.part), self.part) - size


def _to_stats_batch(columns: Records) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))), pa.int64())
    names = (*_SET_COLUMNS, *_COUNT_COLUMNS)
    return pa.record_batch(
        {
            name: columns[name].view(np.int64) if name in columns else nulls
            for name in names
        }
    )


def _integer_divide(dividend, divisor: int):
    return (
        call_function("div", dividend, lit(divisor))
        if isinstance(dividend, Column)
        else dividend // divisor
    )
