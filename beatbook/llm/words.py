"""Vectorised word tokenization and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatbook.llm.arrays import (
    GOLDEN_RATIO_64,
    blocks,
    lengths_to_run_ids,
    mix64,
    get_bytes_and_offsets,
)

# Bytes of text that a task processes at a time. A longer text is never split and gets a chunk of its own.
CHUNK_BYTES = 2 << 20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_WORD_BYTES = 64


def _build_translation_table(separators: Iterable[int], *, fold_case: bool) -> bytes:
    """Build a translation table for UTF-8 bytes that maps every separator to a space."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table.lower() if fold_case else table)


CASE_SENSITIVE_TABLE = _build_translation_table(b" \t\n\v\f\r", fold_case=False)
LOWER_CASE_TABLE = _build_translation_table(b" \t\n\v\f\r", fold_case=True)
NO_PUNCTUATION_TABLE = _build_translation_table(
    (code for code in range(128) if not chr(code).isalnum()), fold_case=True
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order."""

    data: np.ndarray  # The translated bytes, with a space before and after each text.
    starts: np.ndarray  # The byte offset of each word in ``data``.
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: (
        np.ndarray
    )  # The index of each text's first word, followed by the total word count.

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_run_ids(self.counts)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``CHUNK_BYTES`` of text to bound per-task memory usage."""
    for batch in batches:
        for block in blocks(
            pc.binary_length(batch.column(column)).to_numpy() + 1, CHUNK_BYTES
        ):
            yield batch[block]


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split texts into words and hash each word. The texts must not be null."""
    raw, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(
        b"".join((b" ", raw, b" " * 8)).translate(translation_table), np.uint8
    )
    in_word = data != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]
    return TokenizedTexts(
        data,
        starts,
        lengths,
        _word_hashes(data, starts, lengths),
        np.searchsorted(starts, offsets + 1),
    )


def read_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word n-gram starting at each word. N-grams that run past the end of a text are invalid."""
    ngrams = hashes.copy()
    for step in range(1, min(length, len(hashes))):
        ngrams *= GOLDEN_RATIO_64
        ngrams[:-step] += hashes[step:]
    return mix64(ngrams)


def _word_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = mix64(
        read_bytes(data, starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_words = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
        remaining_bytes = lengths[long_words] - offset
        hashes[long_words] = mix64(
            hashes[long_words]
            ^ read_bytes(data, starts[long_words] + offset, remaining_bytes)
        )
        long_words = long_words[remaining_bytes > 8]
    for word in long_words:
        digest = hashlib.blake2b(
            data[starts[word] : starts[word] + lengths[word]], digest_size=8
        ).digest()
        hashes[word] = int.from_bytes(digest)
    return hashes
