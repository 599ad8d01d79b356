"""A classifier of whole texts, which reads them in overlapping windows with :mod:`beatbook.llm.recurrent`.

A word's input is the sum of an embedding of the word and of embeddings of its first and last characters, so unseen
forms of a known stem are recognised. A text scores as its highest window. Labels are of whole texts, so training
too works on each text's highest window, which lets one passage make a long text positive.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from beatbook.llm import recurrent
from beatbook.llm.arrays import factorize_hashes, lengths_to_run_ids, ranges, mix64
from beatbook.llm.frequent import TokenTable, summed
from beatbook.llm.packing import Records, combine_incrementally
from beatbook.llm.sets import TokenSets, build_token_sets
from beatbook.llm.words import (
    NO_PUNCTUATION_TABLE,
    TokenizedTexts,
    chunk_batches,
    read_bytes,
    split_words,
)

WINDOW, STRIDE = 32, 24

_INPUTS, _HIDDEN = 8, 16
# Lengths of the character n-grams that a word begins and ends with, in UTF-8 bytes.
_BEGINNINGS, _ENDINGS = (3, 4, 5, 6, 7, 8), (3, 5)
# Embeddings are learnt for the words and n-grams that tell the labels apart best, and for the commonest.
_TELLING, _COMMONEST = 4096, 128
# The likelihood-ratio statistic that chance exceeds for about one feature in 2,000.
_SIGNIFICANCE_THRESHOLD = 12.0
_WINDOW_BATCH_SIZE = 512
_BATCH_TEXTS = 32
_RATE = 0.01
_EMBEDDING_RATE = 0.03
# Batches hold both labels equally, but a corpus is mostly negative.
_FALSE_POSITIVE_COST = 6


class EncodedTexts(NamedTuple):
    """Some texts as windows of numbered words. Word 0 is the filler, and has no features."""

    windows: np.ndarray
    counts: np.ndarray  # The number of windows of each text.
    features: TokenSets  # The rows of the embeddings that each word is the sum of.


@dataclass(frozen=True)
class WindowClassifier:
    """A fitted model. It takes at most 250 KB, whatever it was fitted on."""

    vocabulary: TokenTable
    embeddings: np.ndarray
    weights: recurrent.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is positive; 0 for one without words."""
        encoded = encode(texts, self.vocabulary)
        logits = self.logits(self.vectors(encoded.features), encoded.windows)
        highest = np.full(len(texts), -np.inf)
        np.maximum.at(highest, lengths_to_run_ids(encoded.counts), logits)
        return np.exp(-np.logaddexp(0, -highest))

    def vectors(self, features: TokenSets) -> np.ndarray:
        return recurrent.scatter_add_rows(
            lengths_to_run_ids(features.sizes),
            self.embeddings[features.tokens],
            len(features.sizes),
        )

    def logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        inputs = recurrent.gate_inputs(self.weights, vectors)
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
        )
        return np.concatenate(
            [recurrent.read(self.weights, inputs, batch).logits for batch in batches]
        )


def fit(
    texts: pa.Array, labels: np.ndarray, *, steps: int, seed: int = 0
) -> WindowClassifier:
    """Train on texts with boolean labels, in batches that hold both labels equally.

    Texts without words are ignored. Without positive texts every score is near 0, and with only those near 1.
    """
    random = np.random.default_rng(seed)
    vocabulary, evidence = _build_vocabulary(texts, labels)
    embeddings = random.normal(0, 0.01, (len(evidence) + 1, _INPUTS)).astype(np.float32)
    # Starting from each feature's own evidence shows the network which window of a long text to learn from.
    embeddings[1:, 0] = evidence
    model = WindowClassifier(
        vocabulary, embeddings, recurrent.init_weights(_INPUTS, _HIDDEN, random)
    )
    for name in ("attention", "output"):
        model.weights[name] += model.weights["input"][:, 2, 0]

    encoded = _concat_encoded(
        [encode(chunk, vocabulary) for chunk in _chunk_texts(texts)]
        or [encode(texts, vocabulary)]
    )
    negative, positive = (
        np.flatnonzero((encoded.counts > 0) & (labels == label))
        for label in (False, True)
    )
    if not (len(negative) and len(positive)):
        model.weights["output"][:] = 0
        model.weights["bias"][:] = 10 if len(positive) else -10
        return model

    optimiser = recurrent.Adam(model.weights)
    for step in range(steps):
        batch = np.concatenate(
            [random.choice(side, _BATCH_TEXTS // 2) for side in (negative, positive)]
        )
        _train_step(model, optimiser, encoded, batch, labels[batch], 1 - step / steps)
    return model


def encode(texts: pa.Array, vocabulary: TokenTable) -> EncodedTexts:
    """Cut texts into windows that cover every word. The last window of a text ends where the text does."""
    words = split_words(texts, NO_PUNCTUATION_TABLE)
    distinct, numbers = factorize_hashes(words.hashes)
    features = _extract_features(words, distinct)
    rows = vocabulary.of(features.tokens)
    known = np.bincount(
        lengths_to_run_ids(features.sizes)[rows > 0] + 1, minlength=len(distinct) + 1
    )

    beyond_first = np.maximum(words.counts - WINDOW, 0)
    counts = (words.counts > 0) + -(-beyond_first // STRIDE)
    text = lengths_to_run_ids(counts)
    starts = (
        np.minimum(ranges(np.zeros_like(counts), counts) * STRIDE, beyond_first[text])
        + words.bounds[text]
    )
    places = starts[:, None] + np.arange(WINDOW)
    windows = np.append(numbers + 1, 0).astype(np.int32).take(places, mode="clip") * (
        places < words.bounds[text + 1, None]
    )
    return EncodedTexts(
        windows, counts, TokenSets(rows[rows > 0], known, np.arange(len(known)))
    )


def _train_step(
    model: WindowClassifier,
    optimiser: recurrent.Adam,
    encoded: EncodedTexts,
    batch: np.ndarray,
    labels: np.ndarray,
    pace: float,
) -> None:
    """One step of gradient descent on the cross-entropy of each text's highest window."""
    counts = encoded.counts[batch]
    windows = encoded.windows[
        ranges((np.cumsum(encoded.counts) - encoded.counts)[batch], counts)
    ]
    words, numbered = np.unique(np.append(0, windows), return_inverse=True)
    windows = numbered[1:].reshape(windows.shape)
    features = encoded.features.take(words)
    vectors = model.vectors(features)
    highest = windows[
        np.lexsort((model.logits(vectors, windows), lengths_to_run_ids(counts)))[
            np.cumsum(counts) - 1
        ]
    ]

    reading = recurrent.read(
        model.weights,
        recurrent.gate_inputs(model.weights, vectors),
        highest,
        for_training=True,
    )
    by_logit = (recurrent.sigmoid(reading.logits) - labels) / len(labels)
    by_logit[~labels] *= _FALSE_POSITIVE_COST
    by_weight, by_vector = recurrent.compute_gradients(
        model.weights, vectors, highest, reading, by_logit
    )
    optimiser.step(by_weight, pace * _RATE)
    by_embedding = recurrent.scatter_add_rows(
        features.tokens,
        by_vector[lengths_to_run_ids(features.sizes)],
        len(model.embeddings),
    )
    model.embeddings[:] -= pace * _EMBEDDING_RATE * by_embedding


def _extract_features(words: TokenizedTexts, chosen: np.ndarray) -> TokenSets:
    """The hashes of some words, each followed by those of its character n-grams."""
    starts = words.starts[chosen]
    lengths = words.lengths[chosen]
    beginnings = [
        mix64(read_bytes(words.data, starts, length)) for length in _BEGINNINGS
    ]
    endings = [
        mix64(~read_bytes(words.data, starts + np.maximum(lengths - length, 0), length))
        for length in _ENDINGS
    ]
    fits = lengths[:, None] >= (0, *_BEGINNINGS, *_ENDINGS)
    return TokenSets(
        np.column_stack([words.hashes[chosen], *beginnings, *endings])[fits],
        fits.sum(axis=1),
        chosen,
    )


def _build_vocabulary(
    texts: pa.Array, labels: np.ndarray
) -> tuple[TokenTable, np.ndarray]:
    """The features that get an embedding, numbered from 1, and how strongly each points to a positive text."""
    everywhere = _document_frequencies(texts)
    positive = _document_frequencies(texts.filter(labels))
    held = TokenTable(positive["token"], positive["count"]).of(everywhere["token"])
    totals = np.array([labels.sum(), (~labels).sum()])[:, None]
    holding = np.stack([held, everywhere["count"] - held])
    table = np.stack([holding, totals - holding]) + 0.1
    expected = (
        table.sum(axis=0) * table.sum(axis=1, keepdims=True) / table.sum(axis=(0, 1))
    )
    statistic = (
        2
        * (table * np.log(table / expected)).sum(axis=(0, 1))
        * (table[0, 0] > expected[0, 0])
    )

    telling = np.argsort(-statistic, kind="stable")[:_TELLING]
    commonest = np.argsort(-everywhere["count"], kind="stable")[:_COMMONEST]
    chosen = np.union1d(
        telling[statistic[telling] >= _SIGNIFICANCE_THRESHOLD], commonest
    )
    purity = held / (everywhere["count"] + 1)
    evidence = purity**4 * (statistic >= _SIGNIFICANCE_THRESHOLD)
    return (
        TokenTable(everywhere["token"][chosen], np.arange(1, len(chosen) + 1)),
        evidence[chosen],
    )


def _document_frequencies(texts: pa.Array) -> Records:
    """The number of texts that hold each feature."""

    def counted(some: pa.Array) -> Records:
        words = split_words(some, NO_PUNCTUATION_TABLE)
        once_each = np.sort(
            factorize_hashes(words.hashes + mix64(words.texts.view(np.uint64)))[0]
        )
        features = _extract_features(words, once_each)
        per_text = np.bincount(
            words.texts[once_each], features.sizes, len(some)
        ).astype(np.int64)
        return dict(
            zip(
                ("token", "count"),
                np.unique(
                    build_token_sets(features.tokens, per_text).tokens,
                    return_counts=True,
                ),
            )
        )

    return combine_incrementally(
        map(counted, _chunk_texts(texts) or [texts]), summed, 1 << 20
    )


def _chunk_texts(texts: pa.Array) -> list[pa.Array]:
    return [
        chunk.column("text")
        for chunk in chunk_batches([pa.record_batch({"text": texts})])
    ]


def _concat_encoded(parts: list[EncodedTexts]) -> EncodedTexts:
    firsts = np.cumsum(
        [0, *(len(part.features.sizes) for part in parts)], dtype=np.int32
    )
    windows = np.concatenate(
        [
            (part.windows + first) * (part.windows > 0)
            for part, first in zip(parts, firsts)
        ]
    )
    features = TokenSets(*map(np.concatenate, zip(*(part.features for part in parts))))
    return EncodedTexts(
        windows, np.concatenate([part.counts for part in parts]), features
    )
