"""Exact substring deduplication: remove passages that occur earlier in the corpus, using seed-and-extend.

1. **Winnow.** In each window, the half-window word n-gram with the lowest hash is selected as the anchor (Schleimer,
   Wilkerson and Aiken, "Winnowing", 2003). Identical windows select the same anchor, so every repeat contains one.
2. **Seed.** Documents are joined on their anchors. An anchor that occurs more than once is a seed.
3. **Extend.** Each occurrence of a seed is compared word by word, left and right, with the earliest occurrence.
   Occurrences that diverge from it at the same word are then compared with the earliest in their subgroup, and so
   on. This finds every earlier match without generating all pairs.
4. **Merge.** Matches at least one window long are kept, and those of adjacent seeds are merged into maximal repeats.

Very frequent passages do not cause task skew: each task first extends its own occurrences locally, and common
anchors are expanded to full windows, which separates occurrences with different contexts. The remaining occurrences
are processed in batches of bounded size.

Words are case-sensitive tokens delimited by ASCII whitespace. They are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    octet_length,
    size,
    sort_array,
    when,
)

from beatbook.llm.arrays import (
    GOLDEN_RATIO_64,
    blocks,
    factorize_hashes,
    argsort_hashes,
    is_run_start,
    lengths_to_run_ids,
    ranges,
    run_lengths,
    mix64,
)
from beatbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    texts,
    text_or_empty,
    add_finding_columns,
    working_steps,
)
from beatbook.llm.frequent import TokenTable, find_frequent_tokens
from beatbook.llm.packing import (
    Records,
    bucket_count,
    concatenate,
    exchange,
    rebatch,
    select,
)
from beatbook.llm.spans import (
    count_covered_words,
    merge_spans,
    spans_or_empty,
    remove_spans,
    extract_words,
)
from beatbook.llm.words import (
    CASE_SENSITIVE_TABLE,
    TokenizedTexts,
    chunk_batches,
    ngram_hashes,
    split_words,
)
from beatbook.operators.joins import union_all
from beatbook.runtime.scratch import materialise

WINDOW = 20
COMMON_ANCHOR = 1024

_BYTES_PER_WORD = 5
_ANCHORS_PER_BUCKET = 1 << 20
_SEED_WORDS_PER_BUCKET = 1 << 21
# Seeds are split by anchor into this many slices, which are extended sequentially to reduce peak disk usage.
_SLICES = 2
_PLACE = {"doc": "i8", "variant": "i8", "at": "i4"}


def mark_repeats(
    docs: DataFrame, *, window: int = WINDOW, common_anchor: int = COMMON_ANCHOR
) -> DataFrame:
    """Add ``n_words``, ``repeats`` (maximal repeated word spans) and ``n_repeated`` (the word count of those spans).

    A word is repeated if it is part of ``window`` consecutive words that also start earlier in the input, either in
    an earlier document or earlier in the same one. ``common_anchor`` is the occurrence count at which an anchor is
    expanded to full windows; it does not affect the result.

    Null texts, empty texts and texts shorter than a window have no repeats. Duplicate rows are treated as one
    document and do not count as repeats of each other. Empty input returns an empty result.
    """
    if window < 2:
        raise ValueError("A window has at least two words")

    def build_repeat_columns(findings: Column) -> dict[str, Column]:
        return {
            "n_words": size(extract_words(text_or_empty())).cast("bigint"),
            "repeats": spans_or_empty(findings.spans),
            "n_repeated": count_covered_words(findings.spans),
        }

    with working_steps(docs.sparkSession) as scratch:
        seeds = scratch.materialise(_find_seeds(texts(docs), window))
        common = find_frequent_tokens(
            seeds.filter(col("count") >= common_anchor), common_anchor, scratch
        )
        slices = [
            scratch.materialise(
                _extend_seeds(
                    _join_seeds(docs, seeds, part),
                    window,
                    common,
                    seeds.count() // _SLICES,
                )
            )
            for part in range(_SLICES)
        ]
        matches = union_all(slices).repartition(*DOC_KEY_COLUMNS).distinct()
        spans = merge_spans(collect_list("start"), collect_list("end")).alias("spans")
        return add_finding_columns(
            docs,
            materialise(matches.groupBy(*DOC_KEY_COLUMNS).agg(spans)),
            build_repeat_columns,
        )


def remove_repeats(docs: DataFrame, *, window: int = WINDOW) -> DataFrame:
    """Run :func:`mark_repeats` and remove the repeats from ``text``, preserving other whitespace and nulls."""
    repeats = when(col("n_repeated") > 0, col("repeats"))
    return mark_repeats(docs, window=window).withColumn(
        "text", remove_spans(col("text"), repeats)
    )


def winnow(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's leftmost minimum-hash n-gram, deduplicated by position."""
    ngrams = ngram_hashes(words.hashes, window - _anchor_margin(window))
    starts = ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    min_hashes = ngrams.copy()
    offset = np.zeros(len(ngrams), np.int32)
    for step in range(1, min(_anchor_margin(window) + 1, len(ngrams))):
        np.maximum(
            offset[:-step],
            (ngrams[step:] < min_hashes[:-step]) * np.int32(step),
            out=offset[:-step],
        )
        np.minimum(min_hashes[:-step], ngrams[step:], out=min_hashes[:-step])
    positions = starts + offset[starts]
    positions = positions[is_run_start(positions)]
    # Rehash, because the minimum hashes are no longer uniformly distributed.
    return positions, mix64(ngrams[positions])


def _anchor_margin(window: int) -> int:
    """Return the number of words in a window that are outside its anchor."""
    return window // 2


def _places(chunk: pa.RecordBatch, text: np.ndarray, at: np.ndarray) -> Records:
    return {
        **{name: chunk.column(name).to_numpy()[text] for name in DOC_KEY_COLUMNS},
        "at": at,
    }


def _round_robin_key(records: Records) -> np.ndarray:
    """Return a uniformly distributed partition key for records that do not need to be co-located."""
    return mix64(
        records["doc"].view(np.uint64) * GOLDEN_RATIO_64
        + (records["variant"] + records["at"]).view(np.uint64)
    )


def _find_seeds(documents: DataFrame, window: int) -> DataFrame:
    """Locate anchors that occur more than once. One row per anchor carries its ``token`` and total ``count``."""
    estimated_words = (
        documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD
    num_buckets = np.uint64(
        bucket_count(
            documents.sparkSession,
            2 * estimated_words / (_anchor_margin(window) + 2),
            _ANCHORS_PER_BUCKET,
        )
    )

    def scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Records]]:
        for chunk in chunk_batches(batches):
            words = split_words(chunk.column("text"), CASE_SENSITIVE_TABLE)
            positions, tokens = winnow(words, window)
            text_ids = words.texts[positions]
            # An anchor's first occurrence in the chunk carries its count. The rest are known seeds and get a count of 0.
            first_indices, codes = factorize_hashes(tokens)
            counts = np.bincount(first_indices[codes], minlength=len(tokens))
            anchors = {
                **_places(chunk, text_ids, positions - words.bounds[text_ids]),
                "token": tokens,
                "count": counts,
            }
            yield np.where(
                counts > 0, tokens, _round_robin_key(anchors)
            ) % num_buckets, anchors

    def gather(batches: Iterator[Records]) -> Iterator[Records]:
        representatives = []
        for batch in rebatch(batches, 2 * _ANCHORS_PER_BUCKET):
            tokens = batch["token"].view(np.int64)
            anchors = concatenate(
                [
                    *representatives,
                    {**batch, "token": tokens, "part": (tokens >> 32) % _SLICES},
                ]
            )
            first_indices, codes = factorize_hashes(anchors["token"].view(np.uint64))
            representatives = [
                {
                    **select(anchors, first_indices),
                    "count": np.bincount(codes, anchors["count"]).astype(np.int64),
                }
            ]
            duplicates = np.delete(np.arange(len(codes)), first_indices)
            yield {
                **select(anchors, duplicates),
                "token": np.zeros_like(duplicates),
                "count": np.zeros_like(duplicates),
            }
        yield select(
            representatives[0], np.flatnonzero(representatives[0]["count"] != 1)
        )

    schema = (
        "doc bigint, variant bigint, at int, token bigint, count bigint, part bigint"
    )
    # The choice of representative depends on row order, so sort to keep task retries deterministic.
    sorted_docs = documents.sortWithinPartitions(*DOC_KEY_COLUMNS)
    return exchange(
        sorted_docs, {**_PLACE, "token": "u8", "count": "i4"}, scatter, gather, schema
    )


def _join_seeds(docs: DataFrame, seeds: DataFrame, part: int) -> DataFrame:
    """Return the texts that have ``seeds`` in slice ``part``, along with the positions of those seeds."""
    slice_seeds = seeds.filter(col("part") == part).repartition(*DOC_KEY_COLUMNS)
    return texts(docs).join(
        slice_seeds.groupBy(*DOC_KEY_COLUMNS).agg(collect_set("at").alias("seeds")),
        list(DOC_KEY_COLUMNS),
    )


def _extend_seeds(
    seeded_docs: DataFrame, window: int, common: TokenTable, num_seeds: int
) -> DataFrame:
    """Return the ``start, end`` word spans around each document's ``seeds`` that match an earlier passage."""
    reach = _anchor_margin(window)
    num_buckets = np.uint64(
        bucket_count(
            seeded_docs.sparkSession, num_seeds * window, _SEED_WORDS_PER_BUCKET
        )
    )

    def scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Records]]:
        for chunk in chunk_batches(batches):
            for occurrences in _iter_seed_occurrences(chunk, window, common):
                is_resolved = _is_fully_matched(
                    occurrences, *extend(occurrences, reach)
                )
                occurrences["left"][is_resolved] = occurrences["right"][is_resolved] = 0
                keys = np.where(
                    is_resolved, _round_robin_key(occurrences), occurrences["token"]
                )
                yield keys % num_buckets, {**occurrences, "is_settled": is_resolved}

    def build_spans(
        occurrences: Records, rows: np.ndarray, fewest: np.ndarray, most: np.ndarray
    ) -> Records:
        locations = select({name: occurrences[name] for name in _PLACE}, rows)
        positions = locations.pop("at")
        return {
            **locations,
            "start": (positions - most).astype(np.int32),
            "end": (positions - fewest + window).astype(np.int32),
        }

    def gather(batches: Iterator[Records]) -> Iterator[Records]:
        pending = []
        for batch in rebatch(batches, 2 * _SEED_WORDS_PER_BUCKET // window):
            resolved_rows = np.flatnonzero(batch["is_settled"])
            yield build_spans(
                batch,
                resolved_rows,
                batch["fewest"][resolved_rows],
                batch["most"][resolved_rows],
            )
            occurrences = concatenate(
                [*pending, select(batch, np.flatnonzero(~batch["is_settled"]))]
            )
            matches = extend(occurrences, reach)
            yield build_spans(occurrences, *matches)
            pending = [
                select(
                    occurrences,
                    np.flatnonzero(~_is_fully_matched(occurrences, *matches)),
                )
            ]

    context_fields = dict.fromkeys(("left", "right"), f"({reach},)u8")
    layout = {
        **_PLACE,
        "token": "u8",
        "fewest": "i4",
        "most": "i4",
        **context_fields,
        "is_settled": "?",
    }
    # Which occurrences a task resolves locally depends on their order, so sort to keep task retries deterministic.
    sorted_docs = seeded_docs.withColumn(
        "seeds", sort_array("seeds")
    ).sortWithinPartitions(*DOC_KEY_COLUMNS)
    return exchange(
        sorted_docs,
        layout,
        scatter,
        gather,
        "doc bigint, variant bigint, start int, end int",
    )


def _is_fully_matched(
    occurrences: Records, matched_rows: np.ndarray, fewest: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Return a mask of the occurrences whose windows all have a match.

    Anything that matches such an occurrence also matches an earlier one, so its context words can be discarded.
    """
    matched_window_counts = np.bincount(
        matched_rows, most - fewest + 1, len(occurrences["at"])
    )
    return matched_window_counts == occurrences["most"] - occurrences["fewest"] + 1


def _iter_seed_occurrences(
    chunk: pa.RecordBatch, window: int, common: TokenTable
) -> Iterator[Records]:
    """Yield the chunk's seeds in bounded batches, with their ``left`` and ``right`` context words, nearest first.

    Each occurrence represents the windows that start between ``fewest`` and ``most`` words before its anchor.
    """
    reach = _anchor_margin(window)
    words = split_words(chunk.column("text"), CASE_SENSITIVE_TABLE)
    seeds = chunk.column("seeds")
    text_ids = lengths_to_run_ids(seeds.value_lengths().to_numpy())
    offsets = seeds.flatten().to_numpy().astype(np.int64)
    positions = words.bounds[text_ids] + offsets
    tokens = mix64(ngram_hashes(words.hashes, window - reach)[positions])
    window_hashes = ngram_hashes(words.hashes, window)
    fewest = np.maximum(offsets + window - words.counts[text_ids], 0)
    most = np.minimum(offsets, reach)
    is_common = common.of(tokens) > 0
    num_copies = np.where(is_common, most - fewest + 1, 1)

    def get_context_hashes(seed_ids: np.ndarray, steps: np.ndarray) -> np.ndarray:
        in_bounds = (offsets[seed_ids, None] + steps >= 0) & (
            offsets[seed_ids, None] + steps < words.counts[text_ids[seed_ids], None]
        )
        return (
            words.hashes.take(positions[seed_ids, None] + steps, mode="clip")
            * in_bounds
        )

    for block in blocks(num_copies * window, _SEED_WORDS_PER_BUCKET):
        seed_ids, words_before = block.start + lengths_to_run_ids(
            num_copies[block]
        ), ranges(fewest[block], num_copies[block])
        window_tokens = mix64(
            window_hashes[positions[seed_ids] - words_before]
            + words_before.view(np.uint64)
        )
        yield {
            **_places(chunk, text_ids[seed_ids], offsets[seed_ids]),
            "token": np.where(is_common[seed_ids], window_tokens, tokens[seed_ids]),
            "fewest": words_before,
            "most": np.where(is_common[seed_ids], words_before, most[seed_ids]),
            "left": get_context_hashes(seed_ids, -1 - np.arange(reach)),
            "right": get_context_hashes(seed_ids, np.arange(window - reach, window)),
        }


def extend(
    occurrences: Records, reach: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the occurrences that match earlier ones, with each match's window range. No window is returned twice.

    A window that does not match its group's earliest occurrence contains a word where the two diverge. Anything it
    does match must diverge at the same position, with the same word. The context shared by a group therefore grows
    with every pass, and there are at most ``reach + 1`` passes.
    """
    location_columns = [occurrences[name] for name in _PLACE]
    location_order = np.lexsort(location_columns[::-1])
    rank = np.empty_like(location_order)
    rank[location_order] = np.cumsum(
        is_run_start(*(column[location_order] for column in location_columns))
    )
    unmatched = {
        "row": np.arange(len(rank)),
        **{name: occurrences[name] for name in ("token", "fewest", "most")},
    }
    matches = [select(unmatched, location_order[:0])]

    while len(unmatched["row"]):
        order = np.argsort(rank[unmatched["row"]])
        unmatched = select(unmatched, order[argsort_hashes(unmatched["token"][order])])
        earliest = unmatched["row"][np.repeat(*run_lengths(unmatched["token"]))]
        later = np.flatnonzero(rank[unmatched["row"]] > rank[earliest])
        pairs = select(unmatched, later)
        earliest = earliest[later]
        left_length, left_word = _common_prefix_lengths(
            occurrences["left"][pairs["row"]], occurrences["left"][earliest]
        )
        right_length, right_word = _common_prefix_lengths(
            occurrences["right"][pairs["row"]], occurrences["right"][earliest]
        )
        matches.append(_clip_to_window_range(pairs, reach - right_length, left_length))
        left_mismatches = {
            **pairs,
            "token": mix64(
                mix64(pairs["token"] + left_length.view(np.uint64)) + left_word
            ),
        }
        right_mismatches = {
            **pairs,
            "token": mix64(
                mix64(pairs["token"] + ~right_length.view(np.uint64)) + right_word
            ),
        }
        unmatched = concatenate(
            [
                _clip_to_window_range(left_mismatches, left_length + 1, reach),
                _clip_to_window_range(
                    right_mismatches,
                    0,
                    np.minimum(left_length, reach - right_length - 1),
                ),
            ]
        )
    all_matches = concatenate(matches)
    return all_matches["row"], all_matches["fewest"], all_matches["most"]


def _common_prefix_lengths(
    words: np.ndarray, other_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common prefix length of each pair of rows, and the entry of ``words`` at the first mismatch."""
    is_mismatch = words != other_words
    first_mismatch = is_mismatch.argmax(axis=1)
    return (
        np.where(is_mismatch.any(axis=1), first_mismatch, words.shape[1]),
        words[np.arange(len(words)), first_mismatch],
    )


def _clip_to_window_range(
    records: Records, fewest: np.ndarray | int, most: np.ndarray | int
) -> Records:
    """Clip each record's window range to ``[fewest, most]`` and drop records whose range becomes empty."""
    clipped = {
        **records,
        "fewest": np.maximum(records["fewest"], fewest),
        "most": np.minimum(records["most"], most),
    }
    return select(clipped, np.flatnonzero(clipped["fewest"] <= clipped["most"]))
