"""Line-level near-duplicate removal using an exact set-similarity join.

Each line is treated as a set of words: runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z
lowercased. A line is removed if its Jaccard similarity to any earlier input line, kept or not, meets the threshold.

1. Count word frequencies and deduplicate lines with identical word sets, keeping the first occurrence.
2. Sort each line's words rarest first and emit a posting for each word in its prefix. Two postings of the same word
   are a candidate pair if they pass the length and positional filters (Xiao, Wang, Lin and Yu, "Efficient similarity
   joins for near duplicate detection", 2008) and the bitmap filter (Sandes, Teodoro and Melo, "Bitmap filter",
   2020). None of the filters produces false negatives.
3. Fetch only the candidate lines and group them into cells (see :mod:`beatbook.llm.cells`). Each line is verified
   against earlier ones until its first match, so a cluster of near duplicates never expands into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    length,
    lit,
    sequence,
    split,
    struct,
    transform,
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
)
from beatbook.llm.cells import BLOCK_TOKENS, CandidateGroups
from beatbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    temp_column_name,
    texts,
    add_finding_columns,
    working_steps,
)
from beatbook.llm.frequent import TokenTable, find_frequent_tokens
from beatbook.llm.packing import (
    Records,
    bucket_count,
    combine_incrementally,
    exchange,
    select,
)
from beatbook.llm.sets import (
    JaccardThreshold,
    TokenSets,
    from_lists,
    compute_set_stats,
    build_token_sets,
)
from beatbook.llm.spans import evaluate_once
from beatbook.llm.words import NO_PUNCTUATION_TABLE, chunk_batches, split_words
from beatbook.operators.joins import join_lookup
from beatbook.runtime.scratch import ScratchSpace, materialise

SIMILARITY_THRESHOLD = 0.75
POSTINGS_PER_BUCKET = 1 << 19

_LINE_KEY_COLUMNS = (*DOC_KEY_COLUMNS, "number")
_WORD_CHARACTER = r"[A-Za-z0-9]|\P{ASCII}"
# Words that occur in fewer lines than this are treated as equally rare.
_RARE_WORD_THRESHOLD = 8
# A 128-bit bitmap stays selective for sets of up to about this size.
_SUBSET_WORDS = 96
_PAIR_BATCH_SIZE = 1 << 16
_POSTING_DTYPES = {
    "word": "u4",
    "size": "i4",
    "reach": "i4",
    "low": "u8",
    "high": "u8",
    "digest": "u8",
    "is_common": "?",
}


def remove_similar_lines(
    docs: DataFrame,
    *,
    similarity: float = SIMILARITY_THRESHOLD,
    postings_per_bucket: int = POSTINGS_PER_BUCKET,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add ``n_lines`` and ``n_removed``, keeping every row of ``docs``.

    Lines are split on line feeds and ordered by document, then by position. Lines without words are always kept.
    Null text stays null and has zero lines; text with every line removed becomes empty. The similarity threshold is
    inclusive. Duplicate rows count as one document and do not remove each other's lines. Empty input returns an
    empty result. The bucket and block sizes limit memory use and do not affect the result.
    """

    def build_columns(findings: Column) -> dict[str, Column]:
        return {
            "text": _text_without_removed_lines(findings),
            "n_lines": coalesce(array_size(split("text", "\n")), lit(0)).cast("bigint"),
            "n_removed": coalesce(array_size(findings.numbers), lit(0)).cast("bigint"),
        }

    return add_finding_columns(
        docs,
        _find_lines_to_remove(
            docs, JaccardThreshold(similarity), postings_per_bucket, block_tokens
        ),
        build_columns,
    )


def drop_similar_lines(
    docs: DataFrame, *, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Remove lines as in :func:`remove_similar_lines`, and drop documents that lose all their words.

    No columns are added. If ``n_chars`` exists, it is updated to the new length of each modified text.
    """
    is_emptied_col = temp_column_name("is_emptied")

    def build_columns(findings: Column) -> dict[str, Column]:
        text = _text_without_removed_lines(findings)
        columns = {
            "text": text,
            is_emptied_col: findings.isNotNull() & ~text.rlike(_WORD_CHARACTER),
        }
        if "n_chars" in docs.columns:
            columns["n_chars"] = when(findings.isNull(), col("n_chars")).otherwise(
                length(text)
            )
        return columns

    removals = _find_lines_to_remove(
        docs, JaccardThreshold(similarity), POSTINGS_PER_BUCKET, BLOCK_TOKENS
    )
    return (
        add_finding_columns(docs, removals, build_columns)
        .filter(~col(is_emptied_col))
        .drop(is_emptied_col)
    )


def _text_without_removed_lines(findings: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), findings.numbers
        )
        return array_join(
            transform(line_numbers, lambda number: get(lines, number)), "\n"
        )

    return when(findings.isNull(), col("text")).otherwise(
        evaluate_once(split("text", "\n"), join_remaining_lines)
    )


def _find_lines_to_remove(
    docs: DataFrame,
    threshold: JaccardThreshold,
    postings_per_bucket: int,
    block_tokens: int,
) -> DataFrame:
    """Return one row per document with lines to remove, listing their line numbers in ``numbers``."""
    with working_steps(docs.sparkSession) as scratch:
        lines, token_counts = compute_set_stats(docs, _line_sets, scratch)
        frequencies = find_frequent_tokens(token_counts, _RARE_WORD_THRESHOLD, scratch)
        distinct_sets = lines.groupBy("digest").agg(
            F.min(struct(*_LINE_KEY_COLUMNS)).alias("first"), count("*").alias("times")
        )
        distinct_sets = scratch.materialise(distinct_sets)

        num_postings = (
            lines.agg(F.sum(threshold.spare(col("size")) + 1)).first()[0] or 0
        )
        candidates = scratch.materialise(
            _find_candidates(
                docs, frequencies, threshold, num_postings, postings_per_bucket
            )
        )
        line_keys = distinct_sets.join(candidates, "digest", "left_semi").select(
            "digest", "first.*"
        )
        sets = scratch.materialise(_fetch_line_tokens(docs, line_keys, frequencies))
        matched = _find_duplicate_sets(
            candidates, sets, threshold, scratch, block_tokens
        ).withColumn("is_matched", lit(True))

        duplicate_sets = scratch.materialise(
            distinct_sets.join(matched, "digest", "left").filter(
                "times > 1 OR is_matched"
            )
        )
        duplicate_lines = join_lookup(lines, duplicate_sets, ["digest"]).filter(
            col("is_matched") | (struct(*_LINE_KEY_COLUMNS) != col("first"))
        )
        return materialise(
            duplicate_lines.groupBy(*DOC_KEY_COLUMNS).agg(
                collect_set(col("number").cast("int")).alias("numbers")
            )
        )


def _line_sets(text: pa.Array) -> tuple[TokenSets, np.ndarray, np.ndarray]:
    lines = pc.split_pattern(text, "\n")
    words = split_words(lines.flatten(), NO_PUNCTUATION_TABLE)
    sets = build_token_sets(words.hashes, words.counts)
    doc_indices = lines.value_parent_indices().to_numpy()[sets.rows]
    return sets, doc_indices, sets.rows - lines.offsets.to_numpy()[doc_indices]


def sort_words_by_frequency(lines: pa.Array, frequencies: TokenTable) -> TokenSets:
    """Return the distinct words of each line, sorted by ascending frequency and then by hash."""
    words = split_words(lines, NO_PUNCTUATION_TABLE)
    first_indices, codes = factorize_hashes(words.hashes)
    order = np.argsort(frequencies.of(words.hashes[first_indices]), kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    keys = np.sort(words.texts << 32 | ranks[codes])
    keys = keys[is_run_start(keys)]
    starts, sizes = run_lengths(keys >> 32)
    return TokenSets(
        words.hashes[first_indices[order]][keys & 0xFFFFFFFF], sizes, keys[starts] >> 32
    )


def _split_large_sets(sets: TokenSets, threshold: JaccardThreshold) -> TokenSets:
    """Split large sets into subsets by the leading bits of their word hashes, so fixed-size bitmaps stay selective.

    If two sets are similar, so is at least one pair of their corresponding subsets. The smaller set determines the
    number of bits, so each set is also split with the bit count of every smaller set that it could match.
    """

    def count_split_bits(sizes: np.ndarray) -> np.ndarray:
        return np.frexp((sizes - 1) // _SUBSET_WORDS)[1].astype(np.int64)

    min_bits = count_split_bits(sets.sizes - threshold.spare(sets.sizes))
    max_bits = count_split_bits(sets.sizes)
    unsplit_sets = sets.take(np.flatnonzero(min_bits == 0))
    min_bits = np.maximum(min_bits, 1)
    large_sets = sets.take(lengths_to_run_ids(max_bits - min_bits + 1))
    shifts = np.repeat(
        64 - ranges(min_bits, max_bits - min_bits + 1), large_sets.sizes
    ).view(np.uint64)
    keys = lengths_to_run_ids(large_sets.sizes) << 32 | (
        large_sets.tokens >> shifts
    ).view(np.int64)
    order = np.argsort(keys, kind="stable")
    starts, sizes = run_lengths(keys[order])
    subsets = TokenSets(
        large_sets.tokens[order], sizes, large_sets.rows[keys[order[starts]] >> 32]
    )
    return TokenSets(*map(np.concatenate, zip(unsplit_sets, subsets)))


def _build_postings(sets: TokenSets, threshold: JaccardThreshold) -> Records:
    """Build one posting per prefix ``token`` of each subset, with its ``set`` index and the fields for filtering.

    ``reach`` is the size of the largest subset that can match if this token is the first one they share. ``low``
    and ``high`` are the two halves of the bitmap, in which each word flips one bit.
    """
    subsets = _split_large_sets(
        sets._replace(rows=np.arange(len(sets.sizes))), threshold
    )
    bit_masks = np.uint64(1) << (subsets.tokens & np.uint64(63))
    high = np.bitwise_xor.reduceat(
        bit_masks * (subsets.tokens >> np.uint64(6) & np.uint64(1)), subsets.starts
    )
    low = np.bitwise_xor.reduceat(bit_masks, subsets.starts) ^ high
    prefix_lengths = threshold.spare(subsets.sizes) + 1
    positions = ranges(subsets.starts, prefix_lengths)
    subset_ids = lengths_to_run_ids(prefix_lengths)
    postings = select(
        {"set": subsets.rows, "size": subsets.sizes, "low": low, "high": high},
        subset_ids,
    )
    max_match_size = threshold.largest_partner(
        postings["size"], np.cumsum(subsets.sizes)[subset_ids] - positions
    )
    return {**postings, "token": subsets.tokens[positions], "reach": max_match_size}


def _filtered_pairs(
    postings: Records,
    candidates: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
    is_resolved: Callable[[np.ndarray], np.ndarray],
    threshold: JaccardThreshold,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs that pass the filters, scanning each posting's ``candidates`` in growing windows until resolved."""
    size, max_match_size, low, high = (
        postings[name] for name in ("size", "reach", "low", "high")
    )
    probes, (starts, ends), window_size = np.arange(len(size)), bounds, 4
    while (is_active := (starts < ends) & ~is_resolved(probes)).any():
        probes = probes[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
        lengths = np.minimum(ends - starts, window_size)
        for block in blocks(lengths, _PAIR_BATCH_SIZE):
            left = np.repeat(probes[block], lengths[block])
            right = candidates[ranges(starts[block], lengths[block])]
            hamming_distance = np.bitwise_count(
                low[left] ^ low[right]
            ) + np.bitwise_count(high[left] ^ high[right])
            bitmap_matches = np.flatnonzero(
                threshold.allows_difference(
                    hamming_distance.astype(np.int64), size[left] + size[right]
                )
            )
            left = left[bitmap_matches]
            right = right[bitmap_matches]
            sizes_compatible = (size[right] <= max_match_size[left]) & (
                size[left] <= max_match_size[right]
            )
            yield left[sizes_compatible], right[sizes_compatible]
        starts = starts + lengths
        window_size = min(4 * window_size, _PAIR_BATCH_SIZE)


def _find_candidates(
    docs: DataFrame,
    frequencies: TokenTable,
    threshold: JaccardThreshold,
    num_postings: int,
    postings_per_bucket: int,
) -> DataFrame:
    """Return ``cell, digest`` rows such that every pair of similar lines shares a cell.

    To avoid skew, the postings of a word frequent enough to fill a bucket are spread over all buckets and assigned
    to a single cell.
    """
    num_buckets = np.uint64(
        bucket_count(docs.sparkSession, num_postings, postings_per_bucket)
    )

    def scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Records]]:
        for chunk in chunk_batches(batches):
            sets = sort_words_by_frequency(
                pc.split_pattern(chunk.column("text"), "\n").flatten(), frequencies
            ).without_copies()
            postings = _build_postings(sets, threshold)
            tokens = postings["token"]
            digests = sets.digests[postings["set"]]
            is_common = common_tokens.of(tokens) > 0
            records = {
                **postings,
                "word": tokens >> np.uint64(32),
                "digest": digests,
                "is_common": is_common,
            }
            yield np.where(is_common, digests, tokens) % num_buckets, records

    def gather(batches: Iterator[Records]) -> Iterator[Records]:
        postings = combine_incrementally(
            batches, _deduplicate_postings, 2 * postings_per_bucket
        )
        common_postings = select(postings, np.flatnonzero(postings["is_common"]))
        words, digests = _filter_candidate_postings(postings, threshold)
        starts, sizes = run_lengths(words)
        # Use the minimum digest as the cell ID, so all words shared by the same near duplicates map to one cell.
        cell_ids = np.append(
            np.repeat(np.minimum.reduceat(digests, starts), sizes),
            common_postings["word"],
        )
        yield {
            "cell": cell_ids.view(np.int64),
            "digest": np.append(digests, common_postings["digest"]).view(np.int64),
        }

    is_common = frequencies.values > postings_per_bucket
    common_tokens = TokenTable(
        frequencies.tokens[is_common], frequencies.values[is_common]
    )
    return exchange(
        texts(docs).select("text"),
        _POSTING_DTYPES,
        scatter,
        gather,
        "cell bigint, digest bigint",
    ).distinct()


def _word_size_key(postings: Records) -> np.ndarray:
    return postings["word"].astype(np.int64) << 31 | postings["size"]


def _deduplicate_postings(postings: Records) -> Records:
    """Drop duplicate postings, which arise when the same line occurs in several chunks of text."""
    order = argsort_hashes(
        postings["digest"] + _word_size_key(postings).view(np.uint64) * GOLDEN_RATIO_64
    )
    sorted_postings = select(postings, order)
    return select(
        sorted_postings, np.flatnonzero(is_run_start(*sorted_postings.values()))
    )


def _filter_candidate_postings(
    postings: Records, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and digest of each posting that forms a candidate pair with another line, sorted by word."""
    keys = _word_size_key(postings)
    order = np.flatnonzero(~postings["is_common"])
    order = order[np.argsort(keys[order])]
    postings = select(postings, order)
    keys = keys[order]
    sizes = postings["size"] = postings["size"].astype(np.int64)
    indices = np.arange(len(keys))
    digests = postings["digest"]
    has_larger, has_smaller = np.zeros((2, len(keys)), bool)

    larger_bounds = indices + 1, np.searchsorted(
        keys, keys - sizes + postings["reach"], "right"
    )
    for left, right in _filtered_pairs(
        postings, indices, larger_bounds, has_larger.take, threshold
    ):
        digests_differ = digests[left] != digests[right]
        has_larger[left[digests_differ]] = has_smaller[right[digests_differ]] = True

    # Each posting stopped scanning at its first candidate, so later postings still need to be compared with it.
    stopped_early = np.flatnonzero(has_larger)
    has_candidate = has_larger | has_smaller
    smaller_bounds = np.searchsorted(
        keys[stopped_early], keys - threshold.spare(sizes)
    ), np.cumsum(has_larger)
    for left, right in _filtered_pairs(
        postings, stopped_early, smaller_bounds, has_candidate.take, threshold
    ):
        has_candidate[left[digests[left] != digests[right]]] = True
    return postings["word"][has_candidate], digests[has_candidate]


def _fetch_line_tokens(
    docs: DataFrame, line_keys: DataFrame, frequencies: TokenTable
) -> DataFrame:
    """Return the lines identified by ``line_keys`` with their ``tokens``, sorted rarest first."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            tokens = sort_words_by_frequency(
                chunk.column("text"), frequencies
            ).as_lists()
            yield chunk.drop_columns("text").append_column("tokens", tokens)

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda line: line.withField("text", get(lines, line.number.cast("int"))),
        )

    keys_by_doc = line_keys.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(struct("number", "digest")).alias("wanted")
    )
    documents = (
        texts(docs)
        .join(keys_by_doc, list(DOC_KEY_COLUMNS))
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    lines = documents.select(
        *DOC_KEY_COLUMNS, inline(evaluate_once(split("text", "\n"), attach_line_text))
    )
    return lines.mapInArrow(
        tokenise,
        "doc bigint, variant bigint, number bigint, digest bigint, tokens array<bigint>",
    )


def _find_duplicate_sets(
    candidates: DataFrame,
    sets: DataFrame,
    threshold: JaccardThreshold,
    scratch: ScratchSpace,
    block_tokens: int,
) -> DataFrame:
    """Return the ``digest`` of each set that is similar to a set with an earlier first occurrence."""
    groups = CandidateGroups(
        candidates, sets, struct(*_LINE_KEY_COLUMNS), scratch, block_tokens
    )
    verify = partial(_find_duplicates_in_block, threshold)
    matched = groups.first_sitting(sets, verify, "digest bigint")
    unmatched = groups.crowded_members().join(matched, "digest", "left_anti")
    if not unmatched.isEmpty():
        matched = matched.union(
            groups.second_sitting(unmatched, sets, verify, "digest bigint")
        )
    return matched.distinct()


def _find_duplicates_in_block(
    threshold: JaccardThreshold, block: pa.RecordBatch
) -> Iterator[Records]:
    block = block.sort_by([(name, "ascending") for name in _LINE_KEY_COLUMNS])
    sets = from_lists(block.column("tokens"))
    is_probe = block.column("asks").to_numpy(zero_copy_only=False)
    postings = _build_postings(sets, threshold)
    postings = select(postings, np.lexsort((postings["set"], postings["token"])))
    line_ids = postings["set"]
    indices = np.arange(len(postings["set"]))
    is_resolved = ~is_probe
    earlier_bounds = np.repeat(*run_lengths(postings["token"])), indices
    for left, right in _filtered_pairs(
        postings,
        indices,
        earlier_bounds,
        lambda probes: is_resolved[line_ids[probes]],
        threshold,
    ):
        later_ids = line_ids[left]
        earlier_ids = line_ids[right]
        pairs = np.unique(
            (later_ids << 32 | earlier_ids)[
                (earlier_ids < later_ids) & ~is_resolved[later_ids]
            ]
        )
        pairs = np.column_stack((pairs >> 32, pairs & 0xFFFFFFFF))
        total_sizes = sets.sizes[pairs].sum(axis=1)
        for batch in blocks(total_sizes, BLOCK_TOKENS):
            union_sizes = build_token_sets(
                sets.take(pairs[batch].ravel()).tokens, total_sizes[batch]
            ).sizes
            is_resolved[
                pairs[batch][
                    threshold.is_met(
                        total_sizes[batch] - union_sizes, *sets.sizes[pairs[batch]].T
                    ),
                    0,
                ]
            ] = True
    yield {"digest": block.column("digest").to_numpy()[is_resolved & is_probe]}
