"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

When shingles are sorted in one global order, rarest first, two similar documents must share a shingle in their
prefixes (the first few shingles of each). Extending the prefixes by ``m - 1`` shingles guarantees ``m`` matches
(Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Each document uses the ``m`` that minimises its
estimated cost, and a pair is verified only if its prefix overlap reaches the smaller of the two ``m`` values.

1. Documents with identical shingle sets are deduplicated up front, regardless of the number of copies.
2. Document frequencies are computed over the whole corpus, and shingles found in only one set are dropped. Most sets
   are then too small to be similar to any other.
3. Sets that share a prefix shingle are assigned to a candidate group (see :mod:`beatbook.llm.cells`). Pairs that are
   already connected are skipped, so a group of near-duplicates yields a spanning tree rather than all of its pairs.
4. The connected components of the resulting edges are the duplicate groups.

:func:`similarity_join` returns the edges themselves, so it does not skip any pair of distinct sets.

Text is tokenised on ASCII whitespace, and only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from beatbook.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize_hashes,
    argsort_hashes,
    is_run_start,
    lengths_to_run_ids,
    ranges,
    run_lengths,
    mix64,
)
from beatbook.llm.cells import BLOCK_TOKENS, CandidateGroups
from beatbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    to_doc_id,
    select_one_row_per_doc,
    texts,
    add_finding_columns,
    drop_docs_with_findings,
    working_steps,
)
from beatbook.llm.frequent import TokenTable, find_frequent_tokens
from beatbook.llm.packing import (
    Records,
    bucket_count,
    combine_incrementally,
    concatenate,
    exchange,
    rebatch,
    select,
)
from beatbook.llm.sets import (
    JaccardThreshold,
    TokenSets,
    from_lists,
    compute_set_stats,
    build_token_sets,
)
from beatbook.llm.words import (
    LOWER_CASE_TABLE,
    chunk_batches,
    ngram_hashes,
    split_words,
)
from beatbook.operators.components import connected_components
from beatbook.operators.joins import join_lookup, union_all
from beatbook.runtime.scratch import ScratchSpace, materialise

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75

_MAX_PREFIX_MATCHES = 16
_POSTINGS_PER_BUCKET = 1 << 20
# Shingles are split by hash into this many slices and counted one slice at a time to reduce peak disk usage.
_NUM_SLICES = 2
# A shingle that repeatedly occurs in several sets per chunk is a hot key; its postings are spread over all buckets.
_COMMON_IN_CHUNK, _COMMON = 4, 256
_EDGE_SCHEMA = "one bigint, other bigint"
_EDGE_BATCH_SIZE = 1 << 16


class SimilarityJoinResult(NamedTuple):
    """Similarity join output. Documents with identical sets form a class, represented by its earliest document."""

    members: DataFrame
    """``doc_id, class_id`` for each document with at least one word."""
    links: DataFrame
    """``class_id, other_class_id, similarity`` for each pair of similar classes, with the earlier class first."""


def similarity_join(
    docs_df: DataFrame,
    *,
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block_tokens: int = BLOCK_TOKENS,
) -> SimilarityJoinResult:
    """Return all similar pairs of distinct texts with their exact similarity. Duplicates are not expanded into pairs.

    Null and empty texts belong to no class, and duplicate rows count as one member. A class whose ids are all null
    has a null ``class_id``. Other columns are ignored. Empty input produces two empty DataFrames.
    """
    threshold = JaccardThreshold(similarity)
    with working_steps(docs_df.sparkSession) as scratch:
        members_df, sets_df = _joinable_sets(docs_df, words, threshold, scratch)
        candidate_groups = _build_candidate_groups(
            sets_df, threshold, scratch, block_tokens
        )
        find_edges = partial(_find_all_edges, threshold)
        schema = f"{_EDGE_SCHEMA}, similarity double"
        edges_df = candidate_groups.first_sitting(sets_df, find_edges, schema)
        edges_df = edges_df.union(
            candidate_groups.second_sitting(
                candidate_groups.crowded_members(), sets_df, find_edges, schema
            )
        ).distinct()

        classes_df = scratch.materialise(
            members_df.groupBy("digest").agg(
                F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
            )
        )
        for join_key in ("one", "other"):
            edges_df = join_lookup(
                scratch.materialise(edges_df),
                classes_df.toDF(join_key, f"{join_key}_first"),
                [join_key],
            )
        earlier_id, later_id = (
            to_doc_id(func("one_first", "other_first")["doc"])
            for func in (least, greatest)
        )
        membership_df = join_lookup(members_df.distinct(), classes_df, ["digest"])
        membership_df = membership_df.select(
            to_doc_id(col("doc")).alias("doc_id"),
            to_doc_id(col("first.doc")).alias("class_id"),
        )
        edges_df = edges_df.select(
            earlier_id.alias("class_id"), later_id.alias("other_class_id"), "similarity"
        )
        return SimilarityJoinResult(materialise(membership_df), materialise(edges_df))


def mark_near_duplicates(
    docs_df: DataFrame,
    *,
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    A text with fewer than ``words`` words is a single shingle. A null or empty text has no shingles and forms its own
    group. The similarity threshold is inclusive. Duplicate rows get the same result. A group whose ids are all null
    has a null ``component_id``. Empty input produces an empty result.
    """

    def build_columns(finding: Column) -> dict[str, Column]:
        return {
            "n_shingles": coalesce(finding["size"], lit(0)),
            "component_id": coalesce(to_doc_id(finding["first"]["doc"]), col("doc_id")),
        }

    return add_finding_columns(
        docs_df,
        _find_duplicate_groups(
            docs_df, words, JaccardThreshold(similarity), block_tokens
        ),
        build_columns,
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the earliest document, unchanged, from each group found by :func:`mark_near_duplicates`.

    All documents without words are kept. Other rows with the same id and text are deduplicated to one row.
    """
    groups_df = _find_duplicate_groups(
        docs_df, words, JaccardThreshold(similarity), BLOCK_TOKENS
    )
    is_first = struct(*DOC_KEY_COLUMNS) == col("first")
    unique_df = drop_docs_with_findings(
        docs_df, groups_df.filter(~is_first | (col("rows") > 1))
    )
    repeated_df = groups_df.filter(is_first & (col("rows") > 1))
    return (
        unique_df
        if repeated_df.isEmpty()
        else unique_df.unionByName(select_one_row_per_doc(docs_df, repeated_df))
    )


def build_shingle_sets(text: pa.Array, shingle_size: int) -> TokenSets:
    """Return the distinct shingles of each text that has at least one word."""
    words = split_words(text, LOWER_CASE_TABLE)
    doc_starts = words.bounds[:-1]
    word_counts = words.counts
    ngrams = ngram_hashes(words.hashes, shingle_size)
    for length in range(1, shingle_size):
        starts = doc_starts[word_counts == length]
        ngrams[starts] = ngram_hashes(
            words.hashes[ranges(starts, np.full(len(starts), length))], length
        )[::length]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return build_token_sets(ngrams[ranges(doc_starts, shingle_counts)], shingle_counts)


def choose_min_prefix_matches(
    doc_freqs: TokenSets, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Choose the prefix overlap ``m`` each set requires of its candidates, given its shingles' document frequencies.

    Filtering costs one step for every other set containing a prefix shingle. Each candidate accounts for ``m`` of
    those steps, which bounds the number of candidates, and verifying one costs a step per shingle in the set. As a
    result, a prefix is extended over rare shingles and stops before frequent ones.
    """
    matches = np.arange(1, _MAX_PREFIX_MATCHES + 1)
    starts = doc_freqs.starts[:, None]
    sizes = doc_freqs.sizes[:, None]
    lengths = prefix_lengths[:, None] + matches - 1
    cumulative_cost = np.append(0, np.cumsum(doc_freqs.tokens.view(np.int64) - 1))
    filter_cost = (
        cumulative_cost[starts + np.minimum(lengths, sizes)] - cumulative_cost[starts]
    )
    return matches[
        np.where(
            lengths <= sizes, filter_cost + filter_cost / matches * sizes, np.inf
        ).argmin(axis=1)
    ]


def _find_duplicate_groups(
    docs_df: DataFrame,
    shingle_size: int,
    threshold: JaccardThreshold,
    block_tokens: int,
) -> DataFrame:
    """Return each document that has words with its set ``size``, number of ``rows`` and group's ``first`` document."""
    with working_steps(docs_df.sparkSession) as scratch:
        members_df, sets_df = _joinable_sets(docs_df, shingle_size, threshold, scratch)
        labels_df = _find_components(sets_df, threshold, scratch, block_tokens)
        distinct_docs_df = members_df.groupBy(*DOC_KEY_COLUMNS, "digest", "size").agg(
            count("*").alias("rows")
        )
        labelled_df = scratch.materialise(
            _add_component_labels(distinct_docs_df, labels_df)
        )
        first_docs_df = labelled_df.groupBy("component").agg(
            F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
        )
        return materialise(
            join_lookup(labelled_df, first_docs_df, ["component"]).select(
                *DOC_KEY_COLUMNS, "size", "rows", "first"
            )
        )


def _joinable_sets(
    docs_df: DataFrame,
    shingle_size: int,
    threshold: JaccardThreshold,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set ``digest`` and ``size``, and the distinct sets with enough shared shingles to match."""
    if shingle_size < 1:
        raise ValueError("A shingle has at least one word")

    def tokenise(text: pa.Array) -> tuple[TokenSets, np.ndarray, np.ndarray]:
        sets = build_shingle_sets(text, shingle_size)
        return sets, sets.rows, np.zeros_like(sets.rows)

    members_df, counts_df = compute_set_stats(
        docs_df, tokenise, scratch, _COMMON_IN_CHUNK
    )
    frequent_tokens = find_frequent_tokens(counts_df, _COMMON, scratch)
    num_shingles = members_df.agg(F.sum("size")).first()[0] or 0
    num_buckets = bucket_count(
        docs_df.sparkSession, num_shingles / _NUM_SLICES, _POSTINGS_PER_BUCKET
    )
    slice_dfs = [
        scratch.materialise(
            _shared_postings(docs_df, shingle_size, frequent_tokens, num_buckets, i)
        )
        for i in range(_NUM_SLICES)
    ]
    sets_df = _sort_tokens_by_frequency(union_all(slice_dfs)).join(
        members_df.select("digest", "size").distinct(), "digest"
    )
    return members_df, scratch.materialise(
        sets_df.filter(_unshared_shingle_count() <= threshold.spare(col("size")))
    )


def _shared_postings(
    docs_df: DataFrame,
    shingle_size: int,
    frequent_tokens: TokenTable,
    num_buckets: int,
    slice_id: int,
) -> DataFrame:
    """Return the ``digest, token, holders`` postings of one hash slice, excluding shingles found in only one set."""

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Records]]:
        for chunk in chunk_batches(batches):
            sets = build_shingle_sets(
                chunk.column("text"), shingle_size
            ).without_copies()
            in_slice = np.flatnonzero(sets.tokens % np.uint64(_NUM_SLICES) == slice_id)
            tokens = sets.tokens[in_slice]
            digests = np.repeat(sets.digests, sets.sizes)[in_slice]
            partition_keys = np.where(
                frequent_tokens.of(tokens) > 0,
                digests,
                tokens // np.uint64(_NUM_SLICES),
            )
            yield partition_keys % np.uint64(num_buckets), {
                "token": tokens,
                "digest": digests,
            }

    def deduplicate(postings: Records) -> Records:
        order = argsort_hashes(postings["token"] * GOLDEN_RATIO_64 + postings["digest"])
        return select(
            postings,
            order[is_run_start(postings["token"][order], postings["digest"][order])],
        )

    def reduce_bucket(chunks: Iterator[Records]) -> Iterator[Records]:
        postings = combine_incrementally(chunks, deduplicate, 2 * _POSTINGS_PER_BUCKET)
        first_indices, token_ids = factorize_hashes(postings["token"])
        frequent_counts = frequent_tokens.of(postings["token"][first_indices])
        postings["holders"] = np.where(
            frequent_counts > 0, frequent_counts, np.bincount(token_ids)
        )[token_ids]
        shared = select(postings, np.flatnonzero(postings["holders"] > 1))
        yield {name: values.view(np.int64) for name, values in shared.items()}

    dtypes = {"token": "u8", "digest": "u8"}
    schema = "token bigint, digest bigint, holders bigint"
    return exchange(
        texts(docs_df).select("text"), dtypes, partition_postings, reduce_bucket, schema
    )


def _sort_tokens_by_frequency(postings_df: DataFrame) -> DataFrame:
    """Return one row per ``digest``, with ``tokens`` sorted rarest first and their frequencies in ``holders``."""
    num_buckets = bucket_count(
        postings_df.sparkSession, postings_df.count(), _POSTINGS_PER_BUCKET
    )
    dtypes = dict.fromkeys(("digest", "token", "holders"), "i8")

    def partition_by_digest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Records]]:
        for batch in batches:
            records = {name: batch.column(name).to_numpy() for name in dtypes}
            yield records["digest"] % num_buckets, records

    def reduce_bucket(
        chunks: Iterator[Records],
    ) -> Iterator[dict[str, np.ndarray | pa.Array]]:
        records = concatenate(chunks)
        order = argsort_hashes(records["token"].view(np.uint64))
        order = order[np.argsort(records["holders"][order], kind="stable")]
        records = select(
            records, order[argsort_hashes(records["digest"][order].view(np.uint64))]
        )
        run_starts, sizes = run_lengths(records["digest"])
        tokens, doc_freqs = (
            TokenSets(records[name], sizes, run_starts).as_lists()
            for name in ("token", "holders")
        )
        yield {
            "digest": records["digest"][run_starts],
            "tokens": tokens,
            "holders": doc_freqs,
        }

    return exchange(
        postings_df,
        dtypes,
        partition_by_digest,
        reduce_bucket,
        "digest bigint, tokens array<bigint>, holders array<bigint>",
    )


def _unshared_shingle_count() -> Column:
    """Return the number of shingles unique to a set. These come first in the global order."""
    return col("size") - F.size("tokens")


def _assign_candidate_groups(
    sets_df: DataFrame, threshold: JaccardThreshold, scratch: ScratchSpace
) -> DataFrame:
    """For each shingle, group the sets for which it could be the first shingle shared with a similar set.

    The group id (``cell``) is one member's digest, so the many shingles of near-duplicates map to only a few groups.
    """
    size = col("size")
    prefix = F.slice(
        "tokens", 1, (threshold.spare(size) - _unshared_shingle_count() + 1).cast("int")
    )
    postings_df = sets_df.select(
        "digest",
        "size",
        F.size("tokens").alias("shared"),
        posexplode(prefix).alias("at", "token"),
    )
    max_partner_size = threshold.largest_partner(
        size, (col("shared") - col("at")).cast("bigint")
    )
    postings_df = postings_df.select(
        "token", "digest", "size", max_partner_size.alias("reach")
    )
    can_be_smaller = col("reach") >= size
    token_stats_df = postings_df.groupBy("token").agg(
        F.min(when(can_be_smaller, col("digest"))).alias("cell"),
        F.min(when(can_be_smaller, size)).alias("smallest"),
        F.max("reach").alias("largest"),
        count("*").alias("sets"),
    )
    candidates_df = join_lookup(
        postings_df,
        scratch.materialise(token_stats_df.filter("sets > 1 AND cell IS NOT NULL")),
        ["token"],
    )
    return (
        candidates_df.filter("reach >= smallest AND size <= largest")
        .select("cell", "digest")
        .distinct()
    )


def _build_candidate_groups(
    sets_df: DataFrame,
    threshold: JaccardThreshold,
    scratch: ScratchSpace,
    block_tokens: int,
) -> CandidateGroups:
    return CandidateGroups(
        _assign_candidate_groups(sets_df, threshold, scratch),
        sets_df,
        _unshared_shingle_count() / col("size"),
        scratch,
        block_tokens,
    )


def _find_components(
    sets_df: DataFrame,
    threshold: JaccardThreshold,
    scratch: ScratchSpace,
    block_tokens: int,
) -> DataFrame:
    """Return ``node, component`` for each set that is similar to at least one other set."""
    candidate_groups = _build_candidate_groups(
        sets_df, threshold, scratch, block_tokens
    )
    find_edges = partial(_find_spanning_edges, threshold)
    labels_df = connected_components(
        candidate_groups.first_sitting(
            sets_df.withColumn("component", col("digest")), find_edges, _EDGE_SCHEMA
        )
    )

    oversized_df = scratch.materialise(
        _add_component_labels(candidate_groups.crowded_members(), labels_df)
    )
    component_sizes_df = oversized_df.groupBy("cell", "component").count()
    largest_df = component_sizes_df.groupBy("cell").agg(
        max_by("component", struct("count", "component")).alias("largest")
    )
    remaining_df = join_lookup(
        oversized_df, scratch.materialise(largest_df), ["cell"]
    ).filter("component != largest")
    if remaining_df.isEmpty():
        return labels_df
    edges_df = candidate_groups.second_sitting(
        remaining_df,
        _add_component_labels(sets_df, labels_df),
        find_edges,
        _EDGE_SCHEMA,
    )
    return (
        labels_df
        if edges_df.isEmpty()
        else connected_components(labels_df.union(edges_df))
    )


def _add_component_labels(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        df, labels_df.toDF("digest", "component"), ["digest"], "left"
    )
    return joined_df.withColumn("component", coalesce("component", "digest"))


def _find_all_edges(
    threshold: JaccardThreshold, block: pa.RecordBatch
) -> Iterator[Records]:
    """Yield edges from each probe set (flagged by ``asks``) to all similar sets with a higher digest."""
    index = PrefixIndex(block, threshold)
    digests = block.column("digest").to_numpy()

    def find_probe_edges(probe: int) -> Records:
        candidates = index.candidates(probe)
        candidates, similarities = index.similar(
            probe, candidates[digests[candidates] > digests[probe]]
        )
        return {
            "one": np.full(len(candidates), digests[probe]),
            "other": digests[candidates],
            "similarity": similarities,
        }

    probes = np.flatnonzero(block.column("asks").to_numpy(zero_copy_only=False))
    return rebatch(map(find_probe_edges, probes), _EDGE_BATCH_SIZE)


def _find_spanning_edges(
    threshold: JaccardThreshold, block: pa.RecordBatch
) -> Iterator[Records]:
    """Yield enough verified edges to give the same connectivity as all the block's similar pairs with a probe set."""
    index = PrefixIndex(block, threshold)
    component = block.column("component").to_numpy().copy()
    is_probed = np.zeros(block.num_rows, bool)
    edges = []
    for probe in np.flatnonzero(block.column("asks").to_numpy(zero_copy_only=False)):
        is_probed[probe] = True
        candidates = index.candidates(probe)
        batch_size = 1
        candidates = candidates[~is_probed[candidates]]
        while len(candidates := candidates[component[candidates] != component[probe]]):
            for neighbour in index.similar(probe, candidates[:batch_size])[0]:
                if component[neighbour] != component[probe]:
                    component[component == component[neighbour]] = component[probe]
                    edges.append((probe, neighbour))
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
    endpoints = block.column("digest").to_numpy()[
        np.array(edges, np.int64).reshape(-1, 2)
    ]
    yield {"one": endpoints[:, 0], "other": endpoints[:, 1]}


class PrefixIndex:
    """An inverted index over the extended prefixes of the sets in one block."""

    def __init__(self, block: pa.RecordBatch, threshold: JaccardThreshold):
        sets = from_lists(block.column("tokens"))
        self._threshold = threshold
        self._sizes = block.column("size").to_numpy()
        self._shared = sets.sizes
        self._starts = sets.starts
        first_indices, self._tokens = factorize_hashes(sets.tokens)
        min_prefix_lengths = (
            threshold.spare(self._sizes) - (self._sizes - self._shared) + 1
        )
        self._matches = choose_min_prefix_matches(
            from_lists(block.column("holders")), min_prefix_lengths
        )
        self._prefixes = min_prefix_lengths + self._matches - 1

        prefix_tokens = self._tokens[ranges(self._starts, self._prefixes)]
        self._lists = lengths_to_run_ids(self._prefixes)[np.argsort(prefix_tokens)]
        self._list_sizes = np.bincount(prefix_tokens, minlength=len(first_indices))
        self._list_starts = np.cumsum(self._list_sizes) - self._list_sizes
        self._is_held = np.zeros(len(first_indices), bool)

    def candidates(self, probe: int) -> np.ndarray:
        """Return the sets that pass the prefix and overlap-bound filters for ``probe``, most prefix matches first."""
        prefix = self._tokens_of(probe)[: self._prefixes[probe]]
        hits = np.bincount(
            self._lists[ranges(self._list_starts[prefix], self._list_sizes[prefix])]
        )
        candidates = np.flatnonzero(
            hits >= np.minimum(self._matches[: len(hits)], self._matches[probe])
        )
        max_suffix = np.maximum(
            self._shared[candidates] - self._prefixes[candidates],
            self._shared[probe] - self._prefixes[probe],
        )
        max_overlap = np.minimum(
            hits[candidates] + max_suffix,
            np.minimum(self._shared[candidates], self._shared[probe]),
        )
        candidates = candidates[
            self._threshold.is_met(
                max_overlap, self._sizes[candidates], self._sizes[probe]
            )
        ]
        return candidates[np.argsort(-hits[candidates], kind="stable")]

    def similar(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose exact similarity to ``probe`` meets the threshold, and their similarities."""
        lengths = self._shared[candidates]
        self._is_held[self._tokens_of(probe)] = True
        is_shared = self._is_held[
            self._tokens[ranges(self._starts[candidates], lengths)]
        ]
        self._is_held[self._tokens_of(probe)] = False
        overlaps = np.add.reduceat(
            is_shared, np.cumsum(lengths) - lengths, dtype=np.int64
        )
        is_match = self._threshold.is_met(
            overlaps, self._sizes[candidates], self._sizes[probe]
        )
        return (
            candidates[is_match],
            (overlaps / (self._sizes[candidates] + self._sizes[probe] - overlaps))[
                is_match
            ],
        )

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[
            self._starts[set_id] : self._starts[set_id] + self._shared[set_id]
        ]
