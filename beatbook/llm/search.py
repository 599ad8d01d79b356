"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned into shards of bounded size. Each query first searches the shard it hashes to. The k-th
score from that shard is the minimum score for all other shards, which prune bounding boxes that cannot reach it and
return only results that do. Queries are streamed through each shard's tree in blocks, so neither table has to fit in
memory or be broadcast.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from beatbook.llm.arrays import group_batches_by_key, is_run_start
from beatbook.llm.corpus import working_steps
from beatbook.runtime.scratch import materialise

SHARD_VALUES = 4 << 20
LEAF_ROWS = 256

_QUERY_BLOCK_SIZE = 1024
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert ``vec_id, embedding`` rows to ``vec_id, vector``, quantising each component x to ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    values = col("embedding").cast("array<double>")
    valid_df = embeddings.filter(forall(values, lambda value: F.abs(value) < math.inf))
    return valid_df.select(
        "vec_id", transform(values, lambda value: floor(value * scale)).alias("vector")
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    shard_values: int = SHARD_VALUES,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, as ``query_id, rank, vec_id, score``.

    Both tables have a ``vec_id`` and an integer ``vector``. Vectors with the query's own id are excluded. Scores are
    exact, and ties are broken by the smaller id. A shard holds about ``shard_values`` components.

    Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded. For duplicate ids, the
    highest score is used. Scores are clamped to the bigint range. A query with fewer than ``k`` candidates returns
    them all, and an empty table gives an empty result.
    """
    if k < 1:
        raise ValueError("A search returns at least one neighbour")
    spark = vectors.sparkSession
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_values = vectors.agg(
        F.count("*") * coalesce(F.max(size("vector")), lit(0))
    ).first()[0]
    num_shards = max(
        math.ceil(num_values / shard_values), spark.sparkContext.defaultParallelism
    )
    # Include the vector in the hash to avoid skew when many rows share one id.
    shard_id = pmod(xxhash64("vec_id", "vector"), lit(num_shards)).cast("int")
    points = vectors.withColumn("shard", shard_id)

    with working_steps(spark) as scratch:
        local_queries = queries.withColumns({"shard": shard_id, "floor": lit(_LOWEST)})
        local_top_k = scratch.materialise(
            _rank_top_k(_search_shards(points, local_queries, k, leaf_rows), k)
        )
        min_scores = local_top_k.filter(col("rank") == k).select(
            col("query_id").alias("vec_id"), col("score").alias("floor")
        )
        fanout_queries = (
            queries.join(min_scores, "vec_id", "left")
            .withColumn("floor", coalesce("floor", lit(_LOWEST)))
            .withColumn(
                "shard",
                explode(array_remove(sequence(lit(0), lit(num_shards - 1)), shard_id)),
            )
        )
        return materialise(
            _rank_top_k(
                _search_shards(points, fanout_queries, k, leaf_rows).unionByName(
                    local_top_k.drop("rank")
                ),
                k,
            )
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    max_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shards(
    points: DataFrame, queries: DataFrame, k: int, leaf_rows: int
) -> DataFrame:
    """For each query row, return the top ``k`` points in its ``shard`` that score at least its ``floor``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in group_batches_by_key(batches, "shard"):
            tree, point_batches = None, []
            for batch in (
                run
                for group in group_batches_by_key(shard, "is_query")
                for run in group
            ):
                if not batch.column("is_query")[0].as_py():
                    point_batches.append(batch)
                elif point_batches:
                    tree = tree or KdTree(
                        *_ids_and_matrix(pa.concat_batches(point_batches)), leaf_rows
                    )
                    for start in range(0, batch.num_rows, _QUERY_BLOCK_SIZE):
                        block = batch.slice(start, _QUERY_BLOCK_SIZE)
                        results = tree.search(
                            *_ids_and_matrix(block), block.column("floor").to_numpy(), k
                        )
                        yield pa.record_batch(
                            list(results), names=["query_id", "vec_id", "score"]
                        )

    combined = points.distinct().unionByName(queries, allowMissingColumns=True)
    combined = combined.withColumn("is_query", col("floor").isNotNull())
    return (
        combined.repartition("shard")
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(search_partition, _RESULT_SCHEMA)
    )


def _ids_and_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = batch.column("vector")
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return batch.column("vec_id").to_numpy(), matrix


class _Node(NamedTuple):
    rows: np.ndarray
    corners: (
        np.ndarray
    )  # Bounding box of the rows: the per-dimension maxima, followed by the minima.
    least_id: int
    children: tuple


class KdTree:
    """A KD-tree over one shard, split at the median of the widest dimension, with a tight bounding box per node."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self._ids = ids
        self._points = points
        self._leaf_rows = leaf_rows
        self._root = self._split(np.arange(len(ids)))
        self.pairs_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, point ids and scores for each query's top ``k`` points that reach its minimum score.

        The whole block of queries shares one best-first traversal. The node with the highest upper bound is visited
        first, and only for the queries whose current k-th result it could still beat.
        """
        num_dims = self._points.shape[1]
        queries = np.pad(
            queries[:, :num_dims], ((0, 0), (0, max(num_dims - queries.shape[1], 0)))
        )
        # A box's upper bound uses its maximum in dimensions where the query is positive, and its minimum elsewhere.
        split_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        best = _TopKBuffer(min_scores, k)
        tiebreak = count()
        frontier = [
            (
                0,
                next(tiebreak),
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), _HIGHEST),
            )
        ]
        while frontier:
            *_, node, active, bounds = heapq.heappop(frontier)
            active = active[
                best.would_admit(active, bounds[:, None], node.least_id)[:, 0]
            ]
            if not len(active):
                continue
            for child in node.children:
                bounds = _inner_products(split_by_sign[active], child.corners[None])[
                    :, 0
                ]
                heapq.heappush(
                    frontier,
                    (-int(bounds.max()), next(tiebreak), child, active, bounds),
                )
            if not node.children:
                ids = self._ids[node.rows]
                scores = _inner_products(queries[active], self._points[node.rows])
                query_idx, point_idx = np.nonzero(
                    best.would_admit(active, scores, ids)
                    & (query_ids[active, None] != ids)
                )
                best.admit(
                    active[query_idx], ids[point_idx], scores[query_idx, point_idx]
                )
                self.pairs_scored += scores.size
        query_idx, slot = np.nonzero(best.is_filled)
        return (
            query_ids[query_idx],
            best.ids[query_idx, slot],
            best.scores[query_idx, slot],
        )

    def _split(self, rows: np.ndarray) -> _Node:
        points = self._points[rows]
        high, low = points.max(axis=0), points.min(axis=0)
        children = ()
        if len(rows) > self._leaf_rows:
            split_dim = np.argmax(high.astype(float) - low)
            # Split equal points by id, so ties can be resolved without visiting every duplicate.
            sorted_rows = rows[np.lexsort((self._ids[rows], points[:, split_dim]))]
            children = tuple(
                self._split(half) for half in np.array_split(sorted_rows, 2)
            )
        return _Node(rows, np.concatenate([high, low]), self._ids[rows].min(), children)


class _TopKBuffer:
    """The running top ``k`` results for each query in a block. Empty slots hold the query's minimum score."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, _HIGHEST)
        self.is_filled = np.zeros(self.scores.shape, bool)

    def would_admit(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids <= kth_id))

    def admit(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_queries = np.unique(query_idx)
        row, slot = np.nonzero(self.is_filled[affected_queries])
        existing = (affected_queries[row], slot)
        query_idx = np.append(query_idx, existing[0])
        ids = np.append(ids, self.ids[existing])
        scores = np.append(scores, self.scores[existing])
        by_id = np.lexsort((~scores, ids, query_idx))
        distinct = by_id[is_run_start(query_idx[by_id], ids[by_id])]
        order = distinct[np.lexsort((~scores[distinct], query_idx[distinct]))]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        is_top_k = ranks < self.scores.shape[1]
        selected = order[is_top_k]
        target = (query_idx[selected], ranks[is_top_k])
        self.scores[target], self.ids[target], self.is_filled[target] = (
            scores[selected],
            ids[selected],
            True,
        )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using doubles when every partial sum fits in their 53-bit precision."""
    as_doubles = left.astype(float), right.astype(float)
    if (
        np.abs(as_doubles[0]).max() * np.abs(as_doubles[1]).max() * left.shape[1]
        < 2**53
    ):
        return (as_doubles[0] @ as_doubles[1].T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _LOWEST, _HIGHEST
    ).astype(np.int64)
