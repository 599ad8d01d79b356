"""Tests that k-d tree top-k search matches a brute-force search."""

from __future__ import annotations

import math

import numpy as np

from beatbook.llm.search import KdTree, quantise_embeddings, top_k
from tests.helpers import bag, create_df
from tests.llm.helpers import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = {
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        }
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_sharded_top_k_matches_brute_force_with_ties_duplicates_and_edge_cases(spark):
    points = np.random.default_rng(0).integers(-3, 4, (200, 4)).tolist()
    valid_rows = list(
        enumerate(
            [
                *points,
                *[[3, 3, 3, 3]] * 100,
                [],
                [5],
                [0, 0, 0, 0],
                [2**30, 1, -(2**30), 1],
            ]
        )
    )
    rows = [
        *valid_rows,
        valid_rows[7],
        (None, [9, 9, 9, 9]),
        (900, None),
        (901, [9, None, 9, 9]),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
    assert bag(top_k(vectors_df, vectors_df, 5, shard_values=120, leaf_rows=4)) == bag(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = create_df(spark, VECTORS_SCHEMA, [(1, [2]), (2, [-3])])
    assert bag(top_k(vectors_df, vectors_df, 5)) == bag([(1, 1, 2, -6), (2, 1, 1, -6)])
    assert top_k(vectors_df, vectors_df.limit(0), 5).collect() == []


def test_bounding_boxes_and_known_kth_score_prune_most_points():
    points = np.random.default_rng(1).integers(-1000, 1000, (5000, 3))
    query = np.array([[5, -2, 7]])
    scores = points @ [5, -2, 7]
    tree = KdTree(np.arange(len(points)), points, leaf_rows=16)

    assert (
        len(tree.search(np.array([-1]), query, np.array([10**6]), 5)[1])
        == tree.pairs_scored
        == 0
    )
    assert (
        tree.search(np.array([-1]), query, np.array([-(2**63)]), 5)[2].tolist()
        == sorted(scores)[:-6:-1]
    )
    assert tree.pairs_scored < len(points) / 10


def test_quantise_embeddings_rounds_down_and_drops_invalid_vectors(spark):
    rows = enumerate([[0.5, -0.001], None, [None, 1.0], [math.nan], [-math.inf]])
    assert quantise_embeddings(
        create_df(spark, "vec_id bigint, embedding array<float>", rows)
    ).collect() == [(0, [128, -1])]
