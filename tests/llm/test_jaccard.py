"""Tests that the Jaccard similarity join finds the same groups as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from beatbook.llm import jaccard
from beatbook.llm.sets import TokenSets
from tests.helpers import bag, find_connected_components
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    ascii_lower,
    assign_ids,
    generate_words,
    split_on_whitespace,
    with_conflicting_columns,
)


def build_shingles(text, shingle_size=5) -> frozenset:
    words = split_on_whitespace(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def compute_jaccard_similarities(sets, threshold_pct=75) -> dict:
    sizes = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    }
    return {
        pair: overlap / union
        for pair, (overlap, union) in sizes.items()
        if 100 * overlap >= threshold_pct * union > 0
    }


def brute_force_near_duplicates(rows, shingle_size=5, threshold_pct=75):
    shingle_sets = {doc_id: build_shingles(text, shingle_size) for doc_id, text in rows}
    components = find_connected_components(
        shingle_sets, compute_jaccard_similarities(shingle_sets, threshold_pct)
    )
    return bag(
        (doc_id, len(shingle_sets[doc_id]), min(component))
        for component in components
        for doc_id in component
    )


def run_mark_near_duplicates(docs_df, **options):
    return bag(
        jaccard.mark_near_duplicates(docs_df, **options).select(
            "doc_id", "n_shingles", "component_id"
        )
    )


def generate_near_duplicate_texts(seed: int, vocab_size: int) -> list[str]:
    """Generate texts derived from each other by a few edits, so that many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for length in (2, 4, 5, 6, 9, 20, 40, 80, 200):
        variants = [generate_words(rng, length, vocab_size)]
        for _ in range(20):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randrange(2 + length // 16),
                    vocab_size,
                )
            )
        texts += [" ".join(words) for words in variants]
    return texts


@pytest.mark.parametrize(
    "length, percent, vocabulary, block_tokens",
    [(5, 75, 5000, 1 << 18), (5, 75, 3, 150), (2, 50, 40, 300)],
)
def test_groups_match_brute_force(spark, length, percent, vocabulary, block_tokens):
    rows = assign_ids(
        [
            *generate_near_duplicate_texts(vocabulary, vocabulary),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )
    actual = run_mark_near_duplicates(
        create_documents_df(spark, rows),
        words=length,
        similarity=percent / 100,
        block_tokens=block_tokens,
    )
    assert actual == brute_force_near_duplicates(rows, length, percent)


def test_skew_from_duplicates_and_common_passage_loses_no_matches(
    spark, nothing_broadcast
):
    rng = random.Random(1)
    base_doc = generate_words(rng, 100)
    passage = generate_words(rng, 60)
    long_doc = generate_words(rng, 30_000)
    texts = [
        *[base_doc] * 150,
        *(apply_random_edits(rng, base_doc, rng.randrange(7)) for _ in range(300)),
        *(passage + generate_words(rng, rng.randrange(4, 40)) for _ in range(300)),
        *(long_doc, apply_random_edits(rng, long_doc, 300), long_doc[:20_000]),
    ]
    rows = assign_ids(map(" ".join, texts))
    assert run_mark_near_duplicates(
        create_documents_df(spark, rows), block_tokens=4000
    ) == brute_force_near_duplicates(rows)


def test_similarity_join_returns_each_pair_of_distinct_texts_once(spark):
    rows = assign_ids(
        [*generate_near_duplicate_texts(1, 5000), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    class_ids = {
        build_shingles(text): doc_id
        for doc_id, text in sorted(rows, reverse=True)
        if build_shingles(text)
    }
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], (None, "one")])
    )
    members_df, edges_df = jaccard.similarity_join(docs_df, block_tokens=1000)

    non_empty_rows = [
        (doc_id, text)
        for doc_id, text in [*rows, (None, "one")]
        if build_shingles(text)
    ]
    assert bag(members_df) == bag(
        (doc_id, class_ids[build_shingles(text)]) for doc_id, text in non_empty_rows
    )
    expected = compute_jaccard_similarities(
        {class_id: shingle_set for shingle_set, class_id in class_ids.items()}
    )
    assert bag(edges_df) == bag(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    assert run_mark_near_duplicates(create_documents_df(spark, rows)) == bag(
        [(1, 3, 1), (2, 4, 1), (3, 2, 3), (4, 3, 4)]
    )


def test_prefix_extends_over_rare_shingles_and_stops_at_common_ones():
    doc_frequencies = TokenSets(
        np.array([2] * 40 + [2] * 12 + [9000] * 28, np.uint64),
        np.array([40, 40]),
        np.arange(2),
    )
    assert jaccard.choose_min_prefix_matches(
        doc_frequencies, np.array([11, 11])
    ).tolist() == [16, 2]


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  b"),
        (None, "a b"),
        (None, "alone"),
        (8, None),
        (9, None),
        (10, "c"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(5, "a b"), (None, "alone"), (8, None), (9, None), (10, "c")]
    assert bag(deduped_df.select("doc_id", "text", "digest")) == bag(
        (*row, "digest") for row in expected
    )
    assert run_mark_near_duplicates(
        docs_df.filter("doc_id IS NULL OR doc_id = 5")
    ) == bag([(5, 1, 5), (5, 1, 5), (None, 1, 5), (None, 1, None)])


def test_empty_input_returns_no_groups_or_edges(spark):
    assert not run_mark_near_duplicates(create_documents_df(spark, []))
    assert not any(map(bag, jaccard.similarity_join(create_documents_df(spark, []))))
