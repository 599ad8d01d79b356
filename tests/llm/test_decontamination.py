"""Test benchmark decontamination against a brute-force reference implementation."""

from __future__ import annotations

import random

import pytest

from beatbook.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.helpers import bag, create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_ids,
    tokenize_words,
    generate_words,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + ngram_size]) in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"]
)
def test_mark_contamination_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(0)
    passage = generate_words(rng, 25)
    items = [
        (1, " ".join(passage)),
        (2, " ".join(passage[5:17])),
        (3, "One!"),
        (3, "one"),
        (4, None),
        (None, "é É ß"),
    ]
    overlapping_docs = [
        generate_words(rng, offset) + passage[:length]
        for offset in (0, 250, 256, 5000)
        for length in (9, 10, 25)
    ]
    rows = assign_ids(
        [*EDGE_CASE_TEXTS, *(", ".join(words).upper() for words in overlapping_docs)]
    )
    rows += [rows[-1], (None, "one")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    marked_rows = mark_contamination(
        docs_df,
        create_df(spark, BENCHMARK_SCHEMA, items),
        max_broadcast_bytes=max_broadcast_bytes,
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in marked_rows
    )
    assert bag(actual) == bag(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_removes_contaminated_spans_or_documents(spark):
    clean_rows = [(2, "what, six?"), (3, None)]
    docs_df = create_documents_df(spark, [(1, "So: what is SIX? Well."), *clean_rows])
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "What is six")])
    assert bag(remove_contaminated_spans(docs_df, benchmark_df)) == bag(
        [(1, "So: Well."), *clean_rows]
    )
    assert bag(drop_contaminated(docs_df, benchmark_df)) == bag(clean_rows)
    assert bag(drop_contaminated(docs_df, benchmark_df.limit(0))) == bag(docs_df)
    assert mark_contamination(docs_df.limit(0), benchmark_df).collect() == []
