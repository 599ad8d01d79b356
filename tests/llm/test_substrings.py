"""Tests that seed-and-extend deduplication removes the same words as a brute-force sliding-window lookup."""

from __future__ import annotations

import random

import pytest

from beatbook.llm import substrings
from beatbook.llm.packing import exchange
from tests.helpers import bag, create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    assign_ids,
    generate_words,
    split_on_whitespace,
    with_conflicting_columns,
)


def brute_force_repeated_substrings(rows, window_size):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = split_on_whitespace(text), set()
        for i in range(len(words) - window_size + 1):
            if (ngram := tuple(words[i : i + window_size])) in seen:
                removed_positions.update(range(i, i + window_size))
            seen.add(ngram)
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                *(word for i, word in enumerate(words) if i not in removed_positions),
            )
        )
    return bag(result)


def run_mark_repeated_substrings(docs_df, **options):
    def get_remaining_words(row):
        removed_positions = {i for start, end in row.repeats for i in range(start, end)}
        return [
            word
            for i, word in enumerate(split_on_whitespace(row.text))
            if i not in removed_positions
        ]

    rows = substrings.mark_repeats(docs_df, **options).collect()
    return bag(
        (row.doc_id, row.n_words, row.n_repeated, *get_remaining_words(row))
        for row in rows
    )


def generate_overlapping_texts(vocab_size: int):
    """Generate texts by concatenating and editing slices of earlier texts."""
    rng = random.Random(vocab_size)
    texts = [
        generate_words(rng, 80, vocab_size),
        ["la"] * 70,
        ["tic", "tac", "toe"] * 25,
    ]
    for _ in range(250):
        slices = [
            rng.choice(texts)[rng.randrange(30) :][: rng.randrange(50)]
            for _ in range(3)
        ]
        texts.append(
            apply_random_edits(
                rng,
                sum(slices, generate_words(rng, rng.randrange(9), vocab_size)),
                rng.randrange(4),
                vocab_size,
            )
        )
    return assign_ids([*map(" ".join, texts), *EDGE_CASE_TEXTS])


@pytest.mark.parametrize(
    "window, vocabulary, common_anchor",
    [(20, 5000, 1024), (20, 2, 1024), (20, 3, 6), (7, 4, 1024), (2, 60, 20)],
)
def test_repeats_match_brute_force(spark, window, vocabulary, common_anchor):
    rows = generate_overlapping_texts(vocabulary)
    assert run_mark_repeated_substrings(
        create_documents_df(spark, rows, 7), window=window, common_anchor=common_anchor
    ) == brute_force_repeated_substrings(rows, window)


def test_repeats_match_brute_force_when_buckets_span_many_batches(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(substrings, "bucket_count", lambda *_: 2)
    monkeypatch.setattr(substrings, "_ANCHORS_PER_BUCKET", 20)
    monkeypatch.setattr(substrings, "_SEED_WORDS_PER_BUCKET", 400)
    rows = generate_overlapping_texts(3)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert run_mark_repeated_substrings(
            create_documents_df(spark, rows), common_anchor=6
        ) == brute_force_repeated_substrings(rows, 20)


def test_shuffled_records_are_independent_of_input_row_order(spark, monkeypatch):
    def exchange_spy(df, layout, scatter, *args):
        scattered = scatter(df.toArrow().combine_chunks().to_batches())
        emitted.append(
            bag(
                row
                for buckets, records in scattered
                for row in zip(buckets, records["doc"], records["at"])
            )
        )
        return exchange(df, layout, scatter, *args)

    emitted = []
    rows = generate_overlapping_texts(5000)
    monkeypatch.setattr(substrings, "exchange", exchange_spy)
    for input_rows in (rows, rows[::-1]):
        substrings.mark_repeats(
            create_df(spark, "doc_id bigint, text string", input_rows).coalesce(1)
        )
    assert emitted and emitted[: len(emitted) // 2] == emitted[len(emitted) // 2 :]


def test_handles_common_passage_and_very_long_texts(spark, nothing_broadcast):
    rng = random.Random(3)
    passage = generate_words(rng, 55)
    long_doc = generate_words(rng, 60_000)
    overlapping_docs = [
        generate_words(rng, 12)
        + passage[: rng.choice([16, 55])]
        + generate_words(rng, 12)
        for _ in range(1500)
    ]
    rows = assign_ids(
        map(
            " ".join,
            [
                *overlapping_docs,
                long_doc,
                apply_random_edits(rng, long_doc, 2000),
                ["same"] * 30_000,
            ],
        )
    )
    assert run_mark_repeated_substrings(
        create_documents_df(spark, rows)
    ) == brute_force_repeated_substrings(rows, 20)


def test_remove_repeats_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, " x\ta  b\nc y\n\nz "),
        (None, "b c d"),
        (3, "A b c"),
        (4, None),
    ]
    deduped_df = substrings.remove_repeats(
        with_conflicting_columns(create_documents_df(spark, rows)), window=3
    )
    expected = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, " x\ty\n\nz "),
        (None, ""),
        (3, "A b c"),
        (4, None),
    ]
    assert bag(deduped_df.select("doc_id", "text", "spans")) == bag(
        (*row, "spans") for row in expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_has_no_repeats(spark, rows):
    assert run_mark_repeated_substrings(
        create_documents_df(spark, rows)
    ) == brute_force_repeated_substrings(rows, 20)
