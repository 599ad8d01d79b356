"""Tests that line deduplication removes the same lines as a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from beatbook.llm import lines
from tests.helpers import bag
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    assign_ids,
    tokenize_words,
    generate_words,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows, threshold_pct=75):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        input_lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in input_lines:
            words = frozenset(tokenize_words(line))
            if not any(
                100 * len(words & other) >= threshold_pct * len(words | other) > 0
                for other in seen
            ):
                kept_lines.append(line)
            seen.add(words)
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(input_lines),
                len(input_lines) - len(kept_lines),
            )
        )
    return bag(result)


def run_line_dedup(docs_df, **options):
    return bag(
        lines.remove_similar_lines(docs_df, **options).select(
            "doc_id", "text", "n_lines", "n_removed"
        )
    )


def generate_corpus(vocab_size: int):
    """Generate groups of lines near the similarity threshold, including sizes at which token sets get partitioned."""
    rng, all_lines = random.Random(vocab_size), []
    for length in (1, 3, 4, 8, 20, 50, 90, 100, 125, 190, 260, 800):
        variants = [generate_words(rng, length, vocab_size)]
        for _ in range(30):
            parent = rng.choice(variants)
            truncated = parent[: int(len(parent) * rng.uniform(0.7, 0.8))]
            variants.append(
                rng.choice(
                    [
                        truncated,
                        apply_random_edits(
                            rng, parent, rng.randrange(2 + length // 2), vocab_size
                        ),
                    ]
                )
            )
        all_lines += [" ".join(words) for words in variants]
    rng.shuffle(all_lines)
    return assign_ids(
        [
            *("\n".join(all_lines[i : i + 5]) for i in range(0, len(all_lines), 5)),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )


@pytest.mark.parametrize(
    "percent, vocabulary, options",
    [
        (75, 50_000, {}),
        (75, 300, {"postings_per_bucket": 60, "block_tokens": 400}),
        (40, 3000, {"block_tokens": 2000}),
    ],
)
def test_removed_lines_match_brute_force(spark, percent, vocabulary, options):
    rows = generate_corpus(vocabulary)
    assert run_line_dedup(
        create_documents_df(spark, rows), similarity=percent / 100, **options
    ) == brute_force_line_dedup(rows, percent)


def test_handles_many_near_duplicates_and_very_long_texts(spark, nothing_broadcast):
    rng = random.Random(2)
    base_line = generate_words(rng, 30)
    long_line = generate_words(rng, 4000, 10**6)
    near_duplicates = [
        f"{' '.join(apply_random_edits(rng, base_line, rng.randrange(14)))}\nthe same footer"
        for _ in range(600)
    ]
    rows = assign_ids(
        [
            *near_duplicates,
            "again and again\n" * 5000,
            " ".join(long_line),
            " ".join(long_line[:3100]),
            " ".join(long_line[2000:]),
        ]
    )
    assert run_line_dedup(
        create_documents_df(spark, rows), postings_per_bucket=300, block_tokens=2000
    ) == brute_force_line_dedup(rows)


def test_removes_line_even_if_its_only_match_is_also_removed(spark):
    rows = [(1, "a b c\n\n---"), (2, "C, b; A: d!\n\n---\nb c d"), (3, "a b x")]
    expected = [(1, "a b c\n\n---", 3, 0), (2, "\n---", 4, 2), (3, "a b x", 1, 0)]
    assert run_line_dedup(create_documents_df(spark, rows)) == bag(expected)


def test_drop_similar_lines_preserves_columns_and_updates_n_chars(spark):
    rows = [
        (1, "a b\nc"),
        (1, "a b\nc"),
        (2, "b a\n..."),
        (None, "c\nnew"),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumns(
        {"n_chars": F.length("text"), "n_lines": lit(-1)}
    )
    deduped_df = lines.drop_similar_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (1, "a b\nc", 5),
        (1, "a b\nc", 5),
        (None, "new", 3),
        (4, None, None),
        (5, "", 0),
    ]
    assert bag(deduped_df.select("doc_id", "text", "n_chars", "n_lines")) == bag(
        (*row, -1) for row in expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert run_line_dedup(create_documents_df(spark, rows)) == brute_force_line_dedup(
        rows
    )
