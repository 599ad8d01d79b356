"""Tests for source mixing: per-source targets, repetition rates and sampling."""

from __future__ import annotations

from collections import Counter

import pytest

from beatbook.llm.mixing import (
    allocate_copies,
    cyclic_weights,
    mix_sources,
    named_weights,
)
from beatbook.llm.queries import source_mix
from tests.helpers import bag, create_df, get_physical_plan
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    with_conflicting_columns,
    write_tables,
)

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def test_caps_small_source_at_three_copies_and_redistributes_excess_by_weight(
    spark, nothing_broadcast
):
    sources = ["B"] * 2000 + ["a"] * 20 + [None] * 2000
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, source, "two words") for doc_id, source in enumerate(sources)],
    )
    rows = allocate_copies(docs_df, cyclic_weights([1, 2, 3])).collect()

    targets = {"B": 1980, "a": 120, None: 5940}
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.size * row.copies
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.08)
    assert {(row.source, row.copies) for row in rows} == {
        ("B", 0),
        ("B", 1),
        ("a", 3),
        (None, 1),
        (None, 2),
    }


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, "odd", text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "word " * 50_000])
    ]
    rows += [rows[4], (None, "odd", "no id"), (99, "wordless", None)]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    weights = named_weights({}, others=1)
    mixed_df = mix_sources(docs_df.repartition(5), weights, budget=1.5)
    allocations = allocate_copies(docs_df, weights, budget=1.5).collect()

    assert mixed_df.columns == [*docs_df.columns, "copy"]
    assert not any(
        operator in get_physical_plan(mixed_df)
        for operator in ("Python", "InArrow", "InPandas")
    )
    assert bag(mixed_df.select("doc_id", "copy")) == bag(
        (row.doc_id, n) for row in allocations for n in range(row.copies)
    )
    assert all(row.size == len(split_on_whitespace(row.text)) for row in allocations)
    assert {(row.source, row.copies) for row in allocations} == {
        ("odd", 1),
        ("odd", 2),
        ("wordless", 0),
    }


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(
            create_df(spark, DOCUMENTS_SCHEMA, []), cyclic_weights([1])
        ).collect()
        == []
    )


def test_reports_duplicate_rows_separately_without_shuffle(spark, tmp_path):
    texts = ["two words", "two words", "word " * 100]
    report_df = source_mix(
        spark,
        write_tables(
            tmp_path,
            documents={"doc_id": [1, 1, 2], "source": list("aab"), "text": texts},
        ),
    )
    assert "hashpartitioning" not in get_physical_plan(report_df)
    assert bag(report_df.where("doc_id = 1").select("size", "taken")) == bag(
        [(2, 6), (2, 6)]
    )
