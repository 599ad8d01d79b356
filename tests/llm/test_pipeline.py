"""Tests that each pipeline stage removes only the documents it targets. The toxic words are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from beatbook.llm.queries import read_table
from beatbook.runtime.scratch import materialise
from tests.helpers import bag, create_df
from tests.llm.helpers import generate_words, with_conflicting_columns, write_tables

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
STAGES_BY_NAME = dict(corpus_pipeline.STAGES)

LONG_TEXT = " ".join(generate_words(random.Random(3), 30_000))
DUPLICATE_ROW = (5, "the very same row", "en", "a", 17)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (None, "a text without an id", None, None, None),
    (3, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
]


@pytest.fixture(scope="module")
def harmless_tables(tmp_path_factory):
    """Write label and benchmark tables that contain nulls and flag none of the edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("harmless"),
        documents={"doc_id": [1, 2, None], "text": ["fine words", None, "more"]},
        labels={"doc_id": [1, 2, None], "toxic": [0, None, 1]},
        benchmark={"item_id": [1, None], "text": [None, "an unseen question"]},
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    doc_words = [generate_words(rng, 80) for _ in range(200)]
    toxic_ids = set(range(150, 200))
    for doc_id in toxic_ids:
        doc_words[doc_id].insert(rng.randrange(80), "grobnik snarfle")
    rewrapped_text = (
        "\n".join(" ".join(doc_words[1][i : i + 20]) for i in range(0, 80, 20))
        + " more"
    )
    texts = [
        *map(" ".join, doc_words),
        " ".join(doc_words[0]),
        rewrapped_text,
        None,
        "",
    ]
    doc_ids = list(range(len(texts)))
    data_dir = write_tables(
        tmp_path,
        documents={
            "doc_id": doc_ids,
            "text": texts,
            "source": ["a", "b"] * 102,
            "n_chars": [len(text or "") for text in texts],
        },
        labels={
            "doc_id": doc_ids,
            "toxic": [int(doc_id in toxic_ids) for doc_id in doc_ids],
        },
        benchmark={"item_id": [1], "text": [" ".join(doc_words[2][30:42])]},
    )

    docs_df, remaining_ids = read_table(spark, data_dir, "documents"), set(doc_ids)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), target_ids in zip(
        filter_stages, [toxic_ids, {200}, {201}, {2}], strict=True
    ):
        filtered_df = materialise(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes, name
        docs_df, remaining_ids = filtered_df, remaining_ids - target_ids
        assert sorted(row[:2] for row in docs_df.collect()) == [
            (doc_id, texts[doc_id]) for doc_id in sorted(remaining_ids)
        ], name

    source_counts = dict(
        mix_stage(spark, docs_df, data_dir).groupBy("source").count().collect()
    )
    assert 1.5 < source_counts["b"] / source_counts["a"] < 2.7


def test_pipeline_runs_end_to_end_on_sample_corpus(spark, sample_corpus):
    mixed_df = corpus_pipeline.run(spark, sample_corpus)
    rows = mixed_df.collect()
    assert mixed_df.columns == [
        *read_table(spark, sample_corpus, "documents").columns,
        "copy",
    ]
    assert len({(row.doc_id, row["copy"]) for row in rows}) == len(rows) > 500
    assert all(
        row["copy"] < 3 and row.n_chars == len(row.text) for row in rows if row.text
    )


@pytest.mark.parametrize("name", STAGES_BY_NAME)
def test_stage_preserves_edge_case_rows_and_extra_columns(spark, harmless_tables, name):
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)
    )
    result_df = materialise(STAGES_BY_NAME[name](spark, docs_df, harmless_tables))
    input_rows = bag(docs_df)
    assert result_df.drop("copy").dtypes == docs_df.dtypes
    if name == "mix_sources":
        assert bag(result_df.drop("copy")).keys() <= input_rows.keys()
        assert bag(result_df.filter("source IS NULL").select("doc_id")) == bag(
            [(1,), (None,)] * 3
        )
    else:
        assert bag(result_df) == (
            bag(input_rows.keys()) if name == "ngram_jaccard_join" else input_rows
        )


@pytest.mark.parametrize("name", STAGES_BY_NAME)
def test_stage_returns_empty_output_for_empty_input(spark, harmless_tables, name):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    result_df = materialise(STAGES_BY_NAME[name](spark, docs_df, harmless_tables))
    assert (result_df.drop("copy").dtypes, result_df.collect()) == (docs_df.dtypes, [])
