"""Tests for the toxicity classifier on held-out labels and edge-case rows. The toxic words are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from beatbook.llm import classifier, queries, recurrent
from beatbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import bag, create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_ids,
    tokenize_words,
    generate_words,
    with_conflicting_columns,
)

TOXIC_WORDS = ["grobnik", "snarfle"]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(0)
    labels = np.arange(400) % 4 == 0
    texts = [
        generate_words(rng, rng.randrange(60), 200)
        + TOXIC_WORDS * int(is_toxic)
        + generate_words(rng, rng.randrange(30), 200)
        for is_toxic in labels
    ]
    return classifier.fit(pa.array(map(" ".join, texts)), labels, steps=150)


def test_held_out_f1_score_meets_threshold(spark, large_corpus):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{large_corpus}/labels.parquet").to_pylist()
    }
    held_out_rows = (
        queries.toxicity_scores(spark, large_corpus).filter("held_out").collect()
    )
    confusion_matrix = bag(
        (labels[row.doc_id], row.predicted)
        for row in held_out_rows
        if row.doc_id in labels
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= 0.9
    ), confusion_matrix


def test_detects_toxic_passage_anywhere_in_very_long_text(model):
    words = generate_words(random.Random(1), 50_000, 200)
    texts = [
        words,
        *(words[:i] + TOXIC_WORDS + words[i:] for i in (0, 25_000, len(words))),
    ]
    assert (model.scores(pa.array(map(" ".join, texts))) >= 0.5).tolist() == [
        False,
        True,
        True,
        True,
    ]


def test_scores_edge_case_rows_and_drops_only_toxic_ones(spark, model):
    clean_rows = assign_ids(EDGE_CASE_TEXTS)
    clean_rows += [clean_rows[4], (None, "w1 w2 w3")]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*clean_rows, (1, " ".join(["w1", *TOXIC_WORDS, "w2"]))]
        )
    )
    assert all(
        0 < row.score <= 1 if tokenize_words(row.text) else row.score == 0
        for row in score_toxicity(docs_df, model).collect()
    )
    assert bag(drop_toxic(docs_df, model).select("doc_id", "text")) == bag(clean_rows)
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_predicts_non_toxic_without_valid_labels(spark):
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", [(1, None), (None, 1), (2, 1)]
    )
    untrained_model = fit_toxicity(
        create_documents_df(spark, [(1, "some words"), (2, None)]), labels_df
    )
    assert untrained_model.scores(pa.array(["some words"]))[0] < 0.5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in recurrent.init_weights(3, 4, rng).items()
    }
    embeddings = rng.normal(size=(6, 3))
    logit_grads = np.array([1, -2.0])
    windows = np.array([[1, 2, 3, 2, 5], [4, 1, 0, 0, 0]])

    def run_forward_pass() -> recurrent.ForwardPass:
        return recurrent.read(
            weights,
            recurrent.gate_inputs(weights, embeddings),
            windows,
            for_training=True,
        )

    weight_grads, embedding_grads = recurrent.compute_gradients(
        weights, embeddings, windows, run_forward_pass(), logit_grads
    )
    for values, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (embeddings, embedding_grads),
    ]:
        perturbation = rng.normal(0, 1e-7, values.shape)
        baseline_logits = run_forward_pass().logits
        values += perturbation
        assert (
            run_forward_pass().logits - baseline_logits
        ) @ logit_grads == pytest.approx((gradient * perturbation).sum(), rel=1e-3)
