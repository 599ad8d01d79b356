"""Score documents for toxicity with a bidirectional recurrent network.

The network (see :mod:`beatbook.llm.classifier`) is trained on a bounded sample of labelled documents and then shipped
to the tasks, which score every window of every document. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from beatbook.llm.classifier import WindowClassifier, fit
from beatbook.llm.corpus import text_or_empty, working_steps
from beatbook.llm.words import chunk_batches
from beatbook.operators.joins import union_all

SAMPLE_DOCUMENTS = 8000
SAMPLE_BYTES = 24 << 20
TRAINING_STEPS = 300


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` is in the holdout fold used for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> WindowClassifier:
    """Train a classifier on the documents labelled 0 or 1 by the ``doc_id, toxic`` rows of ``labels``.

    The training sample is limited to ``sample_documents`` full texts and ``sample_bytes`` bytes, with each class
    allowed half of each limit. Sampling is by text hash, so the same input yields the same model regardless of
    partitioning.

    Null labels, null ids and texts without words are ignored. Identical texts are deduplicated, and count as toxic if
    any of their labels is toxic. With no toxic examples the model classifies nothing as toxic; with only toxic
    examples it classifies every text that has words as toxic.
    """
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
    )
    hashed_docs = docs.select("doc_id", xxhash64("text").alias("draw"), "text").filter(
        octet_length("text") > 0
    )
    with working_steps(docs.sparkSession) as scratch:
        labelled = hashed_docs.select(
            "doc_id", "draw", octet_length("text").alias("bytes")
        ).join(doc_labels, "doc_id")
        deduplicated = labelled.groupBy("draw", "bytes").agg(
            F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")
        )
        deduplicated = scratch.materialise(
            deduplicated.filter(col("bytes") <= sample_bytes // 2)
        )
        class_samples = [
            deduplicated.filter(col("toxic") == label)
            .orderBy("draw")
            .limit(sample_documents // 2)
            for label in (False, True)
        ]
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("toxic").orderBy("draw")
        )
        sampled_keys = (
            union_all(class_samples)
            .withColumn("so_far", cumulative_bytes)
            .filter(col("so_far") <= sample_bytes // 2)
        )
        sample = (
            hashed_docs.join(broadcast(sampled_keys), ["doc_id", "draw"])
            .select("draw", "text", "toxic")
            .distinct()
            .toArrow()
        )
    sample = sample.sort_by("draw")
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), steps=steps)


def toxicity_score(model: WindowClassifier) -> Column:
    """Return the probability that a row's ``text`` is toxic. The score depends only on that text."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [
                model.scores(chunk.column("text"))
                for chunk in chunk_batches([pa.record_batch({"text": texts})])
            ]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    # Mark the UDF nondeterministic so that Spark does not inline it into a filter on its result and evaluate it twice.
    return score.asNondeterministic()(text_or_empty())


def score_toxicity(docs: DataFrame, model: WindowClassifier) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the maximum toxicity over all windows of the text, without truncation.

    Null texts, empty texts and texts without words score 0. Duplicate rows are each scored. Empty input returns an
    empty result.
    """
    return docs.withColumn("score", toxicity_score(model))


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(toxicity_score(model) < threshold)
