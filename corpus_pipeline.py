"""Build a training mix from raw documents: remove toxic text, duplicate lines, near duplicates and contamination.

Each stage takes a session, the previous stage's output, and the directory of input tables. Its result is materialised
as Parquet in the cluster's shared directory, so losing an executor recomputes at most part of one stage.

Documents with null or empty text pass every filter and add no words to the mix. Null ids, languages and sources are
treated as ordinary values. Rows that contain words and share both id and text are deduplicated. Extra columns are
passed through, except that the mixing stage overwrites a column named ``copy``. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.llm import decontamination, jaccard, lines, mixing, toxicity
from beatbook.llm.queries import SOURCE_WEIGHTS, read_table, train_toxicity_model
from beatbook.runtime.scratch import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and update ``n_chars``. Drop documents that lose all their words."""
    return lines.drop_similar_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to cyclic source weights of 1, 2, 3. ``copy`` indexes a document's copies."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. The result is valid for the lifetime of the Spark application."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
