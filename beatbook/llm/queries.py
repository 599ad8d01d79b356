"""Query entry points for the corpus operators, taking a Spark session and a directory of ``<table>.parquet`` inputs.

Each query applies one operator to a whole table and returns one row per input row (for search, per query and rank).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from beatbook.llm import (
    decontamination,
    extraction,
    jaccard,
    lines,
    mixing,
    search,
    secrets,
    substrings,
    toxicity,
    warc,
)
from beatbook.llm.classifier import WindowClassifier
from beatbook.llm.corpus import text_or_empty
from beatbook.llm.spans import extract_words
from beatbook.runtime.scratch import new_temp_path

SOURCE_WEIGHTS = (1, 2, 3)
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> WindowClassifier:
    """Train the toxicity classifier on the labelled documents outside the held-out fold."""
    labels = read_table(spark, sf_dir, "labels").filter(~toxicity.is_held_out())
    return toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), labels)


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing markup, boilerplate and the site template."""
    return extraction.extract_main_text(read_table(spark, sf_dir, "pages"))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return an index of payload sizes, digests and revisit references."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return warc.build_archive_index(spark, archive_dir)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, by inner product of the quantised vectors."""
    vectors = search.quantise_embeddings(read_table(spark, sf_dir, "embeddings"))
    return search.top_k(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan all documents with a fresh cache, returning their findings plus counts and a digest for the base kinds."""
    scanned = secrets.SecretScanCache(spark, new_temp_path(spark, "ledger")).scan(
        read_table(spark, sf_dir, "documents")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    allocated = mixing.allocate_copies(
        read_table(spark, sf_dir, "documents"), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    num_emitted = coalesce(col("copy") + 1, lit(0))
    # The last copy's index gives the number emitted, which avoids a groupBy and keeps duplicate rows separate.
    last_copies = mixing.explode_copies(allocated, keep_unused=True).filter(
        num_emitted == col("copies")
    )
    sampled_words = (col("size") * num_emitted).alias("taken")
    return last_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is in the held-out fold."""
    scored = toxicity.score_toxicity(
        read_table(spark, sf_dir, "documents"), train_toxicity_model(spark, sf_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components, linking those with five-word shingle Jaccard similarity >= 0.75."""
    marked = jaccard.mark_near_duplicates(read_table(spark, sf_dir, "documents"))
    return marked.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and compute a digest of the matched item IDs."""
    marked = decontamination.mark_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return marked.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with near-duplicate lines removed, and the number of lines removed."""
    deduplicated = lines.remove_similar_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of 20 or more words, and compute a digest of the rest."""
    deduplicated = substrings.remove_repeats(read_table(spark, sf_dir, "documents"))
    digest = sha2(array_join(extract_words(text_or_empty()), " "), 256)
    return deduplicated.select(
        "doc_id",
        "n_words",
        col("n_repeated").alias("n_removed"),
        digest.alias("kept_sha256"),
    )
