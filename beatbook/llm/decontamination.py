"""Detect and remove benchmark contamination in training documents.

The benchmark's windows (word n-grams) are hashed and broadcast. Each document window is joined to them by hash, and
matches are verified by comparing the words. Only matches are shuffled, and only built-in Spark functions are used.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
consecutive words of a benchmark item. A shorter item forms a single window, and an item with no words has none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from beatbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    texts,
    text_or_empty,
    add_finding_columns,
    drop_docs_with_findings,
    working_steps,
)
from beatbook.llm.spans import (
    count_covered_words,
    lower_ascii,
    merge_spans,
    spans_or_empty,
    remove_spans,
    extract_words,
)
from beatbook.operators.joins import join_lookup
from beatbook.runtime.scratch import materialise

WINDOW = 10
# Java regexes match individual characters with one table lookup but test ranges sequentially, which is much slower.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())

# Above this in-memory size, the benchmark windows are joined with a shuffle instead of a broadcast.
MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_ENTRY = 80

# Documents are scanned in segments of this many windows, so row size does not grow with text length.
_SEGMENT_WORDS = 256


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the ``item_id, text`` rows of ``benchmark``.

    Adds ``n_words``, ``hit_spans`` (merged word spans covered by matching windows), ``n_hit`` (total words in those
    spans), ``item_ids`` (sorted distinct ids of the matching items) and ``contaminated``.

    Null and empty texts have no words and are never contaminated. An item with a null id still produces matches but
    is omitted from ``item_ids``. Items may be duplicated or share windows. Duplicate documents get the same result.
    If the benchmark is empty, no document is contaminated.
    """

    def build_columns(finding: Column) -> dict[str, Column]:
        return {
            "n_words": size(extract_words(text_or_empty(), SEPARATORS)).cast("bigint"),
            "hit_spans": spans_or_empty(finding.spans),
            "n_hit": count_covered_words(finding.spans),
            "item_ids": coalesce(finding.item_ids, array()),
            "contaminated": finding.isNotNull(),
        }

    return add_finding_columns(
        docs,
        _find_contamination(docs, benchmark, window, max_broadcast_bytes),
        build_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`mark_contamination` flags, leaving the rest unchanged."""
    return drop_docs_with_findings(
        docs, _find_contamination(docs, benchmark, window, MAX_BROADCAST_BYTES)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW
) -> DataFrame:
    """Return all rows of ``docs``, with the spans found by :func:`mark_contamination` removed from the text."""
    findings = _find_contamination(docs, benchmark, window, MAX_BROADCAST_BYTES)
    return add_finding_columns(
        docs,
        findings,
        lambda finding: {"text": remove_spans(col("text"), finding.spans, SEPARATORS)},
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return one row per contaminated document, with its ``spans`` and ``item_ids``."""
    if window < 1:
        raise ValueError("A window has at least one word")
    with working_steps(docs.sparkSession) as scratch:
        benchmark_windows = scratch.materialise(_benchmark_windows(benchmark, window))
        entry_bytes = (
            octet_length("known_words") + 8 * size("item_ids") + _BYTES_PER_ENTRY
        )
        lengths, estimated_bytes = benchmark_windows.agg(
            collect_set("length"), coalesce(F.sum(entry_bytes), lit(0))
        ).first()
        doc_windows = _sliding_windows(
            texts(docs).select(*DOC_KEY_COLUMNS, _normalized_words()),
            DOC_KEY_COLUMNS,
            sorted(lengths) or [window],
        )
        if estimated_bytes <= max_broadcast_bytes:
            candidates = doc_windows.join(broadcast(benchmark_windows), "hash")
        else:
            candidates = join_lookup(doc_windows, benchmark_windows, ["hash"])
        matches = candidates.filter("words = known_words")
        # Collect into sets so that duplicate rows of a document do not increase memory usage.
        spans = collect_set(
            struct("start", (col("start") + col("length")).alias("end"))
        )
        findings = matches.groupBy(*DOC_KEY_COLUMNS).agg(
            merge_spans(spans["start"], spans["end"]).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        return materialise(findings)


def _normalized_words() -> Column:
    return extract_words(lower_ascii(text_or_empty()), SEPARATORS).alias("words")


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct benchmark window as ``hash, known_words, length, item_ids``."""
    items = benchmark.select("item_id", _normalized_words())
    short_windows = items.filter(size("words").between(1, window - 1)).select(
        "item_id",
        xxhash64("words").alias("hash"),
        array_join("words", " ").alias("words"),
    )
    windows = (
        _sliding_windows(items, ["item_id"], [window])
        .drop("start")
        .unionByName(short_windows)
    )
    distinct_windows = windows.groupBy("hash", col("words").alias("known_words")).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return distinct_windows.withColumn("length", size(split("known_words", " ")))


def _sliding_windows(
    df: DataFrame, key_columns: Sequence[str], lengths: Sequence[int]
) -> DataFrame:
    """Explode ``words`` into sliding windows of each of the given ``lengths``, as ``start, hash, words``."""
    # Use a generator so the words are computed once; Spark may inline a plain expression into each of its uses.
    tokenized = df.select(*key_columns, explode_outer(array("words")).alias("words"))
    offsets = explode(sequence(lit(0), size("words"), lit(_SEGMENT_WORDS))).alias(
        "offset"
    )
    segment = F.slice(
        "words", col("offset") + 1, _SEGMENT_WORDS + max(lengths) - 1
    ).alias("piece")
    segments = tokenized.select(*key_columns, "words", offsets).select(
        *key_columns, "offset", segment
    )
    starts = segments.withColumn(
        "at", explode(sequence(lit(0), least(size("piece"), lit(_SEGMENT_WORDS - 1))))
    )
    window_length = (
        lit(lengths[0]) if len(lengths) == 1 else explode(lit(list(lengths)))
    )
    windows = starts.withColumn("length", window_length).filter(
        col("at") + col("length") <= size("piece")
    )
    # xxhash64 and concat_ws both skip nulls, so one list of word columns works for every window length.
    words = [
        when(col("length") > i, get("piece", col("at") + i))
        for i in range(max(lengths))
    ]
    start = col("offset") + col("at")
    return windows.select(
        *key_columns,
        start.alias("start"),
        xxhash64(*words).alias("hash"),
        concat_ws(" ", *words).alias("words"),
    )
