"""Column expressions for tokenising text into words and manipulating word spans.

A span is a ``start, end`` struct of zero-based word indices, with an exclusive end. ``separators`` is the body of a
regex character class. Every expression runs in time linear in the length of the text.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from beatbook.llm.corpus import WHITE_SPACE

_SPANS_TYPE = "array<struct<start:int,end:int>>"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda computed: func(computed))[0]


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    return regexp_extract_all(text, lit(f"[^{separators}]+"), 0)


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, F.array().cast(_SPANS_TYPE))


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends can be sorted independently: once they are, there is a gap wherever the next start is greater
    than the previous end.
    """

    def merge(bounds: Column) -> Column:
        sorted_starts = bounds["starts"]
        sorted_ends = bounds["ends"]
        merged_starts = F.filter(
            sorted_starts,
            lambda start, i: coalesce(start > get(sorted_ends, i - 1), lit(True)),
        )
        merged_ends = F.filter(
            sorted_ends,
            lambda end, i: coalesce(get(sorted_starts, i + 1) > end, lit(True)),
        )
        return arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)

    return evaluate_once(
        struct(sort_array(starts).alias("starts"), sort_array(ends).alias("ends")),
        merge,
    )


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by merged spans. Returns 0 if ``spans`` is null."""
    return aggregate(
        spans_or_empty(spans),
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )


def remove_spans(text: Column, spans: Column, separators: str = WHITE_SPACE) -> Column:
    """Remove the words covered by merged spans, along with their trailing separators. Null spans remove nothing."""

    def join_remaining(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: array_join(_slice_array(tokens, start, end), ""),
        )
        return array_join(segments, "")

    leading = regexp_extract(text, f"^[{separators}]*", 0)
    tokens = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    return when(spans.isNull(), text).otherwise(
        concat(leading, evaluate_once(tokens, join_remaining))
    )


def _slice_array(array: Column, start: Column, end: Column) -> Column:
    """Return ``array[start:end]``, or null if empty. Inside a lambda, ``slice`` would copy the whole array per call."""
    return when(
        end > start, transform(sequence(start, end - 1), lambda i: get(array, i))
    )
