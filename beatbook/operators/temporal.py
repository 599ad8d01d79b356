"""Lookbacks, nearest-time joins and sessionization, without pairwise joins of events.

Events are first aggregated to one row per key and timestamp, or per key and time bucket. Windows then run within
buckets, so the work per task is bounded by the time range even for skewed keys. The results are small relative
to the events, and are materialised before being joined back so that Spark can decide whether to broadcast them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_subtract,
    when,
)

from beatbook.functions.dates import epoch_micros, to_microseconds
from beatbook.operators.joins import fits_broadcast, join_lookup
from beatbook.operators.merge import prefilter_by_keys
from beatbook.runtime.scratch import materialise

# Bucket width as a multiple of the search span. Only rows near a boundary are replicated to the adjacent bucket.
_BUCKET_SPANS = 4


def with_preceding_events(
    events: DataFrame, key_cols: Sequence[str], time_col: str, lookback: timedelta
) -> DataFrame:
    """Return the events that have a strictly earlier event with the same key at most ``lookback`` before them.

    Adds ``forerunners``, the count of those events, and ``last_forerunner``, the latest one's time. Nulls never match.
    """
    span = to_microseconds(lookback)
    event_time = col("_time")
    width = span * _BUCKET_SPANS
    events = events.dropna(subset=[*key_cols, time_col])
    event_counts = (
        events.groupBy(*key_cols, time_col)
        .count()
        .withColumn("_time", epoch_micros(col(time_col)))
    )
    bucketed = event_counts.withColumn(
        "_bucket",
        explode(
            sequence(
                _time_bucket(event_time, width), _time_bucket(event_time + span, width)
            )
        ),
    )

    # Subtracting two running sums takes linear time. A sliding sum would recompute its whole frame for every row.
    window = Window.partitionBy(*key_cols, "_bucket").orderBy("_time")
    prior_count, expired_count = (
        coalesce(
            F.sum("count").over(
                window.rangeBetween(Window.unboundedPreceding, frame_end)
            ),
            lit(0),
        )
        for frame_end in (-1, -span - 1)
    )
    matches = (
        bucketed.withColumns(
            {
                "forerunners": prior_count - expired_count,
                "last_forerunner": lag(time_col).over(window),
            }
        )
        .filter(
            (col("_bucket") == _time_bucket(event_time, width))
            & (col("forerunners") > 0)
        )
        .select(*key_cols, time_col, "forerunners", "last_forerunner")
    )
    return join_lookup(events, materialise(matches), [*key_cols, time_col])


def join_nearest(
    events: DataFrame,
    candidates: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    candidate_id_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Inner-join each event to the nearest candidate with the same key within ``tolerance``, in either direction.

    Adds the candidate's ``candidate_id_col``, taking the smallest on a tie, and ``micros_apart``, which is
    positive if the event is later than the candidate. Nulls never match.

    Large inputs are prefiltered, so only rows that may have a match in their time bucket are shuffled.
    """
    span = to_microseconds(tolerance)
    event_time = col("_time")
    width = span * _BUCKET_SPANS
    events, candidates = (
        df.dropna(subset=[*key_cols, time_col]).withColumn(
            "_time", epoch_micros(col(time_col))
        )
        for df in (events, candidates)
    )
    event_bucket = _time_bucket(event_time, width).alias("_bucket")
    candidate_buckets = explode(
        sequence(
            _time_bucket(event_time - span, width),
            _time_bucket(event_time + span, width),
        )
    ).alias("_bucket")
    if not fits_broadcast(candidates):
        filtered_candidates = prefilter_by_keys(
            candidates.select(*key_cols, "_time", candidate_id_col, candidate_buckets),
            events.select(*key_cols, event_bucket),
        )
        candidates = materialise(filtered_candidates.drop("_bucket"))
        filtered_events = prefilter_by_keys(
            events.select("*", event_bucket),
            candidates.select(*key_cols, candidate_buckets),
        )
        events = materialise(filtered_events.drop("_bucket"))
    bucketed_candidates = (
        candidates.groupBy(*key_cols, "_time")
        .agg(F.min(candidate_id_col).alias(candidate_id_col))
        .select("*", candidate_buckets)
    )
    bucketed_events = (
        events.select(*key_cols, "_time").distinct().select("*", event_bucket)
    )

    # Each direction uses an expanding window frame, which Spark evaluates in linear time.
    candidate = when(isnotnull(candidate_id_col), struct("_time", candidate_id_col))
    window = Window.partitionBy(*key_cols, "_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbours = {
        side: last(candidate, ignorenulls=True).over(
            window.orderBy(sort_order, isnull(candidate_id_col))
        )
        for side, sort_order in {
            "_before": event_time.asc(),
            "_after": event_time.desc(),
        }.items()
    }

    def build_match(side: str) -> Column:
        time_diff = event_time - col(f"{side}._time")
        match = struct(
            F.abs(time_diff).alias("distance"),
            col(f"{side}.{candidate_id_col}"),
            time_diff.alias("micros_apart"),
        )
        return when(F.abs(time_diff) <= span, match)

    nearest_matches = (
        bucketed_candidates.unionByName(bucketed_events, allowMissingColumns=True)
        .withColumns(neighbours)
        .filter(isnull(candidate_id_col))
        .select(
            *key_cols, "_time", least(*map(build_match, neighbours)).alias("nearest")
        )
        .filter("nearest IS NOT NULL")
        .select(
            *key_cols, "_time", f"nearest.{candidate_id_col}", "nearest.micros_apart"
        )
    )
    return join_lookup(events, materialise(nearest_matches), [*key_cols, "_time"]).drop(
        "_time"
    )


def sessionize_events(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    event_id_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Group each key's events into sessions with gaps of at most ``max_gap``, dropping single-event sessions.

    Adds ``chain``, the session id, which is the ``event_id_col`` of one of its events. Nulls never match.
    """
    gap_micros = to_microseconds(max_gap)
    event_time = epoch_micros(col(time_col))
    # The bucket width equals the maximum gap, so all events in a bucket belong to the same session.
    bucketed = (
        events.dropna(subset=[*key_cols, time_col])
        .withColumn("_time", event_time)
        .withColumn("_bucket", _time_bucket("_time", gap_micros))
    )
    bucket_stats = bucketed.groupBy(*key_cols, "_bucket").agg(
        F.min("_time").alias("first"),
        F.max("_time").alias("last"),
        F.min(event_id_col).alias("member"),
        count("*").alias("events"),
    )
    window = Window.partitionBy(*key_cols).orderBy("_bucket")
    joins_previous = col("first") - lag("last").over(window) <= gap_micros
    joins_next = lead("first").over(window) - col("last") <= gap_micros
    sessions = (
        bucket_stats.withColumns(
            {"joins_previous": joins_previous, "joins_next": joins_next}
        )
        .withColumn(
            "chain",
            last(expr("if(joins_previous, NULL, member)"), ignorenulls=True).over(
                window
            ),
        )
        .filter("events > 1 OR joins_previous OR joins_next")
        .select(*key_cols, "_bucket", "chain")
    )
    return join_lookup(bucketed, materialise(sessions), [*key_cols, "_bucket"]).drop(
        "_time", "_bucket"
    )


def _time_bucket(micros: Column | str, width: int) -> Column:
    """Return the bucket index of a time in epoch microseconds, using exact floor division that also works before 1970."""
    return call_function(
        "div", try_subtract(micros, pmod(micros, lit(width))), lit(width)
    )
