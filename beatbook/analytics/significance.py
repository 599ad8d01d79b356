"""Space-time scan for locations and periods with a statistically significant excess of crime.

The null hypothesis is that all locations share the same distribution of crime over months, as in the space-time
permutation scan (Kulldorff et al., 2005). A location's total controls for its size, and the shared distribution for
trend and seasonality. Periods from one month up to the full date range are tested against a Poisson distribution.
The p-value is Bonferroni-corrected for the number of possible periods, so no Monte Carlo simulation is needed.

With enough data even the smallest deviation from a model is significant, so each period is tested against its
expected count plus a tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    col,
    collect_list,
    exists,
    exp,
    explode,
    expr,
    first,
    inline,
    lag,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    when,
)

from beatbook.functions.dates import month_number
from beatbook.operators.joins import union_all
from beatbook.runtime.scratch import materialise
from beatbook.runtime.session import map_concurrently, create_local_df
from beatbook.sources.schemas import DOUBLE, INT, schema

LOCATION_LEVELS = {
    "station": ("source_system", "station_id", "station_name"),
    "area": ("area",),
}

# Default fraction by which a hotspot must exceed its expected count. With 0, any significant excess qualifies.
TOLERATED_EXCESS = 0.2

_RESULT_COLUMNS = (
    "first_month",
    "last_month",
    "observed",
    "expected",
    "relative_risk",
    "log_likelihood_ratio",
    "p_value",
)


def find_significant_hotspots(
    crimes_df: DataFrame,
    alpha: float = 0.05,
    tolerated_excess: float = TOLERATED_EXCESS,
) -> DataFrame:
    """Return the significant periods for each station and each postcode, distinguished by the ``level`` column."""
    renamed_df = crimes_df.withColumnRenamed("crime_location", "area")
    dfs_by_level = {
        "station": renamed_df.filter("station_id IS NOT NULL"),
        "area": renamed_df.filter("area IS NOT NULL"),
    }

    def scan_level(level: str) -> DataFrame:
        result_df = scan(
            dfs_by_level[level],
            LOCATION_LEVELS[level],
            "report_date",
            alpha,
            tolerated_excess,
        )
        return result_df.withColumn("level", lit(level))

    hotspots_df = union_all(
        map_concurrently(crimes_df.sparkSession, scan_level, LOCATION_LEVELS)
    )
    return hotspots_df.select(
        "level",
        *[name for location_cols in LOCATION_LEVELS.values() for name in location_cols],
        *_RESULT_COLUMNS,
    )


def scan(
    events_df: DataFrame,
    location_cols: Sequence[str],
    timestamp_col: str,
    alpha: float,
    tolerated_excess: float = TOLERATED_EXCESS,
) -> DataFrame:
    """Return each location's highest-scoring non-overlapping periods that are significant at ``alpha``.

    If no location has a real excess, the probability of any false positive is at most about ``alpha``.
    """
    monthly_df = (
        events_df.dropna(subset=[timestamp_col])
        .groupBy(*location_cols, month_number(timestamp_col).alias("month"))
        .count()
    )
    counts_df = materialise(
        monthly_df.withColumn(
            "size", F.sum("count").over(Window.partitionBy(*location_cols))
        )
    )
    monthly_shares = _cumulative_monthly_shares(counts_df)
    num_tests = max(
        1,
        counts_df.select(*location_cols).distinct().count()
        * math.comb(len(monthly_shares) + 1, 2),
    )
    shares_df = create_local_df(
        events_df.sparkSession,
        monthly_shares,
        schema(month=INT, before=DOUBLE, through=DOUBLE),
    )

    month_window = Window.partitionBy(*location_cols).orderBy("month")
    cumulative_df = counts_df.join(broadcast(shares_df), "month").withColumn(
        "so_far", F.sum("count").over(month_window)
    )
    # Trimming a non-elevated month from either end raises a period's score, so only elevated months can be endpoints.
    elevated_df = cumulative_df.filter(
        col("count") > expr("size * (through - before)") * (1 + tolerated_excess)
    )
    period_starts = [
        lag("start", length - 1).over(month_window)
        for length in _scan_window_lengths(len(monthly_shares))
    ]
    periods_df = (
        elevated_df.withColumn(
            "start", struct("month", "before", expr("so_far - count AS earlier"))
        )
        .withColumn("starts", array(*period_starts, first("start").over(month_window)))
        .withColumn("start", explode(array_distinct(array_compact("starts"))))
        .selectExpr(
            *location_cols,
            "start.month AS first",
            "month AS last",
            "so_far - start.earlier AS observed",
            "size * (through - start.before) AS expected",
        )
        .withColumn("tolerated", col("expected") * (1 + tolerated_excess))
        .filter("observed > tolerated")
    )

    observed = col("observed")
    tolerated = col("tolerated")
    scored_df = periods_df.withColumn(
        "log_likelihood_ratio",
        observed * log(observed / tolerated) - (observed - tolerated),
    )
    scored_df = scored_df.withColumn(
        "log_p", _log_poisson_tail() + math.log(num_tests)
    ).filter(col("log_p") <= math.log(alpha))
    return _select_non_overlapping_periods(scored_df, location_cols).select(
        *location_cols,
        _month_number_to_date("first").alias("first_month"),
        _month_number_to_date("last").alias("last_month"),
        "observed",
        "expected",
        (observed / col("expected")).alias("relative_risk"),
        "log_likelihood_ratio",
        exp("log_p").alias("p_value"),
    )


def _scan_window_lengths(max_length: int) -> list[int]:
    """Return period lengths in elevated months: 1 to 12, then growing by a sixth per step to limit their number."""
    lengths = [1]
    while lengths[-1] < max_length:
        lengths.append(lengths[-1] + max(lengths[-1] // 6, 1))
    return lengths


def _cumulative_monthly_shares(counts_df: DataFrame) -> list[dict]:
    """Return the expected cumulative share of a location's events ``before`` and ``through`` each month with events.

    Locations are weighted by the square root of their size. Otherwise a single very large surge would dominate the
    distribution and make every other month look elevated at all other locations.
    """
    monthly_totals = sorted(
        counts_df.groupBy("month").agg(expr("sum(count / sqrt(size))")).collect()
    )
    cumulative = list(accumulate((total for _, total in monthly_totals), initial=0))
    return [
        {
            "month": month,
            "before": cumulative[index] / cumulative[-1],
            "through": cumulative[index + 1] / cumulative[-1],
        }
        for index, (month, _) in enumerate(monthly_totals)
    ]


def _log_poisson_tail() -> Column:
    """Return a tight upper bound on log P(X >= ``observed``), where X is Poisson with mean ``tolerated``.

    Stirling's formula bounds the first term of the tail, and a geometric series bounds the rest.
    """
    observed = col("observed")
    first_term = -col("log_likelihood_ratio") - log(2 * math.pi * observed) / 2
    return first_term - log1p(-col("tolerated") / (observed + 1))


def _select_non_overlapping_periods(
    periods_df: DataFrame, location_cols: Sequence[str]
) -> DataFrame:
    """Greedily select each location's periods by descending score, skipping any that overlap a selected period.

    The number of months bounds the size of the array collected per location.
    """
    period = struct(
        "log_likelihood_ratio", "first", "last", "observed", "expected", "log_p"
    )
    ranked_df = periods_df.groupBy(*location_cols).agg(
        sort_array(collect_list(period), asc=False).alias("ranked")
    )

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        overlaps = exists(
            acc,
            lambda selected: (selected["first"] <= candidate["last"])
            & (candidate["first"] <= selected["last"]),
        )
        return when(overlaps, acc).otherwise(array_append(acc, candidate))

    return ranked_df.select(
        *location_cols,
        inline(aggregate("ranked", F.slice("ranked", 1, 0), append_if_disjoint)),
    )


def _month_number_to_date(month_col: str) -> Column:
    return expr(f"make_date(int({month_col} DIV 12), {month_col} % 12 + 1, 1)")
