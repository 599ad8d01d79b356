"""Station comparisons adjusted for case mix, since some stations handle harder or more recent cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from beatbook.operators.joins import join_lookup
from beatbook.plans.star import Star
from beatbook.runtime.scratch import materialise

_CASE_MIX_COLUMNS = ("crime_type_name", "year")


def adjusted_resolution(star: Star) -> DataFrame:
    """Compare each station's resolved crimes with the count expected from overall rates by crime type and year.

    ``adjusted_ratio`` is resolved / expected, and ``z_score`` is their difference in binomial standard deviations.
    Each is null when its denominator is zero. The fact table is scanned once.
    """
    count_cols = ("total_crime", "resolved_crime")
    case_mix_df = materialise(
        star.totals("station_name", *_CASE_MIX_COLUMNS).select(
            "station_name", *_CASE_MIX_COLUMNS, *count_cols
        )
    )
    rates_df = case_mix_df.groupBy(*_CASE_MIX_COLUMNS).agg(
        (F.sum("resolved_crime") / F.sum("total_crime")).alias("rate")
    )
    joined_df = join_lookup(
        case_mix_df, rates_df, _CASE_MIX_COLUMNS, nullable=_CASE_MIX_COLUMNS
    )
    resolved = F.sum("resolved_crime")
    expected = expr("sum(total_crime * rate)")
    return joined_df.groupBy("station_name").agg(
        *[F.sum(name).alias(name) for name in count_cols],
        expected.alias("expected_resolved"),
        try_divide(resolved, expected).alias("adjusted_ratio"),
        try_divide(
            resolved - expected, expr("sqrt(sum(total_crime * rate * (1 - rate)))")
        ).alias("z_score"),
    )
