"""Data mart reports. Each takes a :class:`Star` and returns a DataFrame.

Reports group by name, so identical names are combined across ids and source systems, and null forms its own group.
``incidents`` is always a count of crimes. ``crime_count`` is a count of fact rows, which is lower when
several crimes share a day, location, type and status.
"""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, expr, lit

from beatbook.functions.dates import period_label
from beatbook.functions.measures import bin_index, percentage
from beatbook.operators.joins import union_all
from beatbook.operators.ranking import with_period_change, sort_report, top_k
from beatbook.operators.reshape import (
    collect_axis_labels,
    cross_tabulate,
    find_missing_points,
)
from beatbook.plans.star import Star
from beatbook.plans.vocabulary import SEVERITY_SCORES, severity_name
from beatbook.runtime.scratch import materialise

LabelFilter = Collection[str | None] | None
"""The label values to include, or ``None`` for no filter."""

RESOLUTION_YEARS = (2012, 2019)
RESOLVED_BIN_WIDTH = Decimal("0.303")

_COUNTS = ("fact_rows AS crime_count", "total_crime AS incidents")


def distribution_by_region_station(star: Star) -> DataFrame:
    """Return crime counts by region and station, sorted by descending incidents within each region."""
    totals = star.totals("region_name", "station_name")
    report = totals.selectExpr(
        "region_name AS region", "station_name AS station", *_COUNTS
    )
    return sort_report(report, ["region", "-incidents", "station"])


def top_stations(star: Star, k: int = 10) -> DataFrame:
    """Return the ``k`` stations with the most crimes. In this report, ``total_crime`` is the fact row count."""
    totals = star.totals("station_name")
    report = totals.selectExpr(
        "station_name AS station",
        "fact_rows AS total_crime",
        "total_crime AS incidents",
    )
    return top_k(report, ["-incidents", "station"], k)


def severity_distribution(star: Star) -> DataFrame:
    """Return crime counts by severity level, highest severity first."""
    return sort_report(star.totals("crime_severity"), ["-crime_severity"]).select(
        severity_name(col("crime_severity")).alias("severity_level"),
        col("fact_rows").alias("severity_count"),
        col("total_crime").alias("incidents"),
    )


def severity_by_station(star: Star) -> DataFrame:
    """Return each station's crime counts by severity, sorted by region and then descending high-severity count."""
    levels = {
        **{name.lower(): score for name, score in SEVERITY_SCORES.items()},
        "ungraded": 0,
    }
    counts = [
        expr(f"sum(if(crime_severity = {score}, total_crime, 0)) AS {name}")
        for name, score in levels.items()
    ]
    by_station = star.totals("region_name", "station_name", "crime_severity").groupBy(
        "region_name", "station_name"
    )
    report = by_station.agg(
        *counts,
        percentage(F.sum("severe_crime"), F.sum("total_crime")).alias("high_pct"),
    )
    return sort_report(report, ["region_name", "-high", "station_name"])


def type_concentration_by_area(star: Star) -> DataFrame:
    """Return crime counts by postcode and crime type, with the most frequent type first in each postcode."""
    report = star.totals("area", "crime_type_name").selectExpr(
        "area", "crime_type_name AS crime_type", *_COUNTS
    )
    return sort_report(report, ["area", "-incidents", "crime_type"])


def frequency_by_station_period(star: Star) -> DataFrame:
    """Return crime counts by station and month. Periods sort as strings, so ``2016-10`` comes before ``2016-2``."""
    return sort_report(
        _station_period_totals(star), ["time_period", "-incidents", "station"]
    )


def gapless_station_periods(star: Star) -> DataFrame:
    """Return a zero-filled series per station over all periods with any crime, so that chart series align."""
    points = materialise(
        _station_period_totals(star).select("station", "time_period", "incidents")
    )
    gaps = find_missing_points(
        points, ["station"], "time_period", collect_axis_labels(points, "time_period")
    )
    filled = gaps.withColumns({"incidents": lit(0), "filled": lit(True)})
    return points.withColumn("filled", lit(False)).unionByName(filled)


def resolution_by_region(
    star: Star,
    years: tuple[int, int] = RESOLUTION_YEARS,
    crime_types: LabelFilter = None,
) -> DataFrame:
    """Return crime resolution metrics by region for a range of years.

    ``resolution_rate_sum`` sums the percentages of the fact rows, so it grows with a region's volume as well
    as with its resolution rate. ``resolution_pct`` is the percentage of crimes resolved.
    """
    totals = (
        star.between(*years)
        .selecting(crime_type_name=crime_types)
        .totals("region_name")
    )
    report = totals.select(
        "region_name",
        "resolution_rate_sum",
        "resolved_crime",
        "total_crime",
        _resolution_pct(),
    )
    return sort_report(report, ["-resolution_rate_sum", "region_name"])


def trend_by_type_month(star: Star, crime_types: LabelFilter = None) -> DataFrame:
    """Return monthly crime totals by crime type."""
    return _total_crime_by(
        star.selecting(crime_type_name=crime_types), "crime_type_name", "year", "month"
    )


def trend_by_year(star: Star, regions: LabelFilter = None) -> DataFrame:
    """Return resolved, total and unresolved crime counts by year."""
    totals = star.selecting(region_name=regions).totals("year")
    return totals.select("year", "resolved_crime", "total_crime", "unresolved_crime")


def station_by_type(star: Star) -> DataFrame:
    """Return crime totals by crime type and station."""
    return _total_crime_by(star, "crime_type_name", "station_name")


def station_performance(
    star: Star, crime_types: LabelFilter = None, regions: LabelFilter = None
) -> DataFrame:
    """Return the two resolution metrics described in :func:`resolution_by_region` for each station."""
    totals = star.selecting(crime_type_name=crime_types, region_name=regions).totals(
        "station_name"
    )
    return totals.select("station_name", "resolution_rate_sum", _resolution_pct())


def resolved_by_station(star: Star) -> DataFrame:
    """Return the number of resolved crimes per station."""
    return star.totals("station_name").select("station_name", "resolved_crime")


def type_by_region(star: Star) -> DataFrame:
    """Pivot crime totals into one row per crime type and one column per region."""
    totals = materialise(_total_crime_by(star, "crime_type_name", "region_name"))
    return cross_tabulate(totals, "crime_type_name", "region_name", "total_crime")


def peak_months(star: Star) -> DataFrame:
    """Rank calendar months by total crime across all years."""
    monthly_totals = _total_crime_by(star, "month").filter("month IS NOT NULL")
    return monthly_totals.withColumn(
        "month_rank", dense_rank().over(Window.orderBy(desc("total_crime")))
    )


def total_by_city(star: Star) -> DataFrame:
    """Return the number of crimes per city."""
    return _total_crime_by(star, "city")


def repeat_offences(star: Star, min_crimes: int = 2) -> DataFrame:
    """Return the station and crime type pairs with at least ``min_crimes`` crimes."""
    return _total_crime_by(star, "station_name", "crime_type_name").filter(
        col("total_crime") >= min_crimes
    )


def change_by_region_year(star: Star) -> DataFrame:
    """Return each region's yearly crime total and the change from its previous recorded year."""
    totals = _total_crime_by(star, "region_name", "year").filter("year IS NOT NULL")
    return with_period_change(
        totals, ["region_name"], "year", "total_crime", "crime_change"
    )


def resolved_bins(star: Star, width: Decimal = RESOLVED_BIN_WIDTH) -> DataFrame:
    """Return a histogram of fact rows, binned by resolved crime count."""
    fact_df = star.labelled("resolved_crime", "total_crime")
    bins = fact_df.groupBy(
        bin_index(col("resolved_crime"), width).alias("bin_index")
    ).agg(count("*").alias("view_rows"), F.sum("total_crime").alias("total_crime"))
    bin_start = (col("bin_index") * lit(width)).cast("double")
    return bins.select(
        "bin_index", bin_start.alias("bin_start"), "view_rows", "total_crime"
    )


def find_restatements(before: Star, after: Star) -> DataFrame:
    """Return the regions and years whose totals differ between two mart snapshots, making their reports stale."""
    group_cols = ("region_name", "year")
    measures = ("total_crime", "resolved_crime")
    snapshot_totals = [
        star.totals(*group_cols).selectExpr(
            *group_cols, *[f"{name} AS {name}_{suffix}" for name in measures]
        )
        for suffix, star in {"before": before, "after": after}.items()
    ]
    compare_cols = [
        f"{name}_{suffix}" for name in measures for suffix in ("before", "after")
    ]
    totals = (
        union_all(snapshot_totals)
        .groupBy(*group_cols)
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in compare_cols])
    )
    return totals.filter(
        " OR ".join(f"{name}_before != {name}_after" for name in measures)
    )


def get_top_regions(star: Star, k: int) -> list[str]:
    """Return the names of the ``k`` regions with the most crimes."""
    region_totals = _total_crime_by(star, "region_name").filter(
        "region_name IS NOT NULL"
    )
    return [
        row.region_name
        for row in top_k(region_totals, ["-total_crime", "region_name"], k).collect()
    ]


def _total_crime_by(star: Star, *labels: str) -> DataFrame:
    return star.totals(*labels).select(*labels, "total_crime")


def _station_period_totals(star: Star) -> DataFrame:
    totals = star.totals("station_name", "year", "month").withColumn(
        "time_period", period_label()
    )
    return totals.selectExpr("station_name AS station", "time_period", *_COUNTS)


def _resolution_pct() -> Column:
    return percentage("resolved_crime", "total_crime").alias("resolution_pct")
