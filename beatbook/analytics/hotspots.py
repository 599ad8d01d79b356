"""Hotspot analysis: geographic concentration of crime, surges and near repeats."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    grouping,
    inline,
    lit,
    nvl,
    sqrt,
    struct,
    when,
)

from beatbook.functions.dates import month_number, month_start
from beatbook.functions.measures import percentage
from beatbook.operators.joins import join_lookup, union_all
from beatbook.operators.ranking import top_k_per_group
from beatbook.operators.temporal import with_preceding_events
from beatbook.plans.layouts import CRIME_KEY
from beatbook.plans.star import Star
from beatbook.runtime.scratch import materialise

DRILL_PATH = ("region_name", "station_name", "area")
DRILL_LEVELS = ("all", "region", "station", "area")

_DRILL_MEASURES = ("total_crime", "resolved_crime", "severe_crime")


def drill_down(star: Star) -> DataFrame:
    """Roll up crime by postcode, station, region and overall, with each row's share of its parent's total."""
    area_totals_df = materialise(
        star.totals(*DRILL_PATH).select(*DRILL_PATH, *_DRILL_MEASURES)
    )
    rollup_cols = DRILL_PATH[:-1]
    depth = len(rollup_cols) - sum(grouping(name) for name in rollup_cols)
    subtotals_df = materialise(
        area_totals_df.rollup(*rollup_cols).agg(
            depth.alias("depth"), *[F.sum(name).alias(name) for name in _DRILL_MEASURES]
        )
    )
    hierarchy_df = union_all(
        [subtotals_df, area_totals_df.withColumn("depth", lit(len(DRILL_PATH)))]
    )

    # The join key to a row's parent is the parent's depth plus the path prefix they share.
    parent_keys = {"parent_depth": col("depth") - 1} | {
        f"parent_{name}": when(col("depth") > level + 1, col(name))
        for level, name in enumerate(rollup_cols)
    }
    parents_df = subtotals_df.select("depth", *rollup_cols, "total_crime").toDF(
        *parent_keys, "parent_total"
    )
    return join_lookup(
        hierarchy_df.withColumns(parent_keys),
        parents_df,
        list(parent_keys),
        "left",
        nullable=list(parent_keys),
    ).select(
        lit(list(DRILL_LEVELS))[col("depth")].alias("level"),
        *DRILL_PATH,
        *_DRILL_MEASURES,
        percentage("total_crime", "parent_total").alias("parent_pct"),
    )


def worst_areas_by_year(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` postcodes by crime count per region and year, with their previous year's total and rank.

    The previous rank can be far outside the top ``k``, so it is computed by counting higher-ranked postcodes.
    That aggregation is distributed, whereas a ranking window would sort a whole region in a single task.
    """
    key_cols = ["region_name", "year", "area"]
    totals_df = materialise(
        star.totals(*key_cols).select(*key_cols, "total_crime").dropna(subset=key_cols)
    )
    previous_year_df = totals_df.selectExpr(
        "region_name", "year + 1 AS year", "area", "total_crime AS previous_total"
    )
    top_areas_df = top_k_per_group(
        totals_df, ["region_name", "year"], ["-total_crime", "area"], k, "area_rank"
    )
    top_areas_df = materialise(top_areas_df.join(previous_year_df, key_cols, "left"))

    grouped_with_history = top_areas_df.filter("previous_total IS NOT NULL").groupBy(
        "region_name", "year"
    )
    top_k_lookup_df = materialise(
        grouped_with_history.agg(
            collect_list(struct("area", "previous_total")).alias("hotspots")
        )
    )
    previous_ranks_df = (
        join_lookup(
            previous_year_df.toDF("region_name", "year", "rival", "rival_total"),
            top_k_lookup_df,
            ["region_name", "year"],
        )
        .select("*", inline("hotspots"))
        .filter(
            "rival_total > previous_total OR (rival_total = previous_total AND rival <= area)"
        )
        .groupBy(*key_cols)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_areas_df.join(previous_ranks_df, key_cols, "left").selectExpr(
        *key_cols,
        "area_rank",
        "total_crime",
        "coalesce(previous_total, 0) AS previous_total",
        "previous_rank",
    )


def detect_surges(
    crimes_df: DataFrame,
    baseline_months: int = 12,
    z_threshold: int = 3,
    min_crimes: int = 10,
) -> DataFrame:
    """Find months in which a station's crime count is more than ``z_threshold`` standard deviations above baseline.

    The baseline is the station's previous ``baseline_months`` calendar months. Months without crime count as 0.
    """
    station_keys = ["source_system", "station_id"]
    monthly_df = (
        crimes_df.dropna(subset=["station_id", "report_date"])
        .groupBy(*station_keys, month_start("report_date").alias("month_start"))
        .agg(F.count("*").alias("total_crime"))
    )
    baseline_window = (
        Window.partitionBy(*station_keys)
        .orderBy(month_number("month_start"))
        .rangeBetween(-baseline_months, -1)
    )
    count = col("total_crime").cast("decimal(15, 0)")
    baseline_df = monthly_df.withColumns(
        {
            "total": F.sum(count).over(baseline_window),
            "squares": F.sum(count * count).over(baseline_window),
        }
    )

    # Scale the excess and standard deviation by the month count and compare squares, to stay in integer arithmetic.
    total = col("total")
    excess = count * baseline_months - total
    variance = col("squares") * baseline_months - total * total
    is_surge = (
        (count >= min_crimes)
        & (total > 0)
        & (excess > 0)
        & (excess * excess > variance * z_threshold**2)
    )
    return baseline_df.filter(is_surge).select(
        *station_keys,
        "month_start",
        "total_crime",
        (total.cast("double") / baseline_months).alias("baseline_mean"),
        (sqrt(variance) / baseline_months).alias("baseline_sd"),
    )


def concentration(star: Star) -> DataFrame:
    """Measure crime concentration per region and year, across postcodes with at least one crime.

    Returns the minimum number of postcodes that account for 25% and 50% of crime, and the Gini coefficient.
    Postcodes with equal totals are grouped into one row. With n crimes there are fewer than sqrt(2n) distinct
    totals, so window partitions stay small.
    """
    group_cols = ["region_name", "year"]
    area_totals_df = star.totals(*group_cols, "area").dropna(
        subset=[*group_cols, "area"]
    )
    histogram_df = area_totals_df.groupBy(
        *group_cols, col("total_crime").alias("each")
    ).agg(F.count("*").alias("areas"))

    bin_total = expr("each * areas")
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(desc("each")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_df = histogram_df.withColumns(
        {
            "crimes": F.sum(bin_total).over(group_window),
            "above": nvl(F.sum(bin_total).over(preceding_window), lit(0)),
        }
    )

    def build_min_areas_sql(denominator: int) -> str:
        shortfall = f"greatest(crimes - {denominator} * above, 0)"
        return f"sum(least(areas, ({shortfall} + {denominator} * each - 1) DIV ({denominator} * each)))"

    return cumulative_df.groupBy(*group_cols).agg(
        expr("max(crimes) AS total_crime"),
        expr("sum(areas) AS areas"),
        expr(f"{build_min_areas_sql(4)} AS areas_for_quarter"),
        expr(f"{build_min_areas_sql(2)} AS areas_for_half"),
        expr(
            "sum(areas * (2D * above + each * areas)) / max(crimes) / sum(areas) - 1 AS gini"
        ),
    )


def find_near_repeats(
    crimes_df: DataFrame, lookback: timedelta = timedelta(days=14)
) -> DataFrame:
    """Find crimes preceded within ``lookback`` by others of the same type and postcode, in either source system."""
    partition_cols = ["crime_location", "crime_type"]
    events_df = crimes_df.select(*CRIME_KEY, *partition_cols, "report_date")
    return with_preceding_events(
        events_df, partition_cols, "report_date", lookback
    ).selectExpr(
        *events_df.columns,
        "forerunners AS prior_crimes",
        "last_forerunner AS previous_report_date",
    )
