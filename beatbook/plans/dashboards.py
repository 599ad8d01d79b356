"""Datasets for the two dashboards, one table per dashboard.

All panels are computed from one :class:`Star`, so they stay consistent even while a load is running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from beatbook.functions.dates import period_label
from beatbook.operators.joins import union_all
from beatbook.operators.ranking import top_k_per_group
from beatbook.plans import reports
from beatbook.plans.star import Star

POINTS_PER_PANEL = 20


def hotspot_panels(star: Star, points: int = POINTS_PER_PANEL) -> DataFrame:
    """Return the first rows of the four hotspot reports, as ``panel, position, label, series`` and the two counts.

    The fact table is scanned once for all four.
    """

    def build_panel(
        name: str, report: DataFrame, label_col: str, series_col: str, section_expr: str
    ) -> DataFrame:
        select_exprs = (
            f"'{name}' AS panel",
            f"{label_col} AS label",
            f"{series_col} AS series",
            f"string({section_expr}) AS section",
        )
        return report.limit(points).selectExpr(
            *select_exprs, "crime_count", "incidents"
        )

    by_region, by_area, by_month = star.summaries(
        ("region_name", "station_name"),
        ("area", "crime_type_name"),
        ("station_name", "year", "month"),
    )
    station_ranking = reports.top_stations(by_month).withColumnRenamed(
        "total_crime", "crime_count"
    )
    panels = [
        build_panel(
            "region_station",
            reports.distribution_by_region_station(by_region),
            "region",
            "station",
            "region",
        ),
        build_panel("top_stations", station_ranking, "station", "station", "NULL"),
        build_panel(
            "type_by_area",
            reports.type_concentration_by_area(by_area),
            "area",
            "crime_type",
            "area",
        ),
        build_panel(
            "station_period",
            reports.frequency_by_station_period(by_month),
            "time_period",
            "station",
            "time_period",
        ),
    ]
    ranked_df = top_k_per_group(
        union_all(panels),
        ["panel"],
        ["section", "-incidents", "series"],
        points,
        "position",
    )
    return ranked_df.select(
        "panel", "position", "label", "series", "crime_count", "incidents"
    )


def performance_summary(star: Star) -> Star:
    """Pre-aggregate the star for :func:`performance_panels`, so that its five panels share one fact table scan."""
    return star.summarised(
        "region_name", "station_name", "crime_type_name", "year", "month"
    )


def performance_panels(star: Star, regions: reports.LabelFilter = None) -> DataFrame:
    """Return the five trend and performance reports, as ``panel, label, series, measure, value``.

    ``regions`` filters only the yearly trend panel.
    """
    crime_type = col("crime_type_name")
    station = col("station_name")
    resolution_measures = ["resolution_rate_sum", "resolved_crime", "total_crime"]
    outcome_measures = ["resolved_crime", "total_crime", "unresolved_crime"]
    return union_all(
        [
            _unpivot_measures(
                "resolution",
                reports.resolution_by_region(star),
                resolution_measures,
                col("region_name"),
            ),
            _unpivot_measures(
                "type_trend",
                reports.trend_by_type_month(star),
                ["total_crime"],
                period_label(),
                crime_type,
            ),
            _unpivot_measures(
                "yearly",
                reports.trend_by_year(star, regions),
                outcome_measures,
                col("year"),
            ),
            _unpivot_measures(
                "station_type",
                reports.station_by_type(star),
                ["total_crime"],
                station,
                crime_type,
            ),
            _unpivot_measures(
                "performance",
                reports.station_performance(star),
                ["resolution_rate_sum"],
                station,
            ),
        ]
    )


def _unpivot_measures(
    panel: str,
    report: DataFrame,
    measures: list[str],
    label: Column,
    series: Column | None = None,
) -> DataFrame:
    """Unpivot a report into one row per input row and measure."""
    id_cols = {"panel": lit(panel), "label": label, "series": lit(series)}
    wide_df = report.select(
        *[value.cast("string").alias(name) for name, value in id_cols.items()],
        *[col(name).cast("double") for name in measures],
    )
    return wide_df.unpivot(list(id_cols), measures, "measure", "value")
