"""Tests for report filters and physical plans."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from beatbook import Star
from beatbook.plans import dashboards, reports
from beatbook.plans.star import REPORTING_VIEW_SCHEMA
from beatbook.queries import reporting
from beatbook.queries.workspace import loaded_star
from beatbook.storage.extract import read_extract, write_extract
from tests.helpers import assert_matches_sql, bag, get_physical_plan


@pytest.fixture
def star(spark, awkward_exports):
    return loaded_star(spark, awkward_exports)


def add_fact_filter(sql: str, condition: str) -> str:
    return sql.replace("FROM fact_groups", f"FROM (FROM fact_groups WHERE {condition})")


@pytest.mark.parametrize(
    ("report", "selection", "sql", "condition"),
    [
        (
            reports.trend_by_year,
            {"regions": ["North", None]},
            reporting.REPORT_YEARLY_TREND_SQL,
            "region_name = 'North' OR region_name IS NULL",
        ),
        (
            reports.trend_by_year,
            {"regions": []},
            reporting.REPORT_YEARLY_TREND_SQL,
            "false",
        ),
        (
            reports.trend_by_type_month,
            {"crime_types": ["Fraud"]},
            reporting.REPORT_TYPE_MONTH_TREND_SQL,
            "crime_type_name = 'Fraud'",
        ),
        (
            reports.station_performance,
            {"crime_types": ["Fraud", "Robbery"], "regions": ["North"]},
            reporting.REPORT_STATION_PERFORMANCE_SQL,
            "crime_type_name IN ('Fraud', 'Robbery') AND region_name = 'North'",
        ),
        (
            reports.resolution_by_region,
            {"years": (2023, 2024), "crime_types": ["Robbery"]},
            reporting.REPORT_RESOLUTION_BY_REGION_SQL.replace(
                "2012 AND 2019", "2023 AND 2024"
            ),
            "crime_type_name = 'Robbery'",
        ),
    ],
    ids=["regions", "no regions", "types", "types and regions", "years and types"],
)
def test_filtered_report_matches_sql(
    star, awkward_exports, report, selection, sql, condition
):
    assert_matches_sql(
        report(star, **selection), awkward_exports, add_fact_filter(sql, condition)
    )


def test_dashboard_region_filter_affects_only_yearly_panel(star):
    unfiltered_df, north_df = (
        dashboards.performance_panels(star, regions) for regions in (None, ["North"])
    )
    assert {row.panel for row in unfiltered_df.exceptAll(north_df).collect()} == {
        "yearly"
    }


def test_reports_match_sql_when_dimensions_are_too_large_to_broadcast(
    star, awkward_exports, nothing_broadcast
):
    by_region_df = reports.distribution_by_region_station(star)
    assert_matches_sql(
        by_region_df, awkward_exports, reporting.REPORT_REGION_STATION_SQL
    )
    assert_matches_sql(
        dashboards.hotspot_panels(star),
        awkward_exports,
        reporting.DASHBOARD_HOTSPOTS_SQL,
    )


def test_reports_run_on_denormalized_extract(spark, star, tmp_path):
    write_extract(star.reporting_view(), str(tmp_path))
    denormalized = Star(read_extract(spark, str(tmp_path), REPORTING_VIEW_SCHEMA))
    assert bag(reports.trend_by_year(denormalized, ["North"])) == bag(
        reports.trend_by_year(star, ["North"])
    )
    assert (
        reports.top_stations(denormalized).collect()
        == reports.top_stations(star).collect()
    )


def test_star_schema_is_queryable_through_sql_views(spark, star):
    star.register_views()
    joined_df = spark.sql(
        "SELECT quarter, total_crime FROM fact JOIN dim_time ON fk2_time_key = time_key"
    )
    assert bag(joined_df) == bag(
        spark.sql("SELECT (month + 2) DIV 3, total_crime FROM reporting_view")
    )


def test_report_reads_only_required_dimensions_and_columns(star):
    plan = get_physical_plan(reports.top_stations(star))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "police_station_key:bigint,station_name:string",
        "total_crime:bigint,fk4_police_station_key:bigint",
    ]
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("report", [reports.top_stations, dashboards.hotspot_panels])
def test_fact_table_is_scanned_once_without_broadcast_joins(
    spark, star, nothing_broadcast, report
):
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            scanned_rows.add(batch.num_rows)
            yield batch

    report(
        replace(star, fact=star.fact.mapInArrow(count_rows, star.fact.schema))
    ).collect()
    assert scanned_rows.value == star.fact.count()


def test_year_range_filter_prunes_partitions(star):
    plan = get_physical_plan(reports.resolution_by_region(star))
    assert re.search(r"PartitionFilters: .*year#\d+ >= 2012.*year#\d+ <= 2019", plan)


def test_unknown_label_is_reported_in_error(star):
    with pytest.raises(ValueError, match="'colour'"):
        star.totals("colour")
