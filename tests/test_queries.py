"""Tests that each query with a reference SQL statement returns the same rows as that SQL."""

from __future__ import annotations

import sys

import pytest

from beatbook.cli import QUERIES
from tests.helpers import (
    assert_same_rows,
    bag,
    append_source_file,
    get_physical_plan,
    run_sql,
    write_source_tables,
)

SQL_BY_QUERY = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
WITH_SQL = [name for name in QUERIES if SQL_BY_QUERY[name]]

SORTED_REPORTS = {
    "report_region_station",
    "report_top_stations",
    "report_severity_distribution",
    "report_severity_by_station",
    "report_type_by_area",
    "report_station_period",
    "report_resolution_by_region",
}
SPARSE_KEY_QUERIES = {"staging_crime_id", "fact_crime_key"}

# These queries either exercise the full load or return too few rows on the edge-case exports for a meaningful test.
SAMPLE_DATA_QUERIES = [
    *sorted(SORTED_REPORTS),
    "reporting_view",
    "fact_volume_flag",
    "dashboard_hotspots",
    "hotspot_yearly_ranking",
    "hotspot_surges",
    "near_repeat_crimes",
    "officer_caseload",
    "cross_system_duplicates",
]

# These queries either return rows even for empty input or branch on the input data.
EMPTY_TABLE_QUERIES = [
    "mart_full_load",
    "mart_incremental_load",
    "scan_sources",
    "source_orphans",
    "load_reconciliation",
    "load_audit",
    "extract_export_import",
    "report_type_by_region_pivot",
    "station_period_gap_fill",
    "dashboard_performance",
    "hotspot_rollup",
    "open_backlog_by_month",
]


def assert_query_matches_sql(spark, name: str, source_dir: str) -> int:
    result_df = QUERIES[name](spark, source_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )

    actual = result_df.toArrow()
    expected = run_sql(source_dir, SQL_BY_QUERY[name])
    surrogate_key_columns = [
        column for column in actual.column_names if column not in expected.column_names
    ]
    assert surrogate_key_columns in ([], actual.column_names[:1])
    for column in surrogate_key_columns:
        keys = sorted(actual[column].to_pylist())
        if column in SPARSE_KEY_QUERIES:
            assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)
        else:
            assert keys == list(range(1, len(keys) + 1))
    assert_same_rows(
        actual.drop_columns(surrogate_key_columns),
        expected,
        ordered=name in SORTED_REPORTS,
    )
    return actual.num_rows


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_edge_case_exports(spark, awkward_exports, name):
    assert assert_query_matches_sql(spark, name, awkward_exports) > 0


@pytest.mark.parametrize("name", SAMPLE_DATA_QUERIES)
def test_query_matches_sql_on_sample_exports(spark, sample_exports, name):
    assert assert_query_matches_sql(spark, name, sample_exports) > 0


@pytest.mark.parametrize(
    "name",
    [
        "stage_wales",
        "split_quality",
        "consolidate_crimes",
        "transform_time",
        "dim_location_load",
    ],
)
def test_rerun_into_same_directory_is_idempotent(
    spark, awkward_exports, tmp_path, name
):
    first, second = (
        bag(QUERIES[name](spark, awkward_exports, into=str(tmp_path))) for _ in range(2)
    )
    assert first == second


def test_queries_pick_up_changed_exports(spark, tmp_path):
    source_dir = write_source_tables(tmp_path, {})
    assert QUERIES["quality_scorecard"](spark, source_dir).count() == 0
    append_source_file(source_dir, "wales_crime_register", [{"crime_id": 1}])
    assert QUERIES["quality_scorecard"](spark, source_dir).count() == 1


@pytest.mark.parametrize("name", EMPTY_TABLE_QUERIES)
def test_query_matches_sql_on_empty_exports(spark, empty_exports, name):
    assert_query_matches_sql(spark, name, empty_exports)


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL_BY_QUERY[name]])
def test_query_without_sql_returns_no_rows_on_empty_exports(spark, empty_exports, name):
    assert QUERIES[name](spark, empty_exports).collect() == []
