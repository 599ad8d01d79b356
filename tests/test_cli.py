"""End-to-end CLI tests covering the initial load, reports and incremental updates."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from beatbook import Mart, Warehouse
from beatbook.cli import REPORTS, main


@pytest.fixture(scope="module")
def mart(spark, awkward_exports, tmp_path_factory):
    mart_dir = str(tmp_path_factory.mktemp("mart"))
    assert main(["load", awkward_exports, mart_dir, "--core-only", "--seed", "7"]) == 0
    return mart_dir


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        capsys.readouterr()
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out.strip()

    return run_cli


def read_exported_rows(output_dir: str) -> list[dict]:
    rows = []
    for path in sorted(Path(output_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_report_applies_filter_options(run, mart, tmp_path):
    filter_args = (
        "--region",
        "North",
        "--crime-type",
        "Robbery",
        "--years",
        2016,
        2023,
    )
    report_rows = read_exported_rows(
        run("report", "trend_by_year", mart, *filter_args, "--csv", tmp_path / "report")
    )
    view_rows = read_exported_rows(run("export", mart, tmp_path / "view"))

    filtered_rows = [
        row
        for row in view_rows
        if (row["region_name"], row["crime_type_name"]) == ("North", "Robbery")
    ]
    years = ("2016", "2023")
    expected = {
        year: sum(
            int(row["total_crime"]) for row in filtered_rows if row["year"] == year
        )
        for year in years
    }
    assert {row["year"]: int(row["total_crime"]) for row in report_rows} == expected


def test_registered_reports_require_only_a_star_schema(spark, mart):
    star = Mart.open(spark, mart).star()
    assert all(report(star).columns for report in REPORTS.values())


def test_sql_command_exposes_reporting_view_and_calendar_functions(run, mart):
    statement = "SELECT DISTINCT get_quarter(TIMESTAMP_NTZ '2024-08-01 00:00:00') AS q FROM reporting_view"
    assert "|  3|" in run("sql", mart, statement)


def test_reconcile_update_and_compact_use_stored_settings(
    spark, run, mart, awkward_exports
):
    assert "PS_WALES" in run("reconcile", awkward_exports, mart)
    assert "rows_received" in run("update", awkward_exports, mart, "--by-delivery")
    assert "/write_id=" in run("compact", mart)
    assert run("load", awkward_exports, mart) == "The mart is up to date"
    stored_settings = Mart.open(spark, mart).settings
    assert (stored_settings.seed, stored_settings.core_only) == (7, True)


def test_stream_and_query_commands_run(spark, run, awkward_exports, tmp_path):
    run("stream", "station_totals", awkward_exports, tmp_path)
    assert Warehouse(spark, tmp_path).read("station_totals").count() > 0
    assert "orphan_rows" in run("query", "source_orphans", awkward_exports)


def test_errors_print_to_stderr_and_return_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["report", "top_stations", str(tmp_path)]) == 1
    assert "No table has been published" in capsys.readouterr().err
    assert main(["load", str(tmp_path), str(tmp_path / "mart")]) == 1
    assert "pl_reported_crime" in capsys.readouterr().err
