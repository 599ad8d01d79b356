"""End-to-end mart load tests: idempotency, failure recovery, incremental updates and validation."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime

import pytest

from beatbook import Exports, Mart, load_mart
from beatbook.errors import ConstraintViolationError, ReconciliationError
from beatbook.plans import facts, quality, reports
from beatbook.plans.deliveries import DELIVERY_AUDIT, merge_deliveries
from beatbook.plans.mart import AUDIT_TABLE, DIMENSION_TABLES, AUXILIARY_TABLES, TABLES
from beatbook.plans.refresh import WIDTH_REPORT, MartSettings
from beatbook.plans.staging import extract_prcs_window
from beatbook.plans.star import Star
from beatbook.queries import auditing, cleaning, loading, reporting
from beatbook.sources.schemas import UPDATES
from beatbook.storage.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    bag,
    append_source_file,
    get_physical_plan,
    run_sql,
    write_source_tables,
)


class SimulatedFailure(Exception):
    """Injected error that simulates any failure that aborts a run."""


@pytest.fixture(scope="module")
def loaded(spark, awkward_exports, tmp_path_factory):
    mart_dir = str(tmp_path_factory.mktemp("mart"))
    assert set(load_mart(spark, awkward_exports, mart_dir)) == {
        *TABLES,
        *AUXILIARY_TABLES,
    }
    return Mart.open(spark, mart_dir)


@pytest.fixture
def mart(loaded, tmp_path):
    return loaded.copy(tmp_path / "copy")


def assert_fact_matches(mart: Mart, source_dir: str, sql: str) -> None:
    assert_matches_sql(
        mart.star().labelled(*run_sql(source_dir, sql).column_names), source_dir, sql
    )


def test_reloading_same_files_is_a_no_op(spark, loaded, awkward_exports):
    assert load_mart(spark, awkward_exports, loaded.warehouse.path) == []


def test_new_export_of_same_data_leaves_rows_and_keys_unchanged(
    spark, loaded, mart, tmp_path
):
    assert "staging" in mart.load(
        Exports(
            spark, write_source_tables(tmp_path / "again", generate_edge_case_tables())
        )
    )
    for table in TABLES:
        assert bag(mart.read(table)) == bag(loaded.read(table)), table


def test_audit_table_records_every_step(loaded):
    audit_df = loaded.read(AUDIT_TABLE).select("table_name", "rows_written")
    assert bag(audit_df) == bag(loaded.inventory().select("table_name", "row_count"))


def test_length_violations_are_reported_without_truncation(loaded):
    violation = (
        loaded.read(WIDTH_REPORT)
        .filter("layer = 'dimension' AND column_name = 'crime_type'")
        .first()
    )
    assert (violation.max_width, violation.longest) == (20, 120)
    assert (
        loaded.read("dim_crime_type").filter("length(crime_type_name) = 120").count()
        > 0
    )


def test_load_resumes_at_fact_step_after_failure_before_publish(
    spark, awkward_exports, tmp_path, monkeypatch
):
    def raise_failure(*_):
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(facts, "dangling_keys", raise_failure)
        load_mart(spark, awkward_exports, str(tmp_path))
    mart = Mart.open(spark, str(tmp_path))
    fact_table = mart.warehouse.table("fact")
    dimension_rows = {table: bag(mart.read(table)) for table in DIMENSION_TABLES}
    assert (
        fact_table.current() is None
        and len({path.split("/write_id=")[1] for path in fact_table.unused_folders()})
        == 1
    )

    assert load_mart(spark, awkward_exports, str(tmp_path)) == ["fact"]
    assert {
        table: bag(mart.read(table)) for table in DIMENSION_TABLES
    } == dimension_rows
    assert mart.read(AUDIT_TABLE).count() == len(TABLES)
    assert_fact_matches(mart, awkward_exports, loading.FACT_LOAD_SQL)


def test_updates_preserve_surrogate_keys_and_propagate_to_all_layers(
    spark, loaded, mart, awkward_exports
):
    mart.update(Exports(spark, awkward_exports))

    for table in DIMENSION_TABLES:
        assert bag(loaded.read(table)) <= bag(mart.read(table))
    for table, key in {"staging": "staging_crime_id", "consolidated": "gb_id"}.items():
        columns = (key, "source_system", "crime_id")
        assert bag(loaded.read(table).select(*columns)) < bag(
            mart.read(table).select(*columns)
        )
    row_counts = {row.table_name: row.row_count for row in mart.inventory().collect()}
    assert (
        row_counts["good"] + row_counts["bad"] + row_counts["unclassified"]
        == row_counts["staging"]
    )
    for route in quality.ROUTES:
        assert bag(mart.read(route)) == bag(
            quality.filter_by_route(mart.read("staging"), route)
        )
    assert row_counts["transform_status"] == row_counts["consolidated"]
    assert_fact_matches(mart, awkward_exports, loading.MART_INCREMENTAL_LOAD_SQL)

    assert mart.compact()
    assert (
        mart.update(Exports(spark, awkward_exports))
        == mart.load(Exports(spark, awkward_exports))
        == []
    )
    assert_fact_matches(mart, awkward_exports, loading.MART_INCREMENTAL_LOAD_SQL)


def create_exports_with_updates(spark, source_dir, *updates: dict) -> Exports:
    """Create exports with the given updates, dated January 2030 with `update_id` as the day of the month."""
    dated_updates = [
        {**update, "batch_no": 1, "changed_at": datetime(2030, 1, update["update_id"])}
        for update in updates
    ]
    return Exports(
        spark,
        write_source_tables(
            source_dir, {**generate_edge_case_tables(), UPDATES: dated_updates}
        ),
    )


def test_unclassified_update_reverts_previously_merged_good_update(
    spark, loaded, mart, tmp_path
):
    existing_crime = mart.read("good").filter("crime_status = 'OPEN'").first().asDict()
    crimes = [existing_crime, {**existing_crime, "crime_id": 7000}]
    good_updates = [
        {**crime, "update_id": 1 + n, "crime_location": "ZZ9 9ZZ"}
        for n, crime in enumerate(crimes)
    ]
    unclassified_updates = [
        {**crime, "update_id": 3 + n, "region_name": None}
        for n, crime in enumerate(crimes)
    ]

    mart.update(create_exports_with_updates(spark, tmp_path / "good", *good_updates))
    assert mart.read("consolidated").filter("crime_location = 'ZZ9 9ZZ'").count() == 2
    mart.update(
        create_exports_with_updates(
            spark, tmp_path / "unclassified", *unclassified_updates
        )
    )

    assert mart.read("unclassified").count() == loaded.read("unclassified").count() + 2
    for table in ("consolidated", "transform_location"):
        assert bag(mart.read(table)) == bag(loaded.read(table))
    assert bag(mart.star().reporting_view()) == bag(loaded.star().reporting_view())


def test_later_export_overwrites_older_updates_but_not_newer_ones(
    spark, loaded, mart, tmp_path
):
    older, newer = (row.asDict() for row in mart.read("good").take(2))
    updates = [
        {**crime, "update_id": day, "crime_location": "ZZ9 9ZZ"}
        for crime, day in ((older, 2), (newer, 3))
    ]
    sources = create_exports_with_updates(spark, tmp_path / "sources", *updates)
    mart.update(sources, through="staging")
    mart.load(sources, as_of=datetime(2030, 1, 2), through="staging")

    diff_df = mart.read("staging").exceptAll(loaded.read("staging"))
    assert bag(diff_df.select("staging_crime_id", "crime_location")) == bag(
        [(newer["staging_crime_id"], "ZZ9 9ZZ")]
    )


def test_update_rewrites_only_old_and_new_partitions_of_changed_row(
    spark, loaded, mart, tmp_path
):
    crime = mart.read("good").filter("year(report_date) = 2016").first().asDict()
    new_values = {
        "report_date": datetime(2030, 1, 1),
        "close_date": None,
        "crime_status": "OPEN",
    }
    sources = create_exports_with_updates(
        spark, tmp_path / "sources", {**crime, **new_values, "update_id": 2}
    )
    files_before = {
        table: set(mart.warehouse.read(table).inputFiles()) for table in TABLES
    }
    mart.update(sources)

    def get_rewritten_partitions(table: str) -> set:
        changed_files = files_before[table] ^ set(
            mart.warehouse.read(table).inputFiles()
        )
        return {int(path.split("/")[-3].partition("=")[2]) for path in changed_files}

    assert get_rewritten_partitions("fact") == {2016, 2030}
    assert {
        len(get_rewritten_partitions(table))
        for table in ("staging", "good", "consolidated", "transform_time")
    } == {1}
    assert (bag(loaded.read("fact")) - bag(mart.read("fact"))).total() == 1
    assert_fact_matches(mart, sources.folder, loading.MART_INCREMENTAL_LOAD_SQL)


def test_copy_of_partially_refreshed_mart_completes_refresh(
    spark, mart, awkward_exports, tmp_path
):
    mart.update(Exports(spark, awkward_exports), through="consolidated")
    mart_copy = mart.copy(tmp_path / "second")
    mart_copy.refresh()
    assert_fact_matches(mart_copy, awkward_exports, loading.MART_INCREMENTAL_LOAD_SQL)


def test_changing_seed_resamples_imputed_values(loaded, mart):
    Mart(mart.warehouse, MartSettings(seed=1, core_only=True)).refresh(
        through="consolidated"
    )
    resampled_df = mart.read("consolidated").exceptAll(loaded.read("consolidated"))
    assert resampled_df.count() > 0
    assert (
        resampled_df.join(
            loaded.read("bad"), ["source_system", "crime_id"], "left_anti"
        ).count()
        == 0
    )


def test_fact_with_missing_dimension_member_is_not_published(loaded, mart):
    crimes_df = mart.read("consolidated").replace(
        "OPEN", "a status that no dimension has", "crime_status"
    )
    expected_version = replace(
        loaded.warehouse.table("fact").current(),
        folders=mart.warehouse.table("fact").current().folders,
    )
    with pytest.raises(ConstraintViolationError, match="fact"):
        facts.CRIME_FACT.load(mart.warehouse, crimes_df)
    assert {
        row.dimension
        for row in facts.CRIME_FACT.load_if_sound(mart.warehouse, crimes_df).collect()
    } == {"status"}
    assert mart.warehouse.table("fact").current() == expected_version


def test_fact_merge_preserves_keys_of_remaining_groups(loaded, mart):
    merged = facts.CRIME_FACT.merge(
        mart.warehouse, mart.read("consolidated").filter("year(report_date) = 2024")
    )
    assert bag(merged.read()) == bag(loaded.read("fact").filter("year = 2024"))


def test_reloading_year_with_no_rows_drops_its_partition(mart):
    before_df = mart.read("fact")
    after_df = facts.CRIME_FACT.load(
        mart.warehouse, mart.read("consolidated").limit(0), years=[2016]
    ).read()
    assert bag(before_df) > bag(after_df) == bag(before_df.filter("NOT year <=> 2016"))


def test_both_audits_detect_corrupted_good_table(
    spark, mart, awkward_exports, monkeypatch
):
    monkeypatch.setattr(auditing, "loaded_mart", lambda *_: mart)
    corrupted_df = (
        mart.warehouse.read("good")
        .filter("crime_id % 7 != 0")
        .replace("OPEN", "CLOSED", "crime_status")
    )
    undated_df = mart.warehouse.store("good", corrupted_df).filter(
        "crime_status = 'CLOSED' AND close_date IS NULL"
    )

    violations_df = auditing.probe_closed(spark, awkward_exports).filter(
        "audit = 'good_closed_undated'"
    )
    assert violations_df.count() == undated_df.count() > 0
    with pytest.raises(ReconciliationError, match="staged is not good"):
        auditing.load_reconciliation(spark, awkward_exports)


def test_delivery_is_applied_and_audited_exactly_once_after_failure(
    spark, mart, awkward_exports, monkeypatch
):
    def raise_failure(*_, **__):
        raise SimulatedFailure

    exports = Exports(spark, awkward_exports)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Table, "append", raise_failure)
        merge_deliveries(mart.warehouse, exports)
    assert mart.read(DELIVERY_AUDIT).count() == 0

    merge_deliveries(mart.warehouse, exports)
    merged_version = mart.staging.table.current()
    assert_matches_sql(
        merge_deliveries(mart.warehouse, exports),
        awkward_exports,
        auditing.LOAD_AUDIT_SQL,
    )
    assert mart.staging.table.current() == merged_version
    expected_sql = (
        f"SELECT * EXCLUDE (action) FROM ({cleaning.STAGING_MERGE_UPDATES_SQL})"
    )
    assert_matches_sql(mart.read("staging"), awkward_exports, expected_sql)


def test_core_mart_matches_sql_with_codegen_enabled_and_broadcast_disabled(
    spark, settings, awkward_exports, tmp_path, nothing_broadcast
):
    with settings(
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "FALLBACK",
        }
    ):
        assert "good" not in load_mart(
            spark, awkward_exports, str(tmp_path), core_only=True
        )
        mart = Mart.open(spark, str(tmp_path))
        assert_fact_matches(mart, awkward_exports, loading.FACT_LOAD_SQL)
        assert_matches_sql(
            reports.top_stations(mart.star()),
            awkward_exports,
            reporting.REPORT_TOP_STATIONS_SQL,
        )


def test_small_dimension_attributes_are_not_shuffled_in_large_dimension_join(
    spark, loaded
):
    star = loaded.star()
    large_dim_df = spark.range(10**7).selectExpr(
        "id AS region_key", "string(id) AS area"
    )
    fact_df = spark.range(2 * 10**6).selectExpr(
        "id AS fk1_region_key", "id % 3 AS fk5_crime_status_key"
    )
    joined_df = Star(
        fact_df, {**star.dimensions, "fk1_region_key": large_dim_df}
    ).labelled("area", "crime_status")
    shuffles = [
        node
        for node in get_physical_plan(joined_df).split("\n\n")
        if "Arguments: hashpartitioning" in node
    ]
    assert shuffles and not any("crime_status#" in node for node in shuffles)


def test_date_range_filter_is_pushed_down_to_scan(spark, awkward_exports):
    extract_df = extract_prcs_window(
        Exports(spark, awkward_exports),
        datetime(2016, 1, 1),
        datetime(2016, 12, 31),
        "other",
    )
    assert {
        (row.report_date.year, row.source_system) for row in extract_df.collect()
    } == {(2016, "other")}
    assert "GreaterThanOrEqual(date_reported,2016-01-01" in get_physical_plan(
        extract_df
    )
