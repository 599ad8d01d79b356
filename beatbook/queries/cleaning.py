"""Queries that stage, validate, repair and consolidate crime records."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beatbook.operators.joins import union_all
from beatbook.operators.merge import CHANGED, KEPT, UNCHANGED
from beatbook.plans import archive, quality, staging
from beatbook.plans.layouts import (
    CONSOLIDATED,
    CRIME_KEY,
    STAGED_COLUMNS,
    WINDOW_STAGING,
)
from beatbook.plans.mart import Mart
from beatbook.queries.layers_sql import with_layer_ctes
from beatbook.queries.workspace import (
    consolidated_crimes,
    writable_mart,
    staged_crimes,
    get_warehouse,
)
from beatbook.runtime.session import map_concurrently
from beatbook.sources.exports import Exports, Tables
from beatbook.sources.schemas import PRCS_TABLES, WALES_TABLES
from beatbook.storage.keyed import KeyedTable


def stage_prcs(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Join the six PRCS tables and merge the result into a staging table, one row per crime."""
    return _load_staging(spark, source_dir, PRCS_TABLES, staging.prcs_crimes, into)


STAGE_PRCS_SQL = with_layer_ctes("FROM staged_rows WHERE source_system = 'PRCS'")


def stage_wales(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Join the five Wales tables and merge the result into a staging table, one row per crime."""
    return _load_staging(spark, source_dir, WALES_TABLES, staging.wales_crimes, into)


STAGE_WALES_SQL = with_layer_ctes("FROM staged_rows WHERE source_system = 'PS_WALES'")


def stage_date_window(
    spark: SparkSession,
    source_dir: str,
    *,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2024, 12, 31),
    prcs_tag: str = "PRCS",
    wales_tag: str = "PS_Wales",
    into: str | None = None,
) -> DataFrame:
    """Append each source's crimes reported from ``start`` to ``end`` to a new staging table.

    Only a subset of the staging columns is populated.
    """
    exports = Exports(spark, source_dir)
    table = KeyedTable(get_warehouse(spark, into), WINDOW_STAGING)
    table.table.create(WINDOW_STAGING.schema)
    table.insert(staging.extract_prcs_window(exports, start, end, prcs_tag))
    table.insert(staging.extract_wales_window(exports, start, end, wales_tag))
    return table.read().select(*STAGED_COLUMNS)


STAGE_DATE_WINDOW_SQL = with_layer_ctes("""
    SELECT crime_id, report_date, crime_type, station_id, station_name, NULL::BIGINT AS region_id,
        NULL::TEXT AS region_name, NULL::TEXT AS crime_location, lead_officer_id, officer_name, close_date,
        NULL::TEXT AS crime_status, if(status = 'Escalated', 'Y', 'N') AS escalated_flag, NULL::TEXT AS crime_severity,
        source_system
    FROM (
        SELECT crime_id, report_date, crime_type, station_id, station_name, lead_officer_id, officer_name, close_date,
            crime_status AS status, 'PS_Wales' AS source_system
        FROM wales_rows WHERE station_id IS NOT NULL AND lead_officer_id IN (SELECT officer_id FROM wales_officer)
        UNION ALL
        SELECT reported_crime_id, date_reported, nullif(crime_type_desc, ''), station_id, nullif(station_name, ''),
            emp_id, nullif(emp_name, ''), date_closed, crime_status, 'PRCS'
        FROM pl_reported_crime
        JOIN pl_crime_type ON fk1_crime_type_id = crime_type_id
        JOIN pl_station ON fk2_station_id = station_id
        JOIN pl_work_allocation ON s_reported_crime_id = reported_crime_id
        JOIN pl_police_employee ON lead_police_officer = emp_id
        QUALIFY row_number() OVER (PARTITION BY reported_crime_id ORDER BY emp_id DESC) = 1)
    WHERE report_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-12-31'""")


def split_quality(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Write each staged crime to the good, bad or quarantine table, and return its route and rule violation flags."""
    staged_df = staged_crimes(spark, source_dir)
    dfs_by_route = {
        route: quality.filter_by_route(staged_df, route) for route in quality.ROUTES
    }
    stored_df = _store_by_route(get_warehouse(spark, into), dfs_by_route)
    return stored_df.select(
        *CRIME_KEY,
        "route",
        *[rule().alias(name) for name, rule in quality.RULES.items()],
    )


SPLIT_QUALITY_SQL = with_layer_ctes("""
    SELECT source_system, crime_id, route, missing_type, closed_undated, closed_before_report, comma_in_region
    FROM judged_rows""")


def repair_bad_rows(
    spark: SparkSession,
    source_dir: str,
    *,
    seed: int = quality.DEFAULT_SEED,
    into: str | None = None,
) -> DataFrame:
    """Repair and write the bad records, and return the columns relevant to the data quality rules."""
    repaired_df = quality.repair(
        quality.filter_by_route(staged_crimes(spark, source_dir), quality.BAD), seed
    )
    output_cols = (
        "report_date",
        "close_date",
        "crime_type",
        "region_name",
        "crime_status",
        "crime_severity",
    )
    return (
        get_warehouse(spark, into)
        .store("repaired_bad", repaired_df)
        .select(*CRIME_KEY, *output_cols)
    )


REPAIR_BAD_ROWS_SQL = with_layer_ctes("""
    SELECT source_system, crime_id, report_date, close_date, crime_type, region_name, crime_status, crime_severity
    FROM repaired_rows WHERE route = 'bad'""")


def format_names(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Write the good and repaired records with their name columns in title case, and return those columns."""
    staged_df = staged_crimes(spark, source_dir)
    good_df = quality.filter_by_route(staged_df, quality.GOOD)
    repaired_df = quality.repair(quality.filter_by_route(staged_df, quality.BAD))
    dfs_by_route = {
        quality.GOOD: quality.title_case_names(good_df),
        quality.BAD: quality.title_case_names(repaired_df),
    }
    stored_df = _store_by_route(
        get_warehouse(spark, into), dfs_by_route, prefix="formatted_"
    )
    return stored_df.select(*CRIME_KEY, "route", *quality.NAME_COLUMNS)


FORMAT_NAMES_SQL = with_layer_ctes(
    """
    SELECT source_system, crime_id, route, crime_type, station_name, region_name, officer_name FROM formatted_rows"""
)


def consolidate_crimes(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Clean the staged crimes from both source systems and upsert them into a consolidated table."""
    table = KeyedTable(get_warehouse(spark, into), CONSOLIDATED)
    table.upsert(quality.clean(staged_crimes(spark, source_dir)))
    return table.read()


CONSOLIDATE_CRIMES_SQL = with_layer_ctes("FROM clean_rows")


def staging_merge_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the change feed into staging. Each crime's ``action`` is inserted, updated or kept."""
    mart = writable_mart(spark, source_dir, "staging")
    mart.update(Exports(spark, source_dir), through="staging")
    return mart.staging.read_with_actions(
        {CHANGED: "updated", UNCHANGED: "updated"}
    ).select(*STAGED_COLUMNS, "action")


STAGING_MERGE_UPDATES_SQL = with_layer_ctes("FROM restaged_rows")


def consolidate_merge_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propagate the change feed to the consolidated table. ``action`` is inserted, changed or unchanged.

    An update that cannot be classified is quarantined, and the consolidated row keeps its previous values.
    """
    mart = writable_mart(spark, source_dir, "consolidated")
    mart.update(Exports(spark, source_dir), through="consolidated")
    return mart.consolidated.read_with_actions({KEPT: UNCHANGED})


CONSOLIDATE_MERGE_UPDATES_SQL = with_layer_ctes("FROM recleaned_rows")


def split_hot_archive(
    spark: SparkSession,
    source_dir: str,
    *,
    hot_columns: Sequence[str] = archive.HOT_COLUMNS,
    into: str | None = None,
) -> DataFrame:
    """Vertically partition the consolidated crimes into hot and archive tables, and return the reconstructed rows."""
    tables = archive.HotArchiveTables(get_warehouse(spark, into), hot_columns)
    tables.store(consolidated_crimes(spark, source_dir))
    return tables.restore()


SPLIT_HOT_ARCHIVE_SQL = CONSOLIDATE_CRIMES_SQL


def mart_hot_archive_updates(
    spark: SparkSession,
    source_dir: str,
    *,
    hot_columns: Sequence[str] = archive.HOT_COLUMNS,
) -> DataFrame:
    """Update a loaded mart and reconstruct crimes from its hot and archive tables, with each table's merge action."""
    mart = Mart.open(
        spark,
        writable_mart(spark, source_dir).warehouse.path,
        hot_columns=list(hot_columns),
    )
    mart.refresh()
    mart.update(Exports(spark, source_dir))
    return mart.split.restore_with_actions()


def _merge_action_sql(columns: str) -> str:
    new_cols, old_cols = (
        ", ".join(f"{alias}.{name}" for name in columns.split())
        for alias in ("latest", "held")
    )
    return f"""CASE WHEN held.crime_id IS NULL THEN 'inserted'
        WHEN ({new_cols}) IS DISTINCT FROM ({old_cols}) THEN 'changed' ELSE 'unchanged' END"""


MART_HOT_ARCHIVE_UPDATES_SQL = with_layer_ctes(
    f"""
    SELECT latest.* EXCLUDE (action),
        {_merge_action_sql("report_date crime_type station_id region_id crime_location crime_status crime_severity")}
            AS hot_action,
        {_merge_action_sql("station_name region_name lead_officer_id officer_name close_date escalated_flag")}
            AS archive_action
    FROM recleaned_rows AS latest
    LEFT JOIN clean_rows AS held ON latest.source_system = held.source_system AND latest.crime_id = held.crime_id"""
)


def _load_staging(
    spark: SparkSession,
    source_dir: str,
    tables: Iterable[str],
    extract: Callable[[Tables], DataFrame],
    into: str | None,
) -> DataFrame:
    exports = Exports(spark, source_dir)
    exports.verify(tables)
    return (
        staging.merge_export(get_warehouse(spark, into), extract(exports))
        .read()
        .select(*STAGED_COLUMNS)
    )


def _store_by_route(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], prefix: str = ""
) -> DataFrame:
    def store_route(route: str) -> DataFrame:
        return warehouse.store(prefix + route, tables[route]).withColumn(
            "route", lit(route)
        )

    return union_all(map_concurrently(warehouse.spark, store_route, tables))
