"""Data quality queries that validate the sources before a load and audit the mart afterwards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators.constraints import find_missing_values
from beatbook.plans import audits, quality, stewardship
from beatbook.plans.deliveries import merge_deliveries
from beatbook.plans.facts import CRIME_FACT
from beatbook.plans.layouts import CRIME_KEY
from beatbook.plans.mart import DIMENSION_TABLES
from beatbook.plans.widths import find_overlong_text
from beatbook.queries.layers_sql import NORMALISED_STATUS, with_layer_ctes
from beatbook.queries.workspace import (
    crimes_after_updates,
    loaded_mart,
    writable_mart,
    copy_star_tables,
    staged_crimes,
)
from beatbook.sources.exports import Exports
from beatbook.sources.schemas import EXPORT_TABLES, SCHEMAS


def scan_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the eleven exported tables against their declared schemas and profile every column."""
    exports = Exports(spark, source_dir)
    exports.verify(EXPORT_TABLES)
    return audits.profile_columns(exports)


SCAN_SOURCES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
        count(*) AS row_count, count(*) FILTER (coalesce({field.name}::TEXT, '') = '') AS missing_count,
        if(data_type = 'string', nullif(max(length({field.name}::TEXT)), 0), NULL)::INT AS max_length
    FROM {table}""" for table, schema in EXPORT_TABLES.items() for field in schema)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the incoming crimes, allocations and updates."""
    return audits.find_incoming_key_violations(Exports(spark, source_dir))


CHECK_PRIMARY_KEYS_SQL = """
    SELECT table_name, key_1, key_2, count(*) AS row_count,
        if(key_1 IS NULL OR (key_2 IS NULL AND table_name = 'pl_work_allocation'), 'null_key', 'duplicate') AS problem
    FROM (
        SELECT 'pl_work_allocation' AS table_name, s_reported_crime_id AS key_1, lead_police_officer AS key_2
        FROM pl_work_allocation
        UNION ALL SELECT 'pl_reported_crime', reported_crime_id, NULL FROM pl_reported_crime
        UNION ALL SELECT 'wales_crime_register', crime_id, NULL FROM wales_crime_register
        UNION ALL SELECT 'crime_updates', update_id, NULL FROM crime_updates)
    GROUP BY ALL HAVING row_count > 1 OR problem = 'null_key'"""


def check_not_null(
    spark: SparkSession,
    source_dir: str,
    *,
    columns: Sequence[str] = audits.LOOKUP_COLUMNS,
) -> DataFrame:
    """Return one row per staged crime and null column, checking only ``columns``."""
    return find_missing_values(staged_crimes(spark, source_dir), CRIME_KEY, columns)


CHECK_NOT_NULL_SQL = with_layer_ctes(
    " UNION ALL ".join(
        f"SELECT source_system, crime_id, '{column}' AS column_name FROM staged_rows WHERE {column} IS NULL"
        for column in (
            "crime_id",
            "report_date",
            "crime_type",
            "station_id",
            "region_id",
            "crime_status",
        )
    )
)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find updated crimes that fail a dimension lookup before the dimensions are refreshed.

    The fact table is loaded from the updated crimes only if there are no violations.
    """
    warehouse = copy_star_tables(spark, source_dir, *DIMENSION_TABLES)
    return CRIME_FACT.load_if_sound(warehouse, crimes_after_updates(spark, source_dir))


CHECK_FOREIGN_KEYS_SQL = with_layer_ctes(
    " UNION ALL ".join(
        f"""
        SELECT source_system, crime_id, '{dimension}' AS dimension
        FROM (FROM recleaned_rows UNION ALL BY NAME FROM clean_rows)
        QUALIFY bool_and(action IS NOT NULL) OVER (PARTITION BY {natural_key})"""
        for dimension, natural_key in {
            "location": "source_system, region_id, region_name, crime_location, station_name",
            "time": "report_date::DATE",
            "crime_type": "source_system, crime_type, crime_severity",
            "station": "source_system, station_id, station_name",
            "status": "source_system, crime_status",
        }.items()
    )
    + """
    EXCEPT SELECT source_system, crime_id, 'time' FROM recleaned_rows
    WHERE report_date::DATE IN (SELECT close_date::DATE FROM clean_rows)"""
)


def check_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find values that exceed their column's length limit in the staging, transform or dimension layer."""
    mart = loaded_mart(spark, source_dir, "consolidated")
    return find_overlong_text(mart.staging.read(), mart.consolidated.read())


CHECK_WIDTHS_SQL = with_layer_ctes("""
    SELECT layer, source_system, crime_id, column_name,
        CASE WHEN layer = 'staging' THEN if(column_name IN ('crime_type', 'crime_status'), 50, 100)
            WHEN column_name = 'officer_name' THEN NULL WHEN layer = 'transform' THEN 50
            WHEN column_name = 'crime_status' THEN 10 WHEN column_name = 'region_name' THEN 25 ELSE 20 END AS max_width,
        length(text)::INT AS value_length
    FROM (
        UNPIVOT (
            SELECT 'staging' AS layer, * FROM staged_rows
            UNION ALL SELECT unnest(['transform', 'dimension']), * FROM clean_rows
        ) ON crime_type, crime_status, station_name, region_name, crime_location, officer_name
        INTO NAME column_name VALUE text)
    WHERE value_length > max_width""")


def probe_closed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the two closed-case audits on the persisted staging and good tables after the quality split."""
    mart = loaded_mart(spark, source_dir, "consolidated")
    return audits.audit_closed_cases(mart.staging.read(), mart.read(quality.GOOD))


PROBE_CLOSED_SQL = with_layer_ctes(f"""
    SELECT CASE WHEN crime_status = 'Closed' AND close_date IS NOT NULL THEN 'staged_closed_dated'
            WHEN route = 'good' AND {NORMALISED_STATUS} = 'closed' AND close_date IS NULL THEN 'good_closed_undated'
        END AS audit, source_system, crime_id, crime_status, report_date, close_date
    FROM judged_rows WHERE audit IS NOT NULL""")


def source_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the source tables, which cause dropped rows or nulls in staging."""
    return audits.count_foreign_key_violations(Exports(spark, source_dir))


SOURCE_ORPHANS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(link) AS null_rows, count(link) FILTER (target IS NULL) AS orphan_rows,
        count(DISTINCT link) FILTER (target IS NULL) AS orphan_keys
    FROM (SELECT {column} AS link FROM {table})
    LEFT JOIN (SELECT DISTINCT {SCHEMAS[parent_table].names[0]} AS target FROM {parent_table}) ON link = target"""
    for table, foreign_keys in audits.SOURCE_FOREIGN_KEYS.items()
    for column, parent_table in foreign_keys.items()
)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile crime row counts from the exports through to the fact table, and fail on a mismatch."""
    return audits.reconcile(Exports(spark, source_dir), loaded_mart(spark, source_dir))


LOAD_RECONCILIATION_SQL = with_layer_ctes("""
    SELECT source_system, source_rows, source_rows - ids AS repeated_rows, ids - count(route) AS dropped,
        count(route) AS staged, count(*) FILTER (route = 'good') AS good, count(*) FILTER (route = 'bad') AS bad,
        count(*) FILTER (route = 'unclassified') AS unclassified,
        (SELECT count(*) FROM clean_rows WHERE clean_rows.source_system = exported.source_system) AS consolidated,
        (SELECT coalesce(sum(total_crime), 0)::BIGINT FROM fact_groups WHERE data_source = exported.source_system)
            AS fact_crimes
    FROM (
        SELECT 'PRCS' AS source_system, count(*) AS source_rows, count(DISTINCT reported_crime_id) AS ids
        FROM pl_reported_crime
        UNION ALL SELECT 'PS_WALES', count(*), count(DISTINCT crime_id) FROM wales_crime_register) AS exported
    LEFT JOIN judged_rows USING (source_system)
    GROUP BY source_system, source_rows, ids""")


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of each data quality rule per station and year."""
    return audits.station_scorecard(staged_crimes(spark, source_dir))


QUALITY_SCORECARD_SQL = with_layer_ctes("""
    SELECT source_system, station_id, year(report_date)::INT AS year, count(*) AS staged,
        count(*) FILTER (route = 'bad') AS bad, count(*) FILTER (route = 'unclassified') AS unclassified,
        count(*) FILTER (missing_type) AS missing_type, count(*) FILTER (closed_undated) AS closed_undated,
        count(*) FILTER (closed_before_report) AS closed_before_report,
        count(*) FILTER (comma_in_region) AS comma_in_region,
        100.0::DOUBLE * count(*) FILTER (route = 'good') / count(*) AS good_pct
    FROM judged_rows GROUP BY ALL""")


def dropped_crimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the PRCS crimes dropped during staging, with the lookup table and key that failed to match."""
    return stewardship.find_dropped_crimes(Exports(spark, source_dir))


DROPPED_CRIMES_SQL = """
    SELECT reported_crime_id AS crime_id, 'pl_crime_type' AS missing_from, fk1_crime_type_id AS missing_id
    FROM pl_reported_crime ANTI JOIN pl_crime_type ON fk1_crime_type_id = crime_type_id
    UNION SELECT reported_crime_id, 'pl_station', fk2_station_id
    FROM pl_reported_crime ANTI JOIN pl_station ON fk2_station_id = station_id
    UNION SELECT reported_crime_id, 'pl_area', fk1_area_id
    FROM pl_reported_crime JOIN pl_station ON fk2_station_id = station_id ANTI JOIN pl_area ON fk1_area_id = area_id"""


def quarantine_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reasons each quarantined crime could not be classified."""
    return stewardship.quarantine_reasons(staged_crimes(spark, source_dir))


QUARANTINE_REASONS_SQL = with_layer_ctes("""
    FROM (
        SELECT source_system, crime_id, station_id, unnest([
            if(coalesce(trim(crime_status, ' '), '') = '', 'no_status', NULL),
            if(region_name IS NULL, 'no_region', NULL),
            if(report_date IS NULL AND close_date IS NOT NULL, 'closed_but_never_reported', NULL)]) AS reason
        FROM judged_rows WHERE route = 'unclassified')
    WHERE reason IS NOT NULL""")


def repair_log(
    spark: SparkSession, source_dir: str, *, seed: int = quality.DEFAULT_SEED
) -> DataFrame:
    """Return the before and after values for every field changed by a repair."""
    return stewardship.build_repair_log(staged_crimes(spark, source_dir), seed)


REPAIR_LOG_SQL = with_layer_ctes(
    " UNION ALL ".join(
        f"""
        SELECT source_system, crime_id, '{column}' AS column_name, staged_rows.{column}::TEXT AS staged_value,
            repaired_rows.{column}::TEXT AS repaired_value
        FROM staged_rows JOIN repaired_rows USING (source_system, crime_id)
        WHERE staged_value IS DISTINCT FROM repaired_value"""
        for column in ("report_date", "close_date", "crime_type", "region_name")
    )
)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each update batch into staging in order, and count the inserted, updated and stale rows."""
    return merge_deliveries(
        writable_mart(spark, source_dir, "staging").warehouse,
        Exports(spark, source_dir),
    )


LOAD_AUDIT_SQL = with_layer_ctes("""
    SELECT batch_no, source_system, sum(received)::BIGINT AS rows_received,
        count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'updated') AS updated,
        count(*) FILTER (outcome = 'stale') AS stale, count(*) FILTER (outcome != 'stale') AS rows_merged
    FROM (
        SELECT *, CASE WHEN max(offer) OVER earlier > offer AND count(*) OVER earlier > 0 THEN 'stale'
            WHEN count(*) OVER earlier > 0 OR was_staged THEN 'updated' ELSE 'inserted' END AS outcome
        FROM (
            SELECT batch_no, source_system, crime_id, count(*) AS received, max((changed_at, update_id)) AS offer
            FROM crime_updates GROUP BY ALL)
        LEFT JOIN (SELECT source_system, crime_id, true AS was_staged FROM staged_rows) USING (source_system, crime_id)
        WINDOW earlier AS (
            PARTITION BY source_system, crime_id ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    GROUP BY ALL""")
