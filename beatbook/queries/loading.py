"""Queries that load the star schema, either end to end or one step at a time."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook.operators.merge import CHANGED, UNCHANGED
from beatbook.plans import facts, layouts, transforms
from beatbook.plans.dimensions import (
    load_dimension,
    load_dimensions,
    read_dimensions,
    get_transform_table_name,
)
from beatbook.plans.mart import (
    DIMENSION_TABLES,
    Mart,
    load_mart,
    load_mart_from_catalog,
    update_mart,
)
from beatbook.plans.star import Star
from beatbook.queries.layers_sql import (
    NORMALISED_STATUS,
    SEVERITY_SCORE,
    with_layer_ctes,
)
from beatbook.queries.workspace import (
    consolidated_crimes,
    crimes_after_updates,
    writable_mart,
    copy_star_tables,
    get_warehouse,
)
from beatbook.runtime.session import tasks_sized_for
from beatbook.sources.exports import Exports
from beatbook.sources.schemas import EXPORT_TABLES
from beatbook.storage.keyed import KeyedTable, TableLayout

# The second export is in the same directory as the first, with this name prefix. It has no export timestamp column.
LATER_PREFIX = "later_"
LATER_AS_OF = datetime(2025, 10, 1)

_LOCATION_LABELS = ("region_id", "region_name", "area")
_TIME_LABELS = ("year", "month", "day")
_OTHER_LABELS = (
    "station_id",
    "station_name",
    *_TIME_LABELS,
    "crime_type_name",
    "severity_level",
    "crime_status",
)
_FACT_ROW = (
    "fact_crime_key",
    "data_source",
    *_LOCATION_LABELS,
    *_OTHER_LABELS,
    *layouts.MEASURES,
)


def transform_location(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Write the distinct crime locations: region, postcode and city."""
    return _store_transform(spark, source_dir, "transform_location", into)


TRANSFORM_LOCATION_SQL = with_layer_ctes("""
    SELECT DISTINCT source_system, region_id, region_name, crime_location AS area, station_name AS city
    FROM clean_rows""")


def transform_time(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Write each crime's report and close dates as separate rows, with their date parts."""
    return _store_transform(spark, source_dir, "transform_time", into)


TRANSFORM_TIME_SQL = with_layer_ctes(
    """
    SELECT *, year(full_date)::INT AS year, month(full_date)::INT AS month, day(full_date)::INT AS day,
        quarter(full_date)::INT AS quarter
    FROM (
        SELECT source_system, crime_id, 'Reported' AS date_type, report_date AS full_date FROM clean_rows
        UNION ALL SELECT source_system, crime_id, 'Closed', close_date FROM clean_rows WHERE close_date IS NOT NULL)"""
)


def transform_crime_type(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Write each crime's type, region and severity level."""
    return _store_transform(spark, source_dir, "transform_crime_type", into)


TRANSFORM_CRIME_TYPE_SQL = with_layer_ctes("""
    SELECT source_system, crime_id, crime_type, region_id, NULL::TEXT AS crime_category,
        crime_severity AS severity_level
    FROM clean_rows""")


def transform_station(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Write the distinct stations, with name and region."""
    return _store_transform(spark, source_dir, "transform_station", into)


TRANSFORM_STATION_SQL = with_layer_ctes(
    """
    SELECT DISTINCT source_system, station_id, station_name, region_id FROM clean_rows"""
)


def transform_status(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Write each crime's status."""
    return _store_transform(spark, source_dir, "transform_status", into)


TRANSFORM_STATUS_SQL = with_layer_ctes(
    "SELECT source_system, crime_id AS crime_status_id, crime_status FROM clean_rows"
)


def dim_location_load(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Load the location dimension: one member per source, region, postcode and city."""
    return _build_dimension(spark, source_dir, layouts.DIM_LOCATION, into)


DIM_LOCATION_LOAD_SQL = f"""
    SELECT region_id, region_name, area, city, source_system AS data_source FROM ({TRANSFORM_LOCATION_SQL})"""


def dim_time_load(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Load the time dimension: one member per day on which a crime was reported or closed."""
    return _build_dimension(spark, source_dir, layouts.DIM_TIME, into)


DIM_TIME_LOAD_SQL = (
    f"SELECT DISTINCT year, month, day, quarter FROM ({TRANSFORM_TIME_SQL})"
)


def dim_crime_type_load(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Load the crime type dimension: one member per source, type and severity level."""
    return _build_dimension(spark, source_dir, layouts.DIM_CRIME_TYPE, into)


DIM_CRIME_TYPE_LOAD_SQL = f"""
    SELECT DISTINCT crime_type AS crime_type_name, crime_category, severity_level, source_system AS data_source
    FROM ({TRANSFORM_CRIME_TYPE_SQL})"""


def dim_station_load(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Load the station dimension: one member per source, station id and name."""
    return _build_dimension(spark, source_dir, layouts.DIM_STATION, into)


DIM_STATION_LOAD_SQL = f"""
    SELECT DISTINCT station_id, station_name, source_system AS data_source FROM ({TRANSFORM_STATION_SQL})"""


def dim_status_load(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Load the status dimension: one member per source and raw status value."""
    return _build_dimension(spark, source_dir, layouts.DIM_STATUS, into)


DIM_STATUS_LOAD_SQL = f"SELECT DISTINCT crime_status, source_system AS data_source FROM ({TRANSFORM_STATUS_SQL})"


def dim_location_add_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert new locations from the update feed into the location dimension and flag them with ``is_new``."""
    warehouse = copy_star_tables(spark, source_dir, layouts.DIM_LOCATION.name)
    max_existing_key = KeyedTable(warehouse, layouts.DIM_LOCATION).last_key()
    locations_df = transforms.places(crimes_after_updates(spark, source_dir))
    dimension_df = load_dimension(warehouse, layouts.DIM_LOCATION, locations_df).read()
    return dimension_df.withColumn("is_new", col("region_key") > max_existing_key)


DIM_LOCATION_ADD_MEMBERS_SQL = with_layer_ctes("""
    SELECT region_id, region_name, crime_location AS area, station_name AS city, source_system AS data_source,
        bool_and(action IS NOT NULL) AS is_new
    FROM (FROM clean_rows UNION ALL BY NAME FROM recleaned_rows) GROUP BY ALL""")


def fact_load(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Load the five dimensions and then the fact table, and return the fact rows with their dimension attributes."""
    crimes_df = consolidated_crimes(spark, source_dir)
    warehouse = get_warehouse(spark, into)
    with tasks_sized_for(spark, crimes_df.count()):
        load_dimensions(warehouse, crimes_df)
        facts.CRIME_FACT.load(warehouse, crimes_df)
    return Star.read(warehouse).labelled(*_FACT_ROW)


FACT_LOAD_SQL = with_layer_ctes("FROM fact_groups")


def fact_by_close_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact table that aggregates crimes by close date. Open cases have no date."""
    warehouse = copy_star_tables(spark, source_dir, *DIMENSION_TABLES)
    facts.CRIMES_BY_CLOSE_DATE.load(warehouse, consolidated_crimes(spark, source_dir))
    return Star.read(warehouse, layouts.CLOSURE_FACT).labelled(*_FACT_ROW)


FACT_BY_CLOSE_DATE_SQL = with_layer_ctes(f"""
    SELECT *, ({SEVERITY_SCORE} = 3 AND unresolved_crime > 0)::INT AS escalated_flag, {SEVERITY_SCORE} AS crime_severity
    FROM (
        SELECT source_system AS data_source, region_id, region_name, crime_location AS area, station_id, station_name,
            year(close_date)::INT AS year, month(close_date)::INT AS month, day(close_date)::INT AS day,
            crime_type AS crime_type_name, crime_severity AS severity_level, crime_status, count(*) AS total_crime,
            count(*) FILTER ({NORMALISED_STATUS} = 'closed') AS resolved_crime,
            count(*) FILTER ({NORMALISED_STATUS} != 'closed') AS unresolved_crime
        FROM clean_rows GROUP BY ALL)""")


def fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact table that counts literal status values, then upsert it after applying the update feed."""
    warehouse = copy_star_tables(spark, source_dir, *DIMENSION_TABLES)
    updated_df = crimes_after_updates(spark, source_dir)
    facts.CRIMES_BY_STATUS_WORD.load(warehouse, consolidated_crimes(spark, source_dir))
    load_dimensions(warehouse, updated_df)
    merge_result = facts.CRIMES_BY_STATUS_WORD.merge(warehouse, updated_df)
    fact_df = merge_result.read_with_actions({CHANGED: "updated", UNCHANGED: "updated"})
    return Star(fact_df, read_dimensions(warehouse)).labelled(*_FACT_ROW, "action")


FACT_UPSERT_SQL = with_layer_ctes(f"""
    SELECT * EXCLUDE (now), count(*) FILTER (now) AS total_crime,
        count(*) FILTER (now AND crime_status = 'Resolved') AS resolved_crime,
        count(*) FILTER (now AND crime_status = 'Unresolved') AS unresolved_crime,
        count(*) FILTER (now AND crime_status = 'Escalated') AS escalated_flag,
        max({SEVERITY_SCORE}) AS crime_severity, if(bool_and(now), 'inserted', 'updated') AS action
    FROM (SELECT *, false AS now FROM labelled_rows UNION ALL SELECT *, true FROM relabelled_rows)
    GROUP BY ALL HAVING bool_or(now)""")


def fact_volume_flag(
    spark: SparkSession,
    source_dir: str,
    *,
    threshold: int = facts.DEFAULT_VOLUME_THRESHOLD,
) -> DataFrame:
    """Load the fact table that flags (day, station, type, status) groups with more than ``threshold`` crimes."""
    warehouse = copy_star_tables(spark, source_dir, *DIMENSION_TABLES)
    facts.build_volume_fact(threshold).load(
        warehouse, consolidated_crimes(spark, source_dir)
    )
    return Star.read(warehouse, layouts.VOLUME_FACT).labelled(
        "data_source", *_OTHER_LABELS, *layouts.MEASURES
    )


FACT_VOLUME_FLAG_SQL = with_layer_ctes(f"""
    SELECT * EXCLUDE (region_id, region_name, area), count(*) AS total_crime,
        count(*) FILTER (crime_status = 'Resolved') AS resolved_crime,
        count(*) FILTER (crime_status = 'Unresolved') AS unresolved_crime,
        (count(*) > 100)::INT AS escalated_flag, max({SEVERITY_SCORE}) AS crime_severity
    FROM labelled_rows GROUP BY ALL""")


def partition_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact in one partition per report year, and total each partition as it is read back."""
    warehouse = copy_star_tables(spark, source_dir, *DIMENSION_TABLES)
    return facts.partition_totals(
        facts.CRIME_FACT.load(warehouse, consolidated_crimes(spark, source_dir)).read()
    )


_PARTITION_TOTALS = """year, count(*) AS fact_rows, sum(total_crime)::BIGINT AS total_crime,
    sum(resolved_crime)::BIGINT AS resolved_crime, sum(unresolved_crime)::BIGINT AS unresolved_crime"""

PARTITION_BY_YEAR_SQL = with_layer_ctes(
    f"SELECT {_PARTITION_TOTALS} FROM fact_groups GROUP BY year"
)


def reload_one_year(
    spark: SparkSession, source_dir: str, *, year: int = 2024
) -> DataFrame:
    """Reload only the fact partition for ``year`` after applying the update feed, and return per-partition totals."""
    warehouse = copy_star_tables(
        spark, source_dir, *DIMENSION_TABLES, layouts.FACT.name
    )
    fact_table = facts.CRIME_FACT.reload_years(
        warehouse, crimes_after_updates(spark, source_dir), [year]
    )
    return facts.partition_totals(fact_table.read()).withColumn(
        "reloaded", col("year").eqNullSafe(year)
    )


RELOAD_ONE_YEAR_SQL = with_layer_ctes(f"""
    SELECT {_PARTITION_TOTALS}, year IS NOT DISTINCT FROM 2024 AS reloaded
    FROM (FROM fact_groups WHERE year IS DISTINCT FROM 2024 UNION ALL FROM updated_fact_groups WHERE year = 2024)
    GROUP BY year""")


def mart_full_load(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Load all sixteen mart tables from the exports and return their row counts."""
    warehouse = get_warehouse(spark, into)
    load_mart(spark, source_dir, warehouse.path)
    return Mart(warehouse).inventory()


MART_FULL_LOAD_SQL = with_layer_ctes("""
    SELECT 'fact' AS table_name, count(*) AS row_count, coalesce(sum(total_crime), 0)::BIGINT AS total_crime
    FROM fact_groups
    UNION ALL SELECT *, NULL FROM (UNPIVOT (
        SELECT count(*) AS staging, count(*) FILTER (route = 'good') AS good, count(*) FILTER (route = 'bad') AS bad,
            count(*) FILTER (route = 'unclassified') AS unclassified
        FROM judged_rows) ON COLUMNS(*))
    UNION ALL SELECT *, NULL FROM (UNPIVOT (
        SELECT count(*) AS consolidated, count(*) AS transform_crime_type, count(*) AS transform_status,
            count(*) + count(close_date) AS transform_time,
            count(DISTINCT (source_system, region_id, region_name, crime_location, station_name)) AS transform_location,
            count(DISTINCT (source_system, station_id, station_name, region_id)) AS transform_station,
            transform_location AS dim_location,
            count(DISTINCT (source_system, crime_type, crime_severity)) AS dim_crime_type,
            count(DISTINCT (source_system, station_id, station_name)) AS dim_station,
            count(DISTINCT (source_system, crime_status)) AS dim_status
        FROM clean_rows) ON COLUMNS(*))
    UNION ALL SELECT 'dim_time', count(*), NULL FROM (
        SELECT report_date::DATE FROM clean_rows
        UNION SELECT close_date::DATE FROM clean_rows WHERE close_date IS NOT NULL)""")


def mart_resume_after_stop(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Stop an initial load before the fact table, resume it, and flag the tables the restart ``reused``."""
    warehouse = get_warehouse(spark, into)
    load_mart(spark, source_dir, warehouse.path, through="dimensions")
    written_on_restart = load_mart(spark, source_dir, warehouse.path)
    return (
        Mart(warehouse)
        .inventory()
        .withColumn("reused", ~col("table_name").isin(written_on_restart))
    )


MART_RESUME_AFTER_STOP_SQL = (
    f"SELECT *, table_name != 'fact' AS reused FROM ({MART_FULL_LOAD_SQL})"
)


def mart_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the update feed to a loaded mart and return the fact rows with their dimension attributes."""
    mart = writable_mart(spark, source_dir)
    update_mart(spark, source_dir, mart.warehouse.path)
    return mart.star().labelled(*_FACT_ROW)


MART_INCREMENTAL_LOAD_SQL = with_layer_ctes("FROM updated_fact_groups")


def mart_new_export_load(
    spark: SparkSession,
    source_dir: str,
    *,
    prefix: str = LATER_PREFIX,
    as_of: datetime = LATER_AS_OF,
) -> DataFrame:
    """Load a later export into an updated mart, keeping the latest record per crime, and return the fact rows."""
    mart = writable_mart(spark, source_dir)
    update_mart(spark, source_dir, mart.warehouse.path)
    load_mart(spark, source_dir, mart.warehouse.path, prefix=prefix, as_of=as_of)
    return mart.star().labelled(*_FACT_ROW)


MART_NEW_EXPORT_LOAD_SQL = with_layer_ctes("FROM reloaded_fact_groups")


def mart_catalog_load(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Register the exports as temp views, load a mart from the catalog, and return the denormalised fact rows."""
    exports = Exports(spark, source_dir)
    warehouse = get_warehouse(spark, into)
    view_names = {table: f"{table}_{uuid.uuid4().hex}" for table in EXPORT_TABLES}
    try:
        for table, view_name in view_names.items():
            spark.read.parquet(exports.path(table)).createTempView(view_name)
        load_mart_from_catalog(spark, view_names, warehouse.path)
    finally:
        for view_name in view_names.values():
            spark.catalog.dropTempView(view_name)
    return Star.read(warehouse).labelled(*_FACT_ROW)


MART_CATALOG_LOAD_SQL = FACT_LOAD_SQL


def _store_transform(
    spark: SparkSession, source_dir: str, table: str, into: str | None
) -> DataFrame:
    return get_warehouse(spark, into).store(
        table, transforms.TRANSFORMS[table](consolidated_crimes(spark, source_dir))
    )


def _build_dimension(
    spark: SparkSession, source_dir: str, dimension: TableLayout, into: str | None
) -> DataFrame:
    transformed_df = transforms.TRANSFORMS[get_transform_table_name(dimension)](
        consolidated_crimes(spark, source_dir)
    )
    return load_dimension(get_warehouse(spark, into), dimension, transformed_df).read()
