"""Queries that read the loaded star schema: the reporting view, its CSV extract, the reports and the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.dates import register_sql_functions
from beatbook.operators.reshape import unpivot_crosstab
from beatbook.plans import dashboards, reports
from beatbook.plans.reports import LabelFilter
from beatbook.plans.star import REPORTING_VIEW, REPORTING_VIEW_SCHEMA
from beatbook.queries.layers_sql import VIEW_FIELDS, with_layer_ctes
from beatbook.queries.workspace import loaded_star, get_warehouse
from beatbook.runtime.scratch import new_temp_path
from beatbook.sources.exports import Exports
from beatbook.storage.extract import read_extract, write_extract

_COUNTS = "count(*) AS crime_count, sum(total_crime)::BIGINT AS incidents"
_TOTAL = "sum(total_crime)::BIGINT AS total_crime"
_RESOLVED = "sum(resolved_crime)::BIGINT AS resolved_crime"
_RATE_SUM = "fsum(100.0 * resolved_crime / total_crime)"
_PERCENT = "100.0::DOUBLE * sum(resolved_crime) / sum(total_crime)"


def reporting_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the fact table, its dimensions and their denormalised join as SQL views, and return the joined view."""
    loaded_star(spark, source_dir).register_views()
    return spark.table(REPORTING_VIEW)


REPORTING_VIEW_SQL = with_layer_ctes(f"SELECT {VIEW_FIELDS} FROM fact_groups")


def extract_export_import(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Export the reporting view to CSV and read it back with its schema. The round trip is lossless."""
    extract_dir = into or new_temp_path(spark, "extract")
    write_extract(loaded_star(spark, source_dir).reporting_view(), extract_dir)
    return read_extract(spark, extract_dir, REPORTING_VIEW_SCHEMA)


EXTRACT_EXPORT_IMPORT_SQL = REPORTING_VIEW_SQL


def report_region_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return crime counts by region and station, highest first within each region."""
    return reports.distribution_by_region_station(loaded_star(spark, source_dir))


REPORT_REGION_STATION_SQL = with_layer_ctes(f"""
    SELECT region_name AS region, station_name AS station, {_COUNTS} FROM fact_groups GROUP BY ALL
    ORDER BY region, incidents DESC, station""")


def report_top_stations(
    spark: SparkSession, source_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` stations by crime count. This is the mart's primary report."""
    return reports.top_stations(loaded_star(spark, source_dir), k)


REPORT_TOP_STATIONS_SQL = with_layer_ctes("""
    SELECT station_name AS station, count(*) AS total_crime, sum(total_crime)::BIGINT AS incidents
    FROM fact_groups GROUP BY ALL ORDER BY incidents DESC, station LIMIT 10""")


def report_severity_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return crime counts by severity level, most severe first."""
    return reports.severity_distribution(loaded_star(spark, source_dir))


REPORT_SEVERITY_DISTRIBUTION_SQL = with_layer_ctes("""
    SELECT ['Low', 'Medium', 'High'][crime_severity] AS severity_level, count(*) AS severity_count,
        sum(total_crime)::BIGINT AS incidents
    FROM fact_groups GROUP BY crime_severity ORDER BY crime_severity DESC""")


def report_severity_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's crime counts by severity level."""
    return reports.severity_by_station(loaded_star(spark, source_dir))


REPORT_SEVERITY_BY_STATION_SQL = with_layer_ctes(
    """
    SELECT region_name, station_name, count(*) FILTER (crime_severity ILIKE 'high') AS high,
        count(*) FILTER (crime_severity ILIKE 'medium') AS medium, count(*) FILTER (crime_severity ILIKE 'low') AS low,
        count(*) FILTER (crime_severity = 'Unknown') AS ungraded, 100.0::DOUBLE * high / count(*) AS high_pct
    FROM clean_rows GROUP BY region_name, station_name ORDER BY region_name, high DESC, station_name"""
)


def report_type_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return crime counts by postcode and crime type, most frequent first within each postcode."""
    return reports.type_concentration_by_area(loaded_star(spark, source_dir))


REPORT_TYPE_BY_AREA_SQL = with_layer_ctes(f"""
    SELECT area, crime_type_name AS crime_type, {_COUNTS} FROM fact_groups GROUP BY ALL
    ORDER BY area, incidents DESC, crime_type""")


def report_station_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return crime counts by station and month."""
    return reports.frequency_by_station_period(loaded_star(spark, source_dir))


REPORT_STATION_PERIOD_SQL = with_layer_ctes(f"""
    SELECT station_name AS station, concat(year, '-', month) AS time_period, {_COUNTS} FROM fact_groups GROUP BY ALL
    ORDER BY time_period, incidents DESC, station""")


def report_resolution_by_region(
    spark: SparkSession,
    source_dir: str,
    *,
    years: tuple[int, int] = reports.RESOLUTION_YEARS,
    crime_types: LabelFilter = None,
) -> DataFrame:
    """Return each region's resolution rate over a range of years."""
    return reports.resolution_by_region(
        loaded_star(spark, source_dir), years, crime_types
    )


REPORT_RESOLUTION_BY_REGION_SQL = with_layer_ctes(
    f"""
    SELECT region_name, {_RATE_SUM} AS resolution_rate_sum, {_RESOLVED}, {_TOTAL}, {_PERCENT} AS resolution_pct
    FROM fact_groups WHERE year BETWEEN 2012 AND 2019 GROUP BY ALL ORDER BY resolution_rate_sum DESC, region_name"""
)


def report_type_month_trend(
    spark: SparkSession, source_dir: str, *, crime_types: LabelFilter = None
) -> DataFrame:
    """Return monthly totals by crime type."""
    return reports.trend_by_type_month(loaded_star(spark, source_dir), crime_types)


REPORT_TYPE_MONTH_TREND_SQL = with_layer_ctes(f"""
    SELECT crime_type_name, year, month, {_TOTAL} FROM fact_groups GROUP BY ALL""")


def report_yearly_trend(
    spark: SparkSession, source_dir: str, *, regions: LabelFilter = None
) -> DataFrame:
    """Return resolved, total and unresolved crime counts by year."""
    return reports.trend_by_year(loaded_star(spark, source_dir), regions)


REPORT_YEARLY_TREND_SQL = with_layer_ctes(f"""
    SELECT year, {_RESOLVED}, {_TOTAL}, sum(unresolved_crime)::BIGINT AS unresolved_crime
    FROM fact_groups GROUP BY ALL""")


def report_station_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return crime counts by station and crime type."""
    return reports.station_by_type(loaded_star(spark, source_dir))


REPORT_STATION_BY_TYPE_SQL = with_layer_ctes(f"""
    SELECT crime_type_name, station_name, {_TOTAL} FROM fact_groups GROUP BY ALL""")


def report_station_performance(
    spark: SparkSession,
    source_dir: str,
    *,
    crime_types: LabelFilter = None,
    regions: LabelFilter = None,
) -> DataFrame:
    """Return each station's resolution rate."""
    return reports.station_performance(
        loaded_star(spark, source_dir), crime_types, regions
    )


REPORT_STATION_PERFORMANCE_SQL = with_layer_ctes(f"""
    SELECT station_name, {_RATE_SUM} AS resolution_rate_sum, {_PERCENT} AS resolution_pct
    FROM fact_groups GROUP BY ALL""")


def report_resolved_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return resolved crime counts by station."""
    return reports.resolved_by_station(loaded_star(spark, source_dir))


REPORT_RESOLVED_BY_STATION_SQL = with_layer_ctes(
    f"SELECT station_name, {_RESOLVED} FROM fact_groups GROUP BY ALL"
)


def report_type_by_region_pivot(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Write the pivot table of crime type by region, and return it unpivoted."""
    pivot_df = get_warehouse(spark, into).store(
        "type_by_region", reports.type_by_region(loaded_star(spark, source_dir))
    )
    return unpivot_crosstab(pivot_df, "crime_type_name", "region_name", "total_crime")


REPORT_TYPE_BY_REGION_PIVOT_SQL = with_layer_ctes(f"""
    SELECT crime_type_name, region_name, {_TOTAL}
    FROM (
        SELECT crime_type_name, region_name, total_crime FROM fact_groups
        UNION ALL
        SELECT crime_type_name, unnest((SELECT list(DISTINCT region_name) FROM fact_groups)), NULL
        FROM (SELECT DISTINCT crime_type_name FROM fact_groups))
    GROUP BY ALL""")


def report_peak_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank calendar months by crime count."""
    return reports.peak_months(loaded_star(spark, source_dir))


REPORT_PEAK_MONTHS_SQL = with_layer_ctes(f"""
    SELECT month, {_TOTAL}, (dense_rank() OVER (ORDER BY sum(total_crime) DESC))::INT AS month_rank
    FROM fact_groups WHERE month IS NOT NULL GROUP BY month""")


def report_total_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return crime counts by city."""
    return reports.total_by_city(loaded_star(spark, source_dir))


REPORT_TOTAL_BY_CITY_SQL = with_layer_ctes(
    f"SELECT station_name AS city, {_TOTAL} FROM fact_groups GROUP BY ALL"
)


def report_repeat_offences(
    spark: SparkSession, source_dir: str, *, min_crimes: int = 2
) -> DataFrame:
    """Return the (station, crime type) pairs with at least ``min_crimes`` crimes."""
    return reports.repeat_offences(loaded_star(spark, source_dir), min_crimes)


REPORT_REPEAT_OFFENCES_SQL = with_layer_ctes(
    f"""
    SELECT station_name, crime_type_name, {_TOTAL} FROM fact_groups GROUP BY ALL HAVING sum(total_crime) >= 2"""
)


def station_period_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return crime counts by station and month, filling missing combinations with zero."""
    return reports.gapless_station_periods(loaded_star(spark, source_dir))


STATION_PERIOD_GAP_FILL_SQL = with_layer_ctes("""
    SELECT station, time_period, sum(total_crime)::BIGINT AS incidents, sum(total_crime) = 0 AS filled
    FROM (
        SELECT station_name AS station, concat(year, '-', month) AS time_period, total_crime FROM fact_groups
        UNION ALL
        SELECT station_name, unnest((SELECT list(DISTINCT concat(year, '-', month)) FROM fact_groups)), 0
        FROM (SELECT DISTINCT station_name FROM fact_groups))
    GROUP BY ALL""")


def yearly_crime_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the change in each region's crime count since its previous recorded year."""
    return reports.change_by_region_year(loaded_star(spark, source_dir))


YEARLY_CRIME_CHANGE_SQL = with_layer_ctes(f"""
    SELECT *, lag(year) OVER region AS previous_year, total_crime - lag(total_crime) OVER region AS crime_change
    FROM (SELECT region_name, year, {_TOTAL} FROM fact_groups WHERE year IS NOT NULL GROUP BY ALL)
    WINDOW region AS (PARTITION BY region_name ORDER BY year)""")


def resolved_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a histogram of fact rows, binned by resolved crime count."""
    return reports.resolved_bins(loaded_star(spark, source_dir))


RESOLVED_HISTOGRAM_SQL = with_layer_ctes(
    f"""
    SELECT bin_index, (bin_index * 0.303)::DOUBLE AS bin_start, count(*) AS view_rows, {_TOTAL}
    FROM (SELECT *, resolved_crime * 1000 // 303 AS bin_index FROM fact_groups) GROUP BY ALL"""
)


def dashboard_hotspots(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Write the four panels of the hotspot dashboard to a single table."""
    panels_df = dashboards.hotspot_panels(loaded_star(spark, source_dir))
    return get_warehouse(spark, into).store("dashboard_hotspots", panels_df)


DASHBOARD_HOTSPOTS_SQL = with_layer_ctes(f"""
    SELECT panel, (row_number() OVER shown)::INT AS position, label, series, crime_count, incidents
    FROM (
        SELECT 'region_station' AS panel, region_name AS label, station_name AS series, {_COUNTS}
        FROM fact_groups GROUP BY ALL
        UNION ALL SELECT 'top_stations', station_name, station_name, {_COUNTS} FROM fact_groups GROUP BY ALL
        UNION ALL SELECT 'type_by_area', area, crime_type_name, {_COUNTS} FROM fact_groups GROUP BY ALL
        UNION ALL SELECT 'station_period', concat(year, '-', month), station_name, {_COUNTS}
        FROM fact_groups GROUP BY ALL)
    WINDOW shown AS (PARTITION BY panel ORDER BY if(panel = 'top_stations', '', label), incidents DESC, series)
    QUALIFY position <= if(panel = 'top_stations', 10, 20)""")


def dashboard_performance(
    spark: SparkSession,
    source_dir: str,
    *,
    regions: LabelFilter = None,
    into: str | None = None,
) -> DataFrame:
    """Write the five panels of the performance dashboard to a single table.

    The yearly trend is filtered to ``regions``, which defaults to the top three by crime count.
    """
    summary = dashboards.performance_summary(loaded_star(spark, source_dir))
    region_filter = reports.get_top_regions(summary, 3) if regions is None else regions
    return get_warehouse(spark, into).store(
        "dashboard_performance", dashboards.performance_panels(summary, region_filter)
    )


DASHBOARD_PERFORMANCE_SQL = with_layer_ctes(
    f"""
    SELECT panel, label, series, measure, value::DOUBLE AS value
    FROM (UNPIVOT (
        SELECT 'resolution' AS panel, region_name AS label, {_RATE_SUM} AS resolution_rate_sum, {_RESOLVED}, {_TOTAL}
        FROM fact_groups WHERE year BETWEEN 2012 AND 2019 GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'type_trend' AS panel, concat(year, '-', month) AS label, crime_type_name AS series, {_TOTAL}
        FROM fact_groups GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'yearly' AS panel, year::TEXT AS label, {_RESOLVED}, {_TOTAL}, sum(unresolved_crime) AS unresolved_crime
        FROM fact_groups
        WHERE region_name IN (
            SELECT region_name FROM fact_groups WHERE region_name IS NOT NULL
            GROUP BY region_name ORDER BY sum(total_crime) DESC, region_name LIMIT 3)
        GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'station_type' AS panel, station_name AS label, crime_type_name AS series, {_TOTAL}
        FROM fact_groups GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'performance' AS panel, station_name AS label, {_RATE_SUM} AS resolution_rate_sum
        FROM fact_groups GROUP BY ALL
    ) ON resolution_rate_sum, resolved_crime, total_crime, unresolved_crime INTO NAME measure VALUE value)"""
)


def calendar_sql_functions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the year, month and quarter from each PRCS crime's dates using the registered SQL functions."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT DISTINCT reported_crime_id AS crime_id,
            get_year(date_reported) AS report_year,
            get_month(date_reported) AS report_month,
            get_quarter(date_reported) AS report_quarter,
            get_year(date_closed) AS close_year,
            get_month(date_closed) AS close_month,
            get_quarter(date_closed) AS close_quarter
        FROM {crimes}
        """,
        crimes=Exports(spark, source_dir)["pl_reported_crime"],
    )


CALENDAR_SQL_FUNCTIONS_SQL = """
    SELECT DISTINCT reported_crime_id AS crime_id, year(date_reported)::INT AS report_year,
        month(date_reported)::INT AS report_month, quarter(date_reported)::INT AS report_quarter,
        year(date_closed)::INT AS close_year, month(date_closed)::INT AS close_month,
        quarter(date_closed)::INT AS close_quarter
    FROM pl_reported_crime"""
