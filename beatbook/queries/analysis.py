"""Queries for hotspot detection, workload metrics, record linkage and approximate aggregation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from beatbook.analytics import (
    comparison,
    estimates,
    hotspots,
    linkage,
    significance,
    workload,
)
from beatbook.queries.layers_sql import with_layer_ctes
from beatbook.queries.workspace import (
    consolidated_crimes,
    loaded_star,
    staged_crimes,
    get_warehouse,
)
from beatbook.sources.exports import Exports


def hotspot_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up crime counts by region, station and postcode, with each row's percentage of its parent's total."""
    return hotspots.drill_down(loaded_star(spark, source_dir))


HOTSPOT_ROLLUP_SQL = with_layer_ctes(
    """
    SELECT *, 100.0::DOUBLE * total_crime / CASE level
        WHEN 'region' THEN sum(total_crime) OVER (PARTITION BY level)
        WHEN 'station' THEN sum(total_crime) OVER (PARTITION BY level, region_name)
        WHEN 'area' THEN sum(total_crime) OVER (PARTITION BY level, region_name, station_name) END AS parent_pct
    FROM (
        SELECT CASE grouping(region_name, station_name, area)
                WHEN 0 THEN 'area' WHEN 1 THEN 'station' WHEN 3 THEN 'region' ELSE 'all' END AS level,
            region_name, station_name, area, sum(total_crime)::BIGINT AS total_crime,
            sum(resolved_crime)::BIGINT AS resolved_crime,
            sum(if(crime_severity = 3, total_crime, 0))::BIGINT AS severe_crime
        FROM fact_groups GROUP BY ROLLUP (region_name, station_name, area) HAVING count(*) > 0)"""
)


def hotspot_yearly_ranking(
    spark: SparkSession, source_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` postcodes by crime count per region and year, with the previous year's count and rank."""
    return hotspots.worst_areas_by_year(loaded_star(spark, source_dir), k)


HOTSPOT_YEARLY_RANKING_SQL = with_layer_ctes("""
    SELECT region_name, year, area, area_rank, total_crime, coalesce(max(total_crime) OVER prior, 0) AS previous_total,
        max(area_rank) OVER prior AS previous_rank
    FROM (
        SELECT region_name, year, area, sum(total_crime)::BIGINT AS total_crime,
            (row_number() OVER (PARTITION BY region_name, year ORDER BY sum(total_crime) DESC, area))::INT AS area_rank
        FROM fact_groups WHERE region_name IS NOT NULL AND year IS NOT NULL AND area IS NOT NULL
        GROUP BY region_name, year, area)
    WINDOW prior AS (PARTITION BY region_name, area ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
    QUALIFY area_rank <= 10""")


def hotspot_surges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the months in which a station's crime count spikes above its trailing 12-month baseline."""
    return hotspots.detect_surges(consolidated_crimes(spark, source_dir))


HOTSPOT_SURGES_SQL = with_layer_ctes(
    """
    SELECT source_system, station_id, month_start, total_crime, total / 12 AS baseline_mean,
        sqrt(12 * squares - total * total) / 12 AS baseline_sd
    FROM (
        SELECT *, sum(total_crime) OVER baseline AS total, sum(total_crime * total_crime) OVER baseline AS squares
        FROM (
            SELECT source_system, station_id, date_trunc('month', report_date)::DATE AS month_start,
                count(*) AS total_crime
            FROM clean_rows WHERE station_id IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL)
        WINDOW baseline AS (
            PARTITION BY source_system, station_id ORDER BY month_start
            RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING))
    WHERE total_crime >= 10 AND 12 * total_crime > total
        AND (12 * total_crime - total) * (12 * total_crime - total) > 9 * (12 * squares - total * total)"""
)


def hotspot_significance_scan(
    spark: SparkSession,
    source_dir: str,
    *,
    alpha: float = 0.05,
    tolerated_excess: float = significance.TOLERATED_EXCESS,
) -> DataFrame:
    """Find periods of any length in which a station or postcode has significantly more crime than expected.

    Expected counts account for size, trend and seasonality. Each period is tested against its expected count
    multiplied by ``1 + tolerated_excess``.
    """
    return significance.find_significant_hotspots(
        consolidated_crimes(spark, source_dir), alpha, tolerated_excess
    )


def hotspot_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the minimum number of postcodes that account for 25% and 50% of crime per region and year."""
    return hotspots.concentration(loaded_star(spark, source_dir))


HOTSPOT_CONCENTRATION_SQL = with_layer_ctes("""
    SELECT region_name, year, sum(crimes)::BIGINT AS total_crime, count(*) AS areas,
        min(place) FILTER (4 * so_far >= whole) AS areas_for_quarter,
        min(place) FILTER (2 * so_far >= whole) AS areas_for_half,
        ((2 * count(*) + 1) * sum(crimes) - 2 * sum(place * crimes)) / sum(crimes) / count(*) - 1 AS gini
    FROM (
        SELECT *, row_number() OVER worst_first AS place, sum(crimes) OVER worst_first AS so_far,
            sum(crimes) OVER (PARTITION BY region_name, year) AS whole
        FROM (
            SELECT region_name, year, area, count(*) AS crimes FROM labelled_rows
            WHERE region_name IS NOT NULL AND year IS NOT NULL AND area IS NOT NULL GROUP BY ALL)
        WINDOW worst_first AS (PARTITION BY region_name, year ORDER BY crimes DESC, area))
    GROUP BY ALL""")


def near_repeat_crimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return crimes reported within 14 days of an earlier crime with the same type and postcode."""
    return hotspots.find_near_repeats(consolidated_crimes(spark, source_dir))


NEAR_REPEAT_CRIMES_SQL = with_layer_ctes("""
    SELECT source_system, crime_id, crime_location, crime_type, report_date, count(*) OVER recent AS prior_crimes,
        max(report_date) OVER recent AS previous_report_date
    FROM clean_rows WHERE crime_location IS NOT NULL AND report_date IS NOT NULL
    WINDOW recent AS (
        PARTITION BY crime_location, crime_type ORDER BY report_date
        RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    QUALIFY prior_crimes > 0""")


def open_backlog_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count reported cases, closed cases and the open backlog per region and month."""
    return workload.compute_monthly_backlog(consolidated_crimes(spark, source_dir))


OPEN_BACKLOG_BY_MONTH_SQL = with_layer_ctes("""
    SELECT region_name, month_start, count(*) FILTER (date_trunc('month', report_date) = month_start) AS reported,
        count(*) FILTER (date_trunc('month', close_date) = month_start) AS closed,
        count(*) FILTER (report_date < month_start + INTERVAL 1 MONTH
            AND (close_date IS NULL OR close_date >= month_start + INTERVAL 1 MONTH)) AS backlog
    FROM (
        SELECT region_name, report_date, close_date,
            unnest((SELECT list(DISTINCT date_trunc('month', report_date)::DATE) FROM clean_rows)) AS month_start
        FROM clean_rows WHERE report_date IS NOT NULL)
    WHERE month_start IS NOT NULL GROUP BY ALL""")


def closure_curves(
    spark: SparkSession, source_dir: str, *, as_of: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Estimate Kaplan-Meier curves of the share of cases still open, by crime type and days since reporting.

    ``as_of`` is the export timestamp; cases still open at that time are right-censored.
    """
    return workload.estimate_survival_curves(staged_crimes(spark, source_dir), as_of)


CLOSURE_CURVES_SQL = with_layer_ctes("""
    SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY crime_type ORDER BY days_open) AS share_still_open
    FROM (
        SELECT crime_type, days_open,
            (sum(count(*)) OVER (PARTITION BY crime_type ORDER BY days_open DESC))::BIGINT AS at_risk,
            count(*) FILTER (close_date <= TIMESTAMP '2025-07-01') AS closed
        FROM (
            SELECT *, (epoch_us(least(close_date, TIMESTAMP '2025-07-01')) - epoch_us(report_date)) // 86400000000
                AS days_open
            FROM formatted_rows WHERE NOT closed_undated AND report_date <= TIMESTAMP '2025-07-01')
        GROUP BY crime_type, days_open)
    WHERE closed > 0""")


def officer_caseload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return case counts and the peak number of concurrently open cases for each PRCS employee."""
    return workload.compute_caseloads(Exports(spark, source_dir))


OFFICER_CASELOAD_SQL = """
    WITH held AS (
        SELECT DISTINCT lead_police_officer AS emp_id, reported_crime_id, date_reported, date_closed
        FROM pl_work_allocation JOIN pl_reported_crime ON s_reported_crime_id = reported_crime_id),
    running AS (FROM held WHERE date_reported < coalesce(date_closed, 'infinity')),
    loads AS (
        SELECT emp_id, moment, sum(change) OVER (PARTITION BY emp_id ORDER BY moment) AS cases_running
        FROM (
            SELECT emp_id, date_reported AS moment, 1 AS change FROM running
            UNION ALL SELECT emp_id, date_closed, -1 FROM running WHERE date_closed IS NOT NULL)),
    peaks AS (FROM loads QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY cases_running DESC, moment) = 1)
    SELECT emp_id, count(reported_crime_id) AS cases, count(reported_crime_id) - count(date_closed) AS open_cases,
        coalesce(cases_running, 0)::BIGINT AS peak_cases, moment AS peak_at
    FROM pl_police_employee LEFT JOIN held USING (emp_id) LEFT JOIN peaks USING (emp_id) GROUP BY ALL"""


def cross_system_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find Wales crimes that are likely duplicates of PRCS crimes and would be double-counted in reports."""
    return linkage.find_cross_source_duplicates(staged_crimes(spark, source_dir))


CROSS_SYSTEM_DUPLICATES_SQL = with_layer_ctes(
    """
    SELECT wales.crime_id AS wales_crime_id, prcs.crime_id AS prcs_crime_id,
        (epoch_us(wales.report_date) - epoch_us(prcs.report_date)) // 1000000 AS seconds_apart
    FROM wales_rows AS wales JOIN prcs_rows AS prcs
        ON nullif(lower(replace(wales.crime_location, ' ', '')), '') = lower(replace(prcs.crime_location, ' ', ''))
        AND nullif(lower(replace(wales.crime_type, ' ', '')), '') = lower(replace(prcs.crime_type, ' ', ''))
        AND abs(epoch_us(wales.report_date) - epoch_us(prcs.report_date)) <= 86400000000
    QUALIFY row_number() OVER (
        PARTITION BY wales.crime_id
        ORDER BY abs(epoch_us(wales.report_date) - epoch_us(prcs.report_date)), prcs.crime_id) = 1"""
)


def linked_case_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find candidate crime series: crimes of the same type, close in time and linked by postcode or lead officer."""
    return linkage.find_crime_series(consolidated_crimes(spark, source_dir))


def officer_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group PRCS employees into networks of colleagues who work together directly or transitively."""
    return linkage.build_colleague_networks(Exports(spark, source_dir))


def conform_city_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each spelling variant of a Wales city name to its canonical form."""
    return linkage.build_city_name_mapping(Exports(spark, source_dir)["wales_location"])


def approx_distinct_areas(
    spark: SparkSession, source_dir: str, *, into: str | None = None
) -> DataFrame:
    """Write sketches of crime postcodes per region and year, and estimate distinct counts at three rollup levels."""
    sketches_df = estimates.build_area_sketches(consolidated_crimes(spark, source_dir))
    return estimates.estimate_distinct_areas(
        get_warehouse(spark, into).store("area_sketches", sketches_df)
    )


def approx_days_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of days to close a case, per region and crime type."""
    return estimates.estimate_days_to_close(staged_crimes(spark, source_dir))


def approx_hot_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the most frequent crime postcodes directly from the exports, without loading the mart."""
    return estimates.find_frequent_areas(Exports(spark, source_dir))


def case_mix_adjusted_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each station's observed and expected resolved crime counts, adjusting for crime type and year."""
    return comparison.adjusted_resolution(loaded_star(spark, source_dir))


CASE_MIX_ADJUSTED_RESOLUTION_SQL = with_layer_ctes("""
    SELECT * EXCLUDE (spread), resolved_crime / nullif(expected_resolved, 0) AS adjusted_ratio,
        (resolved_crime - expected_resolved) / nullif(spread, 0) AS z_score
    FROM (
        SELECT station_name, sum(total_crime)::BIGINT AS total_crime, sum(resolved_crime)::BIGINT AS resolved_crime,
            sum(total_crime * rate) AS expected_resolved, sqrt(sum(total_crime * rate * (1 - rate))) AS spread
        FROM (
            SELECT *, sum(resolved_crime) OVER kind / sum(total_crime) OVER kind AS rate
            FROM fact_groups WINDOW kind AS (PARTITION BY crime_type_name, year))
        GROUP BY station_name)""")
