"""Workload metrics: regional backlogs, officer caseloads, and transitions between statuses, types and stations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    least,
    product,
)

from beatbook.functions.dates import (
    SECONDS_PER_DAY,
    days_between,
    month_start,
    seconds_between,
    timestamp_literal,
)
from beatbook.functions.text import plain
from beatbook.operators.joins import join_lookup, union_all
from beatbook.operators.reshape import collect_axis_labels, find_missing_points
from beatbook.operators.running import SlicedWindow
from beatbook.plans import quality
from beatbook.plans.layouts import CRIME_KEY, UPDATE_ORDER
from beatbook.plans.staging import read_conformed
from beatbook.runtime.scratch import materialise
from beatbook.sources.exports import Tables


def compute_monthly_backlog(crimes_df: DataFrame) -> DataFrame:
    """Count crimes reported, closed and still open at month end, per region and month.

    Every region gets a row for every month in which any crime was reported. Counts use dates only, not statuses.
    """
    dated_df = crimes_df.filter("report_date IS NOT NULL").select(
        "region_name",
        month_start("report_date").alias("opened_in"),
        month_start("close_date").alias("closed_in"),
    )
    # A crime whose close date precedes its report date enters and leaves the backlog in the same month.
    deltas_df = (
        dated_df.groupBy("region_name", "opened_in", "closed_in")
        .agg(count("*").alias("n"))
        .selectExpr(
            "region_name",
            """stack(3,
                opened_in, n, 0L, n,
                closed_in, 0L, n, 0L,
                if(closed_in IS NULL, NULL, greatest(opened_in, closed_in)), 0L, 0L, -n
            ) AS (month_start, reported, closed, change)""",
        )
        .filter("month_start IS NOT NULL")
    )
    count_cols = ["reported", "closed", "change"]
    monthly_df = materialise(
        deltas_df.groupBy("region_name", "month_start").agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
    )

    reported_months_df = monthly_df.filter("reported > 0")
    missing_months_df = find_missing_points(
        monthly_df,
        ["region_name"],
        "month_start",
        collect_axis_labels(reported_months_df, "month_start"),
    )
    backlog = F.sum("change").over(
        Window.partitionBy("region_name").orderBy("month_start")
    )
    return (
        union_all([monthly_df, missing_months_df])
        .fillna(0, subset=count_cols)
        .withColumn("backlog", backlog)
        .join(reported_months_df.select("month_start"), "month_start", "left_semi")
        .select("region_name", "month_start", "reported", "closed", "backlog")
    )


def estimate_survival_curves(
    staged_df: DataFrame, as_of: datetime, seed: int = quality.DEFAULT_SEED
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of cases still open after each whole day, per crime type.

    Percentiles of closed cases alone understate durations for types whose hard cases never close, so cases still
    open at ``as_of`` are included as right-censored. Cases whose close date would be imputed are excluded.
    """
    cutoff = timestamp_literal(as_of)
    crimes_df = quality.clean(staged_df.filter(~quality.closed_undated()), seed).filter(
        col("report_date") <= cutoff
    )
    days_open = floor(
        days_between(col("report_date"), least("close_date", cutoff))
    ).alias("days_open")
    durations_df = crimes_df.groupBy("crime_type", days_open).agg(
        count("*").alias("cases"), count_if(col("close_date") <= cutoff).alias("closed")
    )
    type_window = Window.partitionBy("crime_type")
    survival_probability = product(1 - col("closed") / col("at_risk")).over(
        type_window.orderBy("days_open")
    )
    return (
        durations_df.withColumn(
            "at_risk", F.sum("cases").over(type_window.orderBy(desc("days_open")))
        )
        .filter("closed > 0")
        .select(
            "crime_type",
            "days_open",
            "at_risk",
            "closed",
            survival_probability.alias("share_still_open"),
        )
    )


def compute_caseloads(tables: Tables) -> DataFrame:
    """Compute each PRCS employee's total, open and peak concurrent cases. ``peak_at`` is when the peak first occurred.

    A case is active from report to closure. It is never active if it has no report date, or if its close date is
    at or before its report date.
    """
    officer_col = "lead_officer_id"
    crimes_df = read_conformed(tables, "pl_reported_crime").select(
        "crime_id", "report_date", "close_date"
    )
    allocations_df = read_conformed(tables, "pl_work_allocation").dropna()
    crime_dates_df = crimes_df.dropDuplicates(["crime_id"])
    cases_df = join_lookup(
        allocations_df.distinct(),
        crime_dates_df,
        ["crime_id"],
        keys_from=allocations_df,
    )

    # Count each case on its start event, whose timestamp is null if the case is never active.
    # The end event only decrements the load.
    has_active_period = (
        "report_date IS NOT NULL AND (close_date IS NULL OR close_date > report_date)"
    )
    events_df = cases_df.withColumn("runs", expr(has_active_period)).selectExpr(
        officer_col,
        """stack(2,
            if(runs, report_date, NULL), int(runs), 1, int(close_date IS NULL),
            if(runs, close_date, NULL), -1, 0, 0
        ) AS (at, change, cases, open_cases)""",
    )
    deltas_df = (
        events_df.filter("cases = 1 OR at IS NOT NULL")
        .groupBy(officer_col, "at")
        .agg(*[F.sum(name).alias(name) for name in ("change", "cases", "open_cases")])
    )
    running_load_df = SlicedWindow(
        [officer_col], ["at"], month_start("at")
    ).running_sum(deltas_df, col("change"), "load")
    totals_df = running_load_df.groupBy(officer_col).agg(
        F.sum("cases").alias("cases"),
        F.sum("open_cases").alias("open_cases"),
        F.max("load").alias("peak_cases"),
        expr("min_by(at, (-load, at)) AS peak_at"),
    )
    employees_df = read_conformed(tables, "pl_police_employee").select(officer_col)
    return (
        employees_df.join(totals_df, officer_col, "left")
        .fillna(0)
        .withColumnRenamed(officer_col, "emp_id")
    )


def count_status_transitions(updates_df: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, with the mean days spent in the previous status."""
    return _count_transitions(updates_df, plain("crime_status"), "status")


def count_type_transitions(updates_df: DataFrame) -> DataFrame:
    """Count crime type changes, as in :func:`count_status_transitions`. Ignores case and surrounding spaces."""
    return _count_transitions(updates_df, plain("crime_type"), "type")


def count_station_transfers(updates_df: DataFrame) -> DataFrame:
    """Count case transfers between stations, as in :func:`count_status_transitions`."""
    return _count_transitions(updates_df, col("station_id"), "station_id")


def _count_transitions(updates_df: DataFrame, value: Column, name: str) -> DataFrame:
    """Aggregate changes in ``value`` by source system, ``from_<name>`` and ``to_<name>``. Null counts as a value."""
    history_df = updates_df.select(
        *CRIME_KEY, *UPDATE_ORDER, value.alias(name)
    ).distinct()
    window, history_df = SlicedWindow.over_ranges(history_df, CRIME_KEY, UPDATE_ORDER)
    changes_df = materialise(window.changes(history_df, [name]))
    transitions_df = window.previous(changes_df, [name], "before").filter(
        "before IS NOT NULL"
    )
    grouped = transitions_df.groupBy(
        "source_system",
        col("before")[name].alias(f"from_{name}"),
        col(name).alias(f"to_{name}"),
    )
    duration_seconds = seconds_between(col("before.changed_at"), col("changed_at"))
    return grouped.agg(
        count("*").alias("transitions"),
        count_distinct("crime_id").alias("crimes"),
        (F.sum(duration_seconds).cast("double") / count("*") / SECONDS_PER_DAY).alias(
            "mean_days"
        ),
    )
