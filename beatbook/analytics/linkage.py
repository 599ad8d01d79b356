"""Record linkage: cross-source duplicates, crime series, colleague networks and city name variants."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lower,
    monotonically_increasing_id,
    nvl,
    struct,
)

from beatbook.functions.dates import MICROS_PER_SECOND
from beatbook.functions.text import plain, remove_character
from beatbook.operators.components import connected_components
from beatbook.operators.joins import join_lookup
from beatbook.operators.spelling import build_edit_distance_edges
from beatbook.operators.temporal import sessionize_events, join_nearest
from beatbook.plans.layouts import CRIME_KEY
from beatbook.plans.staging import read_conformed
from beatbook.plans.vocabulary import PRCS, WALES
from beatbook.runtime.scratch import materialise
from beatbook.sources.exports import Tables


def find_cross_source_duplicates(
    staged_df: DataFrame, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find Wales crimes that are likely duplicated in PRCS, matching each to the PRCS crime nearest in time.

    A match requires the same postcode and crime type, ignoring case and spaces.
    """

    def select_match_columns(source_system: str, id_col: str) -> DataFrame:
        return staged_df.filter(col("source_system") == source_system).select(
            col("crime_id").alias(id_col),
            lower(remove_character("crime_location", " ")).alias("postcode"),
            lower(remove_character("crime_type", " ")).alias("type"),
            "report_date",
        )

    wales_df = select_match_columns(WALES, "wales_crime_id")
    prcs_df = select_match_columns(PRCS, "prcs_crime_id")
    matched_df = join_nearest(
        wales_df,
        prcs_df,
        ["postcode", "type"],
        "report_date",
        "prcs_crime_id",
        tolerance,
    )
    return matched_df.selectExpr(
        "wales_crime_id",
        "prcs_crime_id",
        f"micros_apart DIV {MICROS_PER_SECOND} AS seconds_apart",
    )


def find_crime_series(
    crimes_df: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return consolidated crimes that belong to a possible series, with the series' minimum crime key and size.

    Two crimes of the same type are linked if they are at most ``max_gap`` apart and share a postcode or a lead
    officer. A series is a connected component of the resulting graph.
    """
    # Officer IDs are only unique within a source system. The prefix stops postcode and officer keys from colliding.
    link_keys = expr(
        "explode(array('P' || crime_location, 'O' || lead_officer_id || ' ' || source_system)) AS tie"
    )
    events_df = crimes_df.select("gb_id", "crime_type", "report_date", link_keys)
    sessions_df = sessionize_events(
        events_df, ["crime_type", "tie"], "report_date", "gb_id", max_gap
    )
    components_df = connected_components(
        sessions_df.select("chain", "gb_id")
    ).withColumnRenamed("node", "gb_id")

    members_df = materialise(
        crimes_df.join(components_df, "gb_id").select(*CRIME_KEY, "component")
    )
    series_df = members_df.groupBy("component").agg(
        F.min(struct(*CRIME_KEY)).alias("least"), count("*").alias("size")
    )
    return join_lookup(members_df, series_df, ["component"]).selectExpr(
        *CRIME_KEY,
        "least.source_system AS group_source",
        "least.crime_id AS group_crime_id",
        "size AS group_size",
    )


def build_colleague_networks(tables: Tables) -> DataFrame:
    """Assign each PRCS employee to a network of colleagues connected, directly or transitively, by shared crimes."""
    officer_col = "lead_officer_id"
    employees_df = read_conformed(tables, "pl_police_employee").select(officer_col)
    allocations_df = join_lookup(
        read_conformed(tables, "pl_work_allocation"), employees_df, [officer_col]
    )

    # Link a crime's employees to the one with the lowest ID instead of pairwise. The crime counts under that ID too.
    min_officer_df = allocations_df.groupBy("crime_id").agg(
        F.min(officer_col).alias("first")
    )
    min_officer_df = materialise(
        min_officer_df.join(
            read_conformed(tables, "pl_reported_crime").select("crime_id").distinct(),
            "crime_id",
        )
    )
    components_df = connected_components(
        join_lookup(allocations_df, min_officer_df, ["crime_id"]).select(
            "first", officer_col
        )
    )

    members_df = materialise(
        employees_df.join(
            components_df.withColumnRenamed("node", officer_col), officer_col, "left"
        )
        .join(
            min_officer_df.groupBy(col("first").alias(officer_col)).count(),
            officer_col,
            "left",
        )
        .selectExpr(
            f"{officer_col} AS emp_id",
            f"nvl(component, {officer_col}) AS component",
            "nvl(count, 0) AS crimes",
        )
    )
    networks_df = members_df.groupBy("component").agg(
        F.min("emp_id").alias("network_id"),
        count("*").alias("network_size"),
        F.sum("crimes").alias("network_crimes"),
    )
    return join_lookup(members_df, networks_df, ["component"]).drop(
        "component", "crimes"
    )


def build_city_name_mapping(locations_df: DataFrame) -> DataFrame:
    """Map each spelling of a Wales city name to the most frequent spelling in its cluster.

    A cluster is a connected component of a region's spellings, with edges between spellings one edit apart.
    """
    names_df = locations_df.select(
        "region_id", plain("city_name").alias("spelling")
    ).filter("spelling IS NOT NULL")
    counts_df = names_df.groupBy("region_id", "spelling").agg(
        count("*").alias("locations")
    )
    spellings_df = materialise(
        counts_df.withColumn("node", monotonically_increasing_id())
    )
    components_df = connected_components(
        build_edit_distance_edges(spellings_df, ["region_id"], "spelling", "node")
    )

    members_df = materialise(
        spellings_df.join(components_df, "node", "left").withColumn(
            "component", nvl("component", "node")
        )
    )
    clusters_df = members_df.groupBy("component").agg(
        expr("min_by(spelling, (-locations, spelling)) AS standard_name"),
        F.sum("locations").alias("family_locations"),
    )
    return join_lookup(members_df, clusters_df, ["component"]).select(
        "region_id", "spelling", "locations", "standard_name", "family_locations"
    )
