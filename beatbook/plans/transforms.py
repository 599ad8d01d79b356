"""The five transform tables. Each is a projection of the consolidated crimes used to load one dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatbook.functions.dates import date_parts
from beatbook.operators.merge import SIGN
from beatbook.plans.layouts import CRIME_KEY

REPORTED = "Reported"
CLOSED = "Closed"
DATE_ROLES = {REPORTED: "report_date", CLOSED: "close_date"}

# The crime id column of each transform table that has per-crime rows.
CRIME_ID_COLUMNS = {
    "transform_time": "crime_id",
    "transform_crime_type": "crime_id",
    "transform_status": "crime_status_id",
}

# The select expressions of each transform table that holds distinct dimension members.
MEMBER_COLUMNS = {
    "transform_location": (
        "source_system",
        "region_id",
        "region_name",
        "crime_location AS area",
        "station_name AS city",
    ),
    "transform_station": ("source_system", "station_id", "station_name", "region_id"),
}
MEMBER_CRIME_COUNT = "member_crimes"


def places(crimes: DataFrame) -> DataFrame:
    """Return the distinct crime locations, mapping the postcode to ``area`` and the station name to ``city``."""
    return crimes.selectExpr(*MEMBER_COLUMNS["transform_location"]).distinct()


def dates(crimes: DataFrame) -> DataFrame:
    """Unpivot each crime to a ``Reported`` row and, if it has a close date, a ``Closed`` row, with date parts."""
    renamed_df = crimes.withColumnsRenamed(
        {column: role for role, column in DATE_ROLES.items()}
    )
    return (
        renamed_df.unpivot(list(CRIME_KEY), list(DATE_ROLES), "date_type", "full_date")
        .filter(f"date_type = '{REPORTED}' OR full_date IS NOT NULL")
        .withColumns(date_parts("full_date"))
    )


def crime_types(crimes: DataFrame) -> DataFrame:
    """Return each crime's type, region and severity level. The category is null, as neither source records one."""
    return crimes.selectExpr(
        *CRIME_KEY,
        "crime_type",
        "region_id",
        "string(NULL) AS crime_category",
        "crime_severity AS severity_level",
    )


def stations(crimes: DataFrame) -> DataFrame:
    """Return the distinct stations. A renamed or moved station has a row per name and region found in the crimes."""
    return crimes.selectExpr(*MEMBER_COLUMNS["transform_station"]).distinct()


def statuses(crimes: DataFrame) -> DataFrame:
    """Return each crime's status without normalising it."""
    return crimes.selectExpr(
        "source_system", "crime_id AS crime_status_id", "crime_status"
    )


def update_member_counts(
    table_name: str, changes: DataFrame, previous_counts: DataFrame | None
) -> DataFrame:
    """Apply signed changes to the crime count of each location or station, dropping members with no crimes left."""
    deltas = changes.selectExpr(
        *MEMBER_COLUMNS[table_name], f"{SIGN} AS {MEMBER_CRIME_COUNT}"
    )
    by_member = (
        deltas if previous_counts is None else deltas.unionByName(previous_counts)
    ).groupBy(*deltas.columns[:-1])
    return by_member.agg(F.sum(MEMBER_CRIME_COUNT).alias(MEMBER_CRIME_COUNT)).filter(
        col(MEMBER_CRIME_COUNT) > 0
    )


TRANSFORMS = {
    "transform_location": places,
    "transform_time": dates,
    "transform_crime_type": crime_types,
    "transform_station": stations,
    "transform_status": statuses,
}
