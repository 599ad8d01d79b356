"""Schemas, keys and partitioning for the mart's keyed tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import DataType

from beatbook.sources.schemas import BIGINT, BOOLEAN, INT, TEXT, TIMESTAMP, schema
from beatbook.storage.keyed import TableLayout
from beatbook.storage.ranges import ID_RANGE

# Crime ids are only unique within a source system, so the natural key includes both.
CRIME_KEY = ("source_system", "crime_id")

# Updates are ordered by change time, with arrival order as the tiebreaker.
UPDATE_ORDER = ("changed_at", "update_id")

CRIME_COLUMNS = {
    "crime_id": BIGINT,
    "report_date": TIMESTAMP,
    "crime_type": TEXT,
    "station_id": BIGINT,
    "station_name": TEXT,
    "region_id": BIGINT,
    "region_name": TEXT,
    "crime_location": TEXT,
    "lead_officer_id": BIGINT,
    "officer_name": TEXT,
    "close_date": TIMESTAMP,
    "crime_status": TEXT,
    "escalated_flag": TEXT,
    "crime_severity": TEXT,
    "source_system": TEXT,
}

STAGED_COLUMNS = ("staging_crime_id", *CRIME_COLUMNS)

# Sort order for picking a crime's latest state. An export includes, and so supersedes, updates with its timestamp.
STATE_ORDER = ("changed_at", "exported", "update_id")

# Staging also stores the ordering columns of each crime's state, to detect late-arriving older records as stale.
# ``fallback`` holds the record that the mart uses while the current state is unclassified.
STAGING = TableLayout(
    "staging",
    schema(
        staging_crime_id=BIGINT,
        **CRIME_COLUMNS,
        changed_at=TIMESTAMP,
        exported=BOOLEAN,
        update_id=BIGINT,
        fallback=schema(**CRIME_COLUMNS),
    ),
    natural_key=CRIME_KEY,
    surrogate_key="staging_crime_id",
    mandatory=CRIME_KEY,
    partition_by=ID_RANGE,
    logs_changes=True,
)

# Date-window extracts lack the columns that the quality rules need, so they use a separate staging table.
WINDOW_STAGING = replace(
    STAGING,
    name="window_staging",
    schema=schema(staging_crime_id=BIGINT, **CRIME_COLUMNS),
    partition_by=None,
)

CONSOLIDATED = TableLayout(
    "consolidated",
    schema(gb_id=BIGINT, **CRIME_COLUMNS),
    natural_key=CRIME_KEY,
    surrogate_key="gb_id",
    mandatory=CRIME_KEY,
    partition_by=ID_RANGE,
    logs_changes=True,
)

DIM_LOCATION = TableLayout(
    "dim_location",
    schema(
        region_key=BIGINT,
        region_id=BIGINT,
        region_name=TEXT,
        area=TEXT,
        city=TEXT,
        data_source=TEXT,
    ),
    natural_key=("data_source", "region_id", "region_name", "area", "city"),
    surrogate_key="region_key",
    mandatory=("data_source",),
)

DIM_TIME = TableLayout(
    "dim_time",
    schema(time_key=BIGINT, year=INT, month=INT, day=INT, quarter=INT),
    natural_key=("year", "month", "day"),
    surrogate_key="time_key",
)

DIM_CRIME_TYPE = TableLayout(
    "dim_crime_type",
    schema(
        crime_type_key=BIGINT,
        crime_type_name=TEXT,
        crime_category=TEXT,
        severity_level=TEXT,
        data_source=TEXT,
    ),
    natural_key=("data_source", "crime_type_name", "severity_level"),
    surrogate_key="crime_type_key",
    mandatory=("data_source",),
)

DIM_STATION = TableLayout(
    "dim_station",
    schema(
        police_station_key=BIGINT,
        station_id=BIGINT,
        station_name=TEXT,
        data_source=TEXT,
    ),
    natural_key=("data_source", "station_id", "station_name"),
    surrogate_key="police_station_key",
    mandatory=("data_source",),
)

DIM_STATUS = TableLayout(
    "dim_status",
    schema(crime_status_key=BIGINT, crime_status=TEXT, data_source=TEXT),
    natural_key=("data_source", "crime_status"),
    surrogate_key="crime_status_key",
    mandatory=("data_source",),
)

# The fact table's foreign keys, in join order. Small dimensions are joined first, so that most text columns
# have been dropped by the time a large dimension requires a shuffle.
DIMENSIONS = {
    "fk5_crime_status_key": DIM_STATUS,
    "fk3_crime_type_key": DIM_CRIME_TYPE,
    "fk2_time_key": DIM_TIME,
    "fk4_police_station_key": DIM_STATION,
    "fk1_region_key": DIM_LOCATION,
}

MEASURES = (
    "total_crime",
    "resolved_crime",
    "unresolved_crime",
    "escalated_flag",
    "crime_severity",
)


def _build_fact_layout(
    name: str, foreign_keys: list[str], escalated_flag: DataType = INT
) -> TableLayout:
    fact_schema = schema(
        fact_crime_key=BIGINT,
        total_crime=BIGINT,
        resolved_crime=BIGINT,
        unresolved_crime=BIGINT,
        escalated_flag=escalated_flag,
        crime_severity=INT,
        **dict.fromkeys(foreign_keys, BIGINT),
        year=INT,
    )
    return TableLayout(
        name,
        fact_schema,
        natural_key=foreign_keys,
        surrogate_key="fact_crime_key",
        mandatory=foreign_keys,
        partition_by="year",
    )


FACT = _build_fact_layout("fact", sorted(DIMENSIONS))
CLOSURE_FACT = _build_fact_layout("closure_fact", sorted(DIMENSIONS))
STATUS_FACT = _build_fact_layout(
    "status_fact", sorted(DIMENSIONS), escalated_flag=BIGINT
)
VOLUME_FACT = _build_fact_layout(
    "volume_fact", sorted(DIMENSIONS.keys() - {"fk1_region_key"})
)
