"""Declared schemas for both source systems' exports and for the update feed."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRCS_TABLES = {
    "pl_reported_crime": schema(
        reported_crime_id=BIGINT,
        date_reported=TIMESTAMP,
        date_closed=TIMESTAMP,
        crime_status=TEXT,
        crime_postcode=TEXT,
        fk1_crime_type_id=BIGINT,
        fk2_station_id=BIGINT,
    ),
    "pl_crime_type": schema(crime_type_id=BIGINT, crime_type_desc=TEXT),
    "pl_station": schema(station_id=BIGINT, station_name=TEXT, fk1_area_id=BIGINT),
    "pl_area": schema(area_id=BIGINT, area_name=TEXT),
    "pl_work_allocation": schema(
        s_reported_crime_id=BIGINT, lead_police_officer=BIGINT
    ),
    "pl_police_employee": schema(emp_id=BIGINT, emp_name=TEXT),
}

WALES_TABLES = {
    "wales_crime_register": schema(
        crime_id=BIGINT,
        reported_date=TIMESTAMP,
        closed_date=TIMESTAMP,
        crime_name=TEXT,
        crime_status=TEXT,
        location_id=BIGINT,
        police_id=BIGINT,
    ),
    "wales_offence": schema(crime_id=BIGINT, offence_type=TEXT),
    "wales_location": schema(
        location_id=BIGINT, city_name=TEXT, post_code=TEXT, region_id=BIGINT
    ),
    "wales_region": schema(region_id=BIGINT, region_name=TEXT),
    "wales_officer": schema(
        officer_id=BIGINT, first_name=TEXT, middle_name=TEXT, last_name=TEXT
    ),
}

EXPORT_TABLES = {**PRCS_TABLES, **WALES_TABLES}

# Tables delivered with every export. The rest are lookup tables shared by all exports.
CASE_TABLES = (
    "pl_reported_crime",
    "pl_work_allocation",
    "wales_crime_register",
    "wales_offence",
)

UPDATES = "crime_updates"

# Tables needed to apply updates. Offences are included because they determine the grade of a Wales crime.
FEED_TABLES = (UPDATES, "wales_offence")

SCHEMAS = {
    **EXPORT_TABLES,
    UPDATES: schema(
        update_id=BIGINT,
        batch_no=INT,
        changed_at=TIMESTAMP,
        source_system=TEXT,
        crime_id=BIGINT,
        report_date=TIMESTAMP,
        crime_type=TEXT,
        station_id=BIGINT,
        station_name=TEXT,
        region_id=BIGINT,
        region_name=TEXT,
        crime_location=TEXT,
        lead_officer_id=BIGINT,
        officer_name=TEXT,
        close_date=TIMESTAMP,
        crime_status=TEXT,
    ),
}
