"""Conform crimes from both source systems, and their later updates, to a single staging schema.

A single shuffle deduplicates export rows, aggregates each crime's allocations or offences to one row, and
range-partitions the crimes by id to match the staging table. The wide staged rows then need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from beatbook.functions.dates import timestamp_literal
from beatbook.functions.text import empty_to_null, full_name
from beatbook.operators.joins import (
    fits_broadcast,
    join_lookup,
    deduplicate_with_details,
)
from beatbook.operators.merge import get_latest_per_key
from beatbook.plans import quality
from beatbook.plans.layouts import (
    CRIME_COLUMNS,
    CRIME_KEY,
    STAGING,
    STATE_ORDER,
    UPDATE_ORDER,
)
from beatbook.plans.vocabulary import (
    PRCS,
    SEVERITY_BY_OFFENCE,
    UNLISTED_OFFENCE_SEVERITY,
    WALES,
    escalation_flag,
    severity_by_offences,
    severity_by_type,
)
from beatbook.runtime.scratch import ScratchSpace
from beatbook.sources.exports import Tables
from beatbook.sources.schemas import BIGINT, SCHEMAS, TEXT, TIMESTAMP, UPDATES
from beatbook.storage.keyed import KeyedTable
from beatbook.storage.tables import CommitMetadata, Warehouse

# Source-to-staging column names for each source table. Unlisted columns keep their names.
STAGING_COLUMN_MAPPING = {
    "pl_reported_crime": {
        "reported_crime_id": "crime_id",
        "date_reported": "report_date",
        "date_closed": "close_date",
        "crime_postcode": "crime_location",
        "fk1_crime_type_id": "crime_type_id",
        "fk2_station_id": "station_id",
    },
    "pl_crime_type": {"crime_type_desc": "crime_type"},
    "pl_station": {"fk1_area_id": "region_id"},
    "pl_area": {"area_id": "region_id", "area_name": "region_name"},
    "pl_work_allocation": {
        "s_reported_crime_id": "crime_id",
        "lead_police_officer": "lead_officer_id",
    },
    "pl_police_employee": {"emp_id": "lead_officer_id", "emp_name": "officer_name"},
    "wales_crime_register": {
        "reported_date": "report_date",
        "closed_date": "close_date",
        "crime_name": "crime_type",
        "police_id": "lead_officer_id",
    },
    "wales_location": {"city_name": "station_name", "post_code": "crime_location"},
    "wales_officer": {"officer_id": "lead_officer_id"},
}

# A date-window extract omits region, postcode, status and severity, and uses a different escalation status value.
WINDOW_COLUMNS = (
    "crime_id",
    "report_date",
    "crime_type",
    "station_id",
    "station_name",
    "lead_officer_id",
    "officer_name",
    "close_date",
    "escalated_flag",
    "source_system",
)
WINDOW_ESCALATION_STATUS = "Escalated"

_NAME_PARTS = ("first_name", "middle_name", "last_name")


def conform(table_name: str, df: DataFrame) -> DataFrame:
    """Rename a source table's columns to their staging names and convert empty strings to null."""
    column_mapping = STAGING_COLUMN_MAPPING.get(table_name, {})
    columns = {
        field.name: (
            empty_to_null(col(field.name))
            if field.dataType == TEXT
            else col(field.name)
        )
        for field in SCHEMAS[table_name]
    }
    return df.select(*columns.values()).toDF(
        *[column_mapping.get(name, name) for name in columns]
    )


def read_conformed(tables: Tables, table_name: str) -> DataFrame:
    """Read a source table and :func:`conform` it."""
    return conform(table_name, tables[table_name])


def prcs_crimes(tables: Tables) -> DataFrame:
    """Return one row per PRCS crime that has a matching type, station and area.

    If several employees are allocated, the maximum id and the maximum name are selected independently.
    """
    officer_aggs = {name: F.max(name) for name in ("lead_officer_id", "officer_name")}
    officers = _read_allocated_employees(tables).select("crime_id", *officer_aggs)
    lookup_tables = {
        "crime_type_id": "pl_crime_type",
        "station_id": "pl_station",
        "region_id": "pl_area",
    }
    lookups = {
        key: read_conformed(tables, table_name)
        for key, table_name in lookup_tables.items()
    }
    reported_crimes = read_conformed(tables, "pl_reported_crime")
    allocations = read_conformed(tables, "pl_work_allocation")
    crimes = _assemble_crimes(
        reported_crimes,
        lookups,
        "inner",
        officers,
        officer_aggs,
        detail_keys=allocations,
    )
    return crimes.withColumns(
        {
            "escalated_flag": escalation_flag(col("crime_status")),
            "crime_severity": severity_by_type(col("crime_type")),
            "source_system": lit(PRCS),
        }
    ).select(*CRIME_COLUMNS)


def wales_crimes(tables: Tables) -> DataFrame:
    """Return one row per registered Wales crime, even if its location, region or officer has no match.

    Wales has no stations, so the location is used as the station.
    """
    register = read_conformed(tables, "wales_crime_register")
    # An id is staged only if the referenced row exists, so each id is taken from its lookup table.
    locations = _read_wales_locations(tables).withColumnRenamed(
        "region_id", "listed_region"
    )
    regions = read_conformed(tables, "wales_region").withColumn(
        "listed_region", col("region_id")
    )
    officers = read_conformed(tables, "wales_officer")
    lookups = {
        "lead_officer_id": officers,
        "location_id": locations,
        "listed_region": regions,
    }

    severity_aggs = {"crime_severity": F.max("crime_severity")}
    crimes = _assemble_crimes(
        register,
        lookups,
        "left",
        _aggregate_offence_severity(tables["wales_offence"]),
        severity_aggs,
    )
    crimes = _with_officer_name(crimes).fillna(
        {"crime_severity": UNLISTED_OFFENCE_SEVERITY}
    )
    return crimes.withColumns(
        {
            "escalated_flag": escalation_flag(col("crime_status")),
            "source_system": lit(WALES),
        }
    ).select(*CRIME_COLUMNS)


def extract_crimes(tables: Tables) -> DataFrame:
    """Return the union of the PRCS and Wales crimes."""
    return prcs_crimes(tables).unionByName(wales_crimes(tables))


def stage_latest_updates(updates: DataFrame, wales_offences: DataFrame) -> DataFrame:
    """Return each crime's latest update as a staging row, with severity derived by its source system's rules."""
    updates, is_prcs = conform(UPDATES, updates), col("source_system").eqNullSafe(PRCS)
    prcs_updates, other_updates = (
        get_latest_per_key(updates.filter(condition), CRIME_KEY, UPDATE_ORDER)
        for condition in (is_prcs, ~is_prcs)
    )
    prcs_with_severity = prcs_updates.withColumn(
        "crime_severity", severity_by_type(col("crime_type"))
    )
    return (
        prcs_with_severity.unionByName(
            _with_offence_severity(other_updates, wales_offences)
        )
        .withColumn("escalated_flag", escalation_flag(col("crime_status")))
        .select(*CRIME_COLUMNS, *UPDATE_ORDER)
    )


def merge_export(
    warehouse: Warehouse,
    crimes: DataFrame,
    as_of: datetime | None = None,
    metadata: CommitMetadata | None = None,
) -> KeyedTable:
    """Upsert exported crimes into the staging table, skipping those whose stored state is newer than ``as_of``.

    An export without a timestamp is treated as older than any timestamped state. A crime that is unclassified in
    the export falls back to its previous state in the mart. The initial export is written in input order, so it
    produces the fewest files when ordered by id, as returned by :func:`extract_crimes`.
    """
    table = KeyedTable(warehouse, STAGING)
    changed_at = timestamp_literal(as_of) if as_of else lit(None).cast(TIMESTAMP)
    source_df = crimes.withColumns(
        {
            "changed_at": changed_at,
            "exported": lit(True),
            "update_id": lit(None).cast(BIGINT),
        }
    )
    if table.is_empty():
        table.upsert(source_df, in_id_order=True, notes=metadata)
        return table
    with ScratchSpace(warehouse.spark) as scratch:
        outcomes = table.outcomes(
            source_df,
            scratch,
            newer_by=STATE_ORDER,
            retaining={"fallback": quality.state_or_fallback()},
        )
        fallback_if_unclassified = when(
            quality.quality_route() == quality.UNCLASSIFIED, col("fallback")
        )
        table.apply(
            scratch.materialise(
                outcomes.withColumn("fallback", fallback_if_unclassified)
            ),
            notes=metadata,
        )
    return table


def compute_update_outcomes(
    staging: KeyedTable,
    updates: DataFrame,
    wales_offences: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute the outcomes of merging each crime's latest update into staging, for :meth:`KeyedTable.apply`.

    An unclassified update falls back to the crime's last export, never to another update. Which updates the mart
    has seen depends on how the feed was batched, and the result must be independent of batching.
    """
    source_df = stage_latest_updates(updates, wales_offences).withColumn(
        "exported", lit(False)
    )
    last_exported_state = when(col("exported"), quality.state_or_fallback()).otherwise(
        col("fallback")
    )
    return scratch.store(
        staging.outcomes(
            source_df,
            scratch,
            newer_by=STATE_ORDER,
            retaining={"fallback": last_exported_state},
        )
    )


def merge_updates(
    warehouse: Warehouse, tables: Tables, metadata: CommitMetadata | None = None
) -> None:
    """Upsert each crime's latest update into the staging table, unless the stored state is newer."""
    table = KeyedTable(warehouse, STAGING)
    with ScratchSpace(warehouse.spark) as scratch:
        table.apply(
            compute_update_outcomes(
                table, tables[UPDATES], tables["wales_offence"], scratch
            ),
            notes=metadata,
        )


def extract_prcs_window(
    tables: Tables, start: datetime, end: datetime, source_tag: str = PRCS
) -> DataFrame:
    """Extract ``WINDOW_COLUMNS`` for crimes reported from ``start`` to ``end`` in any system with the PRCS schema.

    A crime must have a type, a station and an allocated employee. The employee with the highest id is the lead officer.
    """
    officers = _read_allocated_employees(tables).select(
        "crime_id", "lead_officer_id", "officer_name"
    )
    lead_officers = get_latest_per_key(officers, ["crime_id"], ["lead_officer_id"])
    reported_crimes = _filter_by_report_date(
        read_conformed(tables, "pl_reported_crime"), start, end
    )
    return _to_window_rows(
        _with_type_and_station(
            _deduplicate_crimes(reported_crimes).join(lead_officers, "crime_id"),
            reported_crimes,
            tables,
        ),
        source_tag,
    )


def extract_wales_window(
    tables: Tables, start: datetime, end: datetime, source_tag: str = WALES
) -> DataFrame:
    """Extract ``WINDOW_COLUMNS`` for Wales crimes reported from ``start`` to ``end`` whose location and officer exist."""
    register = _filter_by_report_date(
        read_conformed(tables, "wales_crime_register"), start, end
    )
    crimes = _with_wales_officer(
        _deduplicate_crimes(register), register, tables, "inner"
    )
    return _to_window_rows(
        join_lookup(
            crimes, _read_wales_locations(tables), ["location_id"], keys_from=register
        ),
        source_tag,
    )


def _assemble_crimes(
    source_df: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str,
    details: DataFrame,
    detail_aggs: Mapping[str, Column],
    detail_keys: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and range-partition exported crimes by id, adding their lookups and aggregated details.

    Lookups are joined in order. Broadcast joins after the last shuffle join are deferred until after partitioning.
    """

    def join_lookups(crimes: DataFrame, join_keys: list[str]) -> DataFrame:
        for key in join_keys:
            keys_from = source_df if key in source_df.columns else None
            crimes = join_lookup(crimes, lookups[key], [key], how, keys_from=keys_from)
        return crimes

    initial_keys, deferred_keys = list(lookups), []
    while initial_keys and fits_broadcast(lookups[initial_keys[-1]]):
        deferred_keys.insert(0, initial_keys.pop())
    crimes, crime_ids = join_lookups(source_df, initial_keys), source_df.select(
        "crime_id"
    )
    crimes = crimes.select(
        *[
            name
            for name in crimes.columns
            if name in (*CRIME_COLUMNS, *_NAME_PARTS, *deferred_keys)
        ]
    )
    crime_ids = (
        crime_ids
        if detail_keys is None
        else crime_ids.union(detail_keys.select("crime_id"))
    )
    return join_lookups(
        deduplicate_with_details(
            crimes,
            details.dropna(subset="crime_id"),
            "crime_id",
            detail_aggs,
            crime_ids.dropna(),
        ),
        deferred_keys,
    )


def _deduplicate_crimes(crimes: DataFrame) -> DataFrame:
    """Deduplicate by crime id. Export rows that share an id are exact duplicates, so any of them can be kept."""
    return crimes.dropDuplicates(["crime_id"])


def _read_allocated_employees(tables: Tables) -> DataFrame:
    allocations = read_conformed(tables, "pl_work_allocation")
    return join_lookup(
        allocations, read_conformed(tables, "pl_police_employee"), ["lead_officer_id"]
    )


def _with_type_and_station(
    crimes: DataFrame, reported_crimes: DataFrame, tables: Tables
) -> DataFrame:
    crimes_with_type = join_lookup(
        crimes,
        read_conformed(tables, "pl_crime_type"),
        ["crime_type_id"],
        keys_from=reported_crimes,
    )
    return join_lookup(
        crimes_with_type,
        read_conformed(tables, "pl_station"),
        ["station_id"],
        keys_from=reported_crimes,
    )


def _read_wales_locations(tables: Tables) -> DataFrame:
    return read_conformed(tables, "wales_location").withColumn(
        "station_id", col("location_id")
    )


def _with_wales_officer(
    crimes: DataFrame, register: DataFrame, tables: Tables, how: str
) -> DataFrame:
    crimes_with_officer = join_lookup(
        crimes,
        read_conformed(tables, "wales_officer"),
        ["lead_officer_id"],
        how,
        keys_from=register,
    )
    return _with_officer_name(crimes_with_officer)


def _with_officer_name(crimes: DataFrame) -> DataFrame:
    return crimes.withColumn("officer_name", full_name(*_NAME_PARTS))


def _aggregate_offence_severity(offences: DataFrame) -> DataFrame:
    offence_type = col("offence_type")
    mapped_offences = offences.filter(
        offence_type.isin(
            [name for names in SEVERITY_BY_OFFENCE.values() for name in names]
        )
    )
    return mapped_offences.groupBy("crime_id").agg(
        severity_by_offences(offence_type).alias("crime_severity")
    )


def _with_offence_severity(crimes: DataFrame, offences: DataFrame) -> DataFrame:
    max_severity = _aggregate_offence_severity(offences)
    return crimes.join(max_severity, "crime_id", "left").fillna(
        {"crime_severity": UNLISTED_OFFENCE_SEVERITY}
    )


def _filter_by_report_date(
    crimes: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    return crimes.filter(
        col("report_date").between(timestamp_literal(start), timestamp_literal(end))
    )


def _to_window_rows(crimes: DataFrame, source_tag: str) -> DataFrame:
    flag = escalation_flag(col("crime_status"), WINDOW_ESCALATION_STATUS)
    return crimes.withColumns(
        {"escalated_flag": flag, "source_system": lit(source_tag)}
    ).select(*WINDOW_COLUMNS)
