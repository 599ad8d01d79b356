"""Slowly changing dimensions (SCD) for stations. Each crime update also records its station's name and region."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, isnotnull, lit, when
from pyspark.sql.types import StructField, StructType

from beatbook.functions.dates import MICROSECOND, timestamp_literal
from beatbook.functions.text import title_case
from beatbook.operators.history import build_scd2_versions, with_version_as_of
from beatbook.operators.joins import join_lookup, union_all
from beatbook.operators.merge import find_new_rows, get_latest_per_key
from beatbook.plans.layouts import UPDATE_ORDER
from beatbook.plans.staging import conform, read_conformed
from beatbook.plans.vocabulary import PRCS, WALES
from beatbook.runtime.scratch import ScratchSpace
from beatbook.sources.exports import Tables
from beatbook.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    TEXT,
    TIMESTAMP,
    UPDATES,
    schema,
)
from beatbook.storage.appending import append_new_rows
from beatbook.storage.keyed import KeyedTable, TableLayout
from beatbook.storage.ranges import ID_RANGE
from beatbook.storage.tables import CommitMetadata, Warehouse, align_to_schema

STATION_KEY = ("source_system", "station_id")
TRACKED_COLUMNS = ("station_name", "region_id")

OBSERVATIONS_TABLE = "station_observations"
_OBSERVATION_SCHEMA = schema(
    source_system=TEXT,
    station_id=BIGINT,
    station_name=TEXT,
    region_id=BIGINT,
    changed_at=TIMESTAMP,
    update_id=BIGINT,
)
_STORED_IN_VERSION = "stored_in_version"
_STORED_OBSERVATION_SCHEMA = StructType(
    [*_OBSERVATION_SCHEMA, StructField(_STORED_IN_VERSION, INT)]
)

CURRENT_STATIONS = TableLayout(
    "station_current",
    _OBSERVATION_SCHEMA,
    STATION_KEY,
    mandatory=STATION_KEY,
    partition_by=ID_RANGE,
)

STATION_HISTORY = TableLayout(
    "station_history",
    schema(
        source_system=TEXT,
        station_id=BIGINT,
        version=INT,
        station_name=TEXT,
        region_id=BIGINT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
    natural_key=(*STATION_KEY, "version"),
    mandatory=(*STATION_KEY, "version"),
)


def observations_from_exports(tables: Tables) -> DataFrame:
    """Return the exported stations of both systems as baseline observations, which sort before all others."""
    prcs = read_conformed(tables, "pl_station").selectExpr(
        f"'{PRCS}' AS source_system", "station_id", *TRACKED_COLUMNS
    )
    wales = read_conformed(tables, "wales_location").selectExpr(
        f"'{WALES}' AS source_system", "location_id", *TRACKED_COLUMNS
    )
    return _format_station_names(
        align_to_schema(prcs.union(wales), _OBSERVATION_SCHEMA)
    )


def observations_from_updates(updates: DataFrame) -> DataFrame:
    """Extract a station observation from each update that has a station id."""
    return _format_station_names(
        conform(UPDATES, updates)
        .filter("station_id IS NOT NULL")
        .select(*_OBSERVATION_SCHEMA.names)
    )


class CurrentStations:
    """SCD Type 1: one row per station, overwritten by its latest observation."""

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(warehouse, CURRENT_STATIONS)

    def start(self, tables: Tables) -> None:
        """Load the initial stations from the exports."""
        self.table.upsert(observations_from_exports(tables), newer_by=UPDATE_ORDER)

    def apply(self, updates: DataFrame) -> None:
        """Upsert station names and regions, ignoring observations older than the stored row."""
        self.table.upsert(
            get_latest_per_key(
                observations_from_updates(updates), STATION_KEY, UPDATE_ORDER
            ),
            newer_by=UPDATE_ORDER,
        )


class StationHistory:
    """SCD Type 2: one row for each period in which a station's name and region were unchanged.

    All observations are stored in a separate table, even those that changed nothing. A late-arriving observation
    can fall between two with identical values, in which case the later of the two starts a new version.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(warehouse, STATION_HISTORY)
        self._observations = warehouse.table(OBSERVATIONS_TABLE)

    def start(self, tables: Tables) -> None:
        """Create an initial version with an unbounded start for each exported station."""
        self.enlist(tables)
        self._catch_up()

    def apply(self, updates: DataFrame) -> None:
        """Recompute the versions of the stations in ``updates``, leaving other stations unchanged."""
        self.observe(updates)
        self._catch_up()

    def enlist(self, tables: Tables, metadata: CommitMetadata | None = None) -> None:
        """Append a baseline observation for each exported station that does not have one yet."""
        observations = self._observations.read(
            self._observations.create_if_absent(_STORED_OBSERVATION_SCHEMA)
        )
        new_stations = find_new_rows(
            observations.filter("update_id IS NULL"),
            observations_from_exports(tables),
            STATION_KEY,
        )
        self._observations.append(self._stamped(new_stations), notes=metadata)

    def observe(
        self, updates: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Append the station observations in ``updates``, dropping duplicates and updates already stored."""
        self._observations.create_if_absent(_STORED_OBSERVATION_SCHEMA)
        observations = self._stamped(observations_from_updates(updates).distinct())
        append_new_rows(self._observations, observations, "update_id", notes=metadata)

    def revise(self, since_version: int, metadata: CommitMetadata) -> None:
        """Recompute the history of stations observed after ``since_version`` of the observations table."""
        observations = self._stored()
        key_cols = list(STATION_KEY)
        new_observations = observations.filter(col(_STORED_IN_VERSION) > since_version)
        if (
            not since_version
            and new_observations.filter("update_id IS NOT NULL").isEmpty()
        ):
            self.table.reload(
                new_observations.selectExpr(
                    *key_cols, "1 AS version", *TRACKED_COLUMNS, "true AS is_current"
                ),
                notes=metadata,
            )
            return
        with ScratchSpace(new_observations.sparkSession) as scratch:
            affected_keys = scratch.materialise(
                new_observations.select(*key_cols).distinct()
            )
            affected_observations = join_lookup(
                observations.drop(_STORED_IN_VERSION), affected_keys, key_cols
            )
            versions = build_scd2_versions(
                affected_observations, key_cols, TRACKED_COLUMNS, *UPDATE_ORDER, scratch
            )
            if since_version:
                versions = versions.unionByName(
                    self.table.read().join(affected_keys, key_cols, "left_anti")
                )
            self.table.reload(versions, notes=metadata)

    def _stored(self) -> DataFrame:
        """Read the observations. If the table has no ``stored_in_version`` column, all rows are treated as new."""
        version = self._observations.require()
        df = self._observations.read(version)
        return (
            df
            if _STORED_IN_VERSION in df.columns
            else df.withColumn(_STORED_IN_VERSION, lit(version.number))
        )

    def _stamped(self, df: DataFrame) -> DataFrame:
        """Tag rows with the next table version, first backfilling ``stored_in_version`` if the table lacks it."""
        if _STORED_IN_VERSION not in self._observations.read().columns:
            self._observations.replace(self._stored())
        return df.withColumn(
            _STORED_IN_VERSION, lit(self._observations.require().number + 1)
        )

    def _catch_up(self) -> None:
        self.revise(
            self.table.table.note(OBSERVATIONS_TABLE, 0),
            {OBSERVATIONS_TABLE: self._observations.require().number},
        )


def count_crimes_by_station_version(crimes: DataFrame, history: DataFrame) -> DataFrame:
    """Count crimes by their station's name and region as of the report date.

    Crimes that match no version are counted per station, under a null version.
    """
    # Most crimes predate the first change. Their exact times do not matter, so clamp them to one timestamp
    # and pre-aggregate before the as-of join.
    first_change = history.agg(
        coalesce(F.min("valid_from"), timestamp_literal(datetime.max))
    ).scalar()
    clamped_date = greatest("report_date", first_change - lit(MICROSECOND))
    df = crimes.withColumn("report_date", when(isnotnull("report_date"), clamped_date))
    df = df.groupBy(*STATION_KEY, "report_date").count()
    versioned_df = with_version_as_of(
        df, history, STATION_KEY, "report_date", TRACKED_COLUMNS
    )
    return versioned_df.groupBy(*STATION_KEY, "version", *TRACKED_COLUMNS).agg(
        F.sum("count").alias("total_crime")
    )


def versions_with_crime_counts(crimes: DataFrame, history: DataFrame) -> DataFrame:
    """Return every version with its ``total_crime``, even if 0, plus a row for each station's unmatched crimes."""
    key_cols = (*STATION_KEY, "version")
    counts = count_crimes_by_station_version(crimes, history).select(
        *key_cols, "total_crime"
    )
    attribute_aggs = [
        F.max(name).alias(name) for name in history.columns if name not in key_cols
    ]
    return (
        union_all([history, counts])
        .groupBy(*key_cols)
        .agg(*attribute_aggs, expr("coalesce(sum(total_crime), 0) AS total_crime"))
    )


def _format_station_names(stations: DataFrame) -> DataFrame:
    return stations.withColumn("station_name", title_case(col("station_name")))
