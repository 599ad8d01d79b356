"""Streaming jobs for caseload monitoring: station totals, daily activity, and alerts for severe open crimes."""

from __future__ import annotations

from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from beatbook.functions.dates import epoch_micros, to_microseconds
from beatbook.functions.measures import null_to_false
from beatbook.operators.joins import union_all
from beatbook.operators.merge import get_latest_per_key
from beatbook.plans.layouts import CRIME_KEY, UPDATE_ORDER
from beatbook.plans.vocabulary import SEVERITY_BY_OFFENCE, is_closed
from beatbook.runtime.scratch import ScratchSpace
from beatbook.runtime.session import create_local_df, run_concurrently
from beatbook.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    SCHEMAS,
    TEXT,
    TIMESTAMP,
    UPDATES,
    schema,
)
from beatbook.storage.appending import append_new_rows
from beatbook.storage.keyed import KeyedTable, TableLayout
from beatbook.storage.ranges import ID_RANGE
from beatbook.streaming.job import StreamJob

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StationTotals(StreamJob):
    """Counts each crime once, using the station and outcome from its latest update.

    A newer update retracts the previous one's contribution, so totals are updated incrementally, never recomputed.
    """

    name = "station_totals"

    _COUNTS = ("total_crime", "resolved_crime", "unresolved_crime")
    _TOTALS = schema(
        source_system=TEXT, station_id=BIGINT, **dict.fromkeys(_COUNTS, BIGINT)
    )
    _STANDING = schema(
        source_system=TEXT,
        crime_id=BIGINT,
        changed_at=TIMESTAMP,
        update_id=BIGINT,
        station_id=BIGINT,
        closed=BOOLEAN,
    )

    def arrivals(self) -> DataFrame:
        return (
            self.stream(UPDATES)
            .withColumn("closed", is_closed())
            .select(*self._STANDING.names)
        )

    def prepare(self) -> None:
        self.warehouse.table(self.name).create_if_absent(self._TOTALS)
        self._standings.table.create_if_absent(self._STANDING)

    def absorb(self, batch_df: DataFrame) -> None:
        totals_table = self.warehouse.table(self.name)
        state_table = self._standings
        with ScratchSpace(batch_df.sparkSession) as scratch:
            updates_df = scratch.materialise(
                get_latest_per_key(batch_df, CRIME_KEY, UPDATE_ORDER)
            )
            # Totals are committed first and record the state version they were computed from. If the job fails
            # between the two writes, that version is still current, so a retry repeats only the state upsert.
            state_version = state_table.table.require().number
            if totals_table.note("moved_on_from") != state_version:
                old_df = state_table.read().join(
                    updates_df, list(CRIME_KEY), "left_semi"
                )
                new_df = get_latest_per_key(
                    old_df.unionByName(updates_df), CRIME_KEY, UPDATE_ORDER
                )
                counts_df = union_all(
                    [
                        totals_table.read(),
                        self._contribution(new_df, 1),
                        self._contribution(old_df, -1),
                    ]
                )
                totals_df = counts_df.groupBy("source_system", "station_id").agg(
                    *[F.sum(c).alias(c) for c in self._COUNTS]
                )
                totals_table.replace(
                    totals_df.filter("total_crime > 0"),
                    notes={"moved_on_from": state_version},
                )
            state_table.upsert(updates_df, newer_by=UPDATE_ORDER)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    @property
    def _standings(self) -> KeyedTable:
        layout = TableLayout(
            "crime_standings",
            self._STANDING,
            CRIME_KEY,
            mandatory=CRIME_KEY,
            partition_by=ID_RANGE,
        )
        return KeyedTable(self.warehouse, layout)

    @staticmethod
    def _contribution(crimes_df: DataFrame, sign: int) -> DataFrame:
        return crimes_df.selectExpr(
            "source_system",
            "station_id",
            f"{sign} AS total_crime",
            f"if(closed, {sign}, 0) AS resolved_crime",
            f"if(NOT closed, {sign}, 0) AS unresolved_crime",
        )


class DailyActivity(StreamJob):
    """Counts updates and active crimes per region and day, and writes late updates to a separate table.

    An update is late if its event time is more than ``allowed_delay`` before the maximum event time of all earlier
    source batches (``batch_no``). A Spark watermark would drop such rows silently, and would depend on how files are
    grouped into micro-batches. Each micro-batch recomputes only the affected days.
    """

    name = "daily_activity"
    allowed_delay = timedelta(days=7)

    _RECEIVED = "received_updates"
    _LATE = "late_updates"
    _COUNTS = schema(
        source_system=TEXT,
        region_id=BIGINT,
        change_day=DATE,
        on_time_updates=BIGINT,
        late_updates=BIGINT,
        active_crimes=BIGINT,
    )

    def arrivals(self) -> DataFrame:
        return self.stream(UPDATES)

    def prepare(self) -> None:
        self.warehouse.table(self.name).create_if_absent(self._COUNTS)
        for name in (self._RECEIVED, self._LATE):
            self.warehouse.table(name).create_if_absent(SCHEMAS[UPDATES])

    def absorb(self, batch_df: DataFrame) -> None:
        changed_at = col("changed_at")
        day = col("changed_at").cast("date")
        batch_stats = (
            batch_df.groupBy("batch_no")
            .agg(F.max(epoch_micros(changed_at)), F.min(day), F.max(day))
            .collect()
        )
        if not batch_stats:
            return
        batch_numbers, batch_max_times, min_days, max_days = zip(*batch_stats)

        received_table = self.warehouse.table(self._RECEIVED)
        committed_max_times = dict(
            self.warehouse.table(self.name).note("newest_changes", [])
        )
        max_times = dict(committed_max_times)
        for batch_no, event_time in zip(batch_numbers, batch_max_times):
            max_times[batch_no] = max(event_time, max_times.get(batch_no, event_time))
        append_new_rows(received_table, batch_df.distinct(), "update_id")

        # An out-of-order source batch can make any update in a later one late, which requires a full recompute.
        recompute_df, retain_filter = received_table.read(), lit(False)
        if all(batch_no <= min(batch_numbers) for batch_no in committed_max_times):
            start, end = min(min_days), max(max_days)
            recompute_df, retain_filter = recompute_df.filter(
                day.between(start, end)
            ), ~col("change_day").between(start, end)
        flagged_df = self._judged(recompute_df, max_times)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._set_aside(flagged_df),
            lambda: self._count(flagged_df, retain_filter, max_times),
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def read_late(self) -> DataFrame:
        """Return the late updates with all their columns."""
        return self.warehouse.read(self._LATE)

    def _judged(self, updates_df: DataFrame, max_times: dict[int, int]) -> DataFrame:
        batch_numbers = sorted(max_times)
        watermarks = accumulate(
            (
                max_times[batch_no] - to_microseconds(self.allowed_delay)
                for batch_no in batch_numbers
            ),
            max,
        )
        cutoffs = [
            {"batch_no": batch_no, "cutoff": watermark}
            for batch_no, watermark in zip(batch_numbers[1:], watermarks)
        ]
        cutoffs_df = create_local_df(
            updates_df.sparkSession, cutoffs, schema(batch_no=INT, cutoff=BIGINT)
        )
        is_late = null_to_false(epoch_micros(col("changed_at")) < col("cutoff"))
        return updates_df.join(broadcast(cutoffs_df), "batch_no", "left").withColumn(
            "late", is_late
        )

    def _set_aside(self, flagged_df: DataFrame) -> None:
        late_df = flagged_df.filter("late").select(*SCHEMAS[UPDATES].names)
        append_new_rows(self.warehouse.table(self._LATE), late_df, "update_id")

    def _count(
        self, flagged_df: DataFrame, retain_filter: Column, max_times: dict[int, int]
    ) -> None:
        grouped = flagged_df.groupBy(
            "source_system",
            "region_id",
            col("changed_at").cast("date").alias("change_day"),
        )
        recomputed_df = grouped.agg(
            expr("count_if(NOT late) AS on_time_updates"),
            expr("count_if(late) AS late_updates"),
            expr("count(DISTINCT if(late, NULL, crime_id)) AS active_crimes"),
        )
        counts_table = self.warehouse.table(self.name)
        retained_df = counts_table.read().filter(retain_filter)
        counts_table.replace(
            retained_df.unionByName(recomputed_df),
            notes={"newest_changes": sorted(max_times.items())},
        )


class SevereOpenAlerts(StreamJob):
    """Emits one alert for each unresolved Wales crime with a high-severity offence.

    Crimes and offences arrive on separate streams, in either order and with unbounded delay, so state can never be
    evicted. Both streams are filtered, then aggregated into one small state row per crime. Unlike in a stream-stream
    join, duplicates do not grow the state, and they are partially aggregated before the shuffle.
    """

    name = "severe_open_alerts"
    output_mode = "update"

    _ALERT = schema(
        crime_id=BIGINT, reported_date=TIMESTAMP, location_id=BIGINT, crime_status=TEXT
    )

    def arrivals(self) -> DataFrame:
        detail_columns = self._ALERT.names[1:]
        unresolved_df = (
            self.stream("wales_crime_register")
            .filter(~is_closed())
            .select(*self._ALERT.names)
        )
        severe_df = self.stream("wales_offence").filter(
            col("offence_type").isin(*SEVERITY_BY_OFFENCE["HIGH"])
        )
        events_df = union_all(
            [unresolved_df, severe_df.selectExpr("crime_id", "true AS severe")]
        ).filter("crime_id IS NOT NULL")
        state_df = events_df.groupBy("crime_id").agg(
            *[F.max(name).alias(name) for name in (*detail_columns, "severe")]
        )
        return state_df.filter("severe AND crime_status IS NOT NULL").drop("severe")

    def prepare(self) -> None:
        self.warehouse.table(self.name).create_if_absent(self._ALERT)

    def absorb(self, batch_df: DataFrame) -> None:
        alerts_table = self.warehouse.table(self.name)
        # Materialise the micro-batch once, because every action on it would update the state store again.
        with ScratchSpace(batch_df.sparkSession) as scratch:
            append_new_rows(alerts_table, scratch.materialise(batch_df), "crime_id")

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with the on-disk RocksDB state store, unless the session already configures a provider."""
        conf = self.exports.spark.conf
        if conf.get(_STATE_STORE_SETTING, None):
            return super().start(interval)
        conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE)
        try:
            return super().start(interval)
        finally:
            conf.unset(_STATE_STORE_SETTING)
