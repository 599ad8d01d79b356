"""Tests for the slowly changing station dimensions with late-arriving and duplicate updates across multiple runs."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from beatbook import Exports, Warehouse
from beatbook.plans.stations import (
    OBSERVATIONS_TABLE,
    StationHistory,
    count_crimes_by_station_version,
)
from beatbook.runtime.session import create_local_df
from beatbook.sources.schemas import SCHEMAS, UPDATES
from tests.awkward import generate_edge_case_tables
from tests.helpers import bag, create_df


@pytest.fixture
def arrivals(spark):
    """Return the update feed as two overlapping batches in random order."""
    updates = generate_edge_case_tables()[UPDATES]
    random.Random(2).shuffle(updates)
    return [
        create_local_df(spark, batch, SCHEMAS[UPDATES])
        for batch in (updates[:340], updates[320:])
    ]


def test_replayed_updates_are_deduplicated(spark, tmp_path, arrivals):
    warehouse = Warehouse(spark, tmp_path)
    for updates_df in [*arrivals, arrivals[0]]:
        StationHistory(warehouse).observe(updates_df)
    expected_ids = {
        (row["update_id"],)
        for row in generate_edge_case_tables()[UPDATES]
        if row["station_id"] is not None
    }
    assert bag(warehouse.read(OBSERVATIONS_TABLE).select("update_id")) == bag(
        expected_ids
    )


def test_late_arriving_update_splits_version_and_reassigns_crimes(
    spark, empty_exports, tmp_path
):
    def make_updates(*names_by_day):
        station = {"source_system": "PRCS", "station_id": 1}
        rows = [
            {
                **station,
                "station_name": name,
                "changed_at": make_date(n),
                "update_id": n,
            }
            for n, name in names_by_day
        ]
        return create_local_df(spark, rows, SCHEMAS[UPDATES])

    def make_date(day: int) -> datetime:
        return datetime(2025, 7, day)

    history = StationHistory(Warehouse(spark, tmp_path))
    history.start(Exports(spark, empty_exports))
    history.apply(make_updates((2, "quay"), (6, "QUAY")))
    history.apply(make_updates((4, "dock")))

    versions_df = history.table.read()
    assert bag(
        versions_df.select("version", "station_name", "valid_from", "valid_to")
    ) == bag(
        [
            (1, "Quay", make_date(2), make_date(4)),
            (2, "Dock", make_date(4), make_date(6)),
            (3, "Quay", make_date(6), None),
        ]
    )
    crime_rows = [
        ("PRCS", 1, report_date) for report_date in (None, *map(make_date, range(1, 8)))
    ]
    crimes_df = create_df(
        spark,
        "source_system string, station_id bigint, report_date timestamp_ntz",
        crime_rows,
    )
    counts_df = count_crimes_by_station_version(crimes_df, versions_df).select(
        "version", "total_crime"
    )
    assert bag(counts_df) == bag([(None, 2), (1, 2), (2, 2), (3, 2)])
