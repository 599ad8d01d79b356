"""Tests for the intermediate tables that queries write."""

from __future__ import annotations

from collections import Counter

import pytest

from beatbook.cli import QUERIES
from beatbook.plans.mart import DIMENSION_TABLES, AUXILIARY_TABLES, TABLES
from beatbook.queries.workspace import crimes_after_updates, loaded_star, writable_mart
from beatbook.storage.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_source_tables


@pytest.fixture
def unseen_exports(tmp_path):
    return write_source_tables(tmp_path / "exports", generate_edge_case_tables())


@pytest.fixture
def writes(monkeypatch):
    """Count writes per table name across all warehouses."""
    counts, original_write = Counter(), Table._write

    def count_write(table, *args):
        counts[table.path.rsplit("/", 1)[1]] += 1
        return original_write(table, *args)

    monkeypatch.setattr(Table, "_write", count_write)
    return counts


def test_writable_mart_writes_each_table_once(spark, unseen_exports, writes):
    writable_mart(spark, unseen_exports)
    assert {writes[table] for table in (*TABLES, *AUXILIARY_TABLES)} == {1}


@pytest.mark.parametrize(
    ("query", "changed"),
    [
        ("reload_one_year", (*DIMENSION_TABLES, "fact")),
        ("dim_location_add_members", ("dim_location",)),
        ("fact_upsert", DIMENSION_TABLES),
        ("check_foreign_keys", DIMENSION_TABLES),
        ("fact_by_close_date", DIMENSION_TABLES),
        ("fact_volume_flag", DIMENSION_TABLES),
        ("partition_by_year", (*DIMENSION_TABLES, "fact")),
    ],
)
def test_load_step_copies_only_required_tables(
    spark, awkward_exports, writes, query, changed
):
    loaded_star(spark, awkward_exports)
    crimes_after_updates(spark, awkward_exports)
    writes.clear()
    QUERIES[query](spark, awkward_exports)
    assert writes.keys() & {*TABLES, *AUXILIARY_TABLES} == set(changed)
