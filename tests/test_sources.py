"""Tests for reading source tables from files and from the catalog."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from beatbook import Exports
from beatbook.errors import SchemaMismatchError
from beatbook.sources.catalog import read_catalog_tables
from tests.helpers import bag, append_source_file


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"area_id": [1]}, "pl_area.area_name is absent"),
        (
            {"area_id": ["1"], "area_name": ["x"]},
            "pl_area.area_id is string, not bigint",
        ),
    ],
)
def test_verify_reports_schema_mismatch(spark, tmp_path, columns, complaint):
    pq.write_table(pa.table(columns), tmp_path / "pl_area.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        Exports(spark, tmp_path).verify(["pl_area"])


def test_verify_reports_column_missing_from_later_file(spark, tmp_path):
    append_source_file(tmp_path, "pl_area", [{"area_id": 1, "area_name": None}])
    Exports(spark, tmp_path).verify(["pl_area"])
    pq.write_table(
        pa.table({"area_id": [2]}), tmp_path / "pl_area.parquet" / "later.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="pl_area.area_name is absent from later.parquet"
    ):
        Exports(spark, tmp_path).verify(["pl_area"])


def test_catalog_tables_are_aligned_to_declared_schema(spark):
    spark.sql(
        "SELECT 'north' AS AREA_NAME, 7BD AS AREA_ID, 0 AS UNUSED"
    ).createOrReplaceTempView("AREAS")
    with pytest.raises(SchemaMismatchError, match="AREAS.area_id is decimal"):
        read_catalog_tables(spark, {"pl_area": "AREAS"})
    areas_df = read_catalog_tables(spark, {"pl_area": "AREAS"}, convert=True)["pl_area"]
    assert areas_df.dtypes == [("area_id", "bigint"), ("area_name", "string")]
    assert bag(areas_df) == bag([(7, "north")])
    with pytest.raises(SchemaMismatchError, match="AREAS.region_id is absent"):
        read_catalog_tables(spark, {"wales_region": "AREAS"})


def test_fingerprint_depends_only_on_files_of_requested_tables(spark, tmp_path):
    exports = Exports(spark, tmp_path)
    append_source_file(tmp_path, "pl_area", [])
    initial_fingerprint = exports.fingerprint(["pl_area"])
    append_source_file(tmp_path, "pl_station", [])
    assert exports.fingerprint(["pl_area"]) == initial_fingerprint
    append_source_file(tmp_path, "pl_area", [])
    assert exports.fingerprint(["pl_area"]) != initial_fingerprint
