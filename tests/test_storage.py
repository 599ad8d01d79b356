"""Tests for table publishing and file extracts."""

from __future__ import annotations

import shutil

import pytest

from beatbook import Warehouse
from beatbook.errors import (
    BeatbookError,
    ConcurrentWriteError,
    SchemaMismatchError,
    TableNotPublishedError,
)
from beatbook.storage.extract import (
    FORMATS,
    get_latest_extract_path,
    read_csv,
    read_extract,
    write_extract,
)
from tests.helpers import bag, create_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "id bigint, year int", rows)


def refuse_everything(written):
    raise BeatbookError("refused")


def test_reading_unpublished_table_raises(warehouse, pairs):
    table = warehouse.table("t")
    with pytest.raises(BeatbookError, match="refused"):
        table.replace(pairs((1, 1)), audit=refuse_everything)
    with pytest.raises(TableNotPublishedError):
        table.read()


def test_failed_audit_leaves_table_unchanged(warehouse, pairs):
    table = warehouse.table("t")
    table.replace(pairs((1, 1)), notes={"step": 1})
    with pytest.raises(BeatbookError):
        table.append(pairs((2, 2)), audit=refuse_everything, notes={"step": 2})
    assert bag(table.read()) == bag([(1, 1)])
    assert table.note("step") == 1
    assert len(table.unused_folders()) == 1


def test_overwriting_table_from_itself_preserves_reader_snapshot(warehouse, pairs):
    before_df = warehouse.store("t", pairs((1, 1)))
    after_df = warehouse.store("t", before_df.selectExpr("id + 1 AS id", "year"))
    assert (bag(before_df), bag(after_df)) == (bag([(1, 1)]), bag([(2, 1)]))


def test_append_fills_missing_columns_and_rejects_unknown_columns(warehouse, pairs):
    table = warehouse.table("t")
    table.create(pairs().schema)
    table.append(pairs((1, 1)).select("id"))
    with pytest.raises(SchemaMismatchError, match="no column extra"):
        table.append(pairs((2, 2)).toDF("id", "extra"))
    assert bag(table.read()) == bag([(1, None)])


def test_second_concurrent_commit_fails(warehouse, pairs):
    def commit_conflicting_write(written):
        return warehouse.table("t").replace(pairs((2, 2))).metrics

    with pytest.raises(ConcurrentWriteError):
        warehouse.table("t").replace(pairs((1, 1)), audit=commit_conflicting_write)
    assert bag(warehouse.read("t")) == bag([(2, 2)])


def test_replace_partitions_leaves_other_partitions_untouched(warehouse, pairs):
    table = warehouse.table("t", partition_by="year")
    table.replace(pairs((1, 2023), (2, 2024), (3, 24), (4, None), (5, 2025)))
    untouched_files = {
        path
        for path in table.read().inputFiles()
        if "year=2023" in path or "year=2024" in path
    }

    table.replace_partitions(pairs((6, 24), (7, None), (8, 2023)), [24, None, 2025])

    assert bag(table.read()) == bag([(1, 2023), (2, 2024), (6, 24), (7, None)])
    assert untouched_files <= set(table.read().inputFiles())


def test_only_replaced_partitions_get_new_files(spark, warehouse, pairs):
    table = warehouse.table("t", partition_by="year")
    first = table.replace(pairs((1, 2023), (2, 2024), (3, None)))
    second = table.replace_partitions(pairs((4, 2024)), [2024, None])
    changed_partitions = {
        folder.split("/")[-2] for folder in set(first.folders) ^ set(second.folders)
    }
    assert changed_partitions == {"year=2024", "year=__HIVE_DEFAULT_PARTITION__"}
    assert bag(spark.read.parquet(*set(second.folders) - set(first.folders))) == bag(
        [(4,)]
    )
    assert bag(table.read()) == bag([(1, 2023), (4, 2024)])
    assert len(table.unused_folders()) == 2


def test_write_to_few_partitions_skips_sort(spark, warehouse):
    table = warehouse.table("unsorted_parts", partition_by="part")
    table.replace(spark.range(100).selectExpr("id", "int(id % 3) AS part"))

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "unsorted_parts" in plan and ") Sort" not in plan
    assert bag(table.read()) == bag((row_id, row_id % 3) for row_id in range(100))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_tables_use_zstd_compression(spark, warehouse, partition_by):
    table = warehouse.table("t", partition_by=partition_by)
    table.replace(spark.range(100).selectExpr("id", "int(id % 3) AS part"))
    assert {path.split(".")[-2] for path in table.read().inputFiles()} == {"zstd"}


def test_warehouse_copy_is_independent_deep_clone(warehouse, pairs, tmp_path):
    warehouse.store("t", pairs((1, 1)))
    clone = warehouse.copy(tmp_path / "copy")
    clone.table("t").append(pairs((2, 2)))
    assert (bag(warehouse.read("t")), bag(clone.read("t"))) == (
        bag([(1, 1)]),
        bag([(1, 1), (2, 2)]),
    )
    assert all("/copy/" in path for path in clone.read("t").inputFiles())


def test_filesystem_copy_of_warehouse_reads_its_own_files(
    spark, warehouse, pairs, tmp_path
):
    warehouse.store("t", pairs((1, 1)))
    backup_df = Warehouse(
        spark, shutil.copytree(warehouse.path, tmp_path / "backup")
    ).read("t")
    assert bag(backup_df) == bag([(1, 1)])
    assert all("/backup/" in path for path in backup_df.inputFiles())


@pytest.mark.parametrize("file_format", FORMATS)
def test_extract_round_trips_arbitrary_strings(spark, tmp_path, file_format):
    # Synthetic edge-case strings that are likely to break serialization.
    values = [
        None,
        "",
        " ",
        " a ",
        "\t",
        "a,b",
        '"',
        '""',
        'a"b"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "#c",
    ]
    values += ["null", "NULL", "\\N", "007", "1e3", "﻿ŵ𝒬", "a\0b", "x" * 100_000]
    df = create_df(
        spark,
        "a string, n int, b string",
        [(value, None, value) for value in values] * 2,
    ).repartition(3)
    write_extract(df, str(tmp_path), file_format)
    assert bag(read_extract(spark, str(tmp_path), df.schema, file_format)) == bag(df)


def test_new_extract_supersedes_previous_only_when_complete(spark, tmp_path, pairs):
    first_path = write_extract(pairs((1, 1)), str(tmp_path))
    (tmp_path / "export-000002").mkdir()
    assert get_latest_extract_path(spark, str(tmp_path)) == first_path
    write_extract(pairs((2, 2)), str(tmp_path))
    assert bag(read_extract(spark, str(tmp_path), pairs().schema)) == bag([(2, 2)])


@pytest.mark.parametrize(
    "content", ["year,id\n1,2\n", "id,other\n1,2\n", "id\n1\n", "id,year\nmany,2\n"]
)
def test_read_csv_rejects_schema_mismatch(spark, tmp_path, pairs, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), pairs().schema).select("id").collect()
