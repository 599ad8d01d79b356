"""Tests for merges, surrogate keys and constraints."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from beatbook import Warehouse
from beatbook.errors import ConstraintViolationError
from beatbook.operators import constraints
from beatbook.operators.keys import with_dense_keys
from beatbook.operators.merge import (
    compute_merge_outcomes,
    get_latest_per_key,
    update_where,
)
from beatbook.operators.sketches import split_by_bloom_filter
from beatbook.runtime.scratch import ScratchSpace
from beatbook.sources.schemas import BIGINT, TEXT, schema
from beatbook.storage.keyed import KeyedTable, TableLayout, count_merged_rows
from beatbook.storage.ranges import ID_RANGE, IdRangePartitioner
from tests.helpers import bag, create_df, get_physical_plan, count_shuffled_rows

ITEMS_LAYOUT = TableLayout(
    "items", schema(key=BIGINT, code=TEXT, label=TEXT), ["code"], surrogate_key="key"
)


@pytest.fixture
def items(spark):
    return lambda *rows: create_df(spark, "code string, label string", rows)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(Warehouse(spark, tmp_path), ITEMS_LAYOUT)


def get_surrogate_keys(table: KeyedTable) -> dict:
    return {row.code: row.key for row in table.read().collect()}


def test_update_where_evaluates_assignments_against_original_row(spark):
    df = create_df(spark, "a int, b int", [(2, 1), (1, 2), (None, 1)])
    swapped_df = update_where(df, col("a") > col("b"), {"a": col("b"), "b": col("a")})
    assert bag(swapped_df) == bag([(1, 2), (1, 2), (None, 1)])


def test_get_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "id int, day int, serial int, label string",
        [(1, 2, 1, "a"), (1, 2, 2, None), (1, 1, 9, "c")],
    )
    assert bag(get_latest_per_key(df, ["id"], ["day", "serial"])) == bag(
        [(1, 2, 2, None)]
    )


def test_upsert_overwrites_with_null_and_preserves_columns_missing_from_source(
    spark, tmp_path, items
):
    table = KeyedTable(
        Warehouse(spark, tmp_path),
        TableLayout("notes", schema(code=TEXT, label=TEXT, note=BIGINT), ["code"]),
    )
    table.upsert(
        create_df(
            spark,
            "code string, label string, note bigint",
            [("a", "old", 1), (None, "old", 2), ("c", "old", 3)],
        )
    )
    table.upsert(items(("a", None), (None, "new"), ("b", "new")))
    assert bag(table.read()) == bag(
        [("a", None, 1), (None, "new", 2), ("c", "old", 3), ("b", "new", None)]
    )


def test_merge_rewrites_only_changed_partitions_and_reads_without_join_or_shuffle(
    spark, tmp_path, nothing_broadcast
):
    layout = TableLayout(
        "digits",
        schema(id=BIGINT, digit=BIGINT),
        ["id"],
        mandatory=["id"],
        partition_by=ID_RANGE,
    )
    table = KeyedTable(
        Warehouse(spark, tmp_path), layout, ranges=IdRangePartitioner(width=10, count=8)
    )
    first_version = table.upsert(spark.range(50).selectExpr("id", "id % 10 AS digit"))
    second_version = table.upsert(
        create_df(spark, "id bigint, digit bigint", [(12, 0), (33, 3)])
    )

    assert (
        len(first_version.folders),
        len(set(first_version.folders) & set(second_version.folders)),
    ) == (5, 4)
    assert not any(
        operator in get_physical_plan(table.read()) for operator in ("Join", "Exchange")
    )
    assert bag(table.read()) == bag((n, 0 if n == 12 else n % 10) for n in range(50))


def test_merge_into_large_table_avoids_full_target_shuffle(
    spark, tmp_path, nothing_broadcast
):
    table_schema = schema(id=BIGINT, digit=BIGINT)
    layout = TableLayout(
        "digits",
        table_schema,
        ["id"],
        mandatory=["id"],
        partition_by=ID_RANGE,
        logs_changes=True,
    )
    table = KeyedTable(
        Warehouse(spark, tmp_path),
        layout,
        ranges=IdRangePartitioner(width=10_000, count=8),
    )
    first_version = table.upsert(
        spark.range(40_000).selectExpr("id", "id % 10 AS digit")
    )
    source_df = spark.range(0, 40_001, 200).selectExpr("int(id) AS id", "-1L AS digit")

    assert count_shuffled_rows(spark, lambda: table.upsert(source_df)) < 10_000
    assert bag(table.read()) == bag(
        (n, n % 10 if n % 200 else -1) for n in range(40_001)
    )
    removed = [(n, 0, -1) for n in range(0, 40_000, 200)]
    added = [(n, -1, 1) for n in range(0, 40_001, 200)]
    assert bag(table.changes_since(first_version.number)) == bag(removed + added)


@pytest.mark.parametrize("key_count", [0, 500, 10**12])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, key_count):
    df = spark.range(5_000).selectExpr(
        "nullif(id DIV 2, 0) AS id", "if(id % 3 = 0, NULL, 'a') AS code"
    )
    keys_df = df.filter("nvl(id, 0) % 10 = 0")
    candidates, non_matches = map(bag, split_by_bloom_filter(df, keys_df, key_count))
    assert candidates + non_matches == bag(df)
    assert bag(keys_df) <= candidates and non_matches


def test_merge_outcomes_classify_each_source_row(spark):
    schema_ddl = "id int, a string, b string, serial int"
    target_df = create_df(
        spark,
        schema_ddl,
        [(1, "x", None, 5), (2, "x", None, 5), (3, "x", None, 5), (4, "ab", "c", None)],
    )
    source_df = create_df(
        spark,
        schema_ddl,
        [
            (1, "x", None, 6),
            (2, None, "x", 5),
            (3, "y", None, 4),
            (4, "a", "bc", 1),
            (5, None, None, 1),
        ],
    )
    outcomes = dict(
        compute_merge_outcomes(target_df, source_df, ["id"], newer_by=["serial"])
        .select("id", "action")
        .collect()
    )
    assert outcomes == {
        1: "unchanged",
        2: "changed",
        3: "stale",
        4: "changed",
        5: "inserted",
    }


def test_small_source_is_matched_without_shuffling_large_target(spark):
    target_df = spark.range(2_000_000).selectExpr("id", "id % 10 AS digit")
    outcomes_df = compute_merge_outcomes(
        target_df,
        create_df(spark, "id bigint, digit bigint", [(7, 7), (8, 0), (-1, 0)]),
        ["id"],
    )
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(outcomes_df)
    assert bag(outcomes_df) == bag(
        [
            (7, 7, "unchanged", True),
            (8, 0, "changed", False),
            (-1, 0, "inserted", False),
        ]
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_dense_keys_have_no_gaps_even_across_empty_partitions(spark, partitions):
    df = spark.range(1000, numPartitions=partitions).filter(
        "id BETWEEN 200 AND 299 OR id >= 900"
    )
    with ScratchSpace(spark) as scratch:
        assert sorted(
            row.key for row in with_dense_keys(df, "key", scratch, 40).collect()
        ) == list(range(41, 241))


def test_upsert_preserves_existing_surrogate_keys_and_assigns_new_ones_sequentially(
    table, items
):
    first_version = table.upsert(items(("a", "one"), (None, "two"), ("b", "three")))
    keys_before = get_surrogate_keys(table)

    source_df = items(("a", "one"), (None, None), ("c", "four"))
    second_version = table.upsert(source_df)
    keys_after = get_surrogate_keys(table)
    assert (
        count_merged_rows(first_version),
        second_version.metrics["inserted"],
        second_version.metrics["updated"],
    ) == (3, 1, 2)
    assert (
        keys_before.items() < keys_after.items()
        and keys_after["c"] == max(keys_before.values()) + 1
    )
    assert bag(table.merged_since(first_version.number).drop("key")) == bag(
        [(None, None), ("c", "four")]
    )

    rows_before_rerun = bag(table.read())
    table.upsert(source_df)
    assert bag(table.read()) == rows_before_rerun


def test_changes_since_reads_change_log_of_published_merges_only(
    spark, tmp_path, items
):
    def failing_check(written_df):
        raise RuntimeError("refused")

    warehouse = Warehouse(spark, tmp_path)
    layout = replace(ITEMS_LAYOUT, logs_changes=True)
    table = KeyedTable(warehouse, layout)
    first_version = table.upsert(items(("a", "one"), (None, "two"), ("b", "three")))
    with pytest.raises(RuntimeError, match="refused"):
        KeyedTable(warehouse, layout, [failing_check]).upsert(
            items(("a", "never published"))
        )
    table.upsert(items(("a", "other"), (None, None), ("c", "four")))
    table.upsert(items(("a", "one"), (None, None), ("c", "four")), drop_unmatched=True)

    changes_df = table.changes_since(first_version.number)
    assert bag(changes_df.drop("key")) == bag(
        [(None, "two", -1), (None, None, 1), ("b", "three", -1), ("c", "four", 1)]
    )
    assert {path.split("/")[-3] for path in changes_df.inputFiles()} == {"changes"}
    table.insert(items(("d", "five")))
    assert not table.has_changes_since(first_version.number)


def test_surrogate_key_of_deleted_row_is_not_reused(table, items):
    table.upsert(items(("a", "")))
    table.upsert(items(("b", "")))
    table.upsert(items(("a", "")), drop_unmatched=True)
    table.upsert(items(("c", "")))
    assert get_surrogate_keys(table) == {"a": 1, "c": 3}


@pytest.mark.parametrize("stored", [[], [("a", "one")]])
def test_upsert_rejects_duplicate_source_keys(table, items, stored):
    table.upsert(items(*stored))
    with pytest.raises(ConstraintViolationError, match="repeated.*'a'"):
        table.upsert(items(("a", "one"), ("a", "two")))
    assert bag(table.read().drop("key")) == bag(stored)


def test_insert_absent_skips_existing_keys(table, items):
    table.insert_absent(items(("a", "one"), ("a", "one"), (None, None)))
    keys_before = get_surrogate_keys(table)
    assert (
        table.insert_absent(items(("a", "other"), (None, None), ("b", "two"))).metrics[
            "inserted"
        ]
        == 1
    )
    assert get_surrogate_keys(table) == {**keys_before, "b": 3}


def test_insert_rejects_existing_key(table, items):
    table.insert(items(("a", "one")))
    with pytest.raises(ConstraintViolationError, match="repeated"):
        table.insert(items(("a", "two")))


def test_inserts_and_upserts_can_be_interleaved(table, items):
    table.insert(items(("a", "one")))
    table.upsert(items(("a", "two")))
    table.insert(items(("b", "three")).select("code"))
    assert bag(table.read()) == bag([(1, "a", "two"), (2, "b", None)])


def test_upsert_rejects_null_in_mandatory_column(spark, tmp_path, items):
    table = KeyedTable(
        Warehouse(spark, tmp_path), replace(ITEMS_LAYOUT, mandatory=["label"])
    )
    with pytest.raises(ConstraintViolationError, match="lack a mandatory value"):
        table.upsert(items(("a", None)))


@pytest.mark.parametrize("extra", [1, 32_768, 32_769, 2**40, None])
def test_validation_detects_single_duplicate_or_null_surrogate_key(spark, extra):
    valid_df = spark.range(1, 70_001).union(create_df(spark, "id bigint", [(2**40,)]))
    assert constraints.validate_keys_and_not_null("t", valid_df, "id", []) == (
        70_001,
        2**40,
    )
    with pytest.raises(ConstraintViolationError):
        constraints.validate_keys_and_not_null(
            "t", valid_df.union(create_df(spark, "id bigint", [(extra,)])), "id", []
        )


def test_dangling_keys_are_deduplicated_per_foreign_key(spark):
    fact_df = create_df(
        spark, "a bigint, b bigint", [(0, 0), (1, 1), (1, 1), (None, 2)]
    )
    dangling_df = constraints.dangling_keys(
        fact_df, {"a": spark.range(1), "b": spark.range(2)}
    )
    assert bag(dangling_df) == bag([("a", 1), ("a", None), ("b", 2)])


def test_length_check_counts_characters_and_limit_is_inclusive(spark):
    df = create_df(spark, "id int, name string", [(1, "𝒬𝒬𝒬"), (2, "abc "), (3, None)])
    violations_df = constraints.find_length_violations(
        df, ["id"], {"wide": {"name": 3}, "narrow": {"name": 2}}
    )
    assert bag(violations_df) == bag(
        [
            ("wide", 2, "name", 3, 4),
            ("narrow", 1, "name", 2, 3),
            ("narrow", 2, "name", 2, 4),
        ]
    )
