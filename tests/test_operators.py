"""Tests for the analytic operators, compared with brute-force results on data with skew, ties and nulls."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from beatbook import Warehouse
from beatbook.errors import BeatbookError
from beatbook.operators import reshape
from beatbook.operators.components import connected_components
from beatbook.operators.joins import join_lookup
from beatbook.operators.ranking import with_period_change, sort_report, top_k_per_group
from beatbook.operators.running import SlicedWindow
from beatbook.operators.sketches import approx_frequent_values
from beatbook.operators.spelling import build_edit_distance_edges
from beatbook.operators.temporal import (
    sessionize_events,
    with_preceding_events,
    join_nearest,
)
from tests.helpers import (
    bag,
    create_df,
    find_connected_components,
    is_one_edit_apart,
    get_physical_plan,
)

EVENT_SCHEMA = "id bigint, place string, at timestamp_ntz"
HOUR = timedelta(hours=1)


def generate_events(seed: int, count: int = 300) -> list[tuple]:
    """Generate events around the Unix epoch, many exactly one hour or one hour plus a microsecond apart."""
    rng = random.Random(seed)
    timestamps = [
        datetime(1970, 1, 1) + HOUR * h / 2 + timedelta(microseconds=m)
        for h in range(-90, 90)
        for m in (0, 1)
    ]
    return [
        (n, rng.choice(["hot", "hot", "a", "b", None]), rng.choice([*timestamps, None]))
        for n in range(count)
    ]


def drop_rows_with_nulls(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if None not in row]


def partition(labels_df) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in labels_df.collect():
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize(
    ("how", "nullable"), [("inner", []), ("left", []), ("left", ["key"])]
)
def test_salting_preserves_lookup_join_results(spark, nothing_broadcast, how, nullable):
    df = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(300).selectExpr(
        "int(nullif(id, 0)) AS key", "id * 2 AS value"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how, nullable=nullable)

    value_by_key = {
        key: value for key, value in lookup_df.collect() if key is not None or nullable
    }
    expected = [
        (n, key, value_by_key.get(key))
        for n, key in df.collect()
        if how == "left" or key in value_by_key
    ]
    assert "_salt" in get_physical_plan(joined_df)
    assert bag(joined_df.select("id", "key", "value")) == bag(expected)


@pytest.mark.parametrize(
    ("partitions", "row_id"),
    [(32, "0L"), (1, "id")],
    ids=["identical rows", "one partition"],
)
def test_hot_key_is_spread_across_partitions(
    spark, settings, nothing_broadcast, partitions, row_id
):
    with settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    ):
        ids_df = spark.range(30_000, numPartitions=partitions)
        skewed_df = ids_df.selectExpr(f"{row_id} AS n", "if(id % 3 = 0, 7, id) AS key")
        joined_df = join_lookup(skewed_df, spark.range(30_000).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


@pytest.mark.parametrize("key", ["id", "id % 2"], ids=["even keys", "hot keys"])
def test_sort_merge_join_is_used_only_when_lookup_is_too_large_to_hash(
    spark, nothing_broadcast, key
):
    df = spark.range(1000).selectExpr(f"{key} AS id")
    assert "Sort" not in get_physical_plan(
        join_lookup(df, spark.range(1000), ["id"], "left")
    )
    assert "SortMergeJoin" in get_physical_plan(
        join_lookup(df, spark.range(10**10), ["id"], "left")
    )


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = get_physical_plan(join_lookup(spark.range(10**9), spark.range(10), ["id"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_approx_frequent_values_finds_heavy_hitters_at_high_cardinality(spark):
    value = expr("CASE WHEN id % 50 = 0 THEN -1 WHEN id % 200 = 1 THEN -2 ELSE id END")
    counts = dict(approx_frequent_values(spark.range(400_000), value, 0.01).collect())
    assert counts == {-1: pytest.approx(8_000, abs=1_000)}


def test_sliced_window_matches_unsliced_window(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), step, rng.choice([None, -2, 1, 1]))
        for step in range(300)
    ]
    window = SlicedWindow(["key"], ["step"], expr("step DIV 7"))
    df = create_df(spark, "key string, step int, value int", rows)

    sums, changes = [], []
    for key in ("hot", "a", None):
        key_rows = [row for row in rows if row[0] == key]
        sums += zip(
            [step for _, step, _ in key_rows],
            accumulate(value or 0 for *_, value in key_rows),
        )
        changes += key_rows[:1] + [
            row
            for previous, row in zip(key_rows, key_rows[1:])
            if previous[2] != row[2]
        ]
    assert bag(
        window.running_sum(df, expr("nvl(value, 0)"), "total").select("step", "total")
    ) == bag(sums)
    assert bag(window.changes(df, ["value"])) == bag(changes)


def test_range_slicing_splits_single_hot_key(spark, settings):
    df = spark.range(4000).selectExpr(
        "'hot' AS key", "id AS step", "id DIV 1000 AS value"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        window, sliced_df = SlicedWindow.over_ranges(df, ["key"], ["step"])
    assert (
        max(size for _, size in sliced_df.groupBy(window.slice_by).count().collect())
        < 1000
    )
    assert sorted(
        row.step for row in window.changes(sliced_df, ["value"]).collect()
    ) == [0, 1000, 2000, 3000]


def test_with_preceding_events_matches_brute_force(spark):
    rows, expected = generate_events(1), []
    for event_id, place, ts in drop_rows_with_nulls(rows):
        preceding = [
            other_ts
            for _, other_place, other_ts in drop_rows_with_nulls(rows)
            if other_place == place and ts - HOUR <= other_ts < ts
        ]
        expected += [(event_id, len(preceding), max(preceding))] if preceding else []
    result_df = with_preceding_events(
        create_df(spark, EVENT_SCHEMA, rows), ["place"], "at", HOUR
    )
    assert bag(result_df.select("id", "forerunners", "last_forerunner")) == bag(
        expected
    )


def test_join_nearest_matches_brute_force(spark):
    rows = generate_events(2)
    candidates = generate_events(3)
    expected = []
    for event_id, place, ts in drop_rows_with_nulls(rows):
        matches = [
            (abs(ts - other_ts), other_id, ts - other_ts)
            for other_id, other_place, other_ts in drop_rows_with_nulls(candidates)
            if other_place == place
        ]
        distance, other_id, delta = min(matches)
        expected += (
            [(event_id, other_id, delta // timedelta(microseconds=1))]
            if distance <= HOUR
            else []
        )
    candidates_df = create_df(spark, EVENT_SCHEMA, candidates).withColumnRenamed(
        "id", "other"
    )
    result_df = join_nearest(
        create_df(spark, EVENT_SCHEMA, rows),
        candidates_df,
        ["place"],
        "at",
        "other",
        HOUR,
    )
    assert bag(result_df.select("id", "other", "micros_apart")) == bag(expected)


def test_sessionize_events_matches_brute_force(spark):
    rows = generate_events(4)
    edges = [
        (a[0], b[0])
        for a, b in combinations(drop_rows_with_nulls(rows), 2)
        if a[1] == b[1] and abs(a[2] - b[2]) <= HOUR
    ]
    sessions_df = sessionize_events(
        create_df(spark, EVENT_SCHEMA, rows), ["place"], "at", "id", HOUR
    )
    assert partition(sessions_df.select("id", "chain")) == find_connected_components(
        {event for edge in edges for event in edge}, edges
    )


def test_connected_components_on_graph_exceeding_edges_per_task(spark):
    rng = random.Random(5)
    path_edges = [(node, node + 1) for node in range(600)]
    star_edges = [(2**63 - 1, -node) for node in range(1, 400)]
    sparse_edges = [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(400)
    ]
    edges = rng.sample(path_edges + star_edges + sparse_edges, 1399)
    edges_df = create_df(
        spark, "a bigint, b bigint", [*edges, *edges[:50], (9000, 9000), (9001, None)]
    )

    non_loop_edges = [(src, dst) for src, dst in edges if src != dst]
    labels_df = connected_components(edges_df, edges_per_task=60)
    assert partition(labels_df) == find_connected_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
    assert labels_df.count() == labels_df.select("node").distinct().count()


def test_edit_distance_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(6)
    words = rng.sample(
        ["".join(letters) for n in range(1, 7) for letters in product("ab𝒬", repeat=n)],
        120,
    )
    words_df = create_df(
        spark,
        "id int, shelf int, word string",
        [(n, n % 2 or None, word) for n, word in enumerate(words)],
    )
    edges = list(
        map(
            tuple,
            build_edit_distance_edges(words_df, ["shelf"], "word", "id").collect(),
        )
    )

    one_edit_pairs = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if a % 2 == b % 2 and is_one_edit_apart(words[a], words[b])
    ]
    assert set(edges) <= set(one_edit_pairs)
    assert find_connected_components(range(120), edges) == find_connected_components(
        range(120), one_edit_pairs
    )


def test_null_sorts_as_greatest_value(spark):
    df = create_df(spark, "a int, b int", [(None, 1), (1, 1), (1, None), (1, 2)])
    assert list(map(tuple, sort_report(df, ["a", "-b"]).collect())) == [
        (1, None),
        (1, 2),
        (1, 1),
        (None, 1),
    ]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS side", "id"),
        ["side"],
        ["-id"],
        2,
        "place",
    )
    assert bag(top_df) == bag([(1, 99, 1), (1, 97, 2), (0, 98, 1), (0, 96, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_period_change_skips_missing_periods(spark):
    totals_df = create_df(
        spark,
        "name string, year int, total int",
        [(None, 2012, 328), (None, 2014, 6), (None, 2015, 8)],
    )
    changes_df = with_period_change(
        totals_df, ["name"], "year", "total", "change"
    ).select("previous_year", "change")
    assert bag(changes_df) == bag([(None, None), (2012, -322), (2014, 2)])


def test_stored_crosstab_round_trips_arbitrary_column_labels(spark, tmp_path):
    labels = [
        None,
        "(blank)",
        "",
        "kind",
        "a",
        "A",
        "a (2)",
        "x.y",
        "`",
        "a,b;{}()\n\t=",
        "ŵ",
    ]
    cells = [("one", label, index) for index, label in enumerate(labels)] + [
        ("two", "a", 5)
    ]
    wide_df = reshape.cross_tabulate(
        create_df(spark, "kind string, place string, n bigint", cells),
        "kind",
        "place",
        "n",
    )
    stored_df = Warehouse(spark, tmp_path).store("wide", wide_df)

    null_cells = [("two", label, None) for label in labels if label != "a"]
    assert len(stored_df.columns) == len(labels) + 1
    assert bag(reshape.unpivot_crosstab(stored_df, "kind", "place", "n")) == bag(
        cells + null_cells
    )


def test_axis_labels_over_limit_raise_instead_of_truncating(spark):
    assert reshape.collect_axis_labels(spark.range(3), "id", limit=3) == [0, 1, 2]
    with pytest.raises(BeatbookError, match="more than 3 values"):
        reshape.collect_axis_labels(spark.range(4), "id", limit=3)


def test_find_missing_points_handles_null_series_and_labels(spark):
    points_df = create_df(
        spark, "series string, label int", [("a", 1), ("a", None), (None, 2)]
    )
    gaps_df = reshape.find_missing_points(
        points_df, ["series"], "label", reshape.collect_axis_labels(points_df, "label")
    )
    assert bag(gaps_df) == bag([("a", 2), (None, 1), (None, None)])
