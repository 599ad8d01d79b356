"""Tests for the broadcast, shuffle and write volume of load steps. All test data is synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from beatbook import Warehouse
from beatbook.errors import ConstraintViolationError
from beatbook.operators.constraints import dangling_keys, require_unique
from beatbook.operators.joins import estimate_size_bytes, deduplicate_with_details
from beatbook.operators.temporal import join_nearest
from beatbook.plans import dimensions, staging
from beatbook.plans.layouts import CONSOLIDATED
from beatbook.plans.star import Star
from beatbook.runtime.scratch import ScratchSpace
from beatbook.runtime.session import get_shuffle_partitions, tasks_sized_for
from beatbook.sources.exports import Exports
from beatbook.sources.schemas import BIGINT, INT, SCHEMAS, TEXT, UPDATES, schema
from beatbook.storage.keyed import KeyedTable, TableLayout
from beatbook.storage.tables import Table, align_to_schema
from tests.helpers import bag, create_df, get_physical_plan, count_shuffled_rows


def test_dimension_small_only_when_compressed_is_not_broadcast(spark, tmp_path):
    members_df = spark.range(100_000).selectExpr(
        "id AS region_key", "md5(string(id)) AS area"
    )
    dim_df = Warehouse(spark, tmp_path).store("places", members_df)
    fact_df = spark.range(-1, 10**7).selectExpr("id % 100000 AS fk1_region_key")
    assert "Broadcast" not in get_physical_plan(
        Star(fact_df, {"fk1_region_key": dim_df}).labelled("area")
    )

    dangling_df = dangling_keys(
        fact_df.limit(10), {"fk1_region_key": dim_df.select("region_key")}
    )
    assert "Broadcast" not in get_physical_plan(dangling_df)
    assert bag(dangling_df) == bag([("fk1_region_key", -1)])


def test_streaming_plan_constraints_are_linear_in_column_count(spark, awkward_exports):
    stream_df = Exports(spark, awkward_exports).stream("pl_reported_crime")
    assert stream_df._jdf.queryExecution().analyzed().constraints().size() <= 4 * len(
        SCHEMAS["pl_reported_crime"]
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to a table."""
    plans, original_write = [], Table._write

    def record_write(table, stored, df, *args):
        plans.append(get_physical_plan(df))
        return original_write(table, stored, df, *args)

    monkeypatch.setattr(Table, "_write", record_write)
    return plans


def test_exported_crimes_are_sorted_by_id_and_staged_without_shuffle(
    spark, awkward_exports, tmp_path, written_plans
):
    crimes_df = staging.wales_crimes(Exports(spark, awkward_exports))
    ids = [row.crime_id for row in crimes_df.collect()]
    assert ids == sorted(set(ids))
    assert staging.merge_export(
        Warehouse(spark, tmp_path), crimes_df
    ).read().count() == len(ids)
    assert len(written_plans) == 1 and "Exchange" not in written_plans[0]


def test_hot_key_duplicates_and_details_are_aggregated_before_shuffle(
    spark, nothing_broadcast
):
    df = spark.range(20_000).selectExpr(
        "least(id, 2) AS key", "least(id, 2) * 10 AS value"
    )
    details_df = spark.range(20_000).selectExpr(
        "if(id = 0, 9L, 1L) AS key", "id AS detail"
    )
    keys_df = df.select("key").union(details_df.select("key"))
    deduplicated_df = deduplicate_with_details(
        df, details_df, "key", {"detail": F.max("detail")}, keys_df
    )
    assert count_shuffled_rows(spark, deduplicated_df.collect) < 1000
    assert bag(deduplicated_df) == bag([(0, 0, None), (1, 10, 19_999), (2, 20, None)])


def test_shuffle_partitions_scale_with_row_count(spark):
    default_partitions = get_shuffle_partitions(spark)
    for num_rows, num_partitions in (
        (1000, default_partitions),
        (10**8, 200),
        (10**9, 2000),
    ):
        with tasks_sized_for(spark, num_rows):
            assert f", {num_partitions}), ENSURE_REQUIREMENTS" in get_physical_plan(
                spark.range(num_rows).groupBy(col("id") % 7).count()
            )
    assert get_shuffle_partitions(spark) == default_partitions


@pytest.mark.parametrize(("years", "is_shuffled"), [(3, False), (40, True)])
def test_large_table_is_shuffled_only_when_writing_many_partitions(
    spark, tmp_path, nothing_broadcast, written_plans, years, is_shuffled
):
    layout = TableLayout(
        "dated",
        schema(key=BIGINT, id=BIGINT, year=INT),
        ["id"],
        "key",
        partition_by="year",
    )
    table = KeyedTable(Warehouse(spark, tmp_path), layout)
    df = spark.range(80, numPartitions=2).selectExpr("id", f"int(id % {years}) AS year")
    table.reload(df)
    assert ("Exchange" in written_plans[0]) == is_shuffled
    assert bag(table.read().drop("key")) == bag(df)


@pytest.mark.parametrize("files", [1, 5])
def test_scanned_rows_get_contiguous_surrogate_keys_without_materialising(
    spark, tmp_path, monkeypatch, settings, files
):
    path = str(tmp_path / "source")
    spark.range(9000, numPartitions=files).write.option(
        "parquet.block.size", 4096
    ).parquet(path)
    table = KeyedTable(
        Warehouse(spark, tmp_path),
        TableLayout("numbered", schema(key=BIGINT, id=BIGINT), ["id"], "key"),
    )
    monkeypatch.delattr(ScratchSpace, "materialise")
    with settings({"spark.sql.files.maxPartitionBytes": "8k"}):
        table.upsert(
            spark.read.parquet(path).filter("id >= 3000 AND id % 3 = 0"), is_scan=True
        )
    assert sorted(row.key for row in table.read().collect()) == list(range(1, 2001))


@pytest.mark.parametrize("digests_collide", [False, True])
def test_large_dimension_string_columns_are_shuffled_only_on_hash_collision(
    spark, monkeypatch, nothing_broadcast, digests_collide
):
    if digests_collide:
        monkeypatch.setattr(dimensions, "_digest", lambda _: length("data_source"))
    locations = [(1, "a", None), (2, None, "a"), (3, None, None), (4, "b", "b")]
    dim_df = create_df(
        spark, "region_key bigint, area string, city string", locations[:3]
    )
    dim_df = dim_df.selectExpr(
        "*",
        "'PRCS' AS data_source",
        "bigint(NULL) AS region_id",
        "string(NULL) region_name",
    )
    crimes_df = create_df(
        spark, "crime_id bigint, crime_location string, station_name string", locations
    )
    crimes_df = align_to_schema(
        crimes_df.withColumn("source_system", lit("PRCS")), CONSOLIDATED.schema
    )
    keys_df = dimensions.resolve_dimension_keys(
        crimes_df, {"fk1_region_key": dim_df}
    ).select("crime_id", "fk1_region_key")
    shuffles = [
        node
        for node in get_physical_plan(keys_df).split("\n\n")
        if "Arguments: hashpartitioning" in node
    ]
    assert any("area#" in node for node in shuffles) == digests_collide
    assert bag(keys_df) == bag([(1, 1), (2, 2), (3, 3), (4, None)])


@pytest.mark.parametrize("repeated", [-1, 63, -(2**63), None])
def test_uniqueness_check_on_consecutive_ids_shuffles_few_rows(spark, repeated):
    ids_df = spark.range(-10_000, 10_000).union(
        create_df(spark, "id bigint", [(None,), (-(2**63),), (2**63 - 1,)])
    )
    assert (
        count_shuffled_rows(spark, lambda: require_unique("ids", ids_df, ["id"])) < 1000
    )
    with pytest.raises(ConstraintViolationError, match=f"repeated.*{repeated}"):
        require_unique(
            "ids", ids_df.union(create_df(spark, "id bigint", [(repeated,)])), ["id"]
        )


def test_sequential_ids_are_stored_compactly(spark, tmp_path):
    assert (
        estimate_size_bytes(
            Warehouse(spark, tmp_path).store(
                "ids", spark.range(200_000, numPartitions=1)
            )
        )
        < 20_000
    )


def test_prcs_updates_are_not_shuffled_for_wales_offence_join(spark, nothing_broadcast):
    ids_df = spark.range(5000).selectExpr("id * 3 AS crime_id")
    updates_df = align_to_schema(
        ids_df.selectExpr("*", "if(crime_id = 0, 'WALES', 'PRCS') AS source_system"),
        SCHEMAS[UPDATES],
    )
    offences_df = create_df(
        spark, "crime_id bigint, offence_type string", [(0, "Murder"), (3, "Murder")]
    )
    staged_df = staging.stage_latest_updates(updates_df, offences_df)
    assert count_shuffled_rows(spark, staged_df.collect) < 6000
    severity_by_id = {row.crime_id: row.crime_severity for row in staged_df.collect()}
    assert (
        len(severity_by_id) == 5000
        and severity_by_id[0] != severity_by_id[3] == severity_by_id[6]
    )


def test_join_nearest_filters_unmatched_rows_before_shuffle(spark, settings):
    def make_timestamp_col(minutes_expr: str):
        return expr(
            f"TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, int({minutes_expr})) AS at"
        )

    ids_df = spark.range(40_000, numPartitions=1)
    matched_ids = []
    events_df = ids_df.select(expr("id AS place"), make_timestamp_col("id"))
    candidates_df = ids_df.select(
        expr("id AS place"),
        expr("id AS other"),
        make_timestamp_col("id + if(id % 397 = 0, 60, 10000)"),
    )

    def run_join():
        nearest_df = join_nearest(
            events_df, candidates_df, ["place"], "at", "other", timedelta(hours=1)
        )
        matched_ids.extend(row.other for row in nearest_df.collect())

    with settings({"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert count_shuffled_rows(spark, run_join) < 20_000
    assert sorted(matched_ids) == list(range(0, 40_000, 397))


def test_insert_absent_compares_natural_keys_only_on_duplicate_hash(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        Warehouse(spark, tmp_path),
        TableLayout("members", schema(code=TEXT, label=TEXT), ["code"]),
    )
    with pytest.raises(ConstraintViolationError, match="repeated.*'a'"):
        table.insert_absent(
            create_df(spark, "code string, label string", [("a", "one"), ("a", "two")])
        )
    monkeypatch.delattr(KeyedTable, "_require_natural_key")
    members_df = create_df(
        spark, "code string, label string", [("a", "one"), (None, "two")]
    )
    table.insert_absent(members_df)
    assert bag(table.read()) == bag(members_df)


def test_foreign_key_check_shuffles_few_rows(spark, nothing_broadcast):
    unmatched_keys = [None, -1, -64, 20_000, 2**63 - 1, -(2**63)]
    fact_df = spark.range(20_000).union(
        create_df(spark, "id bigint", [(value,) for value in unmatched_keys])
    )
    dangling_df = dangling_keys(fact_df, {"id": spark.range(20_000)})
    assert count_shuffled_rows(spark, dangling_df.collect) < 2000
    assert bag(dangling_df) == bag([("id", value) for value in unmatched_keys])
