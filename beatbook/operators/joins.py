"""Skew-resistant joins to lookup tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from beatbook.operators.sketches import approx_frequent_values
from beatbook.runtime.session import get_shuffle_partitions

# At most about 1,000 keys are treated as hot, and each is spread over at most _MAX_SALTS tasks. No key then
# puts more than 0.1% of the rows in one task; adaptive query execution handles the remaining skew.
_MIN_HOT_KEY_SHARE = 0.001
_MAX_SALTS = 1024

# Salts are hashed to tasks, so several per task are needed for an even distribution.
_SALTS_PER_TASK = 8

# A hash table cannot spill, and takes 10-20 times the size of the compressed files that it is built from.
_MAX_HASH_JOIN_BYTES_PER_TASK = 8 << 20


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nullable: Collection[str] = (),
) -> DataFrame:
    """Join on same-named columns, keeping the left side's join keys. ``nullable`` columns use null-safe equality."""
    if not nullable:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` {'<=>' if name in nullable else '='} `{right_aliases[name]}`"
        for name in on
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nullable: Collection[str] = (),
    keys_from: DataFrame | None = None,
    is_large: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df``. ``how`` is ``inner`` to drop unmatched rows or ``left`` to keep them.

    No broadcast is forced. Spark broadcasts a lookup that is within the session's threshold. A larger one is
    shuffled, and the hot keys of ``df`` are salted so that no task receives all rows of one key.
    If the lookup is small per task, a shuffled hash join is used, so that ``df`` is neither sorted nor spilled.
    Set ``is_large`` to force a shuffle join regardless of Spark's size estimate.

    Detecting hot keys takes a pass over the join keys. If ``df`` is expensive to compute, pass a DataFrame
    with the same key distribution as ``keys_from``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is 'inner' or 'left', not {how!r}")
    keys_df = (df if keys_from is None else keys_from).select(*on)
    if not is_large and (fits_broadcast(lookup_df) or fits_broadcast(keys_df)):
        return join_on(df, lookup_df, on, how, nullable=nullable)
    use_hash_join = estimate_size_bytes(
        lookup_df
    ) <= _MAX_HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(df.sparkSession)

    def apply_join_hint(right: DataFrame) -> DataFrame:
        return (
            right.hint("shuffle_hash" if use_hash_join else "merge")
            if use_hash_join or is_large
            else right
        )

    is_hot_key = build_hot_key_condition(keys_df)
    if is_hot_key is None:
        return join_on(df, apply_join_hint(lookup_df), on, how, nullable=nullable)

    num_salts = min(
        get_shuffle_partitions(df.sparkSession) * _SALTS_PER_TASK, _MAX_SALTS
    )
    salted_df = df.withColumn(
        "_salt", when(is_hot_key, pmod(_salt_hash(df, on), lit(num_salts))).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0)))
    )
    return join_on(
        salted_df,
        apply_join_hint(replicated_df),
        [*on, "_salt"],
        how,
        nullable=nullable,
    ).drop("_salt")


def deduplicate_with_details(
    df: DataFrame,
    details_df: DataFrame,
    key_col: str,
    detail_aggs: Mapping[str, Column],
    keys_df: DataFrame,
) -> DataFrame:
    """Return one arbitrary row per key with its aggregated details, range-partitioned by key.

    ``df`` and ``details_df`` share one shuffle. ``detail_aggs`` has an aggregate for each non-key detail column,
    which must ignore nulls and support re-aggregation, as ``max`` does. Keys that are hot in ``keys_df``, a cheap
    DataFrame with the keys of both sides, are pre-aggregated so that no task receives all rows of one key.
    """
    aggregates = [
        first("_row", ignorenulls=True).alias("_row"),
        *[agg.alias(name) for name, agg in detail_aggs.items()],
    ]
    combined_df = union_all(
        [
            df.select(key_col, struct(*df.drop(key_col).columns).alias("_row")),
            details_df,
        ]
    )
    is_hot_key = None if fits_broadcast(keys_df) else build_hot_key_condition(keys_df)
    if is_hot_key is not None:
        combined_df = union_all(
            [
                combined_df.filter(~is_hot_key),
                combined_df.filter(is_hot_key).groupBy(key_col).agg(*aggregates),
            ]
        )
    aggregated_df = (
        combined_df.repartitionByRange(key_col).groupBy(key_col).agg(*aggregates)
    )
    return aggregated_df.filter("_row IS NOT NULL").select(
        key_col, "_row.*", *detail_aggs
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which for stored data is based on compressed file size. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def build_hot_key_condition(keys_df: DataFrame) -> Column | None:
    """Return a predicate matching the keys that would skew a shuffle, or ``None`` if there are none."""
    # Cast so that the predicate is consistent on both sides of a join, even if their key types differ.
    key_hash = xxhash64(
        *[col(field.name).try_cast(field.dataType) for field in keys_df.schema]
    )
    min_share = max(
        _MIN_HOT_KEY_SHARE, 0.5 / get_shuffle_partitions(keys_df.sparkSession)
    )
    hot_hashes = [
        row.value
        for row in approx_frequent_values(keys_df, key_hash, min_share).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _salt_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Return a hash that varies among the rows of one key and, unlike a random salt, is stable across task retries.

    It hashes the first non-key bigint column, which is usually the row ID, and the partition ID, which
    distinguishes duplicate rows.
    """
    id_cols = [
        name
        for name, data_type in df.dtypes
        if data_type == "bigint" and name not in on
    ]
    return F.hash(spark_partition_id(), *id_cols[:1])
