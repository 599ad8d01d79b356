"""Single-pass, bounded-memory sketches: approximate frequent values and Bloom filters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

# Sketches are merged in two stages, so that no single task has to merge the sketches of all the others.
_SKETCH_MERGE_TASKS = 256

# A sketch that tracks n values has a count error below 3.5 / n of the total row count.
_SKETCH_CAPACITY_FACTOR = 16

# Each key sets three bits in one 64-bit word of the Bloom filter. At four keys per word, the false positive rate
# is about 1%. The filter is capped at 32 MB, beyond which the rate rises.
_KEYS_PER_WORD = 4
_WORDS_PER_BLOCK = 32
_MAX_BLOOM_BLOCKS = 1 << 17


def approx_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of all non-null values, as ``value, estimate``.

    The estimation error is less than a quarter of ``min_share`` times the non-null count. Only sketches are
    shuffled, never rows.
    """
    max_frequent_items = math.ceil(1 / min_share)
    max_items_tracked = max_frequent_items * _SKETCH_CAPACITY_FACTOR
    sketches = (
        df.select(value.alias("value"))
        .filter("value IS NOT NULL")
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            expr("count(*) AS total"),
        )
    )
    # Group by a constant so that an empty input, which has no sketch to combine, produces no row.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(total) AS total"),
    )
    return (
        merged.selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {2 * max_frequent_items})) AS (value, estimate)",
        )
        .filter(col("estimate") >= col("total") * min_share)
        .select("value", "estimate")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``keys_df`` and rows that definitely do not (null-safe).

    A Bloom filter of the keys is broadcast, so ``df`` is not shuffled and only the first output needs an exact join.
    ``key_count`` only sizes the filter and does not affect correctness. The keys are read once per output.
    """
    num_blocks = min(
        key_count // (_KEYS_PER_WORD * _WORDS_PER_BLOCK) + 1, _MAX_BLOOM_BLOCKS
    )
    key_hash = xxhash64(
        *[col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns]
    )
    position_cols = {
        "_block": expr(f"pmod(shiftright(_hash, 32), {num_blocks})"),
        "_word": expr(f"int(pmod(shiftright(_hash, 18), {_WORDS_PER_BLOCK}))"),
        "_bits": expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        ),
    }
    keys_df, hashed_df = (
        side.withColumn("_hash", key_hash).withColumns(position_cols)
        for side in (keys_df, df)
    )
    bloom_filter = (
        keys_df.groupBy("_block", "_word")
        .agg(expr("bit_or(_bits) AS _bits"))
        .groupBy("_block")
        .agg(expr("map_from_entries(collect_list((_word, _bits))) AS _used"))
        .selectExpr(
            "_block",
            f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), n -> nvl(_used[n], 0L)) AS _words",
        )
    )
    joined_df = hashed_df.join(broadcast(bloom_filter), "_block", "left")
    might_contain = expr("(_words[_word] & _bits) <=> _bits")
    return joined_df.filter(might_contain).select(*df.columns), joined_df.filter(
        ~might_contain
    ).select(*df.columns)
