"""Deterministic pseudo-random sampling.

Each value is a hash of the row's key columns. Unlike ``rand()``, it is stable across runs, repartitioning and
task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    substring,
    when,
)


def seeded_hash(seed: int, salt: str, key_cols: Sequence[str]) -> Column:
    """Return an integer below 2**32 from the first eight hex digits of the MD5 of ``seed|salt|key_cols...``."""
    hash_input = concat_ws(
        "|", lit(f"{seed}|{salt}"), *[col(name).cast("string") for name in key_cols]
    )
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("bigint")


def uniform_int(hash_value: Column, min_value: int, max_value: int) -> Column:
    """Map a hash to an integer between ``min_value`` and ``max_value``, inclusive."""
    return (hash_value % (max_value - min_value + 1) + min_value).cast("int")


def weighted_choice(hash_value: Column, weights: Mapping[str, int]) -> Column:
    """Map a hash to a key of ``weights``, with probability proportional to its weight."""
    bucket = hash_value % sum(weights.values())
    return coalesce(
        *[
            when(bucket < upper_bound, value)
            for value, upper_bound in zip(weights, accumulate(weights.values()))
        ]
    )
