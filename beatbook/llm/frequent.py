"""Collect the most frequent tokens of a corpus into a bounded lookup table that fits in every task's memory."""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from beatbook.llm.arrays import argsort_hashes, is_run_start
from beatbook.llm.packing import Records
from beatbook.runtime.scratch import ScratchSpace

# At 16 bytes per entry, this caps the data collected to the driver and sent to tasks at 8 MiB.
MAX_FREQUENT_TOKENS = 1 << 19

_PREFILTER_BITS = 22


class TokenTable:
    """A lookup table from distinct 64-bit token hashes to positive values."""

    def __init__(self, tokens: np.ndarray, values: np.ndarray):
        order = np.argsort(tokens)
        self.tokens = tokens[order]
        self.values = values[order]

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Look up the value of each token, returning 0 for tokens not in the table."""
        candidates = np.flatnonzero(self._sieve[_prefilter_slots(tokens)])
        indices = np.minimum(
            np.searchsorted(self.tokens, tokens[candidates]), len(self.tokens) - 1
        )
        result = np.zeros(len(tokens), self.values.dtype)
        result[candidates] = self.values[indices] * (
            self.tokens[indices] == tokens[candidates]
        )
        return result

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[_prefilter_slots(self.tokens)] = True
        return prefilter


def find_frequent_tokens(
    counts: DataFrame, min_count: int, scratch: ScratchSpace
) -> TokenTable:
    """Aggregate ``token, count`` rows and return the tokens whose total is at least ``min_count``.

    If more than ``MAX_FREQUENT_TOKENS`` qualify, the threshold is doubled until they fit. An omitted token therefore
    has at most ``min_count`` occurrences or a ``2 / MAX_FREQUENT_TOKENS`` share of the total, whichever is greater.
    """
    totals_df = (
        counts.groupBy("token")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
    totals_df = scratch.materialise(totals_df.withColumn("level", floor(log2("count"))))
    histogram = sorted(totals_df.groupBy("level").count().collect(), reverse=True)
    within_limit = (
        np.cumsum([num_tokens for _, num_tokens in histogram]) <= MAX_FREQUENT_TOKENS
    )
    frequent_df = totals_df.filter(
        col("level").isin([level for level, _ in histogram[: within_limit.sum()]])
    )
    table = frequent_df.select("token", "count").toArrow()
    return TokenTable(
        table["token"].to_numpy().view(np.uint64), table["count"].to_numpy()
    )


def summed(counts: Records) -> Records:
    """Group records by ``token`` and sum ``count``."""
    order = argsort_hashes(counts["token"])
    run_starts = np.flatnonzero(is_run_start(counts["token"][order]))
    return {
        "token": counts["token"][order[run_starts]],
        "count": np.add.reduceat(counts["count"][order], run_starts),
    }


def _prefilter_slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
