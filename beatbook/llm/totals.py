"""Aggregate token counts across shards and return to each shard the global totals for the tokens it reported."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from beatbook.llm.arrays import factorize_hashes, is_run_start
from beatbook.llm.frequent import TokenTable
from beatbook.llm.packing import Records, concatenate, exchange, rebatch, select

# A shard may have any number of rows.
COUNTS_SCHEMA = "shard bigint, token array<bigint>, count array<bigint>"

BUCKET_RECORDS = 1 << 19


def totals(
    counts: DataFrame, num_buckets: int, min_count: int, bits: int = 64
) -> DataFrame:
    """Replace each count with its token's total across all shards, dropping totals below ``min_count``.

    Input and output both use ``COUNTS_SCHEMA``. With fewer ``bits``, tokens are truncated as in
    :func:`truncate_hashes`, which reduces the shuffle size but makes each total an upper bound.
    """
    dropped_bits = np.uint64(64 - bits)

    def scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Records]]:
        rows = (
            _from_count_rows(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        )
        for records in rebatch(rows, BUCKET_RECORDS):
            yield records["token"] % np.uint64(num_buckets), {
                **records,
                "token": records["token"] >> dropped_bits,
            }

    def gather(batches: Iterator[Records]) -> Iterator[dict]:
        records = concatenate(batches)
        tokens = records["token"].astype(np.uint64) << dropped_bits
        codes = factorize_hashes(tokens)[1]
        sums = np.bincount(codes, records["count"])[codes]
        frequent_rows = np.flatnonzero(sums >= min_count)
        shard_order = frequent_rows[
            np.argsort(records["shard"][frequent_rows], kind="stable")
        ]
        yield to_count_rows(
            select(
                {"shard": records["shard"], "token": tokens, "count": sums}, shard_order
            )
        )

    return exchange(
        counts,
        {"shard": "i8", "token": f"u{bits // 8}", "count": "u4"},
        scatter,
        gather,
        COUNTS_SCHEMA,
    )


def truncate_hashes(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Keep the ``bits`` most significant bits of each token and zero the rest."""
    return tokens >> np.uint64(64 - bits) << np.uint64(64 - bits)


def to_count_rows(records: Records) -> dict:
    """Convert ``shard, token, count`` records to ``COUNTS_SCHEMA`` columns, with one row per run of the same shard."""
    run_starts = np.flatnonzero(is_run_start(records["shard"]))
    offsets = np.append(run_starts, len(records["shard"]))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, records[name].astype(np.int64))
        for name in ("token", "count")
    }
    return {"shard": records["shard"][run_starts], **list_columns}


def to_token_table(rows: pa.Table) -> TokenTable:
    """Build a token lookup table from one shard's ``COUNTS_SCHEMA`` rows."""
    records = _from_count_rows(rows)
    return TokenTable(records["token"], records["count"])


def _from_count_rows(rows: pa.RecordBatch | pa.Table) -> Records:
    tokens, counts = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("token", "count")
    )
    shards = np.repeat(
        rows["shard"].to_numpy(), pc.list_value_length(rows["token"]).to_numpy()
    )
    return {"shard": shards, "token": tokens.view(np.uint64), "count": counts}
