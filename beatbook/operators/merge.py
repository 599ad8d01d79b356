"""SQL UPDATE and MERGE semantics as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from beatbook.operators.joins import fits_broadcast, join_on
from beatbook.operators.sketches import split_by_bloom_filter

ACTION = "action"
IDENTICAL = "identical"
TO_REMOVE = "to_remove"
SIGN = "sign"

INSERTED = "inserted"
CHANGED = "changed"
UNCHANGED = "unchanged"
STALE = "stale"
REMOVED = "removed"
KEPT = "kept"


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Assign new values where the condition is true. As in SQL, every new value is computed from the old row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], newer_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by the ``newer_by`` columns.

    Uses an aggregation instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        expr(f"max_by({_struct_sql(value_cols)}, {_struct_sql(newer_by)}) AS newest")
    )
    return latest_df.select(*key_cols, "newest.*")


def find_new_rows(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    *,
    nullable: Collection[str] = (),
) -> DataFrame:
    """Return the source rows whose key is not in the target. ``nullable`` columns use null-safe equality."""
    return join_on(source, target.select(*on), on, "left_anti", nullable=nullable)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prune a large DataFrame with a Bloom filter on ``keys_df``, which should be materialised.

    All matching rows are kept, along with a few false positives. A small DataFrame is returned unfiltered.
    """
    return (
        df
        if fits_broadcast(df)
        else split_by_bloom_filter(df, keys_df, keys_df.count())[0]
    )


def compute_merge_outcomes(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    *,
    nullable: Collection[str] = (),
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Return each source row as it would appear in the target after an upsert, with its merge ``action``.

    A row with a new key is ``inserted``. If the target row is newer by the ``newer_by`` columns, the source row
    is ``stale``. Otherwise it is ``changed``, or ``unchanged`` if it differs at most in ``newer_by``. Source nulls
    overwrite target values; columns missing from the source keep the target's value. ``identical`` flags rows
    that already match the target in every column. If the source has a ``to_remove`` column, the rows that it
    flags are ``removed``, or omitted if they are not in the target.

    The target's compared columns are shuffled only as a 64-bit hash, which avoids shuffling wide rows. A small
    enough source is broadcast, and then only the matching target rows are shuffled.
    """
    compare_cols = [
        name for name in source.columns if name not in (*on, *newer_by, TO_REMOVE)
    ]
    delete_flag = TO_REMOVE if TO_REMOVE in source.columns else "false"
    # xxhash64 skips nulls, so pair each value with a null indicator.
    row_hash = f"xxhash64({', '.join(['0', *(f'`{name}`, `{name}` IS NULL' for name in compare_cols)])})"
    recency = _struct_sql(newer_by) if newer_by else "0"
    target_only_cols = [name for name in target.columns if name not in source.columns]

    source_keys_df = source.select(*on)
    if fits_broadcast(source_keys_df) and not fits_broadcast(target):
        target = join_on(
            target, source_keys_df, on, "left_semi", nullable=nullable
        ).select(*target.columns)

    existing_df = target.selectExpr(
        *on, *target_only_cols, f"{row_hash} AS _digest", f"{recency} AS _recency"
    )
    action_sql = f"""CASE WHEN _digest IS NULL THEN '{INSERTED}' WHEN _recency > {recency} THEN '{STALE}'
        WHEN {delete_flag} THEN '{REMOVED}' WHEN _digest = {row_hash} THEN '{UNCHANGED}' ELSE '{CHANGED}' END AS {ACTION}"""
    identical_sql = f"NOT {delete_flag} AND _digest <=> {row_hash} AND _recency <=> {recency} AS {IDENTICAL}"
    joined_df = join_on(source, existing_df, on, "left", nullable=nullable).filter(
        f"_digest IS NOT NULL OR NOT {delete_flag}"
    )
    return joined_df.selectExpr(*target.columns, action_sql, identical_sql)


def net_changes(changes_df: DataFrame) -> DataFrame:
    """Sum ``sign`` per distinct row and drop rows that net to zero. ``sign`` is -1 for a delete and 1 for an insert."""
    columns = [name for name in changes_df.columns if name != SIGN]
    return (
        changes_df.groupBy(*columns).agg(F.sum(SIGN).alias(SIGN)).filter(col(SIGN) != 0)
    )


def count_merge_actions(outcomes_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count a merge's ``inserted``, ``updated`` (including no-op updates), ``stale`` and ``removed`` rows."""
    return outcomes_df.groupBy(*group_cols).agg(
        expr(f"count_if({ACTION} = '{INSERTED}') AS inserted"),
        expr(f"count_if({ACTION} IN ('{CHANGED}', '{UNCHANGED}')) AS updated"),
        expr(f"count_if({ACTION} = '{STALE}') AS stale"),
        expr(f"count_if({ACTION} = '{REMOVED}') AS removed"),
    )


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'`{name}`' for name in columns)})"
