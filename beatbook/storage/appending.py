"""Idempotent appends from a feed with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatbook.operators.merge import find_new_rows
from beatbook.storage.tables import CommitMetadata, Table


def get_id_bounds(df: DataFrame, key: str) -> tuple[int | None, int | None]:
    """Return the minimum and maximum ID. IDs increase over time, so filtering on this range skips most files."""
    return tuple(df.agg(F.min(key), F.max(key)).first())


def append_new_rows(
    table: Table,
    df: DataFrame,
    key: str,
    id_bounds: tuple[int | None, int | None] | None = None,
    notes: CommitMetadata | None = None,
) -> None:
    """Append the rows whose ``key`` is not already in the table. ``df`` must be unique on ``key``.

    Deduplicating against the table itself catches duplicates however late they arrive, and keeps no state on the
    executors. Pass the result of :func:`get_id_bounds` as ``id_bounds`` if it has already been computed.
    """
    current_version = table.require()
    if current_version.folders:
        existing_df = table.read(current_version).filter(
            col(key).between(*(id_bounds or get_id_bounds(df, key)))
        )
        df = find_new_rows(existing_df, df, [key])
    table.append(df, notes=notes)
