"""Sorting, top-k ranking and period-over-period comparison for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, lag, row_number


def sort_order(sort_keys: Sequence[str]) -> list[Column]:
    """Build sort expressions from column names, where ``-name`` means descending. Null sorts as the largest value."""
    return [
        desc_nulls_first(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in sort_keys
    ]


def sort_report(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort rows by :func:`sort_order`."""
    return df.orderBy(*sort_order(sort_keys))


def top_k(df: DataFrame, sort_keys: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``sort_keys``. Each task keeps only its own top ``k``, avoiding a global sort."""
    return sort_report(df, sort_keys).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank_col``.

    Spark also applies the limit in each task before the shuffle, so a large group does not cause skew.
    """
    ranked_df = df.withColumn(
        rank_col,
        row_number().over(
            Window.partitionBy(*group_cols).orderBy(*sort_order(sort_keys))
        ),
    )
    return ranked_df.filter(col(rank_col) <= k)


def with_period_change(
    totals_df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    measure_col: str,
    change_col: str,
) -> DataFrame:
    """Add each group's ``previous_<period_col>``, and the change in ``measure_col`` since then as ``change_col``.

    ``totals_df`` has one row per group and period. Missing periods are skipped, not treated as zero.
    """
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    return totals_df.withColumns(
        {
            f"previous_{period_col}": lag(period_col).over(window),
            change_col: col(measure_col) - lag(measure_col).over(window),
        }
    )
