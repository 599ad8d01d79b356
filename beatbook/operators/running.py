"""Running aggregates over skewed keys that may have too many rows for one task.

A plain window sends all rows of a key to one task. Here each key's rows are split into slices, such as days. Each
slice is pre-aggregated, the partial aggregates are accumulated per key, and the result seeds each slice's window.
A task needs to hold at most one slice of one key, or one row per slice of one key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, spark_partition_id, struct

from beatbook.runtime.scratch import materialise


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``key`` and sorted by ``order``. ``slice_by`` must be non-decreasing in that order."""

    key: Sequence[str]
    order: Sequence[str]
    slice_by: Column

    @classmethod
    def over_ranges(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> tuple[SlicedWindow, DataFrame]:
        """Return a window sliced by range partition, and ``df`` with its slice ids, for data with no time buckets.

        Spark samples the rows to choose even ranges. The result is materialised to keep the boundaries stable.
        """
        partitioned_df = df.repartitionByRange(*key, *order).withColumn(
            "_range", spark_partition_id()
        )
        return cls(key, order, col("_range")), materialise(partitioned_df)

    def running_sum(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the sum of ``value`` up to and including each row."""
        return self._accumulate(df, F.sum, value, output_col, Window.currentRow)

    def running_max(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the maximum non-null ``value`` up to and including each row."""
        return self._accumulate(df, F.max, value, output_col, Window.currentRow)

    def previous(
        self, df: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a struct of the previous row's ordering columns and ``columns``, or null for a key's first row."""
        return self._accumulate(
            df, F.max, struct(*self.order, *columns), output_col, -1
        )

    def changes(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Keep each key's first row and the rows whose ``columns`` differ from the previous row (null-safe)."""
        has_changed = " OR ".join(
            f"NOT `{name}` <=> _before.`{name}`" for name in columns
        )
        return (
            self.previous(df, columns, "_before")
            .filter(f"_before IS NULL OR {has_changed}")
            .drop("_before")
        )

    def _accumulate(
        self,
        df: DataFrame,
        agg_func: Callable[[str], Column],
        value: Column,
        output_col: str,
        frame_end: int,
    ) -> DataFrame:
        sliced = df.withColumns(
            {"_slice": self.slice_by, output_col: value, "_is_row": lit(True)}
        )
        prior_slices_window = (
            Window.partitionBy(*self.key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seeds = (
            sliced.groupBy(*self.key, "_slice")
            .agg(agg_func(output_col).alias(output_col))
            .withColumns(
                {
                    output_col: agg_func(output_col).over(prior_slices_window),
                    "_is_row": lit(False),
                }
            )
            .filter(isnotnull(output_col))
        )
        slice_window = (
            Window.partitionBy(*self.key, "_slice")
            .orderBy("_is_row", *self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        seeded = sliced.unionByName(seeds, allowMissingColumns=True)
        return (
            seeded.withColumn(output_col, agg_func(output_col).over(slice_window))
            .filter("_is_row")
            .drop("_slice", "_is_row")
        )
