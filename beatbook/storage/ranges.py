"""Partition a table by ID range, so that a merge rewrites only the affected ranges."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile_approx, pmod, xxhash64

ID_RANGE = "id_range"

_ROWS_PER_RANGE = 4_000_000
_FEWEST_RANGES, _MOST_RANGES = 3, 4096
_MIN_RANGE_WIDTH = 4096


class IdRangePartitioner(NamedTuple):
    """Assigns ranges of ``width`` IDs round-robin to at most ``count`` partitions, however large or sparse the IDs."""

    width: int
    count: int

    @classmethod
    def suiting(cls, df: DataFrame, id_column: str) -> IdRangePartitioner:
        """Build a partitioner targeting a few million rows per range, using the IDs' interquartile range to ignore outliers."""
        row_count, quartiles = df.agg(
            F.count("*"), percentile_approx(id_column, [0.25, 0.75], 100)
        ).first()
        q1, q3 = quartiles or (0, 0)
        num_ranges = min(
            max(row_count // _ROWS_PER_RANGE, _FEWEST_RANGES), _MOST_RANGES
        )
        return cls(
            min(max(2 * (q3 - q1) // num_ranges, _MIN_RANGE_WIDTH), 2**62),
            max(2 * num_ranges, 256),
        )

    def of(self, key_columns: Sequence[str]) -> Column:
        """Return the partition expression for a key whose last column is the ID. The other columns hash to an offset."""
        *prefix_columns, id_column = key_columns
        offset = pmod(xxhash64(lit(0), *prefix_columns), lit(self.count))
        return pmod(
            expr(f"`{id_column}` DIV {self.width}") + offset, lit(self.count)
        ).cast("int")
