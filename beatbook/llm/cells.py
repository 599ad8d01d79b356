"""Co-locate potentially similar sets in blocks of bounded size, without enumerating candidate pairs.

A *cell* is a group of candidate sets that must be compared. Small cells share a block. An oversized cell, such as
a large cluster of near-duplicates, is split into parts and compared in two passes:

1. Each part is compared with the cell's representative (``host``), the member most likely to match the others.
   This takes linear time and usually resolves nearly all members.
2. The unresolved members are compared with every part, so no pair that could affect the result is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from beatbook.llm.arrays import group_batches_by_key
from beatbook.llm.packing import bucket_count
from beatbook.operators.joins import join_lookup
from beatbook.runtime.scratch import ScratchSpace

BLOCK_TOKENS = 1 << 18

# Takes one block of sets and compares each query set (flagged by ``asks``) with all the other sets in the block.
BlockComparator = Callable[[pa.RecordBatch], Iterable[Mapping[str, np.ndarray]]]


class CandidateGroups:
    """Candidate groups (cells) defined by the ``cell, digest`` rows of ``members``.

    ``sets`` has one row per ``digest``, with its ``tokens``. A cell's representative is the member with the lowest
    ``precedence``, an expression evaluated on ``sets``.
    """

    def __init__(
        self,
        members: DataFrame,
        sets: DataFrame,
        precedence: Column,
        scratch: ScratchSpace,
        block_tokens: int,
    ):
        self._scratch = scratch
        self._block_tokens = block_tokens
        set_metadata = sets.select(
            "digest", precedence.alias("precedence"), size("tokens").alias("weight")
        )
        self._seats = scratch.materialise(
            members.repartition("digest").distinct().join(set_metadata, "digest")
        )
        representative = min_by("digest", struct("precedence", "digest")).alias("host")
        cells = self._seats.groupBy("cell").agg(
            self._parts().alias("parts"), representative
        )
        self._crowded = scratch.materialise(cells.filter("parts > 1"))

    def crowded_members(self) -> DataFrame:
        """Return ``cell, digest, weight, parts`` for each member of an oversized cell."""
        return join_lookup(
            self._seats.drop("precedence"), self._crowded.drop("host"), ["cell"]
        )

    def first_sitting(
        self, sets: DataFrame, compare: BlockComparator, schema: str
    ) -> DataFrame:
        """Run the first pass, comparing members within each small cell and each part of an oversized cell.

        An oversized cell's representative is replicated to all of its parts.
        """
        members = join_lookup(
            self._seats.drop("precedence"), self._crowded, ["cell"], "left"
        ).fillna({"parts": 1})
        assignments = members.withColumn(
            "part", _assign_or_replicate("parts", col("digest") == col("host"))
        )
        return self._meet(
            assignments.withColumns({"turn": lit(0), "asks": lit(True)}),
            sets,
            compare,
            schema,
        )

    def second_sitting(
        self,
        unresolved: DataFrame,
        sets: DataFrame,
        compare: BlockComparator,
        schema: str,
    ) -> DataFrame:
        """Run the second pass, comparing the unresolved :meth:`crowded_members` with all members of their cells."""
        unresolved = self._scratch.materialise(
            unresolved.select("cell", "digest", "weight", "parts")
        )
        query_part_counts = self._scratch.materialise(
            unresolved.groupBy("cell").agg(self._parts().alias("turns"))
        )
        queries = unresolved.withColumn("asks", lit(True))
        candidates = self.crowded_members().withColumn("asks", lit(False))
        assignments = (
            join_lookup(queries.unionByName(candidates), query_part_counts, ["cell"])
            .withColumn("part", _assign_or_replicate("parts", col("asks")))
            .withColumn("turn", _assign_or_replicate("turns", ~col("asks")))
        )
        return self._meet(assignments, sets, compare, schema)

    def _parts(self) -> Column:
        return ceil(F.sum("weight") / self._block_tokens)

    def _meet(
        self,
        assignments: DataFrame,
        sets: DataFrame,
        compare: BlockComparator,
        schema: str,
    ) -> DataFrame:
        def compare_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in group_batches_by_key(batches, "block"):
                yield from map(pa.record_batch, compare(pa.concat_batches(list(block))))

        total_tokens = assignments.agg(F.sum("weight")).first()[0] or 0
        num_blocks = bucket_count(sets.sparkSession, total_tokens, self._block_tokens)
        block = pmod(xxhash64("cell", "part", "turn"), lit(num_blocks)).alias("block")
        block_members = (
            assignments.repartition("digest")
            .groupBy("digest", block)
            .agg(F.max("asks").alias("asks"))
        )
        partitioned_sets = (
            block_members.join(sets, "digest")
            .repartition("block")
            .sortWithinPartitions("block", "digest")
        )
        return self._scratch.materialise(
            partitioned_sets.mapInArrow(compare_blocks, schema)
        )


def _assign_or_replicate(count_column: str, replicate: Column) -> Column:
    """Hash each row to one of ``count_column`` buckets, or emit one row per bucket where ``replicate`` is true."""
    bucket = pmod(xxhash64("digest"), col(count_column))
    return explode(
        when(replicate, sequence(lit(0), col(count_column) - 1)).otherwise(
            array(bucket)
        )
    )
