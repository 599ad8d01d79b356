"""Connected components by iterative randomised contraction.

In each iteration, every task runs union-find on a bounded chunk of the edges, and labels each local component
with the member that comes first in a random order. A node seen by several tasks links their components, and
those links are the edges of the next iteration. With edges grouped by endpoint, an iteration is expected to remove
at least a quarter of the nodes, so even a long chain needs only a logarithmic number of iterations (see
Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). In practice a few
are enough.

A task emits a node once regardless of its degree, so high-degree nodes cannot skew a shuffle. Each iteration is
checkpointed to shared storage, so losing an executor costs only part of one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.operators.joins import join_lookup
from beatbook.runtime.scratch import ScratchSpace, materialise

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, *, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` labels for an undirected graph whose edges are given as two bigint columns.

    A component's ID is one of its nodes. Nodes connected only to themselves or to null are omitted.
    """
    active_edges = edges.toDF("one", "other").filter("one != other")
    with ScratchSpace(edges.sparkSession) as scratch:
        label_stack = []
        for iteration in count():
            # Sort so that a retried task builds the same chunks and emits the same components. A chunk may be
            # twice the target size, so that uneven range partitions are still merged as a single chunk.
            sorted_edges = active_edges.sortWithinPartitions("one", "other")
            local_labels = sorted_edges.mapInArrow(
                _make_partition_merger(iteration, 2 * edges_per_task),
                "node bigint, merged bigint",
            )
            local_labels = scratch.materialise(
                local_labels.withColumn(
                    "component", F.min("merged").over(Window.partitionBy("node"))
                )
            )
            label_stack.append(local_labels.select("node", "component").distinct())
            active_edges = (
                local_labels.filter("component != merged")
                .selectExpr("component AS one", "merged AS other")
                .distinct()
            )
            num_edges = active_edges.count()
            if not num_edges:
                break
            active_edges = active_edges.repartitionByRange(
                math.ceil(num_edges / edges_per_task), "one", "other"
            )

        labels = label_stack.pop()
        while label_stack:
            final_labels = scratch.materialise(labels).toDF("component", "final")
            labels = join_lookup(label_stack.pop(), final_labels, ["component"], "left")
            labels = labels.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialise(labels)


def _make_partition_merger(
    seed: int, max_edges: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. It uses only NumPy and PyArrow, so executors do not need this package."""
    multiplier, offset = np.random.default_rng(seed).integers(
        1 << 64, size=2, dtype=np.uint64
    ) | np.uint64(1)

    def find_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [
                batch.column(col_index).to_numpy()
                for col_index in (0, 1)
                for batch in batches
            ]
        )
        # Every step of this hash is bijective, so distinct nodes never collide.
        hashes = (endpoints.view(np.uint64) + offset) * multiplier
        hashes = (hashes ^ (hashes >> np.uint64(32))) * multiplier
        _, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes, (src, dst) = endpoints[first_indices], ranks.reshape(2, -1)

        parent = np.arange(len(nodes))
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            is_unmerged = parent[src] != parent[dst]
            src = parent[src[is_unmerged]]
            dst = parent[dst[is_unmerged]]
        return pa.record_batch([nodes, nodes[parent]], names=["node", "merged"])

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, chunk_size = [], 0
        for batch in batches:
            chunk.append(batch)
            chunk_size += batch.num_rows
            if chunk_size >= max_edges:
                yield find_components(chunk)
                chunk, chunk_size = [], 0
        if chunk_size:
            yield find_components(chunk)

    return merge_partition
