"""Connected components of a distributed edge list, using partition-aware star contraction (Park et al., 2016).

Every node is hashed to a home partition. In each iteration, a partition runs union-find over its own nodes' edges and
replaces each resulting set with a two-level tree: nodes point to a leader with the same home partition, and leaders
point to the set's lowest-ranked node. This keeps even the largest component distributed across all partitions, and
halves the length of chains on every iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, pmod, struct

from railtide.llm.arrays import mix64
from railtide.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``root`` for every node in the edge list ``(a, b)``. Connected nodes share the same root."""
    edges = materialize(edges.select("a", "b"), "edges")
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // edges_per_task + 1,
    )

    def make_directed_edge(src: str, dst: str) -> Column:
        return struct(col(src).alias("own"), col(dst).alias("other"))

    while True:
        directed_edges = edges.select(
            inline(array(make_directed_edge("a", "b"), make_directed_edge("b", "a")))
        )
        directed_edges = directed_edges.withColumns(
            {
                f"{end}_home": pmod(F.hash(end), num_partitions)
                for end in ("own", "other")
            }
        )
        contracted = directed_edges.repartitionById(
            num_partitions, "own_home"
        ).mapInArrow(
            partial(_contract_partition, homes=num_partitions),
            "a long, b long, root long, at_home boolean, settled boolean",
        )
        trees = materialize(contracted, "trees")
        if trees.filter(~col("settled")).isEmpty():
            return trees.filter("at_home").select(col("a").alias("node"), "root")
        edges = trees.filter(col("at_home") | (col("a") != col("b")))


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each ``left``/``right`` pair and return the new roots. A root is its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_partition(
    batches: Iterator[pa.RecordBatch], homes: int
) -> Iterator[pa.RecordBatch]:
    """Run one contraction step on a partition, emitting an edge from each node it references to its new parent."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["own"], edges["other"]])
    # Rank nodes by hash so that the order of ids along a chain cannot slow convergence.
    _, first_indices, ranks = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    partition_ids = np.concatenate([edges["own_home"], edges["other_home"]])[
        first_indices
    ]
    src, dst = np.divmod(
        np.unique(ranks[: len(edges)] * len(nodes) + ranks[len(edges) :]), len(nodes)
    )

    node_indices = np.arange(len(nodes))
    roots = merge_sets(node_indices, src, dst)
    _, leaders, group_ids = np.unique(
        roots * homes + partition_ids, return_index=True, return_inverse=True
    )
    parents = np.where(leaders[group_ids] == node_indices, roots, leaders[group_ids])
    yield pa.record_batch(
        {
            "a": nodes,
            "b": nodes[parents],
            "root": nodes[roots],
            "at_home": partition_ids == partition_ids[src[0]],
            "settled": np.full(
                len(nodes),
                _is_two_level(src, dst, partition_ids[src] == partition_ids[dst]),
            ),
        }
    )


def _is_two_level(src: np.ndarray, dst: np.ndarray, same_partition: np.ndarray) -> bool:
    """Check that no node has multiple parents and that every internal node has local children and a remote parent.

    Once this holds in all partitions, the algorithm has converged: each partition has the final root of its own nodes.
    """
    is_parent_edge = dst < src
    is_child_edge = dst > src
    is_internal = np.isin(src, np.intersect1d(src[is_parent_edge], src[is_child_edge]))
    is_misplaced = is_internal & (
        (is_parent_edge & same_partition) | (is_child_edge & ~same_partition)
    )
    return (
        len(np.unique(src[is_parent_edge])) == is_parent_edge.sum()
        and not is_misplaced.any()
    )
