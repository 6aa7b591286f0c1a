"""Exact top-k inner product search using branch and bound over one ball tree per shard.

Vectors are hash-partitioned into shards by id, so frequent values cannot cause skew. The trees are materialized once
and never shuffled: queries are broadcast one bounded block at a time, and each block searches the shards in rounds of
increasing size. After each round, a query's current kth hit becomes the pruning threshold for all shards in the next
round, so they return only hits that can still enter the top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from railtide.llm.arrays import downcast_integers, flatten_lists
from railtide.llm.ball_tree import NO_SCORE, BallTree
from railtide.operators.ordering import top_n_per_group
from railtide.schemas import require_columns
from railtide.scratch import materialize
from railtide.session import create_literal_df, repartition_for_fanout

SHARD_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 22
LEAF_ROWS = 128

_WAVE_GROWTH_FACTOR = 8
_QUERIES_PER_CHUNK = 8192

_MAX_SQUARED_NORM = 9e18
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return a materialized table of ``vec_id`` and ``vector``, mapping each x in ``embedding`` to floor(scale * x).

    Drops rows with a null id, null vectors, vectors with a null or non-finite component, and vectors large enough for
    their scores to overflow 64 bits. Rows are deduplicated by id, keeping the greatest vector. Other columns are
    ignored.
    """
    require_columns(embeddings, ("vec_id", "embedding"), "the table of embeddings")
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes the sum null, and NaN compares as larger than any number.
    is_valid = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    quantized_df = embeddings.filter(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return materialize(
        quantized_df.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
    leaf_rows: int = LEAF_ROWS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` highest inner products per query.

    Both tables must be in the format returned by ``quantize``. The row with the query's own id is excluded, and ties
    are broken by the smaller ``vec_id``. Shorter and empty vectors are zero-padded. The result is empty if either table
    is empty. A shard holds about ``shard_components`` vector components, and a query block about ``block_components``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_vectors, width = vectors.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    n_shards = n_vectors // max(shard_components // width, 1) + 1
    n_blocks = queries.count() // max(block_components // width, 1) + 1

    def build_tree(rows: pa.Table) -> pa.Table:
        tree = BallTree.build(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows, width), leaf_rows
        )
        return pa.table({"shard": rows["shard"][:1], "tree": [tree.to_bytes()]})

    sharded_df = repartition_for_fanout(
        vectors.select("vec_id", "vector", _hash_partition_id(n_shards).alias("shard")),
        "shard",
    )
    trees = materialize(
        sharded_df.groupBy("shard").applyInArrow(build_tree, "shard long, tree binary"),
        "ball-trees",
    )
    query_df = queries.select("vec_id", F.slice("vector", 1, width).alias("vector"))
    query_blocks = (
        _QueryBlock.of(
            query_df.filter(_hash_partition_id(n_blocks) == block_id).toArrow(), width
        )
        for block_id in range(n_blocks)
    )
    block_results = (
        _search_shards(block, trees, n_shards, k) for block in query_blocks
    )
    return reduce(DataFrame.union, block_results).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class _QueryBlock:
    """Queries sorted by ``ids``, with the score (``floors``) and id (``floor_ids``) of each one's current kth hit."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    floor_ids: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> _QueryBlock:
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        return cls(
            ids,
            downcast_integers(_to_padded_matrix(rows, width)),
            np.full(len(ids), NO_SCORE),
            np.zeros_like(ids),
        )

    def raise_floors(self, kth_hits: pa.Table) -> None:
        indices = np.searchsorted(self.ids, kth_hits["query_id"].to_numpy())
        self.floors[indices], self.floor_ids[indices] = (
            kth_hits["score"].to_numpy(),
            kth_hits["vec_id"].to_numpy(),
        )

    def search(self, tree: BallTree, k: int) -> Iterator[pa.RecordBatch]:
        """Yield the hits in one tree that outrank their query's current kth hit."""
        for start in range(0, len(self.ids), _QUERIES_PER_CHUNK):
            chunk = slice(start, start + _QUERIES_PER_CHUNK)
            hits = tree.search(
                self.ids[chunk], self.vectors[chunk], self.floors[chunk], k
            )
            outranks_kth = (hits.scores > self.floors[chunk, None]) | (
                hits.ids < self.floor_ids[chunk, None]
            )
            hit_indices = np.nonzero(outranks_kth & (hits.scores != NO_SCORE))
            query_ids = self.ids[chunk][hit_indices[0]]
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "vec_id": hits.ids[hit_indices],
                    "score": hits.scores[hit_indices],
                }
            )


def _search_shards(
    block: _QueryBlock, trees: DataFrame, n_shards: int, k: int
) -> DataFrame:
    """Search all shards for one query block and return its materialized, ranked hits."""
    top_hits = create_literal_df(trees.sparkSession, [], f"{_HIT_SCHEMA}, rank int")
    start, end = 0, 1
    while start < n_shards:
        if start:
            block.raise_floors(top_hits.filter(col("rank") == k).toArrow())
        broadcast_block = trees.sparkSession.sparkContext.broadcast(block)
        round_trees = trees.filter(col("shard").between(start, end - 1))
        hits = round_trees.mapInArrow(
            partial(_search_trees, visitors=broadcast_block, k=k), _HIT_SCHEMA
        ).union(top_hits.drop("rank"))
        top_hits = materialize(
            top_n_per_group(hits, ["query_id"], [desc("score"), asc("vec_id")], k),
            "best-hits",
        )
        broadcast_block.destroy()
        start, end = end, end * _WAVE_GROWTH_FACTOR
    return top_hits


def _search_trees(
    batches: Iterator[pa.RecordBatch], visitors: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree in batch["tree"]:
            yield from visitors.value.search(BallTree.from_bytes(tree.as_py()), k)


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), n_partitions)


def _to_padded_matrix(rows: pa.Table, width: int) -> np.ndarray:
    """Zero-pad or truncate the vectors to ``width``. Truncated components would only be multiplied by zero."""
    values, offsets = flatten_lists(rows["vector"].combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(rows), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
