"""Exact k-means over integer vectors, using the n-simplex projection to prune most distance computations.

Each vector is projected once, and its projection (apex) is materialized with it for reuse across iterations. Each
iteration scans that table, computes per-cluster partial sums map-side and shuffles only those sums, so skewed cluster
sizes are safe. Nothing larger than the centroids is collected to the driver or sent to executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    floor,
    lit,
    posexplode,
    sha2,
    transform,
)

from railtide.llm.simplex import NearestCentroids, SimplexProjection
from railtide.schemas import require_columns
from railtide.scratch import materialize
from railtide.session import create_literal_df

DEFAULT_NUM_CLUSTERS = 16
DEFAULT_NUM_ITERATIONS = 3
DEFAULT_NUM_PIVOTS = 12

# Keeps the squared distance between any two vectors below 2 ** 63.
_MAX_SQUARED_NORM = 2e18
_MAX_BOUNDS_PER_CHUNK = 1 << 20
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class Clustering:
    """Materialized assignments (``vec_id``, ``cluster``, squared ``distance``) and per-cluster centroids and inertias."""

    assignments: DataFrame
    centroids: list[list[int]]
    inertias: list[int]


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    Vectors are dropped if they are null, have the wrong dimension, contain a null or non-finite component, or are large
    enough for distances to overflow 64 bits. Null and duplicate ids are kept. Other columns are ignored.
    """
    require_columns(embeddings, ("vec_id", "embedding"), "the table of embeddings")
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # This also rejects invalid components: null makes the sum null, and NaN compares greater than any number.
    is_valid = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    return embeddings.filter((F.size("embedding") == dimensions) & is_valid).select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x).cast("int")).alias("vector"),
    )


def cluster_vectors(
    vectors: DataFrame,
    k: int = DEFAULT_NUM_CLUSTERS,
    num_iterations: int = DEFAULT_NUM_ITERATIONS,
    seed: int = 1,
    pivots: int = DEFAULT_NUM_PIVOTS,
) -> Clustering:
    """Run k-means on the output of ``quantize_embeddings``. The result matches brute force for any ``pivots``.

    Centroids 0, 1, ... are initialized to the ``k`` vectors (or all, if fewer) with the smallest SHA-256 of
    ``<seed>:<vec_id>``. Null ids sort last, and duplicate ids are ordered by vector. Each iteration assigns every
    vector to its nearest centroid, with ties going to the smaller cluster id, and updates each centroid to the floor of
    its cluster's mean. Empty clusters keep their centroid. A final assignment pass follows the last iteration. Duplicate
    rows are counted individually, and empty input produces no assignments or centroids.
    """
    if k < 1 or pivots < 1 or num_iterations < 0:
        raise ValueError("k and pivots must be at least 1, and rounds at least 0")
    sample_key = sha2(concat(lit(f"{seed}:"), "vec_id"), 256)
    initial_rows = (
        vectors.orderBy(sample_key.asc_nulls_last(), "vector").limit(k).collect()
    )
    if not initial_rows:
        return Clustering(
            create_literal_df(vectors.sparkSession, [], _ASSIGNMENT_SCHEMA), [], []
        )
    centroids = np.array([row.vector for row in initial_rows], np.int64)
    simplex = SimplexProjection.spanning(centroids, pivots)
    projected = materialize(_project_vectors(vectors, simplex), "apexes")
    for _ in range(num_iterations):
        centroids = _update_centroids(projected, simplex, centroids)
    assignments = materialize(
        _assign_clusters(projected, simplex, centroids), "cluster-assignments"
    )
    inertias = dict(
        assignments.groupBy("cluster")
        .agg(F.sum(col("distance").cast("decimal(38, 0)")))
        .collect()
    )
    return Clustering(
        assignments,
        centroids.tolist(),
        [int(inertias.get(cluster, 0)) for cluster in range(len(centroids))],
    )


def assign_vectors(
    vectors: DataFrame,
    centroids: Sequence[Sequence[int]],
    pivots: int = DEFAULT_NUM_PIVOTS,
) -> DataFrame:
    """Assign the output of ``quantize_embeddings`` to existing clusters in a single pass, without a shuffle.

    Returns each row's ``vec_id``, nearest ``cluster`` and squared ``distance``, with ties going to the smaller cluster
    id. Null vectors and vectors whose dimension differs from the centroids' are dropped. Null ids and duplicate rows
    are kept, other columns are ignored, and empty input produces empty output.
    """
    if not len(centroids) or pivots < 1:
        raise ValueError("there must be at least 1 centroid and 1 pivot")
    centroid_matrix = np.array(centroids, np.int64)
    simplex = SimplexProjection.spanning(centroid_matrix, pivots)
    return _assign_clusters(
        _project_vectors(
            vectors.filter(F.size("vector") == centroid_matrix.shape[1]), simplex
        ),
        simplex,
        centroid_matrix,
    )


def _project_vectors(vectors: DataFrame, simplex: SimplexProjection) -> DataFrame:
    @arrow_udf("array<double>")
    def project_batch(batch: pa.Array) -> pa.Array:
        return _matrix_to_lists(simplex.project(_lists_to_matrix(batch)))

    return vectors.select("vec_id", "vector", project_batch("vector").alias("apex"))


def _assign_clusters(
    projected: DataFrame, simplex: SimplexProjection, centroids: np.ndarray
) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, (cluster, distance, _) in _find_nearest_centroids(
            batches, simplex, centroids
        ):
            yield pa.record_batch(
                {
                    "vec_id": ids,
                    "cluster": cluster.astype(np.int32),
                    "distance": distance,
                }
            )

    return projected.mapInArrow(assign_partition, _ASSIGNMENT_SCHEMA)


def _update_centroids(
    projected: DataFrame, simplex: SimplexProjection, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(centroids), np.int64)
        sums = np.zeros_like(centroids)
        for _, vectors, nearest in _find_nearest_centroids(batches, simplex, centroids):
            sizes += np.bincount(nearest.cluster, minlength=len(centroids))
            np.add.at(sums, nearest.cluster, vectors)
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "size": sizes[non_empty],
                "sums": _matrix_to_lists(sums[non_empty]),
            }
        )

    totals = (
        projected.mapInArrow(
            compute_partial_sums, "cluster long, size long, sums array<long>"
        )
        .select("cluster", "size", posexplode("sums").alias("component", "part"))
        .groupBy("cluster", "component")
        .agg(F.sum("size"), F.sum(col("part").cast("decimal(38, 0)")))
    )
    new_centroids = centroids.copy()
    for cluster, component, size, total in totals.collect():
        new_centroids[cluster, component] = int(total) // size
    return new_centroids


def _find_nearest_centroids(
    batches: Iterator[pa.RecordBatch], simplex: SimplexProjection, centroids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, NearestCentroids]]:
    """Yield ids, vectors and nearest centroids in chunks, to limit the memory used by the distance bounds."""
    chunk_size = max(_MAX_BOUNDS_PER_CHUNK // len(centroids), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            vectors = _lists_to_matrix(chunk["vector"]).astype(np.int64)
            yield chunk["vec_id"], vectors, simplex.nearest(
                vectors, _lists_to_matrix(chunk["apex"]), centroids
            )


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
