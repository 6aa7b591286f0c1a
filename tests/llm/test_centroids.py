"""Test centroid clustering against brute-force k-means, and the distance bounds of the simplex projection."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from railtide.llm.centroids import assign_vectors, cluster_vectors, quantize_embeddings
from railtide.llm.simplex import SimplexProjection
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import sort_rows, get_executed_plan


def pairwise_squared_distances(vectors, centroids):
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_kmeans(rows, dimensions, scale=64, k=16, iterations=3):
    """Return (vec_id, cluster, distance) for every valid row, and the final centroids."""
    valid_rows = [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and len(vector) == dimensions
        and all(x is not None and abs(x) < 1e6 for x in vector)
    ]
    shuffled_rows = sorted(
        valid_rows,
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    vectors, centroids = (
        np.array([vector for _, vector in subset])
        for subset in (valid_rows, shuffled_rows[:k])
    )
    for _ in range(iterations):
        labels = pairwise_squared_distances(vectors, centroids).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = (
                vectors[labels == cluster].sum(axis=0) // (labels == cluster).sum()
            )
    distances = pairwise_squared_distances(vectors, centroids)
    assignments = zip(
        (vec_id for vec_id, _ in valid_rows),
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )
    return sort_rows(assignments), centroids.tolist()


def run_clustering(spark, rows, dimensions, **options):
    df = make_df(spark, rows, "vec_id long, embedding array<double>").repartition(3)
    conflicting_columns = dict.fromkeys(
        ("vector", "apex", "cluster", "distance", "size"), lit("extra")
    )
    return cluster_vectors(
        quantize_embeddings(df.withColumns(conflicting_columns), dimensions, 64),
        **options,
    )


@pytest.mark.parametrize("pivots", [1, 12])
def test_matches_brute_force_with_edge_cases_and_skew(spark, pivots):
    rng = np.random.default_rng(0)
    rows = list(enumerate(rng.normal(0, 0.03, (400, 6)).tolist())) + [
        (1000 + n, [0.5] * 6) for n in range(200)
    ]
    rows += [
        (None, [0.1] * 6),
        (7, [-0.2] * 6),
        rows[3],
        (2000, None),
        (2001, []),
        (2002, [0.1] * 7),
    ]
    rows += [
        (3000 + n, [x] + [0.0] * 5)
        for n, x in enumerate([None, math.nan, math.inf, -math.inf, 1e30, 9e5])
    ]
    clustering = run_clustering(spark, rows, 6, pivots=pivots)
    assignments, centroids = brute_force_kmeans(rows, 6)
    assert (collect_sorted(clustering.assignments), clustering.centroids) == (
        assignments,
        centroids,
    )
    assert clustering.inertias == [
        sum(distance for _, label, distance in assignments if label == cluster)
        for cluster in range(16)
    ]


def test_assigns_identical_vectors_to_first_centroid(spark):
    clustering = run_clustering(
        spark, [(vec_id, [-0.01, 1.0]) for vec_id in range(3)], 2
    )
    assert collect_sorted(clustering.assignments) == [
        (vec_id, 0, 0) for vec_id in range(3)
    ]
    assert clustering.centroids == [[-1, 64]] * 3


def test_returns_empty_result_without_valid_rows(spark):
    clustering = run_clustering(spark, [(1, None)], 2)
    assert clustering.assignments.columns == ["vec_id", "cluster", "distance"]
    assert clustering.assignments.isEmpty() and clustering.centroids == []


def test_assigns_new_vectors_to_existing_centroids_without_shuffle(spark):
    rng = np.random.default_rng(2)
    centroids = rng.integers(-2, 3, (20, 4))
    vectors = rng.integers(-3, 4, (300, 4))
    ids = [None, 5, *range(298)]
    distances = pairwise_squared_distances(vectors, centroids)
    rows = [*zip(ids, vectors.tolist()), (900, None), (901, [1, 2])]
    df = make_df(spark, rows, "vec_id long, vector array<int>").withColumn(
        "apex", lit("extra")
    )
    assignments = assign_vectors(df, centroids.tolist(), pivots=3)
    assert collect_sorted(assignments) == sort_rows(
        zip(ids, distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist())
    )
    assert "Exchange" not in get_executed_plan(assignments)
    assert assign_vectors(df.filter("vec_id = 900"), centroids.tolist()).isEmpty()
    with pytest.raises(ValueError, match="at least 1 centroid"):
        assign_vectors(df, [])


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 20),
    st.integers(1, 16),
    st.sampled_from([2, 100, 10**8]),
)
def test_distance_bounds_hold_and_preserve_tie_breaking(
    seed, dimensions, pivots, magnitude
):
    rng = np.random.default_rng(seed)
    axis_scales = np.maximum(magnitude // 10 ** rng.integers(0, 4, dimensions), 2)
    vectors = rng.integers(-axis_scales, axis_scales, (60, dimensions)) // rng.choice(
        [1, 1, magnitude], (60, 1)
    )
    simplex = SimplexProjection.spanning(vectors[:16], pivots)
    centroids = vectors[10:26]
    lower, upper = simplex.bounds(simplex.project(vectors), simplex.project(centroids))
    exact = pairwise_squared_distances(vectors, centroids)
    assert (lower <= exact).all() and (exact <= upper).all()
    nearest = simplex.nearest(vectors, simplex.project(vectors), centroids)
    assert (nearest.cluster == exact.argmin(axis=1)).all() and (
        nearest.distance == exact.min(axis=1)
    ).all()


def test_prunes_most_comparisons_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (16, 64))
    vectors = centroids[rng.integers(0, 16, 2000)] + rng.integers(-15, 15, (2000, 64))
    simplex = SimplexProjection.spanning(vectors[:16], 12)
    assert simplex.nearest(
        vectors, simplex.project(vectors), centroids
    ).comparisons < 0.2 * 16 * len(vectors)
