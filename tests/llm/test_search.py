"""Test exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from railtide.llm import search
from railtide.llm.ball_tree import NO_SCORE, BallTree
from railtide.llm.search import quantize, top_k_search
from railtide.scratch import materialize
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import shuffled_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in sorted(queries.items()):
        scores = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
        )
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def search_tree(vectors, query_ids, k, floors=None):
    tree = BallTree.from_bytes(
        BallTree.build(np.arange(len(vectors)), vectors, leaf_rows=8).to_bytes()
    )
    return tree.search(
        query_ids,
        vectors[query_ids],
        np.full(len(query_ids), NO_SCORE) if floors is None else floors,
        k,
    )


@pytest.mark.parametrize(
    ("rows", "low", "high"),
    [(4, -9, 9), (9, -9, 9), (300, -1, 2), (300, 10**9, 10**9 + 3)],
)
def test_ball_tree_is_exact_with_ties_and_beyond_double_precision(rows, low, high):
    vectors = np.random.default_rng(rows).integers(low, high, (rows, 4))
    hits = search_tree(vectors, np.arange(rows), 3)
    vectors_by_id = dict(enumerate(vectors.tolist()))
    assert list(zip(hits.ids.ravel(), hits.scores.ravel())) == [
        row[2:] for row in brute_force_top_k(vectors_by_id, vectors_by_id, 3)
    ]


def test_bounds_and_shared_score_thresholds_prune_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-200, 200, (16, 16)), 128, axis=0) + rng.integers(
        -3, 4, (2048, 16)
    )
    query_ids = np.arange(0, 2048, 50)
    baseline = search_tree(vectors, query_ids, 5)
    with_thresholds = search_tree(vectors, query_ids, 5, floors=baseline.floors)
    assert (
        with_thresholds.scored < baseline.scored < 0.7 * len(query_ids) * len(vectors)
    )
    assert with_thresholds.scored < 0.2 * len(query_ids) * len(vectors)
    assert np.array_equal(with_thresholds.ids, baseline.ids)


def test_matches_brute_force_across_shard_batches(spark):
    rng = np.random.default_rng(1)
    valid = dict(enumerate(rng.normal(0, 0.3, (400, 6)).tolist()))
    valid |= dict.fromkeys(range(400, 600), valid[10]) | {
        600: [],
        610: [0.0] * 6,
        -20: [0.5, -0.001],
    }
    invalid = [
        (620, None),
        (630, [0.1, None]),
        (640, [math.nan]),
        (650, [-math.inf]),
        (660, [1e30]),
        (None, [1.0]),
    ]
    duplicates = [(5, valid[5]), (610, [-1.0] * 6)]
    df = make_df(spark, [*valid.items(), *invalid, *duplicates], SCHEMA)
    vectors = quantize(
        df.withColumns(
            dict.fromkeys(["vector", "score", "rank", "shard"], lit("extra"))
        )
    )
    queries = vectors.filter("vec_id % 10 = 0")
    result = top_k_search(
        queries, vectors, 5, shard_components=300, leaf_rows=8, block_components=150
    )

    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid.items()
    }
    assert collect_sorted(result) == list(
        brute_force_top_k(
            {key: quantized[key] for key in quantized if key % 10 == 0}, quantized, 5
        )
    )


def test_shuffles_only_hits_that_outrank_global_kth_hit_even_with_ties(
    spark, monkeypatch
):
    batch_shuffles = []

    def materialize_spy(df, purpose):
        if purpose == "best-hits":
            df.collect()
            batch_shuffles.append(shuffled_rows(df))
        return materialize(df, purpose)

    monkeypatch.setattr(search, "materialize", materialize_spy)
    vectors = quantize(
        spark.range(4000).selectExpr("id AS vec_id", "array(1.0, 0.5) AS embedding")
    )
    result = top_k_search(
        vectors.filter("vec_id = 7"), vectors, 5, shard_components=130
    )
    assert [row[2] for row in collect_sorted(result)] == [0, 1, 2, 3, 4]
    assert len(batch_shuffles) == 3 and all(
        len(row_counts) == 1 and row_counts[0] <= 45 for row_counts in batch_shuffles
    )


@pytest.mark.parametrize(
    ("extreme", "size"), [(0, 1), (127, 1), (128, 2), (-128, 1), (-129, 2), (2**31, 8)]
)
def test_ball_tree_uses_smallest_integer_dtype(extreme, size):
    tree = BallTree.build(np.arange(1), np.array([[0, extreme]]), leaf_rows=8)
    assert tree.vectors.itemsize == size and tree.vectors.tolist() == [[0, extreme]]


def test_fewer_rows_than_k_and_empty_input(spark):
    two_row_df, empty_df = (
        quantize(make_df(spark, rows, SCHEMA))
        for rows in ([(1, [1.0]), (2, [-0.5])], [])
    )
    assert collect_sorted(top_k_search(two_row_df, two_row_df, 5)) == [
        (1, 1, 2, -32768),
        (2, 1, 1, -32768),
    ]
    assert (
        top_k_search(two_row_df, empty_df, 5).count()
        == top_k_search(empty_df, two_row_df, 5).count()
        == 0
    )
