"""A ball tree of integer vectors for exact maximum inner product search (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

from railtide.llm.arrays import downcast_integers

NO_SCORE = np.iinfo(np.int64).min

# Relative tolerance added to upper bounds so that rounding error never prunes a tie.
_BOUND_TOLERANCE = 1e-9
_MAX_EXACT_DOUBLE = 2.0**52


@dataclass(frozen=True)
class BallTree:
    """Array-backed ball tree. Node n covers rows ``spans[n]`` and, unless it is a leaf, has children 2n + 1 and 2n + 2."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> BallTree:
        """Build a tree by splitting each node at the median along the axis between two distant points.

        Median splits keep the tree balanced even when vectors are duplicated.
        """
        points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        num_internal_nodes = (
            1 << ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()
        ) - 1
        spans, centres, radii = [(0, len(ids))], [], []
        for node in range(2 * num_internal_nodes + 1):
            start, end = spans[node]
            node_points = points[order[start:end]]
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[node], axis=1)
            radii.append(distances.max())
            if node < num_internal_nodes:
                pivot_a = node_points[distances.argmax()]
                pivot_b = node_points[
                    np.linalg.norm(node_points - pivot_a, axis=1).argmax()
                ]
                order[start:end] = order[start:end][
                    np.argsort(node_points @ (pivot_a - pivot_b))
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order],
            downcast_integers(vectors[order]),
            np.array(spans),
            np.array(centres),
            np.array(radii),
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        return cls(**np.load(io.BytesIO(data)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
    ) -> TopKHits:
        """Return each query's top ``k`` rows that meet its minimum score in ``floors``, excluding self-matches by id.

        Nodes are visited best-first by their highest upper bound. A node is pruned for any query whose bound is below
        its minimum score or its current kth score.
        """
        hits = TopKHits(floors, k)
        points = queries.astype(np.float64)
        query_norms = np.linalg.norm(points, axis=1)
        norm_bounds = np.linalg.norm(self.centres, axis=1) + self.radii
        query_matrix = (
            points
            if query_norms.max() * norm_bounds[0] < _MAX_EXACT_DOUBLE
            else queries.astype(np.int64)
        )

        frontier = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while frontier:
            _, node, active_queries, bounds = heapq.heappop(frontier)
            active_queries = active_queries[bounds >= hits.floors[active_queries]]
            if not len(active_queries):
                continue
            if 2 * node + 1 < len(self.spans):
                for child in (2 * node + 1, 2 * node + 2):
                    radius = self.radii[child] + _BOUND_TOLERANCE * norm_bounds[child]
                    bounds = (
                        points[active_queries] @ self.centres[child]
                        + query_norms[active_queries] * radius
                    )
                    heapq.heappush(
                        frontier, (-bounds.max(), child, active_queries, bounds)
                    )
            else:
                leaf = slice(*self.spans[node])
                scores = (
                    query_matrix[active_queries]
                    @ self.vectors[leaf].T.astype(query_matrix.dtype)
                ).astype(np.int64)
                scores[query_ids[active_queries, None] == self.ids[leaf]] = NO_SCORE
                hits.offer(active_queries, self.ids[leaf], scores)
        return hits


class TopKHits:
    """Running top-k ``ids`` and ``scores``, one row per query. ``scored`` counts the inner products computed."""

    def __init__(self, floors: np.ndarray, k: int) -> None:
        self.floors = floors.copy()
        self.scores = np.full((len(floors), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate scores into the top k of the given queries. Ties go to the smaller id."""
        self.scored += scores.size
        has_candidate = scores.max(axis=1) >= self.floors[query_indices]
        query_indices = query_indices[has_candidate]
        scores = np.hstack([self.scores[query_indices], scores[has_candidate]])
        ids = np.hstack(
            [
                self.ids[query_indices],
                np.broadcast_to(ids, (len(query_indices), len(ids))),
            ]
        )
        scores[scores < self.floors[query_indices, None]] = NO_SCORE
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_indices], self.ids[query_indices] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )
