"""The n-simplex projection (Connor, Vadicamo and Rabitti, 2017), used to prune nearest-centroid search.

The distances between n pivots define a base simplex in n - 1 dimensions. A vector's distances to the pivots define an
*apex* above that base, whose last coordinate is its altitude. The distance between two apexes is a lower bound on the
distance between their vectors, and reflecting one apex across the base gives an upper bound.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Minimum altitude of a new pivot, as a fraction of the first edge; a lower one would amplify rounding error.
_MIN_ALTITUDE = 0.01
_MAX_DISTANCE = np.iinfo(np.int64).max


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute exact squared distances between integer vectors, row by row or from each row to a single vector."""
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)


class NearestCentroids(NamedTuple):
    """Each vector's ``cluster`` and squared ``distance``, and the total number of exact distance ``comparisons``."""

    cluster: np.ndarray
    distance: np.ndarray
    comparisons: int


@dataclass(frozen=True)
class SimplexProjection:
    """Projection with the first of ``pivots`` at the origin and the rest at the rows of triangular matrix ``base``."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def spanning(cls, candidates: np.ndarray, n_pivots: int) -> SimplexProjection:
        """Select pivots greedily, from the first candidate, adding the highest apex until none is high enough."""
        simplex = cls(candidates[:1], np.empty((0, 0)))
        while len(simplex.pivots) < n_pivots:
            apexes = simplex.project(candidates)
            best_index = apexes[:, -1].argmax()
            if apexes[best_index, -1] <= _MIN_ALTITUDE * simplex.base.max(initial=0):
                break
            base = np.vstack(
                [np.pad(simplex.base, ((0, 0), (0, 1))), apexes[best_index]]
            )
            simplex = cls(np.vstack([simplex.pivots, candidates[best_index]]), base)
        return simplex

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's apex using only its distances to the pivots."""
        pivot_sq_dists = np.column_stack(
            [squared_distances(vectors, pivot) for pivot in self.pivots]
        )
        edge_sq_lengths = squared_distances(self.pivots[1:], self.pivots[0])
        # By the law of cosines, these are the inner products with the edges from the first pivot.
        edge_products = (
            pivot_sq_dists[:, :1] - pivot_sq_dists[:, 1:]
        ) / 2 + edge_sq_lengths / 2
        base_coords = np.linalg.solve(self.base, edge_products.T).T
        return np.column_stack(
            [
                base_coords,
                np.sqrt(
                    np.maximum(
                        pivot_sq_dists[:, 0] - (base_coords * base_coords).sum(axis=1),
                        0,
                    )
                ),
            ]
        )

    def bounds(
        self, apexes: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all pairwise squared distances, widened by the worst-case rounding error."""
        sq_norm_sums = (apexes * apexes).sum(axis=1)[:, None] + (others * others).sum(
            axis=1
        )
        midpoint = sq_norm_sums - 2 * apexes[:, :-1] @ others[:, :-1].T
        # An altitude is the square root of a difference, so it retains only half of the significant digits.
        rounding_error = (
            np.finfo(float).eps
            * len(self.pivots)
            * (np.linalg.cond(self.base) if self.base.size else 1)
        )
        margin = (
            8 * np.sqrt(rounding_error) * (sq_norm_sums + self.base.max(initial=0) ** 2)
        )
        half_width = 2 * np.outer(apexes[:, -1], others[:, -1]) + margin
        return midpoint - half_width, midpoint + half_width

    def nearest(
        self, vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray
    ) -> NearestCentroids:
        """Find each vector's nearest centroid, breaking ties by the lower index.

        A centroid is pruned if its lower bound exceeds any upper bound. The one with the smallest lower bound is
        evaluated first, since its exact distance is a tight upper bound. Only unpruned centroids are evaluated next.
        """
        lower, upper = self.bounds(apexes, self.project(centroids))
        rows = np.arange(len(vectors))
        best_candidate = lower.argmin(axis=1)
        distances = np.full(lower.shape, _MAX_DISTANCE)
        distances[rows, best_candidate] = squared_distances(
            vectors, centroids[best_candidate]
        )
        remaining = (
            lower
            <= np.minimum(upper.min(axis=1), distances[rows, best_candidate])[:, None]
        )
        remaining[rows, best_candidate] = False
        for centroid_index, mask in enumerate(remaining.T):
            distances[mask, centroid_index] = squared_distances(
                vectors[mask], centroids[centroid_index]
            )
        return NearestCentroids(
            distances.argmin(axis=1),
            distances.min(axis=1),
            len(rows) + int(remaining.sum()),
        )
