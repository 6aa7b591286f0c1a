"""Distributed k-means that updates multiple runs in each pass over the data.

Spark ML's KMeans performs one run per fit, does not accept initial centres, and seeds its sampling per partition.
Here all restarts (ten per k by default) share each pass, a run can start from given centres, and random draws
are derived from the point's id, so the result is independent of partitioning.

Input rows are (id, point), where point is an array of doubles. Only per-cluster aggregates leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    get,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from railtide.functions.numbers import doubles
from railtide.scratch import caching
from railtide.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_RESTARTS = 10
SEED = 42
MAX_ITERATIONS = 300

# Convergence tolerances: a run stops once no centre coordinate shifts by more than this. SETTLED allows a
# negligible shift; UNCHANGED allows only floating-point error from summation order.
SETTLED, UNCHANGED = 1e-4, 1e-12

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Clustering:
    """A k-means result.

    ``assigning`` holds the centres used in the last assignment step; ``centres`` holds the resulting cluster means.
    """

    assigning: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    within_ss: float

    @property
    def last_move(self) -> float:
        """The largest shift of any centre coordinate in the last iteration."""
        return np.abs(self.centres - self.assigning).max()

    def renumbered(self, order: Sequence[int]) -> Clustering:
        """Return a copy in which cluster ``order[i]`` becomes cluster ``i``."""
        order = list(order)
        return Clustering(
            self.assigning[order],
            self.centres[order],
            self.sizes[order],
            self.within_ss,
        )

    def cluster_of(self, point: Column) -> Column:
        """Return the ID of the nearest cluster, breaking ties by lowest ID."""
        distances = _squared_distance_columns(point, self.assigning)
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def distance(self, point: Column, cluster: Column) -> Column:
        """Return the Euclidean distance from the point to the given cluster's centre."""
        return sqrt(get(_squared_distance_columns(point, self.centres), cluster))


def _squared_distance_columns(point: Column, centres: np.ndarray) -> Column:
    def squared_distance_to(centre: Column) -> Column:
        return aggregate(
            zip_with(point, centre, lambda a, b: (a - b) * (a - b)),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    return transform(array(*map(doubles, centres)), squared_distance_to)


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    differences = points[:, None, :] - centres[None, :, :]
    return np.einsum("pcd,pcd->pc", differences, differences)


def _compute_partial_sums(runs: list[np.ndarray], batches: Batches) -> Batches:
    """Sum point counts, squared distances and coordinates per run and cluster. Runs on executors."""
    totals = None
    for batch in batches:
        points = _to_matrix(batch.column("point"))
        sums = []
        for centres in runs:
            distances = _squared_distances(points, centres)
            membership_mask = (
                distances.argmin(axis=1) == np.arange(len(centres))[:, None]
            )
            sums.append(
                membership_mask
                @ np.column_stack([np.ones(len(points)), distances.min(axis=1), points])
            )
        totals = np.vstack(sums).ravel() + (0 if totals is None else totals)
    if totals is not None:
        yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})


def _run_lloyd_step(points: DataFrame, runs: list[np.ndarray]) -> list[Clustering]:
    """Perform one assignment and update step for every run. Empty clusters keep their previous centre."""
    partial_sums_df = points.select("point").mapInArrow(
        partial(_compute_partial_sums, runs), "slot bigint, total double"
    )
    total_rows = sorted(partial_sums_df.groupBy("slot").sum("total").collect())
    cluster_totals = np.array([total for _, total in total_rows]).reshape(
        sum(map(len, runs)), -1
    )
    results = []
    for centres, totals in zip(
        runs, np.split(cluster_totals, np.cumsum([len(run) for run in runs])[:-1])
    ):
        sizes = totals[:, 0]
        cost = totals[:, 1].sum()
        sums = totals[:, 2:]
        means = np.divide(
            sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        within_ss = max(0.0, cost - sizes @ ((means - centres) ** 2).sum(axis=1))
        results.append(
            Clustering(centres, means, sizes.astype(np.int64), float(within_ss))
        )
    return results


def _run_until_converged(
    points: DataFrame, starts: list[np.ndarray], tolerance: float, max_iterations: int
) -> list[Clustering]:
    active_runs = dict(enumerate(starts))
    results: dict[int, Clustering] = {}
    for _ in range(max_iterations):
        step_results = dict(
            zip(active_runs, _run_lloyd_step(points, list(active_runs.values())))
        )
        results.update(step_results)
        active_runs = {
            run_id: fit.centres
            for run_id, fit in step_results.items()
            if fit.last_move > tolerance
        }
        if not active_runs:
            break
    return [results[run_id] for run_id in range(len(starts))]


def _sample_centre_candidates(chosen: np.ndarray, batches: Batches) -> Batches:
    """Yield each batch's candidate centre for every restart. Runs on executors.

    The candidate minimizes its random sampling key divided by its squared distance to the nearest chosen centre.
    """
    for batch in batches:
        points, sampling_keys = _to_matrix(batch.column("point")), _to_matrix(
            batch.column("tickets")
        )
        if chosen.size:
            distances = np.column_stack(
                [_squared_distances(points, centres).min(axis=1) for centres in chosen]
            )
            sampling_keys = np.divide(
                sampling_keys,
                distances,
                out=np.full(sampling_keys.shape, np.inf),
                where=distances > 0,
            )
        candidates = points[sampling_keys.argmin(axis=0)].tolist()
        yield pa.record_batch(
            {
                "start": np.arange(len(candidates)),
                "ticket": sampling_keys.min(axis=0),
                "point": candidates,
            }
        )


def _init_kmeans_plus_plus(
    points: DataFrame, k: int, starts: int, seed: int
) -> np.ndarray:
    """Run k-means++ initialization (Arthur and Vassilvitskii, 2007) for all restarts at once.

    Returns an array of shape (starts, k, dimensions). Uses weighted sampling with exponential keys: taking the
    minimum of key / weight selects a point with probability proportional to its weight.
    """
    chosen: list[list[list[float]]] = [[] for _ in range(starts)]
    for draw in range(k):
        uniform_sql = f"(shiftrightunsigned(xxhash64(id, {seed}, {draw}, start), 12) + 0.5D) / {2.0**52}D"
        keyed_df = points.selectExpr(
            "point",
            f"transform(sequence(1, {starts}), start -> -ln({uniform_sql})) AS tickets",
        )
        sample_candidates = partial(_sample_centre_candidates, np.array(chosen))
        candidates_df = keyed_df.mapInArrow(
            sample_candidates, "start bigint, ticket double, point array<double>"
        )
        for run_id, selected in (
            candidates_df.groupBy("start")
            .agg(F.min(struct("ticket", "point")))
            .collect()
        ):
            chosen[run_id].append(selected.point)
    return np.array(chosen)


def fit_from_centres(
    points: DataFrame,
    centres: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Run k-means from the given initial centres until the assignments stop changing."""
    with caching() as cache:
        return _run_until_converged(
            cache(points.select("point")),
            [np.array(centres, dtype=float)],
            UNCHANGED,
            max_iterations,
        )[0]


def fit_best_clusterings(
    points: DataFrame,
    k_values: Sequence[int],
    starts: int = NUM_RESTARTS,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Return the best restart for each k: fewest empty clusters, then lowest within-cluster sum of squares."""
    if not k_values:
        return {}
    with caching() as cache:
        cached_df = cache(points.select("id", "point"))
        initial_centres = _init_kmeans_plus_plus(cached_df, max(k_values), starts, seed)
        fits = _run_until_converged(
            cached_df,
            [centres[:k] for k in k_values for centres in initial_centres],
            SETTLED,
            MAX_ITERATIONS,
        )
    return {
        k: min(
            (fit for fit in fits if len(fit.centres) == k),
            key=lambda fit: ((fit.sizes == 0).sum(), fit.within_ss),
        )
        for k in k_values
    }
