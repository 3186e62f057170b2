"""k-means and k-medoids clustering.

Each iteration assigns every point to its nearest center and updates each center to the cluster mean
(k-means) or to the member nearest that mean (k-medoids). Empty clusters are dropped without
renumbering the others. Points are never shuffled: tasks emit only per-cluster aggregates.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vectormill.batches import Batches, BatchStream
from vectormill.frames import max_model_rows
from vectormill.functions.draws import DEFAULT_SEED, uniform
from vectormill.functions.literals import quoted
from vectormill.functions.matrices import to_matrix
from vectormill.operators.nearest import Centers, distances
from vectormill.operators.ordering import top_rows

log = logging.getLogger(__name__)

N_CLUSTERS = 10


@dataclass(frozen=True)
class ClusterSettings:
    """Clustering method and stopping criteria.

    Fitting stops when the change is at most `tol`, or after `max_iter` iterations. The change is
    the sum of the center shifts for 'kmeans', and the mean of their square roots for 'kmedoids'.
    """

    method: str
    tol: float
    max_iter: int = 15

    def __post_init__(self) -> None:
        if self.method not in ("kmeans", "kmedoids"):
            raise ValueError(
                f"method must be 'kmeans' or 'kmedoids', not {self.method!r}"
            )


KMEANS = ClusterSettings("kmeans", tol=0.1)
KMEDOIDS = ClusterSettings("kmedoids", tol=1.0)


class ClusterIteration(NamedTuple):
    """Iteration metrics. `cost` is the sum of squared distances before the center update."""

    n_clusters: int
    change: float
    cost: float


@dataclass(frozen=True)
class Clustering:
    """State of an in-progress or completed clustering fit."""

    settings: ClusterSettings
    centers: Centers
    history: tuple[ClusterIteration, ...] = ()

    @property
    def iterations(self) -> int:
        return len(self.history)

    @property
    def finished(self) -> bool:
        return bool(self.history) and (
            self.history[-1].change <= self.settings.tol
            or self.iterations >= self.settings.max_iter
        )


class ClusterTotals(NamedTuple):
    """Per-cluster aggregates: point count, sum of squared distances and vector sum."""

    n: np.ndarray
    cost: np.ndarray
    sums: np.ndarray

    def means(self, centers: Centers) -> np.ndarray:
        """Return each cluster's mean, or its current center if the cluster is empty."""
        return np.divide(
            self.sums,
            self.n[:, None],
            out=centers.vectors.copy(),
            where=self.n[:, None] > 0,
        )


def kmeans(
    points: DataFrame,
    dim: int,
    k: int = N_CLUSTERS,
    max_iter: int = KMEANS.max_iter,
    tol: float = KMEANS.tol,
    seed: int = DEFAULT_SEED,
    init: Centers | None = None,
) -> Clustering:
    """Fit k-means to valid (id, features) rows, initialized from `init` or `k` sampled rows."""
    initial_centers = sample_centers(points, dim, k, seed) if init is None else init
    return fit_clustering(
        points, ClusterSettings("kmeans", tol, max_iter), initial_centers
    )


def kmedoids(
    points: DataFrame,
    dim: int,
    k: int = N_CLUSTERS,
    max_iter: int = KMEDOIDS.max_iter,
    tol: float = KMEDOIDS.tol,
    seed: int = DEFAULT_SEED,
    init: Centers | None = None,
) -> Clustering:
    """Fit like `kmeans`, but use data points as centers. Medoid ties are broken by lowest id."""
    initial_centers = sample_centers(points, dim, k, seed) if init is None else init
    return fit_clustering(
        points, ClusterSettings("kmedoids", tol, max_iter), initial_centers
    )


def sample_centers(
    points: DataFrame, dim: int, k: int, seed: int = DEFAULT_SEED
) -> Centers:
    """Sample `k` rows as centers `0..k-1`, selecting the same rows as `sample_rows`."""
    return take_first_centers(
        points.withColumn("ticket", uniform(seed, "id")), "ticket", dim, k
    )


def take_first_centers(points: DataFrame, order_by: str, dim: int, k: int) -> Centers:
    """Return the first `k` rows, sorted by `order_by` and then id, as centers `0..k-1`."""
    if k > max_model_rows(dim):
        raise ValueError(
            f"too many centers: at most {max_model_rows(dim)} are supported"
        )
    candidates = points.selectExpr(f"{quoted(order_by)} AS place", "id", "features")
    top_k = top_rows(candidates, ["place", "id"], k).toArrow()
    return Centers.numbered(to_matrix(top_k["features"], dim), top_k["id"].to_numpy())


def fit_clustering(
    points: DataFrame, settings: ClusterSettings, initial_centers: Centers
) -> Clustering:
    """Fit one model to valid (id, features) rows, which are read once and cached during the fit."""
    with Batches.cached(points.select("id", "features")) as batches:
        return fit_clusterings(batches, [Clustering(settings, initial_centers)])[0]


def fit_clusterings(points: Batches, fits: Sequence[Clustering]) -> list[Clustering]:
    """Run independent fits to completion using shared scans."""
    fits = list(fits)
    while active_indices := [
        index for index, fit in enumerate(fits) if not fit.finished
    ]:
        for index, fit in zip(
            active_indices,
            run_iteration(points, [fits[index] for index in active_indices]),
        ):
            fits[index] = fit
    return fits


def run_iteration(points: Batches, fits: Sequence[Clustering]) -> list[Clustering]:
    """Run one iteration of every fit, using one shared scan plus one scan per k-medoids fit."""
    totals_by_fit = cluster_totals(points, [fit.centers for fit in fits])
    return [
        _update_centers(points, fit, totals) for fit, totals in zip(fits, totals_by_fit)
    ]


def cluster_totals(
    points: Batches, center_sets: Sequence[Centers]
) -> list[ClusterTotals]:
    """Assign the points to each set of centers and aggregate by cluster, in a single scan."""
    if not center_sets:
        return []
    dim = center_sets[0].dim
    end_offsets = np.cumsum([len(centers) for centers in center_sets])

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["features"], dim)
        return np.vstack([_totals_matrix(matrix, centers) for centers in center_sets])

    return [
        ClusterTotals(totals[:, 0].astype(np.int64), totals[:, 1], totals[:, 2:])
        for totals in np.split(
            points.sum(aggregate_batch, (end_offsets[-1], dim + 2)), end_offsets[:-1]
        )
    ]


def _totals_matrix(points: np.ndarray, centers: Centers) -> np.ndarray:
    """Return the `ClusterTotals` fields for one batch of points, stacked as matrix columns."""
    k, dim = centers.vectors.shape
    assignments = centers.nearest(points)
    residuals = centers.vectors.take(assignments, axis=0)
    residuals -= points
    costs = np.bincount(assignments, np.einsum("ij,ij->i", residuals, residuals), k)
    flat_indices = np.arange(k * dim).reshape(k, dim).take(assignments, axis=0)
    sums = np.bincount(flat_indices.ravel(), points.ravel(), k * dim).reshape(k, dim)
    return np.column_stack([np.bincount(assignments, minlength=k), costs, sums])


def _update_centers(
    points: Batches, fit: Clustering, totals: ClusterTotals
) -> Clustering:
    old_centers, non_empty = fit.centers, totals.n > 0
    if fit.settings.method == "kmedoids":
        centers = _find_medoids(points, old_centers, totals)
        shifts = np.linalg.norm(
            centers.vectors - old_centers.vectors[non_empty], axis=1
        )
        change = np.sqrt(shifts).sum() / max(1, len(shifts))
    else:
        centers = Centers(
            old_centers.numbers[non_empty], totals.means(old_centers)[non_empty]
        )
        change = np.linalg.norm(
            centers.vectors - old_centers.vectors[non_empty], axis=1
        ).sum()
    log.info(
        "%s iteration %d: change %.6g", fit.settings.method, fit.iterations + 1, change
    )
    if fit.iterations + 1 >= fit.settings.max_iter and change > fit.settings.tol:
        log.warning("%s ran out of iterations before it converged", fit.settings.method)
    iteration = ClusterIteration(len(centers), float(change), float(totals.cost.sum()))
    return replace(fit, centers=centers, history=(*fit.history, iteration))


def _find_medoids(points: Batches, centers: Centers, totals: ClusterTotals) -> Centers:
    """Find the member nearest each non-empty cluster's mean. Two-point clusters always tie."""
    means = totals.means(centers)

    def select_closest_per_cluster(
        members: pa.RecordBatch | pa.Table,
    ) -> pa.RecordBatch | pa.Table:
        cluster_numbers, distances_to_mean, ids = (
            members[name].to_numpy() for name in ("cluster_no", "gap", "id")
        )
        order = np.lexsort((ids, distances_to_mean))
        return members.take(
            order[np.unique(cluster_numbers[order], return_index=True)[1]]
        )

    def find_batch_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = to_matrix(batch["features"], centers.dim)
        assignments = centers.nearest(matrix)
        distances_to_mean = np.where(
            totals.n[assignments] == 2, 0.0, distances(matrix, means[assignments])
        )
        columns = {"cluster_no": centers.numbers[assignments], "gap": distances_to_mean}
        return select_closest_per_cluster(
            pa.record_batch(
                {**columns, "id": batch["id"], "features": batch["features"]}
            )
        )

    def find_partition_candidates(batches: BatchStream) -> BatchStream:
        candidates = []
        for batch in batches:
            candidates = [
                select_closest_per_cluster(
                    pa.concat_batches([*candidates, find_batch_candidates(batch)])
                )
            ]
        yield from candidates

    def merge_candidates(candidates: DataFrame) -> DataFrame:
        best = expr("min(struct(gap, id, features)) AS best")
        return candidates.groupBy("cluster_no").agg(best).select("cluster_no", "best.*")

    schema = "cluster_no int, gap double, id bigint, features array<double>"
    medoids = select_closest_per_cluster(
        points.partials(find_partition_candidates, schema, means.size, merge_candidates)
    )
    vectors = to_matrix(medoids["features"], centers.dim)
    return Centers(medoids["cluster_no"].to_numpy(), vectors, medoids["id"].to_numpy())
