"""k-means with k-means|| initialization, and k-means fitted on a sample.

Initialization follows Bahmani et al., "Scalable k-means++" (2012): a few scans each sample
candidates in proportion to their squared distance from the existing ones, and the weighted
candidates are then reclustered into k centers.
"""

from __future__ import annotations

import logging
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log1p, try_divide

from vectormill.batches import Batches
from vectormill.frames import persisted
from vectormill.functions.draws import DEFAULT_SEED, uniform
from vectormill.operators.clustering import (
    KMEANS,
    N_CLUSTERS,
    ClusterTotals,
    cluster_totals,
    sample_centers,
    take_first_centers,
)
from vectormill.operators.nearest import Centers, assign_nearest, squared_distances
from vectormill.operators.sampling import sample_fraction

log = logging.getLogger(__name__)

CANDIDATES_PER_CENTER = 8
OVERSAMPLING_ROUNDS = 2
LOCAL_KMEANS_ATTEMPTS = 10
LOCAL_KMEANS_ITERATIONS = 8

SAMPLED_POINTS_PER_CENTER = 2000
SAMPLED_POINTS_PER_TASK = 10_000

# Refinement stops when the relative cost reduction falls below this tolerance. Caller-supplied
# centers may have to cross plateaus that k-means|| centers avoid, so their tolerance is tighter.
MIN_GAIN_FROM_SPREAD_START = 1e-3
MIN_GAIN_FROM_GIVEN_START = 1e-4

# A sample is representative if the ratio of full-table to sample mean cost is at most this.
MAX_OUT_OF_SAMPLE_COST_RATIO = 1.05


def kmeans_spread(
    points: DataFrame, dim: int, k: int = N_CLUSTERS, seed: int = DEFAULT_SEED
) -> tuple[Centers, ClusterTotals]:
    """Fit `k` distinct centers with no empty clusters, and return them with their exact totals.

    Fewer centers are returned only if the table has fewer than `k` distinct points.
    """
    with persisted(points.select("id", "features")) as cached_df:
        batches = Batches(cached_df)
        initial_centers = spread_centers(cached_df, dim, k, seed)
        centers, totals = _refine_centers(
            batches, initial_centers, MIN_GAIN_FROM_SPREAD_START
        )
        # A center reseeded at a data point keeps that point, so this ends within k iterations.
        while n_empty := int(np.count_nonzero(totals.n == 0)):
            nonempty_centers = Centers.numbered(centers.vectors[totals.n > 0])
            replacements = _sample_by_distance(
                cached_df, nonempty_centers, n_empty, seed
            )
            centers = Centers.numbered(
                np.vstack([nonempty_centers.vectors, replacements])
            )
            [totals] = cluster_totals(batches, [centers])
    return centers, totals


def kmeans_sampled(
    points: DataFrame,
    start: Centers,
    points_per_center: int = SAMPLED_POINTS_PER_CENTER,
    seed: int = DEFAULT_SEED,
) -> tuple[Centers, ClusterTotals]:
    """Refine `start` on a sample of fixed expected size, then compute exact totals on all points.

    This takes three table scans regardless of the iteration count. If the totals show that the
    sample missed influential points, such as rare outliers, the fit is rerun on all points.
    Centers of empty clusters are left unchanged.
    """
    sample_size = points_per_center * len(start)
    sample_df = sample_fraction(
        points, min(1.0, sample_size / max(1, points.count())), seed
    )
    n_tasks = max(2, sample_size // SAMPLED_POINTS_PER_TASK)
    with Batches.cached(
        sample_df.repartition(n_tasks, "id").select("features")
    ) as batches:
        centers, sample_totals = _refine_centers(
            batches, start, MIN_GAIN_FROM_GIVEN_START
        )

    [totals] = cluster_totals(Batches(points.select("features")), [centers])
    if _mean_cost(totals) <= MAX_OUT_OF_SAMPLE_COST_RATIO * _mean_cost(sample_totals):
        return centers, totals
    log.info("the sample does not represent the table, so k-means runs on all points")
    with Batches.cached(points.select("features")) as batches:
        return _refine_centers(batches, start, min_gain=0)


def spread_centers(
    points: DataFrame, dim: int, k: int, seed: int = DEFAULT_SEED
) -> Centers:
    """Choose up to `k` distinct initial centers with k-means||. `points` should be persisted."""
    sample_size = CANDIDATES_PER_CENTER * k
    candidates = np.unique(
        sample_centers(points, dim, sample_size, seed).vectors, axis=0
    )
    for round_no in count(1):
        if round_no > OVERSAMPLING_ROUNDS and len(candidates) >= k:
            break
        sample = _sample_by_distance(
            points, Centers.numbered(candidates), sample_size, seed + round_no
        )
        if not len(sample):
            break
        candidates = np.unique(np.vstack([candidates, sample]), axis=0)
    candidate_centers = Centers.numbered(candidates)
    if len(candidate_centers) <= k:
        return candidate_centers
    [totals] = cluster_totals(Batches(points), [candidate_centers])
    return fit_local_kmeans(totals.means(candidate_centers), totals.n, k, seed)


def fit_local_kmeans(
    vectors: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    attempts: int = LOCAL_KMEANS_ATTEMPTS,
) -> Centers:
    """Fit weighted k-means on a small in-memory set of vectors, keeping the lowest-cost attempt."""
    rng = np.random.default_rng(abs(seed))

    def fit_once() -> Centers:
        initial_centers = []
        sampling_weights = weights
        min_sq_dists = np.inf
        while len(initial_centers) < k and sampling_weights.any():
            initial_centers.append(
                vectors[
                    rng.choice(
                        len(vectors), p=sampling_weights / sampling_weights.sum()
                    )
                ]
            )
            min_sq_dists = np.minimum(
                min_sq_dists, np.square(vectors - initial_centers[-1]).sum(axis=1)
            )
            sampling_weights = weights * min_sq_dists
        means = np.array(initial_centers)
        for _ in range(LOCAL_KMEANS_ITERATIONS):
            assignments = Centers.numbered(means).nearest(vectors)
            sums = np.zeros_like(means)
            np.add.at(sums, assignments, weights[:, None] * vectors)
            cluster_weights = np.bincount(assignments, weights, len(means))[:, None]
            np.divide(sums, cluster_weights, out=means, where=cluster_weights > 0)
        return Centers.numbered(means)

    def compute_cost(centers: Centers) -> float:
        return weights @ squared_distances(
            vectors, centers.vectors[centers.nearest(vectors)]
        )

    return min((fit_once() for _ in range(attempts)), key=compute_cost)


def _sample_by_distance(
    points: DataFrame, centers: Centers, k: int, seed: int
) -> np.ndarray:
    """Sample up to `k` non-center points, weighted by squared distance to the nearest center."""
    # Taking the smallest independent exponential keys gives a fixed-size weighted sample.
    sort_key = try_divide(-log1p(-uniform(seed, "id")), F.pow("distance", 2))
    keyed_df = assign_nearest(points, centers).withColumn(
        "clock", coalesce(sort_key, lit(np.inf))
    )
    sample = take_first_centers(keyed_df, "clock", centers.dim, k).vectors
    return sample[
        squared_distances(sample, centers.vectors[centers.nearest(sample)]) > 0
    ]


def _mean_cost(totals: ClusterTotals) -> float:
    return totals.cost.sum() / max(1, totals.n.sum())


def _refine_centers(
    points: Batches, centers: Centers, min_gain: float
) -> tuple[Centers, ClusterTotals]:
    """Run Lloyd iterations with tolerance `min_gain`. Centers of empty clusters are unchanged."""
    [totals] = cluster_totals(points, [centers])
    for _ in range(KMEANS.max_iter):
        means = totals.means(centers)
        if (
            totals.n @ squared_distances(means, centers.vectors)
            <= min_gain * totals.cost.sum()
        ):
            break
        centers = Centers(centers.numbers, means)
        [totals] = cluster_totals(points, [centers])
    return centers, totals
