"""Approximate nearest-center search for large sets of centers.

The space is partitioned into about sqrt(k) cells, each with a shortlist of candidate centers. A
point is compared with the cell centroids (anchors) and then with one shortlist. The shortlist
length is calibrated on a sample of the points, so data that is hard to index increases runtime
instead of reducing accuracy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from vectormill.frames import max_model_rows
from vectormill.functions.draws import DEFAULT_SEED
from vectormill.operators.clustering import sample_centers
from vectormill.operators.nearest import Centers, assign_nearest, distances
from vectormill.operators.seeding import fit_local_kmeans

CALIBRATION_POINTS = 2000


@dataclass(frozen=True, eq=False, kw_only=True)
class ShortlistedCenters(Centers):
    """Centers whose `nearest` searches only the shortlist of each point's nearest anchor."""

    anchors: Centers
    shortlists: np.ndarray

    def nearest(self, points: np.ndarray) -> np.ndarray:
        cells = self.anchors.nearest(points)
        assignments = np.empty(len(points), dtype=np.intp)
        for cell in np.unique(cells):
            members = np.flatnonzero(cells == cell)
            assignments[members] = self.nearest_among(
                points[members], self.shortlists[cell]
            )
        return assignments


def assign_approx_nearest(
    points: DataFrame,
    centers: Centers,
    recall: float = 0.985,
    excess: float = 0.003,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the approximate nearest center's `cluster_no` and the exact `distance` to it.

    On the calibration sample, at least a fraction `recall` of the points get their nearest center,
    and the total distance is at most `1 + excess` times the optimum.
    """
    sample_size = min(CALIBRATION_POINTS, max_model_rows(centers.dim))
    sample = sample_centers(points, centers.dim, sample_size, seed).vectors
    if len(sample) and len(centers):
        centers = build_shortlist_index(centers, sample, recall, excess, seed)
    return assign_nearest(points, centers)


def build_shortlist_index(
    centers: Centers,
    sample: np.ndarray,
    recall: float,
    excess: float,
    seed: int = DEFAULT_SEED,
) -> Centers:
    """Return the index with the shortest lists that meet the targets, or `centers` if none does."""
    n_cells = min(math.isqrt(len(centers)), max_model_rows(len(centers)))
    anchors = fit_local_kmeans(
        centers.vectors, np.ones(len(centers)), n_cells, seed, attempts=1
    )

    # Per cell, rank centers by squared distance to its anchor minus that to their nearest anchor.
    sq_dists = np.array(
        [np.square(centers.vectors - anchor).sum(axis=1) for anchor in anchors.vectors]
    )
    ranking = np.argsort(sq_dists - sq_dists.min(axis=0), axis=1, kind="stable").astype(
        np.int32
    )

    def total_distance(assignments: np.ndarray) -> float:
        return distances(sample, centers.vectors[assignments]).sum()

    exact_nearest = centers.nearest(sample)
    ranks = ranking.argsort(axis=1)[anchors.nearest(sample), exact_nearest]
    shortlist_size = int(np.quantile(ranks, recall, method="higher")) + 1
    while shortlist_size < len(centers):
        shortlists = np.sort(ranking[:, :shortlist_size])
        index = ShortlistedCenters(
            centers.numbers, centers.vectors, anchors=anchors, shortlists=shortlists
        )
        if total_distance(index.nearest(sample)) <= (1 + excess) * total_distance(
            exact_nearest
        ):
            return index
        shortlist_size *= 2
    return centers
