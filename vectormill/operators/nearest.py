"""Cluster centers and exact nearest-center assignment."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from vectormill.frames import (
    ModelSlices,
    collect_bounded,
    local_table,
    with_best_candidate,
)
from vectormill.functions.matrices import (
    digest,
    matrix_udf,
    row_blocks,
    to_matrix,
    to_struct,
)

# Distance is the first field, so taking the minimum struct selects the nearest center.
NEAREST_TYPE = "struct<distance: double, cluster_no: int>"


@dataclass(frozen=True, eq=False)
class Centers:
    """Cluster centers sorted by ascending cluster `numbers`, with one row of `vectors` each.

    For sampled centers and medoids, `ids` holds the ids of the source rows.
    """

    numbers: np.ndarray
    vectors: np.ndarray
    ids: np.ndarray | None = None

    @classmethod
    def numbered(cls, vectors: np.ndarray, ids: np.ndarray | None = None) -> Centers:
        """Create centers from `vectors`, numbered sequentially from 0."""
        return cls(
            np.arange(len(vectors), dtype=np.int32),
            np.asarray(vectors, dtype=float),
            ids,
        )

    @classmethod
    def from_pairs(
        cls, pairs: Iterable[tuple[int, Sequence[float]]], dim: int
    ) -> Centers:
        """Create centers from (cluster number, vector) pairs in any order."""
        vectors_by_cluster = dict(sorted(pairs, key=lambda pair: pair[0]))
        vectors = pa.array(list(vectors_by_cluster.values()), pa.list_(pa.float64()))
        return cls(np.int32(list(vectors_by_cluster)), to_matrix(vectors, dim))

    @classmethod
    def from_frame(cls, centers_df: DataFrame, dim: int) -> Centers:
        """Load centers from a (cluster_no, center) DataFrame."""
        pairs = collect_bounded(
            centers_df.select("cluster_no", "center"), dim, "centers"
        )
        return cls.from_pairs(pairs, dim)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = zip(self.numbers, self.vectors)
        return local_table(spark, rows, "cluster_no int, center array<double>")

    def digest(self) -> str:
        """Return a short hash of the cluster numbers and vectors."""
        return digest(self.numbers, self.vectors)

    def __len__(self) -> int:
        return len(self.numbers)

    @property
    def dim(self) -> int:
        return self.vectors.shape[1]

    @cached_property
    def _distinct(self) -> np.ndarray:
        return np.sort(np.unique(self.vectors, axis=0, return_index=True)[1])

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest center, breaking ties by lowest index."""
        return self.nearest_among(points, self._distinct)

    def nearest_among(
        self, points: np.ndarray, center_indices: np.ndarray
    ) -> np.ndarray:
        """Like `nearest`, but restricted to `center_indices`, which must be in ascending order.

        Centers are ranked with a matrix product. If rounding error could affect the result,
        the distances to the remaining candidates are computed directly.
        """
        centers = self.vectors[center_indices]
        half_sq_norms = np.einsum("ij,ij->i", centers, centers) / 2
        relative_tol = 4 * (self.dim + 2) * np.finfo(float).eps
        assignments = np.empty(len(points), dtype=np.intp)
        for rows in row_blocks(len(points), len(centers)):
            block = points[rows]
            scores = block @ centers.T
            np.subtract(half_sq_norms, scores, out=scores)
            nearest_indices = scores.argmin(axis=1)
            error_bound = relative_tol * (
                np.einsum("ij,ij->i", block, block) + 2 * half_sq_norms.max()
            )
            is_pruned = (
                scores
                > (scores[np.arange(len(block)), nearest_indices] + error_bound)[
                    :, None
                ]
            )
            if np.count_nonzero(is_pruned) != is_pruned.size - len(block):
                point_indices, candidate_indices = np.nonzero(~is_pruned)
                scores.fill(np.inf)
                scores[point_indices, candidate_indices] = distances(
                    block[point_indices], centers[candidate_indices]
                )
                nearest_indices = scores.argmin(axis=1)
            assignments[rows] = nearest_indices
        return center_indices[assignments]


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute row-wise squared distances, summing in feature order so equal rows tie exactly."""
    result = np.empty(len(points))
    for rows in row_blocks(*points.shape):
        squared_diffs = points[rows] - others[rows]
        squared_diffs *= squared_diffs
        result[rows] = squared_diffs.cumsum(axis=1)[:, -1]
    return result


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distances(points, others))


def nearest_center(centers: Centers) -> Column:
    """Return a (distance, cluster_no) struct column for the center nearest to `features`."""

    def find_nearest(points: np.ndarray) -> pa.Array:
        if not len(centers):
            raise ValueError("there are points to assign, but no centers")
        assignments = centers.nearest(points)
        min_distances = distances(points, centers.vectors[assignments])
        return to_struct(
            distance=min_distances, cluster_no=centers.numbers[assignments]
        )

    return matrix_udf(find_nearest, centers.dim, NEAREST_TYPE)("features")


def assign_nearest(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the nearest center's `cluster_no` and Euclidean `distance`, without a shuffle.

    Ties are broken by lowest cluster number, so higher-numbered duplicate centers get no points.
    """
    return _unpack_nearest(points.withColumn("_nearest", nearest_center(centers)))


def assign_nearest_in_table(
    points: DataFrame, centers_df: DataFrame, dim: int
) -> DataFrame:
    """Like `assign_nearest`, but using a (cluster_no, center) DataFrame of any size."""

    def find_nearest_in_slice(centers_slice: pa.Table) -> Column:
        centers_slice = centers_slice.sort_by("cluster_no")
        vectors = to_matrix(centers_slice["center"], dim)
        return nearest_center(Centers(centers_slice["cluster_no"].to_numpy(), vectors))

    slices = ModelSlices(centers_df.select("cluster_no", "center"), "cluster_no", dim)
    return _unpack_nearest(
        with_best_candidate(points, "_nearest", map(find_nearest_in_slice, slices))
    )


def _unpack_nearest(points: DataFrame) -> DataFrame:
    fields = {name: col(f"_nearest.{name}") for name in ("cluster_no", "distance")}
    return points.withColumns(fields).drop("_nearest")
