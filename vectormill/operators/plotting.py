"""Plot data for clusterings, and 2D projections for points without coordinates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from vectormill.batches import Batches
from vectormill.frames import max_model_rows
from vectormill.functions.matrices import matrix_udf, to_matrix, to_struct
from vectormill.functions.vectors import is_finite

COORDS_SCHEMA = "id bigint, x double, y double"
PLOT_POINTS = 10_000


def project_to_2d(points: DataFrame, dim: int) -> DataFrame:
    """Project valid points onto their first two principal components, as (id, x, y)."""
    return with_pca_coordinates(points, dim).select("id", "x", "y")


def with_pca_coordinates(points: DataFrame, dim: int) -> DataFrame:
    """Add `x` and `y`: the centered features, projected onto the first two principal axes.

    The covariance matrix is computed in one scan. Each axis is oriented so that its
    largest-magnitude component is positive.
    """
    if not 2 <= dim < max_model_rows(dim + 1):
        raise ValueError(f"cannot find the main axes of {dim} features")
    # Use one of the points as the origin to avoid precision loss for data far from zero.
    first_row = points.select("features").first()
    origin = np.array(first_row.features) if first_row else np.zeros(dim)

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        offsets = np.column_stack(
            [to_matrix(batch["features"], dim) - origin, np.ones(len(batch))]
        )
        return offsets.T @ offsets

    sums = Batches(points.select("features")).sum(
        compute_batch_moments, (dim + 1, dim + 1)
    )
    moments = sums / max(1, sums[-1, -1])
    mean = moments[-1, :-1]
    axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean)).eigenvectors.T[
        [-1, -2]
    ]
    axes *= np.sign([[max(axis, key=abs)] for axis in axes])

    def project(vectors: np.ndarray) -> pa.Array:
        x, y = axes @ (vectors - (origin + mean)).T
        return to_struct(x=x, y=y)

    projection = matrix_udf(project, dim, "struct<x: double, y: double>")("features")
    return (
        points.withColumn("_placed", projection)
        .select("*", "_placed.*")
        .drop("_placed")
    )


def attach_coordinates(assignments_df: DataFrame, coords_df: DataFrame) -> DataFrame:
    """Inner-join finite `x` and `y` coordinates on `id`, which must be unique on both sides."""
    finite_coords_df = coords_df.filter(is_finite("x") & is_finite("y")).select(
        "id", "x", "y"
    )
    return assignments_df.join(finite_coords_df, "id")


def density_grid(df: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Count points per square cell and cluster, as (cell_x, cell_y, cluster_no, n, share)."""
    cell_columns = [floor(col(axis) / cell_size).alias(f"cell_{axis}") for axis in "xy"]
    counts_df = df.groupBy(*cell_columns, "cluster_no").agg(count("*").alias("n"))
    cell_total = F.sum("n").over(Window.partitionBy("cell_x", "cell_y"))
    return counts_df.withColumn("share", col("n") / cell_total)
