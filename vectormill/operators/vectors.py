"""Validation, reshaping, statistics and scaling for DataFrames of vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    posexplode,
    sqrt,
    stddev_pop,
    xxhash64,
)

from vectormill.functions import vectors
from vectormill.functions.vectors import Scalar, Vector

OPERATIONS = {
    "add": vectors.add,
    "subtract": vectors.subtract,
    "multiply": vectors.multiply,
    "divide": vectors.divide,
}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


class Moments(NamedTuple):
    """Per-feature mean and population standard deviation."""

    mean: np.ndarray
    deviation: np.ndarray


def valid_vectors(df: DataFrame, dim: int, column: str = "features") -> DataFrame:
    """The rows whose vector has exactly `dim` elements, all finite."""
    return df.filter(vectors.is_valid(column, dim))


def invalid_vectors(df: DataFrame, dim: int) -> DataFrame:
    """Return the rows that fail vector validation, as (id, n_elements, reason)."""
    return df.filter(~vectors.is_valid("features", dim)).select(
        "id",
        array_size("features").alias("n_elements"),
        vectors.invalid_reason("features", dim).alias("reason"),
    )


def explode_features(
    df: DataFrame, column: str = "features", name: str = "value"
) -> DataFrame:
    """Return one row per vector element, indexed by `feature`. Other columns are repeated."""
    return df.select("*", posexplode(column).alias("feature", name)).drop(column)


def combine_vectors(
    df: DataFrame, op: str, left: Vector, right: Vector | Scalar, name: str
) -> DataFrame:
    """Derive a vector column: add or subtract a vector, multiply or divide by a scalar.

    Each operand is a column name or a constant. Size mismatches and null elements fail the job.
    """
    if op not in OPERATIONS:
        raise ValueError(
            f"unknown operation {op!r}; choose from {', '.join(OPERATIONS)}"
        )
    return df.withColumn(name, OPERATIONS[op](left, right))


def measure_vectors(
    df: DataFrame, dim: int, left: str = "features", right: Vector | None = None
) -> DataFrame:
    """Add the `norm` of `left` and, if `right` is given, their `dot` product and `distance`.

    The job fails if a vector's size differs from `dim` or it contains a null element.
    """
    metrics = {"norm": vectors.norm(left, dim)}
    if right is not None:
        metrics["dot"] = vectors.dot(left, right, dim)
        metrics["distance"] = vectors.distance(left, right, dim)
    return df.withColumns(metrics)


def feature_moments(df: DataFrame, dim: int) -> Moments:
    """Compute per-feature moments of valid vectors in one scan. Empty input gives zeros."""
    exploded_df = explode_features(df.select("features"))
    moments = Moments(np.zeros(dim), np.zeros(dim))
    stats_df = exploded_df.groupBy("feature").agg(
        expr(vectors.MEAN.format("value")), sqrt(expr(vectors.VARIANCE.format("value")))
    )
    for feature, mean, stddev in stats_df.collect():
        moments.mean[feature], moments.deviation[feature] = mean, stddev
    return moments


def standardize_vectors(
    df: DataFrame, moments: Moments, name: str = "scaled"
) -> DataFrame:
    """Add `(features - mean) / deviation`, with 0 for zero-variance features."""
    scale = np.where(moments.deviation > 0, moments.deviation, np.inf)
    centered_df = df.withColumn(name, vectors.subtract("features", moments.mean))
    return centered_df.withColumn(name, vectors.divide_each(name, scale))


def feature_profile(df: DataFrame) -> DataFrame:
    """Compute n, min_value, max_value, mean, deviation and approximate n_distinct per feature."""
    # Adding zero normalizes -0.0 to 0.0, so that the two count as one value.
    sketch = hll_sketch_agg(xxhash64(col("value") + 0.0), DISTINCT_SKETCH_BITS)
    return (
        explode_features(df.select("features"))
        .groupBy("feature")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("deviation"),
            hll_sketch_estimate(sketch).alias("n_distinct"),
        )
    )


def dataset_shape(df: DataFrame, column: str = "features") -> DataFrame:
    """Return one row: n_rows, n_classes, dim (of the lowest-id vector), min_dim and max_dim."""
    sizes_df = df.select("id", "label", array_size(column).alias("size"))
    return sizes_df.selectExpr(
        "count(*) AS n_rows",
        "int(count(DISTINCT label)) AS n_classes",
        "min_by(size, if(size IS NOT NULL, id, NULL)) AS dim",
        "min(size) AS min_dim",
        "max(size) AS max_dim",
    )
