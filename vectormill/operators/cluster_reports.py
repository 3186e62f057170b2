"""Summary reports over cluster assignments: (id, cluster_no) rows with `features` or `distance`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    row_number,
    struct,
    when,
)

from vectormill.frames import ModelSlices, lookup_join, with_best_candidate
from vectormill.functions import vectors
from vectormill.functions.matrices import matrix_udf, to_matrix, to_struct

N_OUTLIERS = 20


def cluster_means(assigned: DataFrame, dim: int) -> DataFrame:
    """Return each cluster's size and mean as (cluster_no, n, mean). Fails on malformed vectors."""
    mean = vectors.per_feature("sum({0}) / count(*)", "features", dim)
    return _group_by_cluster(assigned, dim).agg(
        count("*").alias("n"), mean.alias("mean")
    )


def cluster_medoids(assigned: DataFrame, dim: int) -> DataFrame:
    """Return the member nearest each cluster mean as (cluster_no, n, medoid_id, center, distance).

    Ties are broken by lowest id. A two-point cluster is always a tie, regardless of rounding error.
    """
    members = lookup_join(assigned, cluster_means(assigned, dim), ["cluster_no"], dim)
    members = members.withColumn("distance", vectors.distance("features", "mean", dim))
    candidate = expr(
        "struct(if(n = 2, 0D, distance), id medoid_id, features center, distance)"
    )
    medoids = members.groupBy("cluster_no", "n").agg(F.min(candidate).alias("best"))
    return medoids.select(
        "cluster_no", "n", "best.medoid_id", "best.center", "best.distance"
    )


def cluster_outliers(assigned: DataFrame, limit: int = N_OUTLIERS) -> DataFrame:
    """Return each cluster's `limit` farthest members as (cluster_no, place, id, distance).

    Spark applies the limit within each task before the shuffle, so large clusters don't cause skew.
    """
    farthest_first = Window.partitionBy("cluster_no").orderBy(desc("distance"), "id")
    rank = row_number().over(farthest_first).alias("place")
    return assigned.select("cluster_no", rank, "id", "distance").filter(
        col("place") <= limit
    )


def cluster_silhouette(assigned: DataFrame, dim: int) -> DataFrame:
    """Return each cluster's size `n`, mean `silhouette` and count of negative scores (`misplaced`).

    Scores use squared Euclidean distance. A point's mean squared distance to a cluster's members
    equals its squared distance to their mean plus their variance, which avoids pairwise distances.
    """
    cluster_stats = _group_by_cluster(assigned, dim).agg(
        count("*").alias("n"),
        vectors.per_feature(vectors.MEAN, "features", dim).alias("mean"),
        vectors.per_feature(vectors.VARIANCE, "features", dim).alias("variance"),
    )
    distance_cols = (
        _mean_distances(stats_slice, dim)
        for stats_slice in ModelSlices(cluster_stats, "cluster_no", 2 * dim)
    )
    with_distances = with_best_candidate(
        assigned.select("cluster_no", "features"),
        "apart",
        distance_cols,
        _min_distances,
    )
    max_distance = greatest("apart.own", "apart.other")
    is_defined = (max_distance > 0) & (max_distance < float("inf"))
    silhouette = when(
        is_defined, expr("apart.other - apart.own") / max_distance
    ).otherwise(0.0)
    return (
        with_distances.withColumn("silhouette", silhouette)
        .groupBy("cluster_no")
        .agg(
            count("*").alias("n"),
            avg("silhouette").alias("silhouette"),
            expr("count_if(silhouette < 0) AS misplaced"),
        )
    )


def _group_by_cluster(assigned: DataFrame, dim: int) -> GroupedData:
    return assigned.withColumn(
        "features", vectors.require_complete("features", dim)
    ).groupBy("cluster_no")


def _min_distances(left: Column, right: Column) -> Column:
    return struct(
        *(least(left[field], right[field]).alias(field) for field in ("own", "other"))
    )


def _mean_distances(cluster_stats: pa.Table, dim: int) -> Column:
    """Compute the mean squared intra-cluster (`own`) and nearest-cluster (`other`) distances.

    `own` excludes the point itself. Either is infinite if `cluster_stats` covers no points to
    compare against.
    """
    cluster_numbers = cluster_stats["cluster_no"].to_numpy()
    sizes = cluster_stats["n"].to_numpy()
    means = to_matrix(cluster_stats["mean"], dim)
    variances = to_matrix(cluster_stats["variance"], dim).sum(axis=1)

    def compute_mean_distances(points: np.ndarray, assignments: np.ndarray) -> pa.Array:
        intra_cluster, nearest_cluster = np.full((2, len(points)), np.inf)
        by_feature = np.ascontiguousarray(points.T)
        for cluster_no, size, mean, variance in zip(
            cluster_numbers, sizes, means, variances
        ):
            mean_sq_distances = (
                np.square(by_feature - mean[:, None]).sum(axis=0) + variance
            )
            is_member = assignments == cluster_no
            np.minimum(
                nearest_cluster,
                mean_sq_distances,
                out=nearest_cluster,
                where=~is_member,
            )
            if size > 1:
                intra_cluster[is_member] = (
                    mean_sq_distances[is_member] * size / (size - 1)
                )
        return to_struct(own=intra_cluster, other=nearest_cluster)

    distances_udf = matrix_udf(
        compute_mean_distances, dim, "struct<own: double, other: double>"
    )
    return distances_udf("features", "cluster_no")
