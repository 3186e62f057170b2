"""Refit clusters after drift and atomically replace the stored centers and assignments."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vectormill.operators.clustering import KMEANS, ClusterSettings, fit_clustering
from vectormill.operators.nearest import Centers, assign_nearest
from vectormill.operators.vectors import valid_vectors
from vectormill.sources import models
from vectormill.sources.journal import Journal

CENTER_SET = "current"


def current_vectors(points: DataFrame, feed: DataFrame, dim: int) -> DataFrame:
    """Return each point's latest valid (id, features), falling back to its stored vector.

    Ties on `observed_at` are broken by the highest `msg_id`.
    """
    messages = valid_vectors(
        feed.filter("point_id IS NOT NULL AND observed_at IS NOT NULL"), dim
    )
    latest_features = expr("max_by(features, struct(observed_at, msg_id)) AS measured")
    updates = messages.groupBy(col("point_id").alias("id")).agg(latest_features)
    joined = valid_vectors(points, dim).join(updates, "id", "full")
    return joined.selectExpr("id", "coalesce(measured, features) AS features")


class StoredClustering:
    """Versioned centers and assignments, committed in one journal entry to keep them consistent.

    If `refit` is interrupted, the previous version remains current.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._journal = Journal(spark, f"{folder}/journal")

    def publish(self, points: DataFrame, centers: Centers) -> None:
        """Assign valid (id, features) rows to their nearest center and commit a new version."""
        version = uuid.uuid4().hex
        assign_nearest(points, centers).write.parquet(
            f"{self.folder}/{version}/assigned"
        )
        models.write_centers(
            self.spark, f"{self.folder}/{version}/centers", CENTER_SET, centers
        )
        self._journal.append({"version": version, "dim": centers.dim})

    def refit(self, settings: ClusterSettings = KMEANS) -> None:
        """Warm-start from the stored centers, keeping previous assignments as `old_cluster_no`."""
        old_centers = self.centers()
        points = self.assigned().selectExpr(
            "id", "features", "cluster_no AS old_cluster_no", "distance AS old_distance"
        )
        self.publish(
            points, fit_clustering(points, settings, old_centers).centers or old_centers
        )

    def centers(self) -> Centers:
        path = self._path("centers")
        return models.read_centers(
            self.spark, path, CENTER_SET, self._journal.latest["dim"]
        )

    def assigned(self) -> DataFrame:
        return self.spark.read.parquet(self._path("assigned"))

    def _path(self, name: str) -> str:
        if self._journal.latest is None:
            raise ValueError(f"{self.folder} holds no clustering yet")
        return f"{self.folder}/{self._journal.latest['version']}/{name}"
