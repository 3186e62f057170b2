"""Tables that are updated incrementally from daily batches of a measurement feed.

A batch is all or part of one UTC day of `arrived_at`. Days can be replayed, fully or partially and
in any order: every message is applied exactly once. Duplicate messages are identical, so they fall
on the same day. A table created with different centers or cuts is rejected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vectormill import storage
from vectormill.frames import store
from vectormill.functions.matrices import digest
from vectormill.functions.periods import utc_day
from vectormill.operators.bayes import (
    COUNTS_SCHEMA,
    bin_counts,
    merge_counts,
    model_from_counts,
)
from vectormill.operators.binning import BinEdges
from vectormill.operators.nearest import Centers, assign_nearest
from vectormill.operators.vectors import valid_vectors
from vectormill.sources.journal import JournaledTable

START_BATCH = "start"


class CurrentAssignments:
    """Cluster assignments from each point's latest measurement.

    A late-arriving older measurement never overwrites a newer one.
    """

    SCHEMA = "id bigint, observed_at timestamp, msg_id bigint, cluster_no int, distance double"

    def __init__(self, spark: SparkSession, folder: str, centers: Centers) -> None:
        storage.save_or_validate_settings(spark, folder, centers=centers.digest())
        self.table = JournaledTable(
            spark, folder, self.SCHEMA, _get_latest_per_point, key="id"
        )
        self.centers = centers

    def start(self, points: DataFrame) -> None:
        """Store initial assignments for (id, features) rows. Any measurement supersedes them."""
        initial_df = points.selectExpr(
            "id", "features", "timestamp(NULL) AS observed_at", "bigint(NULL) AS msg_id"
        )
        self.table.add(START_BATCH, self._assigned(initial_df))

    def upsert(self, feed_df: DataFrame) -> None:
        """Upsert assignments from messages with a non-null `point_id` and `observed_at`."""
        messages_df = feed_df.filter(
            "point_id IS NOT NULL AND observed_at IS NOT NULL"
        ).select(
            col("point_id").alias("id"),
            "features",
            "observed_at",
            "msg_id",
            utc_day("arrived_at").alias("day"),
        )
        self.table.add_each(
            _get_latest_per_point(self._assigned(messages_df), "day"), "day"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _assigned(self, rows: DataFrame) -> DataFrame:
        return assign_nearest(valid_vectors(rows, self.centers.dim), self.centers).drop(
            "features"
        )


class IncrementalBayesModel:
    """Incremental Bayes counts with fixed cuts, equivalent to training on all rows at once."""

    def __init__(
        self, spark: SparkSession, folder: str, cuts: DataFrame, dim: int
    ) -> None:
        self.edges = BinEdges.from_frame(cuts, dim)
        self.dim = dim
        storage.save_or_validate_settings(
            spark, folder, cuts=digest(*self.edges.by_feature)
        )
        self.table = JournaledTable(spark, folder, COUNTS_SCHEMA, merge_counts)

    def start(self, labeled_df: DataFrame) -> None:
        """Store initial counts for (label, features) rows."""
        self.table.add(START_BATCH, bin_counts(self._binned(labeled_df)))

    def merge(self, feed_df: DataFrame) -> None:
        """Add counts for unprocessed labeled messages, and record the messages under `counted`."""
        dated_df = feed_df.withColumn("day", utc_day("arrived_at"))
        version = uuid.uuid4().hex
        messages_df = (
            self._binned(dated_df).select("msg_id", "label", "bins", "day").distinct()
        )
        if paths := self._counted_paths(dated_df):
            processed_df = feed_df.sparkSession.read.parquet(
                *paths, recursiveFileLookup=True
            )
            messages_df = messages_df.join(processed_df, "msg_id", "left_anti")
        new_df = store(
            messages_df, f"{self.table.folder}/counted/{version}", partition_by="day"
        )
        self.table.add_each(bin_counts(new_df, "day"), "day", version)

    def read(self) -> DataFrame:
        return model_from_counts(self.table.read())

    def _counted_paths(self, df: DataFrame) -> list[str]:
        """Return the partition paths of committed messages, pruned to the days in `df`."""
        commits = [
            batch.split("@") for batch in self.table.batches if batch != START_BATCH
        ]
        days = (
            {str(row.day) for row in df.select("day").distinct().collect()}
            if commits
            else ()
        )
        folder = f"{self.table.folder}/counted"
        return [
            f"{folder}/{version}/day={day}" for day, version in commits if day in days
        ]

    def _binned(self, rows: DataFrame) -> DataFrame:
        valid_df = valid_vectors(rows.filter("label IS NOT NULL"), self.dim)
        return valid_df.withColumn("bins", self.edges.bins())


def _get_latest_per_point(rows: DataFrame, *group_by: str) -> DataFrame:
    """Return each point's latest observation, with ties going to the highest `msg_id`.

    Nulls sort first, so any non-null value takes precedence.
    """
    latest = expr("max(struct(observed_at, msg_id, cluster_no, distance)) AS newest")
    return rows.groupBy(*group_by, "id").agg(latest).select(*group_by, "id", "newest.*")
