"""Streaming jobs that maintain small summary tables. Late messages update earlier periods."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

from vectormill import storage
from vectormill.frames import lookup_join
from vectormill.functions import vectors
from vectormill.functions.matrices import digest
from vectormill.functions.periods import utc_day, utc_hour
from vectormill.operators.bayes import MODEL_SCHEMA, bin_counts, model_from_counts
from vectormill.operators.bin_scores import BinGrid
from vectormill.operators.evaluation import ACCURACY_SCHEMA, accuracy
from vectormill.operators.logistic import LinearModel, predict_with_models
from vectormill.operators.nearest import Centers, assign_nearest
from vectormill.operators.vectors import valid_vectors
from vectormill.sources.journal import JournaledTable
from vectormill.streaming.redelivery import deduplicate_messages
from vectormill.streaming.sinks import StreamingJob, publish_snapshot

DRIFT_SCHEMA = (
    "observed_day date, cluster_no int, n bigint, mean_distance double, shift double"
)
HOURLY_ACCURACY_SCHEMA = f"model_name string, hour_start timestamp, {ACCURACY_SCHEMA}"


def train_bayes(
    binned_df: DataFrame, grid: BinGrid, folder: str, interval: str | None = None
) -> StreamingJob:
    """Aggregate training rows into bin counts and publish a full Bayes model after each batch."""
    table = JournaledTable(binned_df.sparkSession, folder, MODEL_SCHEMA)
    return publish_snapshot(
        bin_counts(binned_df.filter(grid.usable())), table, interval, model_from_counts
    )


def monitor_cluster_drift(
    stream_df: DataFrame, centers: Centers, folder: str, interval: str | None = None
) -> StreamingJob:
    """Compute drift metrics per UTC day and cluster.

    `mean_distance` is the mean distance from messages to their center, and `shift` is the distance
    from their mean vector to that center. A growing shift indicates that the centers need refitting.
    """
    spark, dim = stream_df.sparkSession, centers.dim
    storage.save_or_validate_settings(spark, folder, centers=centers.digest())
    messages_df = _prepare_messages(
        stream_df, dim, utc_day("observed_at").alias("observed_day")
    )
    daily_stats_df = (
        assign_nearest(messages_df, centers)
        .groupBy("observed_day", "cluster_no")
        .agg(
            count("*").alias("n"),
            avg("distance").alias("mean_distance"),
            vectors.per_feature("sum({0}) / count(*)", "features", dim).alias("mean"),
        )
    )

    def with_shift(stats_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            stats_df, centers.to_frame(spark), ["cluster_no"], dim, "observed_day"
        )
        shift_col = vectors.distance("mean", "center", dim).alias("shift")
        return joined_df.select(
            "observed_day", "cluster_no", "n", "mean_distance", shift_col
        )

    return publish_snapshot(
        daily_stats_df,
        JournaledTable(spark, folder, DRIFT_SCHEMA),
        interval,
        with_shift,
    )


def monitor_accuracy(
    stream_df: DataFrame,
    models: Mapping[str, LinearModel],
    dim: int,
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Compute each linear model's accuracy on labeled messages per UTC hour.

    Restarting with different models raises `ValueError`.
    """
    digests = (f"{name}={digest(np.append(*model))}" for name, model in models.items())
    storage.save_or_validate_settings(
        stream_df.sparkSession, folder, models=", ".join(sorted(digests))
    )
    hour_col = utc_hour("observed_at").alias("hour_start")
    messages_df = _prepare_messages(
        stream_df.filter("label IS NOT NULL"), dim, hour_col, "label"
    )
    accuracy_df = accuracy(
        predict_with_models(messages_df, models, dim), "model_name", "hour_start"
    )
    table = JournaledTable(stream_df.sparkSession, folder, HOURLY_ACCURACY_SCHEMA)
    return publish_snapshot(accuracy_df, table, interval)


def _prepare_messages(
    stream_df: DataFrame, dim: int, *columns: Column | str
) -> DataFrame:
    valid_df = valid_vectors(stream_df.filter("observed_at IS NOT NULL"), dim)
    return deduplicate_messages(valid_df.select("msg_id", "features", *columns))
