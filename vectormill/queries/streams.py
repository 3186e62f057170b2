"""Queries that stream a table and return the output once all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vectormill.queries.inputs import CODED_GRID, SENSOR_DIM, SENSOR_GRID, Tables
from vectormill.storage import make_unique_path
from vectormill.streaming import monitors, online, scoring


def stream_parse_labeled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest streaming text into typed and quarantine tables, and count rows per source file."""
    lines = Tables(spark, sf_dir).stream("labeled_lines")
    job = scoring.load_labeled(
        lines, SENSOR_DIM, make_unique_path(spark, "labeled")
    ).finish()
    all_rows = job.result().union(job.quarantined())
    return all_rows.groupBy("file_path").agg(
        expr("count(label) AS accepted"),
        expr("count_if(label IS NULL) AS rejected"),
        expr("count_if(label = 1) AS positives"),
    )


def stream_assign_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate messages and assign each to its nearest 'main' center."""
    tables = Tables(spark, sf_dir)
    path = make_unique_path(spark, "assignments")
    job = scoring.assign_messages(
        tables.stream("vector_feed"), tables.centers("main"), path
    )
    return job.finish().result().select("msg_id", "point_id", "cluster_no", "distance")


def stream_bayes_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each message using bins and a Bayes model fitted on the stored measurements."""
    tables = Tables(spark, sf_dir)
    path = make_unique_path(spark, "predictions")
    feed = tables.stream("vector_feed")
    job = scoring.classify_messages(feed, tables.labeled(), SENSOR_GRID, path)
    return job.finish().result().select("msg_id", "prediction", "votes")


def stream_bayes_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a Bayes model incrementally on streaming binned rows and return the published model."""
    train = Tables(spark, sf_dir).stream("binned_vectors").filter("folder = 'train'")
    job = monitors.train_bayes(
        train, CODED_GRID, make_unique_path(spark, "bayes_model")
    )
    return job.finish().result()


def stream_cluster_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily drift of incoming points from their nearest 'main' centers."""
    tables = Tables(spark, sf_dir)
    path = make_unique_path(spark, "drift")
    job = monitors.monitor_cluster_drift(
        tables.stream("vector_feed"), tables.centers("main"), path
    )
    return job.finish().result()


def stream_logistic_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hourly accuracy of the 'baseline' and 'challenger' models."""
    tables = Tables(spark, sf_dir)
    path = make_unique_path(spark, "accuracy")
    models = tables.linear_models("baseline", "challenger")
    job = monitors.monitor_accuracy(
        tables.stream("vector_feed"), models, SENSOR_DIM, path
    )
    return job.finish().result()


def stream_online_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the 'main' centers with online k-means and return their history."""
    tables = Tables(spark, sf_dir)
    path = make_unique_path(spark, "centers")
    job = online.train_online_kmeans(
        tables.stream("vector_feed"), tables.centers("main"), path
    )
    return job.finish().result()


def stream_online_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a logistic model online, evaluating it on unseen rows at each step."""
    feed = Tables(spark, sf_dir).stream("vector_feed")
    return (
        online.train_online_logistic(
            feed, SENSOR_DIM, make_unique_path(spark, "weights")
        )
        .finish()
        .result()
    )
