"""Queries that index, sample and split rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectormill.operators import ordering, sampling
from vectormill.plans.classification import run_split
from vectormill.queries.inputs import Tables
from vectormill.storage import make_unique_path


def with_row_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each point a consecutive row index, ordered by sensor (nulls first) and then id."""
    points = Tables(spark, sf_dir).read("point_vectors").select("id", "sensor")
    return ordering.with_row_index(points, ["sensor", "id"])


def sample_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of the labeled vectors, and flag each row as in or out."""
    labeled = Tables(spark, sf_dir).read("labeled_vectors")
    sampling.sample_fraction(labeled).write.parquet(make_unique_path(spark, "sample"))
    return labeled.select("id", "label", sampling.is_sampled().alias("sampled"))


def sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample ten valid points without replacement, for use as initial cluster centers."""
    return sampling.sample_rows(Tables(spark, sf_dir).points())


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every fifth labeled vector in id order to the test set, regardless of id gaps."""
    labeled = Tables(spark, sf_dir).read("labeled_vectors").select("id", "label")
    split_expr = sampling.assign_split(index="row_pos")
    return ordering.with_row_index(labeled, ["id"]).withColumn("side", split_expr)


def holdout_split_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the classification text into train and test files, holding out every fifth line."""
    split = run_split(
        Tables(spark, sf_dir).read("labeled_lines"), make_unique_path(spark, "split")
    )
    return split.selectExpr("id", "line_pos", "folder AS side", "line")
