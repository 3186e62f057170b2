"""Queries that validate, reshape, profile and standardize vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vectormill.operators import vectors
from vectormill.queries.inputs import FORM_DIM, SENSOR_DIM, Tables

# Fraction of the observed shift applied in a damped update.
DAMPING = 0.25


def invalid_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the points that fail vector validation, with the reason for each."""
    return vectors.invalid_vectors(
        Tables(spark, sf_dir).read("point_vectors"), SENSOR_DIM
    )


def dataset_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row/class counts and vector lengths of both labeled tables, including invalid rows."""
    tables = Tables(spark, sf_dir)
    raw_shape, binned_shape = (
        vectors.dataset_shape(tables.read(name), column).select(
            lit(name).alias("dataset"), "*"
        )
        for name, column in (
            ("labeled_vectors", "features"),
            ("binned_vectors", "bins"),
        )
    )
    return raw_shape.union(binned_shape)


def explode_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the valid measurements into long format, one row per feature value."""
    exploded = vectors.explode_features(Tables(spark, sf_dir).measurements())
    return exploded.select("id", "feature", "label", "value")


def combine_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join messages to their stored points and compute sum, shift, damped shift and midpoint."""
    tables = Tables(spark, sf_dir)
    points = tables.points().toDF("point_id", "stored")
    messages = tables.messages().select("msg_id", "point_id", "features")
    # Messages may be heavily skewed on point_id. Both join inputs come directly from a shuffle,
    # which lets AQE's skew join optimization split a hot key's messages across multiple tasks.
    pairs = messages.dropDuplicates(["msg_id", "point_id"]).join(points, "point_id")
    for op, left, right, output_col in (
        ("add", "stored", "features", "total"),
        ("subtract", "features", "stored", "shift"),
        ("multiply", "shift", DAMPING, "damped"),
        ("divide", "total", 2, "midpoint"),
    ):
        pairs = vectors.combine_vectors(pairs, op, left, right, output_col)
    return pairs.select("msg_id", "point_id", "total", "shift", "damped", "midpoint")


def measure_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each point's L2 norm, and its dot product with and distance from the global mean."""
    points = Tables(spark, sf_dir).points()
    mean = vectors.feature_moments(points, SENSOR_DIM).mean
    return vectors.measure_vectors(points, SENSOR_DIM, right=mean).drop("features")


def standardize_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale form features to zero mean and unit variance, so that none dominates distances."""
    forms = Tables(spark, sf_dir).forms()
    moments = vectors.feature_moments(forms, FORM_DIM)
    return vectors.standardize_vectors(forms, moments).drop("features")


def feature_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics and approximate distinct counts per classification feature."""
    return vectors.feature_profile(Tables(spark, sf_dir).labeled_text())
