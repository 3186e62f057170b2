"""Save and load fitted models as small Parquet tables for reuse across jobs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vectormill.frames import collect_bounded, local_table
from vectormill.functions.vectors import is_valid
from vectormill.operators.bayes import MODEL_SCHEMA
from vectormill.operators.logistic import LinearModel
from vectormill.operators.nearest import Centers
from vectormill.operators.quantiles import CUTS_SCHEMA

CENTER_SETS_SCHEMA = "center_set string, cluster_no int, center array<double>"
LINEAR_MODELS_SCHEMA = "model_name string, weights array<double>, intercept double"


def write_centers(spark: SparkSession, path: str, name: str, centers: Centers) -> None:
    rows = (
        (name, cluster_no, vector)
        for cluster_no, vector in zip(centers.numbers, centers.vectors)
    )
    local_table(spark, rows, CENTER_SETS_SCHEMA).coalesce(1).write.parquet(path)


def read_center_sets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CENTER_SETS_SCHEMA).parquet(path)


def read_centers(
    spark: SparkSession, path: str, name: str, dim: int, strict: bool = False
) -> Centers:
    """Load the named set's valid centers (`dim` finite elements). If `strict`, all must be valid."""
    centers_df = read_center_sets(spark, path).filter(col("center_set") == name)
    centers = Centers.from_frame(
        centers_df if strict else centers_df.filter(is_valid("center", dim)), dim
    )
    if not centers:
        raise ValueError(
            f"{path} has no set {name!r} of centers with {dim} finite elements"
        )
    return centers


def load_center_sets(centers_df: DataFrame, dim: int) -> dict[str, Centers]:
    """Collect all center sets into a dict keyed by name, skipping invalid centers."""
    centers_by_set = defaultdict(list)
    for row in collect_bounded(
        centers_df.filter(is_valid("center", dim)), dim, "centers"
    ):
        centers_by_set[row.center_set].append((row.cluster_no, row.center))
    return {
        name: Centers.from_pairs(centers_by_set[name], dim)
        for name in sorted(centers_by_set)
    }


def write_linear_model(
    spark: SparkSession, path: str, name: str, model: LinearModel
) -> None:
    local_table(spark, [(name, *model)], LINEAR_MODELS_SCHEMA).write.parquet(path)


def read_linear_models(
    spark: SparkSession, path: str, dim: int, names: Sequence[str] | None = None
) -> dict[str, LinearModel]:
    """Load the models in `names`, or all valid models if `names` is None.

    A valid model has `dim` finite weights. Raises `ValueError` if a requested model is missing or
    invalid. Intercepts default to 0 if the table has no `intercept` column.
    """
    models_df = spark.read.schema(LINEAR_MODELS_SCHEMA).parquet(path)
    if names is not None:
        models_df = models_df.filter(col("model_name").isin(list(names)))
    rows = collect_bounded(
        models_df.withColumn("valid", is_valid("weights", dim)), dim, "models"
    )
    validity_by_name = {row.model_name: row.valid for row in rows}
    for name in names or ():
        if name not in validity_by_name:
            raise ValueError(f"{path} has no model named {name!r}")
        if not validity_by_name[name]:
            raise ValueError(
                f"model {name!r} must have exactly {dim} weights, all finite"
            )
    return {
        row.model_name: LinearModel(np.array(row.weights), row.intercept or 0.0)
        for row in rows
        if row.valid
    }


def write_cuts(cuts: DataFrame, path: str) -> None:
    cuts.coalesce(1).write.parquet(path)


def read_cuts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CUTS_SCHEMA).parquet(path)


def write_bayes_model(model: DataFrame, path: str) -> None:
    model.write.parquet(path)


def read_bayes_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)
