"""Linear classifiers and binary logistic regression trained by full-batch gradient ascent."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, inline, raise_error, when

from vectormill.batches import Batches
from vectormill.frames import local_table, persisted, partition_count, task_slots
from vectormill.functions.literals import nested_literal
from vectormill.functions.matrices import get_labels, to_matrix
from vectormill.functions.vectors import MAX_UNROLLED_DIM, require_valid, dot, is_valid

log = logging.getLogger(__name__)

# Reading a cached row costs as much as processing it, so cache rows in blocks to amortize reads.
ROWS_PER_BLOCK = 256


class LinearModel(NamedTuple):
    """A linear model with margin `weights . features + intercept`."""

    weights: np.ndarray
    intercept: float = 0.0


@dataclass(frozen=True)
class AscentSettings:
    """Hyperparameters for the update `step = rate * gradient`, `w = (1 + growth) * w + step`.

    A positive `growth` scales the weights up, as the default does very slightly; a negative one is
    standard L2 weight decay. Training stops when `|step| / |w|` is at most `tol` or is 0/0, or
    after `max_iter` iterations.
    """

    rate: float = 2e-6
    growth: float = 2e-8
    tol: float = 0.075
    max_iter: int = 100


DEFAULT_ASCENT = AscentSettings()


class AscentIteration(NamedTuple):
    """Weights and relative change after an iteration (NaN for 0/0, infinite for any other x/0)."""

    weights: np.ndarray
    change: float


@dataclass(frozen=True)
class LogisticFit:
    """State of an in-progress or completed fit, with zero-initialized weights and no intercept."""

    dim: int
    settings: AscentSettings = DEFAULT_ASCENT
    history: tuple[AscentIteration, ...] = ()

    @property
    def weights(self) -> np.ndarray:
        return self.history[-1].weights if self.history else np.zeros(self.dim)

    @property
    def model(self) -> LinearModel:
        return LinearModel(self.weights)

    @property
    def iterations(self) -> int:
        return len(self.history)

    @property
    def finished(self) -> bool:
        return bool(self.history) and not (
            self.history[-1].change > self.settings.tol
            and self.iterations < self.settings.max_iter
        )

    def stepped(self, gradient: np.ndarray) -> LogisticFit:
        step = self.settings.rate * gradient
        weights = (1 + self.settings.growth) * self.weights + step
        with np.errstate(divide="ignore", invalid="ignore"):
            change = float(np.linalg.norm(step) / np.linalg.norm(weights))
        return replace(self, history=(*self.history, AscentIteration(weights, change)))


def logistic_fit(
    labeled: DataFrame, dim: int, settings: AscentSettings = DEFAULT_ASCENT
) -> LogisticFit:
    """Train on valid (label, features) rows, which are read once and cached during the fit.

    Labels other than 0 and 1 are used in the gradient unchanged.
    """
    fit = LogisticFit(dim, settings)
    with cached_for_ascent(labeled.select("label", "features"), dim) as batches:
        while not fit.finished:
            fit = advance(batches, fit)
    return fit


@contextmanager
def cached_for_ascent(labeled: DataFrame, dim: int) -> Iterator[Batches]:
    """Cache rows with `label` and `features` columns in the format that `advance` scans fastest.

    For low-dimensional vectors, summing the gradient in Spark SQL is faster than serializing them
    to Python, so they are cached in blocks, with any other columns collected into arrays. Larger
    vectors would exceed codegen size limits and are cached as Arrow batches.
    """
    if 0 < dim <= MAX_UNROLLED_DIM:
        with persisted(_pack_blocks(_to_training_examples(labeled, dim))) as blocks:
            yield Batches(blocks)
    else:
        with Batches.cached(labeled) as batches:
            yield batches


def advance(labeled: Batches, fit: LogisticFit) -> LogisticFit:
    """Run and log one gradient ascent iteration over batches from `cached_for_ascent`."""
    if labeled.packed:
        fit = fit.stepped(_gradients(labeled, [fit.model])[0])
    else:
        fit = fit.stepped(_gradient_in_sql(labeled.table, fit.weights))
    change = fit.history[-1].change
    weights = fit.weights.tolist()
    log.info(
        "logistic iteration %d: change %.6g, weights %s",
        fit.iterations,
        change,
        weights,
    )
    if fit.finished and change > fit.settings.tol:
        log.warning(
            "logistic ran out of iterations before it converged; try a lower rate"
        )
    return fit


def fit_models(
    fits: Mapping[Hashable, LogisticFit],
    compute_gradients: Callable[[list, np.ndarray], np.ndarray],
) -> dict[Hashable, LogisticFit]:
    """Run independent fits to completion, sharing one scan per iteration.

    `compute_gradients` receives the keys of the unfinished fits and their weights, one row per fit.
    """
    fits = dict(fits)
    while active_keys := [key for key, fit in fits.items() if not fit.finished]:
        gradients = compute_gradients(
            active_keys, np.array([fits[key].weights for key in active_keys])
        )
        fits.update(
            {
                key: fits[key].stepped(gradient)
                for key, gradient in zip(active_keys, gradients)
            }
        )
    return fits


def logistic_gradient(
    labeled: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Sum `x * (label - sigmoid(margin))` over rows, returning (model_name, feature, gradient)."""
    examples = labeled.select("label", "features")
    gradients = _gradients(Batches(examples), list(models.values())) if models else []
    records = (
        (name, feature, value)
        for name, gradient in zip(models, gradients)
        for feature, value in enumerate(gradient)
    )
    return local_table(
        examples.sparkSession,
        records,
        "model_name string, feature int, gradient double",
    )


def logistic_predict(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add `margin`, the `probability` of class 1, and `prediction` (1, 0, or null at margin 0)."""
    dim = len(model.weights)
    margin = dot("features", model.weights, dim) + model.intercept
    validated = df.withColumn("features", require_valid("features", dim))
    return _with_prediction(validated.withColumn("margin", margin))


def predict_with_models(
    df: DataFrame, models: Mapping[str, LinearModel], dim: int
) -> DataFrame:
    """Score every model in one scan, adding `model_name` and the `logistic_predict` columns."""
    model_records = [
        {
            "model_name": name,
            "_weights": list(model.weights),
            "_intercept": model.intercept,
        }
        for name, model in models.items()
    ]
    models_literal = nested_literal(
        model_records,
        "array<struct<model_name: string, _weights: array<double>, _intercept: double>>",
    )
    margin = dot("features", "_weights", dim) + col("_intercept")
    with_models = df.withColumn("features", require_valid("features", dim)).select(
        "*", inline(models_literal)
    )
    return _with_prediction(
        with_models.withColumn("margin", margin).drop("_weights", "_intercept")
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.selectExpr(
        "*",
        "1 / (1 + exp(-margin)) AS probability",
        "CASE WHEN margin > 0 THEN 1 WHEN margin < 0 THEN 0 END AS prediction",
    )


def _to_training_examples(labeled: DataFrame, dim: int) -> DataFrame:
    """Convert rows to `example` structs of (label, x0, x1, ...), failing the job on invalid rows.

    Coalescing to zero never changes a value. It marks the fields as non-nullable, which lets Spark
    skip a null check per value on every scan.
    """
    invalid_vector_error = raise_error(
        f"every vector must have exactly {dim} elements, all finite"
    )
    features = when(is_valid("features", dim), col("features")).otherwise(
        invalid_vector_error
    )
    label = coalesce("label", raise_error("every training row must have a label"))
    fields = {"label": "label"} | {f"x{i}": f"features[{i}]" for i in range(dim)}
    fields_sql = ", ".join(
        f"coalesce(double({sql}), 0D) AS {name}" for name, sql in fields.items()
    )
    validated = labeled.withColumns({"features": features, "label": label})
    return validated.selectExpr(
        "* EXCEPT (label, features)", f"struct({fields_sql}) AS example"
    )


def _pack_blocks(examples: DataFrame) -> DataFrame:
    """Pack each column into bounded-size arrays, repartitioning evenly to avoid straggler tasks.

    Partition assignment is independent of row order, so a lost partition is recomputed with the
    same rows.
    """
    n_slots = task_slots(examples.sparkSession)
    n_partitions = n_slots * max(1, math.ceil(partition_count(examples) / n_slots))
    partition_id_sql = (
        f"pmod(hash(example, spark_partition_id()), {n_partitions}) AS _part"
    )
    repartitioned = examples.selectExpr("*", partition_id_sql).repartitionById(
        n_partitions, "_part"
    )
    block_id_sql = f"monotonically_increasing_id() div {ROWS_PER_BLOCK} AS _block"
    array_cols = (collect_list(name).alias(name) for name in examples.columns)
    blocks = (
        repartitioned.selectExpr("*", block_id_sql)
        .groupBy("_block", "_part")
        .agg(*array_cols)
    )
    return blocks.select(examples.columns)


def _gradient_in_sql(blocks: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute the gradient in SQL. Weights go through `explode` so iterations reuse compiled code."""
    feature_indices = range(len(weights))
    weight_literals = [
        f"{value}D" if np.isfinite(value) else f"double('{value}')" for value in weights
    ]
    weights_sql = ", ".join(f"{weight_literals[i]} AS w{i}" for i in feature_indices)
    with_weights = blocks.selectExpr(
        "example", f"explode(array(struct({weights_sql}))) AS model"
    )
    examples = with_weights.selectExpr("explode(example) AS example", "model")
    margin_sql = " + ".join(f"model.w{i} * example.x{i}" for i in feature_indices)
    error_sql = f"coalesce(example.label - 1 / (1 + exp(-({margin_sql}))), 0D) AS error"
    sums_sql = ", ".join(f"sum(error * example.x{i})" for i in feature_indices)
    [[totals]] = (
        examples.selectExpr("example", error_sql)
        .selectExpr(f"array({sums_sql}) AS totals")
        .collect()
    )
    return np.array([total or 0.0 for total in totals])


def _gradients(labeled: Batches, models: Sequence[LinearModel]) -> np.ndarray:
    """Compute all gradients in a single scan, returning one row per model."""
    weights = np.array([model.weights for model in models])
    intercepts = np.array([[model.intercept] for model in models])

    def compute_batch_gradients(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["features"], weights.shape[1])
        return (get_labels(batch) - sigmoid(weights @ points.T + intercepts)) @ points

    return labeled.sum(compute_batch_gradients, weights.shape)
