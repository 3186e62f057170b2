"""Cross-validated grid search and one-vs-rest logistic regression, with scans shared across fits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vectormill.batches import Batches, BatchStream
from vectormill.frames import ModelSlices, local_table
from vectormill.functions.matrices import get_labels, to_matrix
from vectormill.operators.bin_scores import (
    BinGrid,
    ScoreTable,
    sum_weights,
    with_best_class,
)
from vectormill.operators.evaluation import ACCURACY_SCHEMA
from vectormill.operators.logistic import (
    AscentSettings,
    LogisticFit,
    fit_models,
    sigmoid,
)
from vectormill.operators.sampling import N_FOLDS, assign_fold

ONE_VS_REST = AscentSettings(rate=1.0, growth=0.0)


def logistic_grid_search(
    labeled: DataFrame,
    dim: int,
    param_grid: Sequence[AscentSettings],
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Cross-validate `param_grid`, returning (setting, fold, iterations, correct, total, accuracy).

    Learning rates apply to the mean gradient, so they are independent of dataset size.
    """
    with_folds = labeled.select("label", "features", assign_fold(n_folds).alias("fold"))
    with Batches.cached(with_folds) as rows:
        fold_sizes = rows.sum(
            lambda batch: np.bincount(batch["fold"], minlength=n_folds), (n_folds,)
        )
        initial_fits = {
            (setting_index, fold): LogisticFit(
                dim, _scale_learning_rate(fold_sizes.sum() - fold_size, settings)
            )
            for setting_index, settings in enumerate(param_grid)
            for fold, fold_size in enumerate(fold_sizes)
            if fold_size
        }
        fits = fit_models(initial_fits, partial(_fold_gradients, rows))
        weights = np.reshape([fit.weights for fit in fits.values()], (len(fits), dim))
        correct_counts = _count_correct_in_fold(rows, list(fits), weights)

    results = (
        (
            setting_index,
            fold,
            fit.iterations,
            int(n_correct),
            int(fold_sizes[fold]),
            n_correct / fold_sizes[fold],
        )
        for ((setting_index, fold), fit), n_correct in zip(fits.items(), correct_counts)
    )
    schema = f"setting int, fold int, iterations int, {ACCURACY_SCHEMA}"
    return local_table(labeled.sparkSession, results, schema)


def one_vs_rest_predict(
    train: DataFrame,
    test: DataFrame,
    grid: BinGrid,
    settings: AscentSettings = ONE_VS_REST,
) -> DataFrame:
    """Fit one model per class on one-hot encoded bins, and add `prediction` and `margin` to `test`.

    The encoding is never materialized: a row's bins index directly into the weights. The learning
    rate applies to the mean gradient. Ties are broken by lowest label.
    """
    with Batches.cached(train.select("label", "bins")) as rows:
        n_rows = rows.sum(len, ())
        if not n_rows:
            raise ValueError("there are no training rows")
        initial_fit = LogisticFit(grid.n_cells, _scale_learning_rate(n_rows, settings))

        def fit_classes(classes: pa.Table) -> ScoreTable:
            labels = np.sort(classes["label"].to_numpy())
            fits = fit_models(
                dict.fromkeys(labels, initial_fit),
                partial(_class_gradients, rows, grid),
            )
            weights = np.column_stack([fit.weights for fit in fits.values()])
            return ScoreTable(labels, np.zeros(len(labels)), weights)

        history_size = grid.n_cells * settings.max_iter
        slices = ModelSlices(
            rows.map(_distinct_batch_labels, "label int").distinct(),
            "label",
            history_size,
        )
        return with_best_class(test, grid, map(fit_classes, slices), "margin")


def _scale_learning_rate(n_rows: int, settings: AscentSettings) -> AscentSettings:
    return replace(settings, rate=settings.rate / max(1, n_rows))


def _fold_gradients(
    rows: Batches, fit_keys: list[tuple[int, int]], weights: np.ndarray
) -> np.ndarray:
    """Compute the gradient of each (setting, fold) fit, excluding its held-out fold."""
    held_out_folds = np.array([fold for _, fold in fit_keys])[:, None]

    def compute_batch_gradients(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["features"], weights.shape[1])
        residuals = get_labels(batch) - sigmoid(weights @ points.T)
        return (residuals * (batch["fold"].to_numpy() != held_out_folds)) @ points

    return rows.sum(compute_batch_gradients, weights.shape)


def _count_correct_in_fold(
    rows: Batches, fit_keys: list[tuple[int, int]], weights: np.ndarray
) -> np.ndarray:
    """Count the correct predictions of each (setting, fold) fit on its held-out fold."""
    held_out_folds = np.array([fold for _, fold in fit_keys])[:, None]

    def count_correct_in_batch(batch: pa.RecordBatch) -> np.ndarray:
        margins = weights @ to_matrix(batch["features"], weights.shape[1]).T
        is_correct = np.sign(margins) == 2 * get_labels(batch) - 1
        return (is_correct & (batch["fold"].to_numpy() == held_out_folds)).sum(axis=1)

    return rows.sum(count_correct_in_batch, (len(fit_keys),))


def _distinct_batch_labels(batches: BatchStream) -> BatchStream:
    return (pa.record_batch({"label": batch["label"].unique()}) for batch in batches)


def _class_gradients(
    rows: Batches, grid: BinGrid, labels: list[int], weights: np.ndarray
) -> np.ndarray:
    """Compute the one-vs-rest gradient for each label."""
    weights_by_cell = np.ascontiguousarray(weights.T)

    def compute_batch_gradients(batch: pa.RecordBatch) -> np.ndarray:
        cells = grid.cells(to_matrix(batch["bins"], grid.dim))
        targets = get_labels(batch)[:, None] == labels
        residuals = targets - sigmoid(sum_weights(weights_by_cell, cells))
        repeated_residuals = (residual.repeat(grid.dim) for residual in residuals.T)
        return np.array(
            [np.bincount(cells.ravel(), r, grid.n_cells) for r in repeated_residuals]
        )

    return rows.sum(compute_batch_gradients, weights.shape)
