"""L2-regularized logistic regression with an intercept, solved by Newton's method.

Each scan computes the loss, gradient and Hessian together, and the solver converges in a few scans
regardless of dataset size or feature scale. The Hessian has `(dim + 1)^2` entries, which is
practical for up to about 2,000 features.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vectormill.batches import Batches
from vectormill.frames import max_model_rows
from vectormill.functions.matrices import get_labels, to_matrix
from vectormill.operators.logistic import LinearModel, sigmoid

log = logging.getLogger(__name__)

# Armijo condition: halve the step unless it achieves this fraction of the predicted decrease.
SUFFICIENT_DECREASE = 1e-4

# Differences in the objective below this are floating-point noise.
OBJECTIVE_TOLERANCE = 1e-13


class LossExpansion(NamedTuple):
    """The summed log loss and its derivatives. The intercept is the last coefficient."""

    n: int
    positives: int
    correct: int
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_logistic_newton(
    labeled: DataFrame,
    dim: int,
    penalty: float = 0.01,
    tol: float = 1e-6,
    max_scans: int = 200,
) -> LinearModel:
    """Minimize mean log loss plus `penalty / 2 * |w|^2` until the gradient norm is at most `tol`.

    Labels must be 0 or 1. The intercept is not penalized.
    """
    with Batches.cached(labeled.select("label", "features")) as batches:
        return _minimize(batches, np.append(np.full(dim, penalty), 0.0), tol, max_scans)


def _minimize(
    batches: Batches, penalties: np.ndarray, tol: float, max_scans: int
) -> LinearModel:
    coefficients, step = np.zeros((2, len(penalties)))
    prev_objective, slope = np.inf, 0.0
    for scan in range(1, max_scans + 1):
        candidate = coefficients + step
        expansion = compute_loss_expansion(batches, candidate)
        if not 0 < expansion.positives < expansion.n:
            raise ValueError("training needs rows of both classes, 0 and 1")
        objective = expansion.loss / expansion.n + penalties @ candidate**2 / 2
        if (
            not objective
            <= prev_objective + SUFFICIENT_DECREASE * slope + OBJECTIVE_TOLERANCE
        ):
            step, slope = step / 2, slope / 2
            continue
        gradient = expansion.gradient / expansion.n + penalties * candidate
        grad_norm = np.linalg.norm(gradient)
        log.info(
            "Newton scan %d: objective %.9g, gradient norm %.3g",
            scan,
            objective,
            grad_norm,
        )
        if grad_norm <= tol:
            return LinearModel(candidate[:-1], float(candidate[-1]))
        step = -np.linalg.solve(
            expansion.hessian / expansion.n + np.diag(penalties), gradient
        )
        coefficients = candidate
        prev_objective = objective
        slope = gradient @ step
    raise RuntimeError(
        f"the gradient's norm is still above {tol} after {max_scans} scans"
    )


def compute_loss_expansion(labeled: Batches, coefficients: np.ndarray) -> LossExpansion:
    """Compute loss, gradient and Hessian at `coefficients` in one scan of (label, features) rows."""
    n_coefficients = len(coefficients)
    if n_coefficients > max_model_rows(n_coefficients):
        raise ValueError(
            f"{n_coefficients - 1} features are too many for a second-order method"
        )

    def compute_batch_expansion(batch: pa.RecordBatch) -> np.ndarray:
        labels = get_labels(batch)
        design_matrix = np.column_stack(
            [to_matrix(batch["features"], n_coefficients - 1), np.ones(len(labels))]
        )
        margins = design_matrix @ coefficients
        signed_margins = margins * (2 * labels - 1)
        probabilities = sigmoid(margins)
        counts = [len(labels), labels.sum(), np.count_nonzero(signed_margins > 0)]
        loss = np.logaddexp(0, -signed_margins).sum()
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix
        return np.concatenate(
            [counts, [loss], (probabilities - labels) @ design_matrix, hessian.ravel()]
        )

    totals = labeled.sum(
        compute_batch_expansion, (4 + n_coefficients + n_coefficients**2,)
    )
    counts, [loss], gradient, hessian = np.split(totals, [3, 4, 4 + n_coefficients])
    return LossExpansion(
        *map(int, counts),
        float(loss),
        gradient,
        hessian.reshape(n_coefficients, n_coefficients),
    )
