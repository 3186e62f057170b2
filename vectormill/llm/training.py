"""Shared training utilities for small models: deterministic row sampling and an Adam optimizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vectormill.functions.draws import uniform

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
STABILISER = 1e-8


def sample_distinct_rows(
    df: DataFrame, fraction: Column | float, seed: int
) -> DataFrame:
    """Sample about `fraction` of the distinct rows and add a uniformly distributed `draw` column.

    Filtering during the scan prevents a later `orderBy("draw").limit(n)` from collecting `n` rows
    from every task.
    """
    sampled = df.withColumn("draw", uniform(seed, *df.columns) / fraction).filter(
        col("draw") < 1
    )
    return sampled.distinct()


class Adam:
    """Adam optimizer with in-place updates and a learning rate that decays linearly to zero."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, n_steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = rate
        self._n_steps = n_steps
        self._done = 0
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        rate = self._rate * (1 - self._done / self._n_steps)
        self._done += 1
        rate *= (1 - SQUARE_DECAY**self._done) ** 0.5 / (1 - MEAN_DECAY**self._done)
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments
        ):
            exp_avg += (1 - MEAN_DECAY) * (grad - exp_avg)
            exp_avg_sq += (1 - SQUARE_DECAY) * (grad * grad - exp_avg_sq)
            param -= rate * exp_avg / (np.sqrt(exp_avg_sq) + STABILISER)
