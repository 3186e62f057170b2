"""Resumable training that checkpoints after every iteration.

To resume, call the same function again with the same `output_dir`. The checkpoint is rejected if
the settings, initial centers or input rows have changed. `pause_after` stops a run once the total
iteration count reaches that value, which is useful for short maintenance windows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vectormill import storage
from vectormill.batches import Batches
from vectormill.operators import clustering, logistic
from vectormill.operators.clustering import (
    KMEANS,
    Clustering,
    ClusterIteration,
    ClusterSettings,
)
from vectormill.operators.logistic import (
    DEFAULT_ASCENT,
    AscentIteration,
    AscentSettings,
    LogisticFit,
)
from vectormill.operators.nearest import Centers, assign_nearest
from vectormill.sources.journal import Journal
from vectormill.sources.models import write_linear_model

ASSIGNED_SCHEMA = "id bigint, cluster_no int, distance double"


def resume_clustering(
    points: DataFrame,
    initial_centers: Centers,
    output_dir: str,
    settings: ClusterSettings = KMEANS,
    pause_after: float = math.inf,
) -> Clustering:
    """Cluster valid (id, features) rows and write `output_dir/assignments` on completion."""
    spark = points.sparkSession
    journal = Journal(spark, f"{output_dir}/state")
    with _cache_with_fingerprint(points, "id", "features") as (batches, fingerprint):
        run_config = {
            **asdict(settings),
            "start": initial_centers.digest(),
            "input": fingerprint,
        }
        storage.save_or_validate_settings(spark, output_dir, **run_config)
        fit = Clustering(settings, initial_centers)
        if checkpoint := journal.latest:
            history = tuple(ClusterIteration(*step) for step in checkpoint["history"])
            fit = Clustering(
                settings,
                _deserialize_centers(checkpoint["centers"], initial_centers.dim),
                history,
            )

        while not fit.finished and fit.iterations < pause_after:
            [fit] = clustering.run_iteration(batches, [fit])
            state = {"centers": _serialize_centers(fit.centers), "history": fit.history}
            journal.append({"iteration": fit.iterations, **state})

    if fit.finished:
        assignments = assign_nearest(points, fit.centers).select(
            "id", "cluster_no", "distance"
        )
        storage.write_if_absent(
            spark, f"{output_dir}/assignments", assignments.write.parquet
        )
    return fit


def read_resumed_assignments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the assignments written by a completed `resume_clustering` run."""
    return spark.read.schema(ASSIGNED_SCHEMA).parquet(f"{output_dir}/assignments")


def resume_logistic(
    labeled: DataFrame,
    dim: int,
    output_dir: str,
    settings: AscentSettings = DEFAULT_ASCENT,
    pause_after: float = math.inf,
) -> LogisticFit:
    """Train on valid (label, features) rows and write `output_dir/model` on completion."""
    spark = labeled.sparkSession
    journal = Journal(spark, f"{output_dir}/state")
    cache = partial(logistic.cached_for_ascent, dim=dim)
    with _cache_with_fingerprint(labeled, "label", "features", cache=cache) as (
        batches,
        fingerprint,
    ):
        storage.save_or_validate_settings(
            spark, output_dir, **asdict(settings), dim=dim, input=fingerprint
        )
        fit = LogisticFit(dim, settings)
        if checkpoint := journal.latest:
            steps = (
                AscentIteration(np.array(w), change)
                for w, change in checkpoint["history"]
            )
            fit = LogisticFit(dim, settings, tuple(steps))

        while not fit.finished and fit.iterations < pause_after:
            fit = logistic.advance(batches, fit)
            history = [(weights.tolist(), change) for weights, change in fit.history]
            journal.append({"iteration": fit.iterations, "history": history})

    if fit.finished:
        write_model = partial(
            write_linear_model, spark, name="logistic", model=fit.model
        )
        storage.write_if_absent(spark, f"{output_dir}/model", write_model)
    return fit


@contextmanager
def _cache_with_fingerprint(
    df: DataFrame,
    *columns: str,
    cache: Callable[[DataFrame], AbstractContextManager[Batches]] = Batches.cached,
) -> Iterator[tuple[Batches, str]]:
    """Cache `columns` for training and fingerprint them, ignoring row order and partitioning."""

    def sum_checksum_bytes(batch: pa.RecordBatch) -> np.ndarray:
        checksums = batch["checksum"]
        if pa.types.is_list(checksums.type):
            checksums = checksums.flatten()
        # Sum each byte position separately so floating-point totals stay exact at any table size.
        return checksums.to_numpy().view(np.uint8).reshape(-1, 8).sum(axis=0)

    hashed = df.selectExpr(*columns, f"xxhash64({', '.join(columns)}) AS checksum")
    with cache(hashed) as batches:
        yield batches, "-".join(
            f"{total:.0f}" for total in batches.sum(sum_checksum_bytes, (8,))
        )


def _serialize_centers(centers: Centers) -> dict[str, list | None]:
    return {
        "numbers": centers.numbers.tolist(),
        "vectors": centers.vectors.tolist(),
        "ids": None if centers.ids is None else centers.ids.tolist(),
    }


def _deserialize_centers(entry: dict[str, list | None], dim: int) -> Centers:
    ids = None if entry["ids"] is None else np.int64(entry["ids"])
    return Centers(
        np.int32(entry["numbers"]), np.reshape(entry["vectors"], (-1, dim)), ids
    )
