"""Online model training with exponential decay of historical data.

A micro-batch that spans multiple UTC days of `arrived_at`, such as a backlog, is processed one day
at a time in chronological order. Historical data is downweighted by `decay` per elapsed day, so the
decay rate is independent of batch frequency. The model is saved with the batch id after each
micro-batch, which makes replays idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from vectormill import storage
from vectormill.batches import Batches
from vectormill.frames import persisted
from vectormill.functions.periods import utc_day
from vectormill.operators.clustering import cluster_totals
from vectormill.operators.nearest import Centers
from vectormill.operators.newton import compute_loss_expansion
from vectormill.operators.vectors import valid_vectors
from vectormill.sources.journal import Journal
from vectormill.streaming.redelivery import deduplicate_messages
from vectormill.streaming.sinks import StreamingJob, start

Model = dict[str, np.ndarray]

# Takes a model, one day's rows and the decay factor for historical data. Returns the updated model
# and rows for the training trace.
Update = Callable[[Model, Batches, float], tuple[Model, list[dict[str, Any]]]]

CENTERS_TRACE_SCHEMA = (
    "cluster_no int, n bigint, weight double, move double, center array<double>"
)
WEIGHTS_TRACE_SCHEMA = (
    "correct bigint, total bigint, accuracy double, log_loss double,"
    " weights array<double>, intercept double"
)


def train_online_kmeans(
    stream_df: DataFrame,
    initial_centers: Centers,
    folder: str,
    decay: float = 0.5,
    interval: str | None = None,
) -> StreamingJob:
    """Train online k-means, where each center is the recency-weighted mean of its points.

    The result has one row per step and cluster, with the new point count `n`, the total `weight`,
    the distance moved and the updated center. Centers with no new points do not move.
    """

    def update_model(
        model: Model, points: Batches, decay_factor: float
    ) -> tuple[Model, list[dict]]:
        centers = Centers(initial_centers.numbers, model["centers"])
        [totals] = cluster_totals(points, [centers])
        weights = decay_factor * model["weights"] + totals.n
        learning_rates = np.divide(
            totals.n, weights, out=np.zeros(len(centers)), where=totals.n > 0
        )
        deltas = learning_rates[:, None] * (totals.means(centers) - centers.vectors)
        updated_centers = centers.vectors + deltas
        columns = {
            "cluster_no": centers.numbers.tolist(),
            "n": totals.n.tolist(),
            "weight": weights.tolist(),
            "move": np.linalg.norm(deltas, axis=1).tolist(),
            "center": updated_centers.tolist(),
        }
        trace = [dict(zip(columns, row)) for row in zip(*columns.values())]
        return {"centers": updated_centers, "weights": weights}, trace

    messages_df = valid_vectors(stream_df, initial_centers.dim).select(
        "msg_id", "arrived_at", "features"
    )
    initial_model = {
        "centers": initial_centers.vectors,
        "weights": np.zeros(len(initial_centers)),
    }
    storage.save_or_validate_settings(
        stream_df.sparkSession, folder, decay=decay, start=initial_centers.digest()
    )
    return _start_online_training(
        messages_df,
        initial_model,
        update_model,
        decay,
        CENTERS_TRACE_SCHEMA,
        folder,
        interval,
    )


def train_online_logistic(
    stream_df: DataFrame,
    dim: int,
    folder: str,
    decay: float = 0.8,
    damping: float = 1.0,
    interval: str | None = None,
) -> StreamingJob:
    """Train online logistic regression on messages labeled 0 or 1.

    Each update is one damped Newton step scaled by the accumulated Hessian, so there is no learning
    rate to tune. The result has one row per step, with metrics on the new rows before the update
    and the coefficients after it.
    """

    def update_model(
        model: Model, labeled_points: Batches, decay_factor: float
    ) -> tuple[Model, list[dict]]:
        loss_stats = compute_loss_expansion(labeled_points, model["coefficients"])
        hessian = decay_factor * model["curvature"] + loss_stats.hessian
        newton_step = np.linalg.solve(
            hessian + damping * np.eye(dim + 1), loss_stats.gradient
        )
        coefficients = model["coefficients"] - newton_step
        trace_row = {
            "correct": loss_stats.correct,
            "total": loss_stats.n,
            "accuracy": loss_stats.correct / loss_stats.n,
            "log_loss": loss_stats.loss / loss_stats.n,
            "weights": coefficients[:-1].tolist(),
            "intercept": coefficients[-1],
        }
        return {"coefficients": coefficients, "curvature": hessian}, [trace_row]

    valid_df = valid_vectors(stream_df.filter("label IN (0, 1)"), dim)
    messages_df = valid_df.select("msg_id", "arrived_at", "label", "features")
    initial_model = {
        "coefficients": np.zeros(dim + 1),
        "curvature": np.zeros((dim + 1, dim + 1)),
    }
    storage.save_or_validate_settings(
        stream_df.sparkSession, folder, decay=decay, damping=damping, dim=dim
    )
    return _start_online_training(
        messages_df,
        initial_model,
        update_model,
        decay,
        WEIGHTS_TRACE_SCHEMA,
        folder,
        interval,
    )


def _start_online_training(
    messages_df: DataFrame,
    initial_model: Model,
    update_fn: Update,
    decay: float,
    trace_schema: str,
    folder: str,
    interval: str | None,
) -> StreamingJob:
    spark = messages_df.sparkSession
    journal = Journal(spark, f"{folder}/model")

    def save_state(batch_id: int, day: date, model: Model, trace: list[dict]) -> None:
        serialized_model = {name: array.tolist() for name, array in model.items()}
        journal.append(
            {
                "batch_no": batch_id,
                "day": str(day),
                "model": serialized_model,
                "trace": trace,
            }
        )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        saved_state = journal.latest
        model = {
            name: np.array(values) for name, values in saved_state["model"].items()
        }
        latest_day = date.fromisoformat(saved_state["day"])
        trace = []
        # Sort by day so that each per-day filter can prune the cached blocks of other days.
        with persisted(
            batch_df.drop("msg_id").sortWithinPartitions("day")
        ) as cached_df:
            # Replayed batches must still be consumed so that Spark commits the deduplication state.
            days = sorted(
                row.day for row in cached_df.select("day").distinct().collect()
            )
            if batch_id <= saved_state["batch_no"]:
                return
            for day in days:
                decay_factor = decay ** max(0, (day - latest_day).days)
                model, step_trace = update_fn(
                    model, Batches(cached_df.filter(col("day") == day)), decay_factor
                )
                trace += [{"arrived_day": str(day), **row} for row in step_trace]
                latest_day = max(latest_day, day)
        save_state(batch_id, latest_day, model, trace)

    def read_trace() -> DataFrame:
        schema = (
            f"batch_no bigint, trace array<struct<arrived_day date, {trace_schema}>>"
        )
        return (
            spark.read.schema(schema)
            .json(journal.folder)
            .select("batch_no", inline("trace"))
        )

    if journal.latest is None:
        save_state(-1, date.min, initial_model, [])
    deduplicated_df = deduplicate_messages(
        messages_df.withColumn("day", utc_day("arrived_at")).drop("arrived_at")
    )
    query = start(
        spark,
        deduplicated_df.writeStream.foreachBatch(train_on_batch),
        folder,
        interval,
    )
    return StreamingJob(query, read_trace)
