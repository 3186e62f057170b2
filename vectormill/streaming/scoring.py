"""Streaming jobs that parse or score each input row and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vectormill import storage
from vectormill.frames import persisted
from vectormill.functions.vectors import invalid_reason
from vectormill.operators.bayes import BayesClassifier, bayes_fit
from vectormill.operators.bin_scores import BinGrid
from vectormill.operators.binning import BinEdges, apply_bins
from vectormill.operators.nearest import Centers, assign_nearest
from vectormill.operators.quantiles import quantile_cuts
from vectormill.sources import models
from vectormill.sources.parsing import parse_labeled
from vectormill.streaming.redelivery import deduplicate_messages
from vectormill.streaming.sinks import (
    StreamingJob,
    append_or_quarantine,
    transform_and_append,
)


def load_labeled(
    lines_df: DataFrame, dim: int, folder: str, interval: str | None = None
) -> StreamingJob:
    """Parse streamed labeled lines into typed rows, quarantining malformed lines with a `reason`."""
    parsed = parse_labeled(lines_df, dim)
    flagged_df = parsed.rows.selectExpr(
        "*", f"if(well_formed, NULL, {parsed.fault['reason']}) AS reason"
    )
    return append_or_quarantine(flagged_df.drop("well_formed"), folder, interval)


def assign_messages(
    stream_df: DataFrame, centers: Centers, folder: str, interval: str | None = None
) -> StreamingJob:
    """Deduplicate messages and add the `cluster_no` and `distance` of the nearest center.

    Restarting with different centers raises `ValueError`.
    """
    storage.save_or_validate_settings(
        stream_df.sparkSession, folder, centers=centers.digest()
    )
    assigned_df = assign_nearest(
        _flag_invalid_vectors(stream_df, centers.dim), centers
    ).drop("features")
    return append_or_quarantine(deduplicate_messages(assigned_df), folder, interval)


def classify_messages(
    stream_df: DataFrame,
    train_df: DataFrame,
    grid: BinGrid,
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Deduplicate messages and add `prediction` and `votes` from an additive Bayes classifier.

    The first run fits the quantile cuts and model on `train_df`, which must contain valid, labeled
    rows, and saves them to `folder/classifier`. Restarts load them, so all messages are scored by
    the same model.
    """
    spark = stream_df.sparkSession
    classifier_path = f"{folder}/classifier"

    def fit_and_save(path: str) -> None:
        with persisted(train_df.select("label", "features")) as cached_df:
            cuts_df = quantile_cuts(cached_df, grid.dim, grid.n_bins)
            binned_train_df = apply_bins(cached_df, cuts_df, grid.dim)
            models.write_cuts(cuts_df, f"{path}/cuts")
            models.write_bayes_model(bayes_fit(binned_train_df), f"{path}/model")

    storage.write_if_absent(spark, classifier_path, fit_and_save)
    bins_col = BinEdges.from_frame(
        models.read_cuts(spark, f"{classifier_path}/cuts"), grid.dim
    ).bins()
    classifier = BayesClassifier(
        models.read_bayes_model(spark, f"{classifier_path}/model"), grid
    )
    binned_df = (
        _flag_invalid_vectors(stream_df, grid.dim)
        .withColumn("bins", bins_col)
        .drop("features")
    )

    def classify_batch(batch_df: DataFrame) -> DataFrame:
        return classifier.by_votes(batch_df).drop("bins")

    return transform_and_append(
        deduplicate_messages(binned_df), classify_batch, folder, interval
    )


def _flag_invalid_vectors(stream_df: DataFrame, dim: int) -> DataFrame:
    """Flag invalid vectors with a quarantine `reason` and move them to `broken_features`."""
    return stream_df.withColumn("reason", invalid_reason("features", dim)).selectExpr(
        "msg_id",
        "point_id",
        "reason",
        "if(reason IS NULL, NULL, features) AS broken_features",
        "if(reason IS NULL, features, NULL) AS features",
    )
