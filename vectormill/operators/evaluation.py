"""Evaluation metrics for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from vectormill.operators.ordering import RangePartitioner, preceding_sum_sql

ACCURACY_SCHEMA = "correct bigint, total bigint, accuracy double"


def accuracy_metrics() -> list[Column]:
    """Return the `correct`, `total` and `accuracy` aggregates. Null predictions count as errors."""
    correct_sql = "count_if(label = prediction)"
    return [
        expr(f"{correct_sql} AS correct"),
        expr("count(*) AS total"),
        expr(f"try_divide({correct_sql}, count(*)) AS accuracy"),
    ]


def accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the accuracy of (label, prediction) rows, optionally grouped by `group_cols`."""
    return predictions.groupBy(*group_cols).agg(*accuracy_metrics())


def cross_tabulate(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count `n` for each distinct combination of values in `columns`."""
    return df.groupBy(*columns).agg(count("*").alias("n"))


def classification_report(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision and recall for every class in `predictions` or `labels.label`."""
    class_counts = cross_tabulate(predictions, "label", "prediction").selectExpr(
        "stack(2, label, n, 0L, if(label = prediction, n, 0L), prediction, 0L, n, 0L)"
        " AS (label, actual, predicted, correct)"
    )
    totals = (
        class_counts.union(labels.selectExpr("label", "0L", "0L", "0L"))
        .filter("label IS NOT NULL")
        .groupBy("label")
        .agg(*(F.sum(name).alias(name) for name in ("actual", "predicted", "correct")))
    )
    return totals.selectExpr(
        "*",
        "try_divide(correct, predicted) AS precision_rate",
        "try_divide(correct, actual) AS recall_rate",
    )


def calibration(scored: DataFrame, *group_cols: str, n_bands: int = 10) -> DataFrame:
    """Compare the mean predicted `probability` to the rate of label 1 in equal-width bins."""
    band = expr(f"int(least(floor(probability * {n_bands}), {n_bands - 1})) AS band")
    return scored.groupBy(*group_cols, band).agg(
        expr("count(*) AS n"),
        expr("avg(probability) AS mean_probability"),
        expr("count_if(label = 1) / count(*) AS positive_rate"),
    )


def ranking_metrics(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute class counts, exact `auc` and `log_loss` for each group of (label, margin) rows.

    Labels must be 0 or 1. Equal margins are aggregated first and tied pairs count as 0.5, so more
    ties mean less work. Cumulative sums then count the negatives ranked below each positive, first
    within each range partition and then across partitions.
    """
    partitioner = RangePartitioner.of(scored, [group_col, "margin"])
    margin_stats = scored.groupBy(group_col, "margin").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    # Use ln(1 + exp(s)) = max(s, 0) + ln(1 + exp(-|s|)) to avoid overflow.
    margin_stats = partitioner.partition(partitioner.assign(margin_stats)).selectExpr(
        "*",
        "positives * (negatives / 2) AS wins",
        "positives * greatest(-margin, 0D) + negatives * greatest(margin, 0D)"
        " + (positives + negatives) * log1p(exp(-abs(margin))) AS loss",
    )
    totals = _merge_ranking_partials(
        _merge_ranking_partials(margin_stats, ["_range", group_col], "margin"),
        [group_col],
        "_range",
    )
    return totals.selectExpr(
        "* EXCEPT (wins, loss)",
        "try_divide(wins, double(positives) * negatives) AS auc",
        "try_divide(loss, positives + negatives) AS log_loss",
    )


def _merge_ranking_partials(
    partials: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Merge partial aggregates by group, adding each (positive, earlier negative) pair to `wins`."""
    with_preceding = partials.selectExpr(
        "*", f"{preceding_sum_sql('negatives', group_cols, [order_col])} AS below"
    )
    return with_preceding.groupBy(group_cols).agg(
        expr("sum(wins + double(positives) * below) AS wins"),
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("loss", "positives", "negatives")
        ),
    )
