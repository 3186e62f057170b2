"""Bayes classifiers over binned rows, built on one table of counts per (label, feature, bin).

The main classifier is additive: it sums prior times likelihood over the features, whereas standard
naive Bayes multiplies, and it applies no smoothing. Class sizes cancel out, so a class's score is
its `votes` divided by the number of training rows. Votes are integers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    log2,
    struct,
)

from vectormill.frames import ModelSlices, local_table, persisted
from vectormill.operators.bin_scores import (
    BinGrid,
    ScoreTable,
    with_best_class,
    with_best_class_by,
)
from vectormill.operators.binning import BinEdges
from vectormill.operators.evaluation import ACCURACY_SCHEMA, accuracy
from vectormill.operators.quantiles import quantile_cuts_by_size
from vectormill.operators.sampling import N_FOLDS, assign_fold
from vectormill.operators.vectors import explode_features

COUNTS_SCHEMA = "label int, feature int, bin int, n bigint"
MODEL_SCHEMA = f"{COUNTS_SCHEMA}, likelihood double, prior double"

# Log scores within this tolerance are treated as tied.
LOG_SCORE_TOLERANCE = 1e-9


def class_priors(labeled: DataFrame) -> DataFrame:
    """Return each class's row count and prior probability as (label, n, prior)."""
    sizes = labeled.groupBy("label").agg(count("*").alias("n"))
    return sizes.withColumn("prior", col("n") / sizes.select(F.sum("n")).scalar())


def bin_counts(binned: DataFrame, *group_cols: str) -> DataFrame:
    """Return the row count `n` per observed (label, feature, bin), within any `group_cols`."""
    exploded = explode_features(
        binned.select(*group_cols, "label", "bins"), "bins", "bin"
    )
    return exploded.groupBy(*group_cols, "label", "feature", "bin").agg(
        count("*").alias("n")
    )


def merge_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the counts of several training sets, which is equivalent to counting their union."""
    return counts.groupBy(*group_cols, "label", "feature", "bin").agg(
        F.sum("n").alias("n")
    )


def model_from_counts(counts: DataFrame) -> DataFrame:
    """Add each bin's `likelihood` within its class, and the class's `prior`."""
    # Every row has one bin per feature, so one feature's counts add up to the class sizes.
    with_totals = counts.withColumn(
        "_total", F.sum("n").over(Window.partitionBy("feature"))
    )
    class_size = F.sum("n").over(Window.partitionBy("feature", "label"))
    probabilities = {
        "likelihood": col("n") / class_size,
        "prior": class_size / col("_total"),
    }
    return with_totals.withColumns(probabilities).drop("_total")


def bayes_fit(binned: DataFrame) -> DataFrame:
    """Fit a model on labeled, binned rows, returning (label, feature, bin, n, likelihood, prior)."""
    return model_from_counts(bin_counts(binned))


def bin_likelihoods(binned: DataFrame) -> DataFrame:
    """Return the fitted model without its priors. Unseen combinations are omitted."""
    return bayes_fit(binned).drop("prior")


def feature_mutual_information(model: DataFrame) -> DataFrame:
    """Return each feature's `bins_used` and its mutual information with the class in `bits`."""
    joint = model.withColumn("share", col("likelihood") * col("prior"))
    bin_marginal = F.sum("share").over(Window.partitionBy("feature", "bin"))
    terms = joint.withColumn(
        "bits", col("share") * log2(col("likelihood") / bin_marginal)
    )
    return terms.groupBy("feature").agg(
        expr("int(count(DISTINCT bin)) AS bins_used"), F.sum("bits").alias("bits")
    )


class BayesClassifier:
    """Classifier that scores binned rows using a counts table or a fitted model."""

    def __init__(self, model: DataFrame, grid: BinGrid) -> None:
        counts = model.select("label", "feature", "bin", "n")
        self.grid = grid
        self.counts = ModelSlices(counts, "label", grid.n_cells, grid.n_cells)
        self.n_rows = self.n_classes = 0
        for votes in self._vote_tables():
            self.n_rows += int(self._class_sizes(votes).sum())
            self.n_classes += len(votes.labels)
        if not self.n_rows:
            raise ValueError("the Bayes model has no training rows")

    def by_votes(self, binned: DataFrame) -> DataFrame:
        """Add the additive model's `prediction`, with the predicted class's `votes` and `score`.

        A class's votes are its training row counts in the input row's bins, summed over features.
        Ties, including at zero votes, go to the lowest training label.
        """
        predictions = with_best_class(binned, self.grid, self._vote_tables(), "votes")
        score_expr = f"votes / {self.n_rows} AS score"
        return predictions.selectExpr("* EXCEPT (votes)", "bigint(votes)", score_expr)

    def by_product(self, binned: DataFrame) -> DataFrame:
        """Add `prediction` and `log_score` using standard naive Bayes with Laplace smoothing."""

        def to_log_scores(votes: ScoreTable) -> ScoreTable:
            sizes = self._class_sizes(votes)
            base = np.log(sizes / self.n_rows) - self.grid.dim * np.log(
                sizes + self.grid.n_bins
            )
            return ScoreTable(votes.labels, base, np.log1p(votes.weights))

        tables = map(to_log_scores, self._vote_tables())
        return with_best_class(
            binned, self.grid, tables, "log_score", LOG_SCORE_TOLERANCE
        )

    def _vote_tables(self) -> Iterator[ScoreTable]:
        return (_vote_table(model_slice, self.grid) for model_slice in self.counts)

    def _class_sizes(self, votes: ScoreTable) -> np.ndarray:
        return votes.weights[: self.grid.n_bins].sum(axis=0)


def bayes_predict(binned: DataFrame, model: DataFrame, grid: BinGrid) -> DataFrame:
    """Classify rows using `BayesClassifier.by_votes`."""
    return BayesClassifier(model, grid).by_votes(binned)


def product_rule_predict(
    binned: DataFrame, model: DataFrame, grid: BinGrid
) -> DataFrame:
    """Classify rows using `BayesClassifier.by_product`."""
    return BayesClassifier(model, grid).by_product(binned)


def bayes_cross_validation(
    binned: DataFrame, grid: BinGrid, n_folds: int = N_FOLDS
) -> DataFrame:
    """Run k-fold cross-validation and return each fold's accuracy and `train_rows`.

    Rows are counted once and scored once: a fold's model is the sum of the other folds' counts.
    """
    with_folds = binned.select("label", "bins", assign_fold(n_folds).alias("fold"))
    other_folds = explode(expr(f"array_remove(sequence(0, {n_folds - 1}), fold)"))
    counts = merge_counts(
        bin_counts(with_folds, "fold").withColumn("fold", other_folds), "fold"
    )
    metrics = accuracy(
        _predict_by(with_folds, counts, grid, "fold", n_folds), "fold"
    ).collect()
    n_rows = sum(row.total for row in metrics)
    rows = (
        (row.fold, n_rows - row.total, row.correct, row.total, row.accuracy)
        for row in metrics
    )
    return local_table(
        binned.sparkSession, rows, f"fold int, train_rows bigint, {ACCURACY_SCHEMA}"
    )


def bayes_bin_sweep(
    train: DataFrame, test: DataFrame, dim: int, sizes: Sequence[int]
) -> DataFrame:
    """Return the test accuracy for each `n_bins` in `sizes` that has enough training rows."""
    schema = f"n_bins int, {ACCURACY_SCHEMA}"
    with persisted(train.select("label", "features")) as cached:
        cuts = quantile_cuts_by_size(cached, dim, sizes)
        if not cuts:
            return local_table(train.sparkSession, [], schema)
        binnings = [
            struct(lit(n_bins).alias("n_bins"), BinEdges.from_frame(table, dim).bins())
            for n_bins, table in cuts.items()
        ]

        def apply_binnings(df: DataFrame) -> DataFrame:
            return df.withColumn("ways", array(binnings)).select(
                "label", inline("ways")
            )

        counts = bin_counts(apply_binnings(cached), "n_bins")
        grid = BinGrid(dim, max(cuts))
        predictions = _predict_by(
            apply_binnings(test), counts, grid, "n_bins", len(cuts)
        )
    metrics = {row.n_bins: row for row in accuracy(predictions, "n_bins").collect()}
    return local_table(
        train.sparkSession, (metrics.get(n, (n, 0, 0, None)) for n in cuts), schema
    )


def _predict_by(
    binned: DataFrame, counts: DataFrame, grid: BinGrid, model_col: str, n_models: int
) -> DataFrame:
    """Classify each row with the additive model identified by the integer column `model_col`."""

    def build_tables(model_slice: pa.Table) -> dict[int, ScoreTable]:
        keys = model_slice[model_col].to_numpy()
        return {
            key: _vote_table(model_slice.filter(keys == key), grid)
            for key in np.unique(keys)
        }

    n_cells = n_models * grid.n_cells
    slices = map(build_tables, ModelSlices(counts, "label", n_cells, n_cells))
    return with_best_class_by(binned, grid, slices, col(model_col), "votes")


def _vote_table(counts: pa.Table, grid: BinGrid) -> ScoreTable:
    features = counts["feature"].to_numpy()
    bins = counts["bin"].to_numpy()
    in_grid = (features < grid.dim) & (bins >= 0) & (bins < grid.n_bins)
    if counts["label"].null_count or not in_grid.all():
        raise ValueError(
            f"the Bayes model was trained on rows without a label, or outside {grid}"
        )
    labels, label_indices = np.unique(counts["label"].to_numpy(), return_inverse=True)
    votes = np.zeros((grid.n_cells, len(labels)))
    votes[features * grid.n_bins + bins, label_indices] = counts["n"].to_numpy()
    return ScoreTable(labels, np.zeros(len(labels)), votes)
