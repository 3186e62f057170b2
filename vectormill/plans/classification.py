"""Jobs that split, bin and classify labeled text.

Input lines have a `folder` column of 'train' or 'test'. `split_lines` adds it to unsplit text.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vectormill import storage
from vectormill.frames import pin_partitions
from vectormill.functions.draws import DEFAULT_SEED
from vectormill.operators.bayes import BayesClassifier, bin_counts
from vectormill.operators.bin_scores import BinGrid
from vectormill.operators.binning import apply_bins
from vectormill.operators.logistic import (
    DEFAULT_ASCENT,
    AscentSettings,
    LogisticFit,
    logistic_fit,
    logistic_predict,
)
from vectormill.operators.quantiles import quantile_cuts
from vectormill.operators.sampling import (
    HOLDOUT_EVERY,
    SAMPLE_FRACTION,
    assign_split,
    sample_fraction,
    split_train_test,
)
from vectormill.plans.intake import IN_TRAIN_FOLDER, Score, intake, store_and_score
from vectormill.sources import files, models
from vectormill.sources.lines import SPLIT_NAMES, with_line_position, write_splits
from vectormill.sources.parsing import LineCounts, parse_labeled

log = logging.getLogger(__name__)


class BayesRun(NamedTuple):
    counts: LineCounts
    n_classes: int
    predictions: DataFrame
    score: Score


class LogisticRun(NamedTuple):
    counts: LineCounts
    fit: LogisticFit
    predictions: DataFrame
    score: Score


def split_lines(lines: DataFrame, every: int = HOLDOUT_EVERY) -> DataFrame:
    """Add `line_pos`, and set `folder` to 'test' for every `every`-th line in file order.

    Lines are not parsed, so blank and malformed lines are also assigned a position.
    """
    indexed_df = with_line_position(lines.drop("folder"))
    return indexed_df.withColumn("folder", assign_split(every, "line_pos"))


def run_split(lines: DataFrame, output: str, every: int = HOLDOUT_EVERY) -> DataFrame:
    """Split the lines and write them unchanged to `train` and `test` in the new folder `output`.

    Reading a split's files in filename order gives its lines in their original order.
    The files and the returned rows come from a single shared shuffle.
    """
    storage.require_absent(lines.sparkSession, output)
    split_df = pin_partitions(
        split_lines(lines, every).select("id", "line_pos", "folder", "line")
    )
    write_splits(split_df, output, "line_pos")
    return split_df


def run_cleaning(lines: DataFrame, dim: int, output: str) -> LineCounts:
    """Validate labeled text and write the results to the new folder `output`.

    Valid lines are written unchanged to `text`, and rejected lines to `quarantine`.
    """
    parsed = parse_labeled(lines.withColumn("original", col("line")), dim)
    with intake(parsed.without("label", "features"), output, IN_TRAIN_FOLDER) as (
        validated,
        counts,
    ):
        write_splits(
            validated.accepted().withColumnRenamed("original", "line"), f"{output}/text"
        )
    return counts


def run_discretize(
    lines: DataFrame,
    grid: BinGrid,
    output: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> LineCounts:
    """Fit equal-frequency bins on a sample of the training text, and bin both splits.

    Writes `binned` (the input to `run_bayes`), `cuts` and `quarantine` to the new folder `output`.
    """
    with intake(parse_labeled(lines, grid.dim), output, IN_TRAIN_FOLDER, strict) as (
        validated,
        counts,
    ):
        valid_df = validated.accepted()
        train_df, _ = split_train_test(valid_df)
        cuts_df = quantile_cuts(
            sample_fraction(train_df, fraction, seed), grid.dim, grid.n_bins
        )
        train_test_df = valid_df.filter(col("folder").isin(*SPLIT_NAMES))
        files.write_binned(
            apply_bins(train_test_df, cuts_df, grid.dim), f"{output}/binned"
        )
    models.write_cuts(cuts_df, f"{output}/cuts")
    return counts


def run_bayes(
    spark: SparkSession, binned_path: str, grid: BinGrid, output: str
) -> BayesRun:
    """Train additive Bayes on a stored binned training set, and score it on the stored test set.

    Rows that are in neither split, have no label, or have bins that do not fit `grid` are counted
    as rejected. Writes `predictions` to the new folder `output`.
    """
    storage.require_absent(spark, output)
    binned_df = files.read_binned(spark, binned_path)
    train_df, test_df = split_train_test(binned_df.filter(grid.usable()))
    classifier = BayesClassifier(bin_counts(train_df), grid)
    predictions_df = classifier.by_votes(test_df).select(
        "id", "label", "prediction", "votes"
    )
    stored_predictions_df, score = store_and_score(
        predictions_df, f"{output}/predictions"
    )

    n_rows = binned_df.count()
    counts = LineCounts(
        n_rows, n_rows - classifier.n_rows - score.total, classifier.n_rows
    )
    log.info("read %d binned rows and rejected %d", counts.read, counts.rejected)
    return BayesRun(counts, classifier.n_classes, stored_predictions_df, score)


def run_logistic(
    lines: DataFrame,
    dim: int,
    output: str,
    settings: AscentSettings = DEFAULT_ASCENT,
    strict: bool = False,
) -> LogisticRun:
    """Train logistic regression on the raw training text, and score it on the test text.

    Writes `model`, `predictions` and `quarantine` to the new folder `output`.
    """
    parsed = parse_labeled(lines, dim)
    with intake(parsed, output, IN_TRAIN_FOLDER, strict, cache=False) as (
        validated,
        counts,
    ):
        train_df, test_df = split_train_test(validated.accepted())
        fit = logistic_fit(train_df, dim, settings)
        predictions_df = logistic_predict(test_df, fit.model).select(
            "id", "label", "margin", "prediction"
        )
        stored_predictions_df, score = store_and_score(
            predictions_df, f"{output}/predictions"
        )
    models.write_linear_model(
        lines.sparkSession, f"{output}/model", "logistic", fit.model
    )
    return LogisticRun(counts, fit, stored_predictions_df, score)
