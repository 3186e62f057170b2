"""Queries that train, apply and evaluate Bayes classifiers on binned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectormill.frames import local_table
from vectormill.operators import bayes
from vectormill.operators.evaluation import ACCURACY_SCHEMA, classification_report
from vectormill.operators.sampling import holdout_split, split_train_test
from vectormill.plans.classification import run_bayes
from vectormill.queries.inputs import CODED_GRID, SENSOR_DIM, Tables
from vectormill.sources.models import read_bayes_model, write_bayes_model
from vectormill.storage import make_unique_path

SWEPT_BIN_COUNTS = (4, 16, 64, 128)


def class_priors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each class's prior probability from the labeled measurements."""
    return bayes.class_priors(Tables(spark, sf_dir).labeled())


def bin_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute bin likelihoods per class and feature over the combined training and test sets."""
    return bayes.bin_likelihoods(Tables(spark, sf_dir).binned())


def feature_information(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feature-label mutual information on the training set to find uninformative features."""
    train, _ = split_train_test(Tables(spark, sf_dir).binned())
    return bayes.feature_mutual_information(bayes.bayes_fit(train))


def bayes_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the count model on the binned training set, save it and read it back."""
    train, _ = split_train_test(Tables(spark, sf_dir).binned())
    path = make_unique_path(spark, "bayes_model")
    write_bayes_model(bayes.bayes_fit(train), path)
    return read_bayes_model(spark, path)


def bayes_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the additive model's prediction, votes and score for each test row, labeled or not."""
    binned = Tables(spark, sf_dir).read("binned_vectors").filter(CODED_GRID.fits())
    train, test = split_train_test(binned)
    counts = bayes.bin_counts(train.filter("label IS NOT NULL"))
    return bayes.bayes_predict(test, counts, CODED_GRID).drop("folder", "bins")


def bayes_product_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify labeled test rows with standard naive Bayes, using the training set's bin counts."""
    train, test = split_train_test(Tables(spark, sf_dir).binned())
    predictions = bayes.product_rule_predict(test, bayes.bin_counts(train), CODED_GRID)
    return predictions.drop("folder", "bins")


def bayes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train additive Bayes on the stored training set and report its test accuracy."""
    path = Tables(spark, sf_dir).path("binned_vectors")
    run = run_bayes(spark, path, CODED_GRID, make_unique_path(spark, "bayes"))
    report = (run.counts.train, run.n_classes, *run.score)
    return local_table(
        spark, [report], f"train_rows bigint, n_classes int, {ACCURACY_SCHEMA}"
    )


def bayes_class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the additive model's precision and recall for every class in either split."""
    train, test = split_train_test(Tables(spark, sf_dir).binned())
    classifier = bayes.BayesClassifier(bayes.bin_counts(train), CODED_GRID)
    return classification_report(classifier.by_votes(test), classifier.counts.table())


def bayes_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate the additive model on all binned rows; report accuracy for each of 5 folds."""
    return bayes.bayes_cross_validation(Tables(spark, sf_dir).binned(), CODED_GRID)


def bayes_bin_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report holdout accuracy on the labeled measurements for each candidate number of bins."""
    train, test = holdout_split(Tables(spark, sf_dir).labeled(spread=True))
    return bayes.bayes_bin_sweep(train, test, SENSOR_DIM, SWEPT_BIN_COUNTS)
