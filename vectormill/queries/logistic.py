"""Queries that train, apply and evaluate linear classifiers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from vectormill.frames import local_table
from vectormill.operators import evaluation, logistic, logistic_search, newton
from vectormill.operators.logistic import AscentSettings, LogisticFit
from vectormill.operators.sampling import split_train_test
from vectormill.plans.classification import run_logistic
from vectormill.plans.resumable import resume_logistic
from vectormill.queries.inputs import CODED_GRID, SENSOR_DIM, Tables
from vectormill.sources.models import read_linear_models, write_linear_model
from vectormill.storage import make_unique_path

SEARCH_GRID = tuple(
    AscentSettings(rate, growth=-decay)
    for rate in (0.1, 0.5, 2.0)
    for decay in (0.0, 0.05)
)

# Sentinel feature index for the intercept.
INTERCEPT = -1


def logistic_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each unlabeled point's margin, probability and class with the 'baseline' model."""
    tables = Tables(spark, sf_dir)
    model = tables.linear_models("baseline")["baseline"]
    return logistic.logistic_predict(tables.points(), model).drop("features")


def logistic_gradient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stored model's gradient, which indicates how far it is from convergence."""
    tables = Tables(spark, sf_dir)
    return logistic.logistic_gradient(tables.labeled(), tables.linear_models())


def accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stored model's accuracy on the labeled measurements."""
    return evaluation.accuracy(
        _score_with_all_models(Tables(spark, sf_dir)), "model_name"
    )


def accuracy_by_sensor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stored model's accuracy per sensor, for error analysis."""
    return evaluation.accuracy(
        _score_with_all_models(Tables(spark, sf_dir)), "model_name", "sensor"
    )


def logistic_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stored model's exact ROC AUC and log loss."""
    tables = Tables(spark, sf_dir)
    models = tables.linear_models()
    binary_labeled = tables.labeled().filter("label IN (0, 1)")
    scored = logistic.predict_with_models(binary_labeled, models, SENSOR_DIM)
    names = local_table(spark, zip(models), "model_name string")
    metrics = names.join(
        evaluation.ranking_metrics(scored, "model_name"), "model_name", "left"
    )
    return metrics.fillna(0, ["positives", "negatives"])


def logistic_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stored model's calibration curve over ten probability bins."""
    scored = _score_with_all_models(Tables(spark, sf_dir))
    return evaluation.calibration(scored.filter("label IN (0, 1)"), "model_name")


def logistic_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weights fitted by gradient ascent on the labeled measurements."""
    weights = _fit_measurements(Tables(spark, sf_dir)).weights
    return local_table(spark, enumerate(weights), "feature int, weight double")


def logistic_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weights and relative change after each iteration of `logistic_fit`."""
    history = _fit_measurements(Tables(spark, sf_dir)).history
    rows = (
        (iteration, feature, weight, change if math.isfinite(change) else None)
        for iteration, (weights, change) in enumerate(history, start=1)
        for feature, weight in enumerate(weights)
    )
    return local_table(
        spark, rows, "round_no int, feature int, weight double, change double"
    )


def logistic_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the raw training text, and return a training summary with test set accuracy."""
    lines = Tables(spark, sf_dir).lines("labeled_lines")
    _, fit, _, score = run_logistic(
        lines, SENSOR_DIM, make_unique_path(spark, "logistic")
    )
    weights, change = fit.history[-1]
    report = (
        fit.iterations,
        None if math.isnan(change) else change,
        math.hypot(*weights),
        *score,
    )
    schema = f"rounds int, last_change double, weight_norm double, {evaluation.ACCURACY_SCHEMA}"
    return local_table(spark, [report], schema)


def logistic_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pause training after three iterations, resume from the checkpoint, and return the weights."""
    train = Tables(spark, sf_dir).training_text()
    output_path = make_unique_path(spark, "logistic")
    resume_logistic(train, SENSOR_DIM, output_path, pause_after=3)
    fit = resume_logistic(train, SENSOR_DIM, output_path)
    [model] = read_linear_models(spark, f"{output_path}/model", SENSOR_DIM).values()
    rows = (
        (feature, weight, fit.iterations)
        for feature, weight in enumerate(model.weights)
    )
    return local_table(spark, rows, "feature int, weight double, rounds int")


def logistic_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a regularized model by Newton's method, save it, and return its intercept and weights."""
    train = Tables(spark, sf_dir).training_text().filter("label IN (0, 1)")
    model = newton.fit_logistic_newton(train, SENSOR_DIM)
    write_linear_model(spark, make_unique_path(spark, "model"), "converged", model)
    rows = [(INTERCEPT, model.intercept), *enumerate(model.weights)]
    return local_table(spark, rows, "feature int, weight double")


def logistic_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 5-fold CV accuracy for three learning rates, each with and without weight decay."""
    labeled = Tables(spark, sf_dir).labeled(spread=True).filter("label IN (0, 1)")
    cv_results = logistic_search.logistic_grid_search(labeled, SENSOR_DIM, SEARCH_GRID)
    return cv_results.withColumnRenamed("iterations", "rounds")


def logistic_one_vs_rest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the class of each binned test row with one-vs-rest logistic regression."""
    train, test = split_train_test(Tables(spark, sf_dir).binned(spread=True))
    return logistic_search.one_vs_rest_predict(train, test, CODED_GRID).drop(
        "folder", "bins"
    )


def _score_with_all_models(tables: Tables) -> DataFrame:
    return logistic.predict_with_models(
        tables.labeled(), tables.linear_models(), SENSOR_DIM
    )


def _fit_measurements(tables: Tables) -> LogisticFit:
    return logistic.logistic_fit(tables.labeled(spread=True), SENSOR_DIM)
