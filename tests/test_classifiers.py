import math

import numpy as np
import pytest

from tests import brute_force
from tests.building import binned, labeled
from vectormill import (
    AscentSettings,
    BinGrid,
    LinearModel,
    accuracy,
    bayes_fit,
    bayes_predict,
    logistic_fit,
    logistic_gradient,
    logistic_predict,
)
from vectormill.frames import task_slots
from vectormill.operators import logistic
from vectormill.operators.bayes import (
    bayes_bin_sweep,
    bayes_cross_validation,
    product_rule_predict,
)
from vectormill.operators.evaluation import ranking_metrics
from vectormill.operators.logistic_search import logistic_grid_search
from vectormill.operators.newton import fit_logistic_newton
from vectormill.sources.models import read_linear_models, write_linear_model

GRID = BinGrid(dim=2, n_bins=4)
BINNED_TRAIN = [(0, [0, 0])] * 3 + [(1, [0, 1]), (1, [1, 2])]
AXIS_POINTS = [(1, [1, 0]), (1, [0, 2]), (0, [-1, 0]), (0, [0, -2])]
MODEL = LinearModel(np.array([0.5, 1.0]))


def test_additive_bayes_counts_votes(spark):
    test_df = binned(spark, [(1, [0, 1]), (1, [1, 2]), (0, [3, 3])])
    predictions_df = bayes_predict(
        test_df, bayes_fit(binned(spark, BINNED_TRAIN)), GRID
    )
    assert [row[3:] for row in sorted(predictions_df.collect())] == [
        (0, 3, 0.6),
        (1, 2, 0.4),
        (0, 0, 0),
    ]
    assert accuracy(predictions_df).first() == (2, 3, 2 / 3)


def test_product_rule_can_differ_from_additive_bayes(spark):
    model = bayes_fit(binned(spark, BINNED_TRAIN))
    row = product_rule_predict(binned(spark, [(1, [3, 3])]), model, GRID).first()
    assert (row.prediction, row.log_score) == (0, pytest.approx(math.log(0.6 / 49)))
    imbalanced_model = bayes_fit(binned(spark, [(0, [0, 0])] * 30 + [(1, [0, 1])] * 5))
    test_df = binned(spark, [(1, [0, 1])])
    assert bayes_predict(test_df, imbalanced_model, GRID).first().prediction == 0
    assert product_rule_predict(test_df, imbalanced_model, GRID).first().prediction == 1


@pytest.mark.parametrize("predict", [bayes_predict, product_rule_predict])
def test_bayes_breaks_ties_by_lowest_label(spark, predict):
    train_df = binned(spark, [(5, [0, 0]), (-7, [0, 0])])
    assert {
        row.prediction for row in predict(train_df, bayes_fit(train_df), GRID).collect()
    } == {-7}


@pytest.mark.parametrize("predict", [bayes_predict, product_rule_predict])
def test_bayes_requires_training_rows(spark, predict):
    with pytest.raises(ValueError, match="no training rows"):
        predict(binned(spark, BINNED_TRAIN), bayes_fit(binned(spark, [])), GRID)


@pytest.mark.parametrize(
    "row", [(None, [0, 0]), (0, [0, -1]), (0, [None, 4]), (0, [0, 0, 0])]
)
def test_bayes_rejects_model_trained_on_invalid_rows(spark, row):
    with pytest.raises(ValueError, match="without a label, or outside"):
        bayes_predict(
            binned(spark, BINNED_TRAIN), bayes_fit(binned(spark, [row])), GRID
        )


def test_fold_without_training_rows_has_zero_accuracy(spark):
    cv_df = bayes_cross_validation(binned(spark, BINNED_TRAIN[:1]), GRID)
    assert cv_df.collect() == [(0, 0, 0, 1, 0)]
    grid_search_df = logistic_grid_search(
        labeled(spark, AXIS_POINTS[:1]), 2, [AscentSettings()]
    )
    assert grid_search_df.collect() == [(0, 0, 1, 0, 1, 0)]


def test_sweep_skips_bin_counts_exceeding_row_count(spark):
    sweep_df = bayes_bin_sweep(
        labeled(spark, AXIS_POINTS), labeled(spark, []), 2, [4, 5]
    )
    assert sweep_df.collect() == [(4, 0, 0, None)]


def test_growth_setting_scales_up_weights(spark):
    fit = logistic_fit(
        labeled(spark, AXIS_POINTS),
        2,
        AscentSettings(rate=0.5, growth=0.05, max_iter=2),
    )
    (first_weights, first_change), (second_weights, second_change) = fit.history
    assert (first_weights.tolist(), first_change) == ([0.5, 1], 1)
    assert (*second_weights, second_change) == pytest.approx(
        (0.902541, 1.288406, 0.283847), abs=1e-6
    )


@pytest.mark.parametrize("rows", [[], [(0, [1, 1]), (1, [1, 1])]])
def test_zero_gradient_stops_training(spark, rows):
    [(weights, change)] = logistic_fit(labeled(spark, rows), 2).history
    assert not weights.any() and math.isnan(change)


def test_zero_margin_predicts_null_and_counts_as_incorrect(spark):
    test_df = labeled(spark, [(1, [2, 1]), (0, [-2, 0]), (0, [2, -1]), (1, [0, -1])])
    predictions_df = logistic_predict(test_df, MODEL)
    rows = sorted(predictions_df.collect())
    assert [(row.margin, row.prediction) for row in rows] == [
        (2, 1),
        (-1, 0),
        (0, None),
        (-1, 0),
    ]
    assert accuracy(predictions_df).first() == (2, 4, 0.5)


def test_scoring_rejects_dimension_mismatch(spark):
    with pytest.raises(Exception, match="exactly 2 elements"):
        logistic_predict(labeled(spark, [(1, [1, 2, 3])]), MODEL).collect()


def test_gradients_stay_finite_at_extreme_margins(spark):
    df = labeled(spark, [(0, [0, 1000]), (0, [0, -5000])])
    assert logistic_gradient(df, {"m": MODEL}).collect() == [
        ("m", 0, 0),
        ("m", 1, -1000),
    ]


def test_newton_converges_on_separable_and_badly_scaled_data(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_cauchy(size=(300, 3)) * [1e-3, 1, 1e4] + [0, 50, 0]
    labels = (points[:, 2] > 2e4).astype(int)
    model = fit_logistic_newton(labeled(spark, zip(labels, points)).coalesce(2), 3)
    assert (
        np.linalg.norm(brute_force.regularized_gradient(points, labels, *model)) <= 1e-5
    )


def test_newton_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        fit_logistic_newton(labeled(spark, AXIS_POINTS[:2]), 2)


def test_auc_is_null_without_both_classes(spark):
    scored_df = spark.sql("SELECT 'm' AS model, 1 AS label, -5000D AS margin")
    assert ranking_metrics(scored_df, "model").collect() == [("m", 1, 0, None, 5000)]


def test_saved_model_round_trips_and_is_validated_on_load(spark, tmp_path):
    path = str(tmp_path / "model")
    write_linear_model(spark, path, "mine", MODEL._replace(intercept=-3.0))
    loaded_model = read_linear_models(spark, path, 2)["mine"]
    assert (
        logistic_predict(labeled(spark, [(1, [2, 1])]), loaded_model).first().margin
        == -1
    )
    with pytest.raises(ValueError, match="no model named 'yours'"):
        read_linear_models(spark, path, 2, ["yours"])
    with pytest.raises(ValueError, match="exactly 3 weights"):
        read_linear_models(spark, path, 3, ["mine"])


@pytest.mark.parametrize("dim", [1, 32, 33])
def test_training_uses_python_workers_only_for_high_dimensions(
    spark, python_scans, dim
):
    rng = np.random.default_rng(5)
    weights = np.zeros(dim)
    points = rng.normal(size=(60, dim))
    labels = rng.integers(-1, 3, size=60)
    for _ in range(3):
        weights = (
            1.5 * weights
            + 0.01 * (labels - 1 / (1 + np.exp(-points @ weights))) @ points
        )
    train_df = labeled(spark, zip(labels.tolist(), points.tolist()))
    fit = logistic_fit(
        train_df, dim, AscentSettings(rate=0.01, growth=0.5, tol=0, max_iter=3)
    )
    assert fit.weights == pytest.approx(weights, abs=1e-12)
    assert bool(python_scans) == (dim > 32)


@pytest.mark.parametrize(
    "row",
    [
        (None, [1, 2]),
        (1, None),
        (1, [1]),
        (1, [1, 2, 3]),
        (1, [1, None]),
        (1, [1, math.nan]),
    ],
)
def test_training_rejects_invalid_rows(spark, row):
    with pytest.raises(
        Exception, match="must have " + ("exactly 2" if row[0] else "a label")
    ):
        logistic_fit(labeled(spark, [*AXIS_POINTS, row]), 2)


def test_training_rows_are_cached_in_bounded_blocks_and_balanced_partitions(spark):
    n_slots = task_slots(spark)
    features_expr = "array(sin(id), cos(id)) AS features"
    train_df = spark.range(0, 2000 * n_slots, 1, 1).selectExpr(
        "id % 2 AS label", features_expr
    )
    with logistic.cached_for_ascent(train_df, 2) as cached:
        blocks = cached.table.selectExpr(
            "spark_partition_id()", "size(example)"
        ).collect()
        fit = logistic.advance(cached, logistic.LogisticFit(2, AscentSettings(rate=1)))
    partition_ids, block_sizes = np.transpose(blocks)
    assert (
        block_sizes.sum() == 2000 * n_slots
        and block_sizes.max() == logistic.ROWS_PER_BLOCK
    )
    assert np.bincount(partition_ids, block_sizes) == pytest.approx(
        [2000] * n_slots, rel=0.15
    )
    ids = np.arange(2000 * n_slots)
    assert fit.weights == pytest.approx(
        (ids % 2 - 0.5) @ np.c_[np.sin(ids), np.cos(ids)]
    )
