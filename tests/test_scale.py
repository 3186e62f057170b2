"""Tests for large-input code paths, forced on small data, and for fault tolerance."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import TaskContext, cloudpickle

from tests.building import binned
from tests.comparing import assert_matches_sql, collect_sorted_rows
from vectormill import Centers, batches, frames, kmeans, quantile_cuts, with_row_index
from vectormill.operators import bin_scores
from vectormill.queries import (
    bayes,
    bayes_sql,
    clustering,
    clustering_sql,
    inspection,
    inspection_sql,
    logistic,
    logistic_sql,
    vectors,
    vectors_sql,
)
from vectormill.queries.inputs import SENSOR_DIM, Tables


@pytest.mark.parametrize(
    ("query", "statement", "max_values"),
    [
        (clustering.assign_nearest, clustering_sql.ASSIGN_NEAREST, 40),
        (inspection.cluster_medoids, inspection_sql.CLUSTER_MEDOIDS, 10),
        (inspection.cluster_silhouette, inspection_sql.CLUSTER_SILHOUETTE, 50),
        (bayes.bayes_predict, bayes_sql.BAYES_PREDICT, 4000),
        (bayes.bayes_product_rule, bayes_sql.BAYES_PRODUCT_RULE, 4000),
        (bayes.bayes_cross_validation, bayes_sql.BAYES_CROSS_VALIDATION, 33_000),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_models_too_large_to_broadcast(
    spark, odd_tables, monkeypatch, query, statement, max_values
):
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", max_values)
    assert_matches_sql(query(spark, odd_tables), statement, odd_tables)


def test_one_vs_rest_with_too_many_classes_for_one_fit(spark, odd_tables, monkeypatch):
    expected = collect_sorted_rows(logistic.logistic_one_vs_rest(spark, odd_tables))
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 400_000)
    assert (
        collect_sorted_rows(logistic.logistic_one_vs_rest(spark, odd_tables))
        == expected
    )


def test_tie_breaking_uses_max_score_across_slices(spark, monkeypatch):
    monkeypatch.setattr(bin_scores, "ROWS_PER_SALT", 1)
    scores = np.array([[0.0, 0.8, 1.6], [5.0, 0.0, 0.0]])
    tables = (
        bin_scores.ScoreTable(np.int32([n]), np.zeros(1), scores[:, [n]])
        for n in range(3)
    )
    df = binned(spark, [(0, [0]), (0, [1]), (0, [0]), (0, None)])
    grid = bin_scores.BinGrid(1, 2)
    best = bin_scores.with_best_class(
        df, grid, tables, "score", tolerance=1.0
    ).collect()
    assert [row[-2:] for row in sorted(best)] == [
        (1, 0.8),
        (0, 5),
        (1, 0.8),
        (None, None),
    ]


def test_slices_are_bounded_and_cover_the_model(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 8)
    model = spark.range(20).selectExpr("id div 2 - 3 AS key")
    keys = [
        sorted(part["key"].to_pylist())[::2]
        for part in frames.ModelSlices(model, "key", 2, 2)
    ]
    assert keys == [[-3, -2, -1, 0], [1, 2, 3, 4], [5, 6]]


def test_rejects_too_many_centers(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 4)
    with pytest.raises(ValueError, match="too many centers"):
        Centers.from_frame(Centers.numbered([[0, 0]] * 3).to_frame(spark), 2)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (clustering.kmedoids_centers, clustering_sql.KMEDOIDS_CENTERS),
        (logistic.logistic_gradient, logistic_sql.LOGISTIC_GRADIENT),
    ],
    ids=["kmedoids", "gradient"],
)
def test_too_many_partial_results_to_collect(
    spark, odd_tables, monkeypatch, query, statement
):
    monkeypatch.setattr(batches, "MAX_COLLECTED_PARTIALS", 0)
    monkeypatch.setattr("vectormill.sources.lines.TEXT_BYTES_PER_TASK", 1)
    assert_matches_sql(query(spark, odd_tables), statement, odd_tables)


def test_skewed_join_key_is_split_across_tasks(spark, odd_tables, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with frames.session_settings(spark, skew_join_conf):
        result = vectors.combine_vectors(spark, odd_tables)
        assert_matches_sql(result, vectors_sql.COMBINE_VECTORS, odd_tables)
    result.explain()
    assert "skew=true" in capsys.readouterr().out


def test_task_retry_after_emitting_rows_gives_same_results(spark, odd_tables):
    def fail_first_attempt(stream):
        yield from stream
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    stable_df = Tables(spark, odd_tables).points().repartition(3, "id")
    flaky_df = stable_df.mapInArrow(fail_first_attempt, stable_df.schema)
    for compute in (
        lambda df: kmeans(df, SENSOR_DIM, max_iter=2).history,
        lambda df: collect_sorted_rows(with_row_index(df, ["id"])),
        lambda df: collect_sorted_rows(quantile_cuts(df, SENSOR_DIM)),
    ):
        assert compute(flaky_df) == compute(stable_df)


def test_evicted_cache_is_recomputed(spark, odd_tables):
    points = Tables(spark, odd_tables).points()
    with batches.Batches.cached(points) as cached:
        count_before = cached.sum(len, ())
        [cached_rdd] = spark.sparkContext._jsc.getPersistentRDDs().values()
        cached_rdd.unpersist(True)
        assert cached.sum(len, ()) == count_before == points.count()


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(Centers.numbered([[0], [9]]).nearest)
    script = (
        "import pickle, sys, numpy; sys.modules['vectormill'] = None;"
        "print(pickle.load(sys.stdin.buffer)(numpy.array([[8.0]])))"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path
    )
    assert output.strip() == b"[1]"


def test_jobs_unpersist_cache_and_restore_config(spark, odd_tables):
    original_conf = spark.conf.getAll
    clustering.kmedoids_job(spark, odd_tables).collect()
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert spark.conf.getAll == original_conf


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_tables, capsys):
    bayes.bayes_predict(spark, odd_tables).explain("formatted")
    assert "EqualTo(folder,test)" in capsys.readouterr().out
    logistic.logistic_predict(spark, odd_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<id:bigint,features:array<double>>" in plan
    assert "Exchange" not in plan and "Python" not in plan
