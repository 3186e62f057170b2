import logging

import numpy as np
import pytest

from tests.building import labeled
from vectormill import AscentSettings, Centers, logistic_fit
from vectormill.operators.clustering import ClusterSettings, fit_clustering
from vectormill.plans.resumable import (
    read_resumed_assignments,
    resume_clustering,
    resume_logistic,
)

INITIAL_CENTERS = Centers.numbered([[3, 3], [3, 2], [2, 3]])
SHORT_ASCENT = AscentSettings(max_iter=4)


@pytest.fixture(scope="module")
def rows(spark):
    vectors = np.random.default_rng(4).normal(size=(200, 2))
    return labeled(
        spark, ((int(vector[0] > 0), vector) for vector in vectors)
    ).coalesce(2)


def _logged_iterations(caplog):
    messages = (
        message for _, level, message in caplog.record_tuples if level == logging.INFO
    )
    return [message.partition(":")[0].split()[-1] for message in messages]


@pytest.mark.parametrize("method", ["kmeans", "kmedoids"])
def test_clustering_resumes_without_repeating_iterations(
    spark, tmp_path, rows, caplog, method
):
    settings = ClusterSettings(method, tol=-1, max_iter=3)
    checkpoint_dir = str(tmp_path)
    uninterrupted = fit_clustering(rows, settings, INITIAL_CENTERS)
    caplog.set_level(logging.INFO, "vectormill")
    caplog.clear()

    assert not resume_clustering(
        rows, INITIAL_CENTERS, checkpoint_dir, settings, pause_after=2
    ).finished
    assert not (tmp_path / "assignments").exists()
    resume_clustering(rows, INITIAL_CENTERS, checkpoint_dir, settings)
    output_files = sorted((tmp_path / "assignments").iterdir())
    rerun = resume_clustering(
        rows.repartition(3), INITIAL_CENTERS, checkpoint_dir, settings
    )

    assert _logged_iterations(caplog) == ["1", "2", "3"]
    assert rerun.history == uninterrupted.history
    assert (rerun.centers.vectors == uninterrupted.centers.vectors).all()
    assert sorted((tmp_path / "assignments").iterdir()) == output_files
    assert read_resumed_assignments(spark, checkpoint_dir).count() == 200


def test_logistic_training_resumes_without_repeating_iterations(tmp_path, rows, caplog):
    uninterrupted = logistic_fit(rows, 2, SHORT_ASCENT)
    caplog.set_level(logging.INFO, "vectormill")
    caplog.clear()

    resume_logistic(rows, 2, str(tmp_path), SHORT_ASCENT, pause_after=3)
    assert not (tmp_path / "model").exists()
    resumed = resume_logistic(rows, 2, str(tmp_path), SHORT_ASCENT)

    assert _logged_iterations(caplog) == ["1", "2", "3", "4"]
    assert (resumed.weights == uninterrupted.weights).all()
    assert (tmp_path / "model" / "_SUCCESS").exists()


def test_resume_rejects_checkpoint_from_different_run(tmp_path, rows):
    resume_clustering(rows, INITIAL_CENTERS, str(tmp_path / "a"), pause_after=1)
    with pytest.raises(ValueError, match="other settings: start"):
        resume_clustering(rows, Centers.numbered([[0, 0]]), str(tmp_path / "a"))

    resume_logistic(rows, 2, str(tmp_path / "b"), pause_after=1)
    with pytest.raises(ValueError, match="other settings: max_iter"):
        resume_logistic(rows, 2, str(tmp_path / "b"), SHORT_ASCENT)
    with pytest.raises(ValueError, match="other settings: input"):
        resume_logistic(rows.filter("id > 0"), 2, str(tmp_path / "b"))
