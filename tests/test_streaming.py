"""Streaming tests covering multiple micro-batches, restarts and batch replay."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.building import write_lines
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from vectormill import frames
from vectormill.queries import inputs_sql, loading_sql, streams, streams_sql
from vectormill.queries.inputs import (
    CODED_GRID,
    SCHEMAS,
    SENSOR_DIM,
    SENSOR_GRID,
    Tables,
)
from vectormill.sources.lines import stream_lines
from vectormill.sources.tables import stream_table
from vectormill.streaming import monitors, online, scoring

BROKEN_MESSAGES = f"""
SELECT DISTINCT msg_id FROM vector_feed WHERE {inputs_sql.valid("features", 18)} IS NOT TRUE"""


@pytest.fixture
def given(spark, odd_tables):
    return Tables(spark, odd_tables)


@pytest.fixture
def run_with_restart(spark, given, tmp_path):
    """Run a job on part of a table, simulate a crash, and restart it with the remaining rows."""

    def run(name, start, is_early=lambda table: np.arange(len(table)) % 2 == 0):
        table = pq.read_table(given.path(name))
        inbox = tmp_path / "inbox"
        folder = tmp_path / "job"
        inbox.mkdir()

        def ingest(mask, file_name):
            pq.write_table(table.filter(mask), inbox / file_name)
            return start(
                stream_table(spark, str(inbox), SCHEMAS[name], 1), str(folder)
            ).finish()

        assert not ingest(is_early(table), "first.parquet").result().isEmpty()
        # Clear the commit log to simulate a crash between writing a batch and committing it.
        for commit_file in (folder / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        job = ingest(~is_early(table), "second.parquet")
        assert [progress["batchId"] for progress in job.query.recentProgress] == [0, 1]
        return job

    return run


def test_load_labeled_recovers_after_restart(run_with_restart, given):
    def start(lines, folder):
        return scoring.load_labeled(lines, SENSOR_DIM, folder)

    job = run_with_restart("labeled_lines", start)
    parsed_df = job.result().select("id", "folder", "label", "features")
    assert_matches_sql(parsed_df, loading_sql.READ_LABELED, given.folder)
    rejected_sql = f"""
        SELECT id, file_path, line_no, line, reason
        FROM ({loading_sql.REJECTED_LINES}) JOIN labeled_lines USING (id, file_path, line_no)
        WHERE dataset = 'labeled_lines'"""
    quarantined_df = job.quarantined().select(
        "id", "file_path", "line_no", "line", "reason"
    )
    assert_matches_sql(quarantined_df, rejected_sql, given.folder)


def test_load_labeled_ingests_new_files_while_running(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    lines = stream_lines(spark, str(tmp_path / "inbox"))
    job = scoring.load_labeled(
        lines, 2, str(tmp_path / "job"), interval="100 milliseconds"
    )
    try:
        for label in (0, 1):
            write_lines(tmp_path / "upload", [f"{label},2,3", "label,a,b"])
            (tmp_path / "upload").rename(tmp_path / "inbox" / f"{label}.csv")
            job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert collect_sorted_rows(job.result().select("label", "features")) == [
        (0, [2, 3]),
        (1, [2, 3]),
    ]
    quarantined = sorted(
        (row.file_path[-5:], row.reason) for row in job.quarantined().collect()
    )
    assert quarantined == [("0.csv", "number"), ("1.csv", "number")]


def test_assign_messages_recovers_after_restart(run_with_restart, given):
    def start(feed, folder):
        return scoring.assign_messages(feed, given.centers("main"), folder)

    job = run_with_restart("vector_feed", start)
    assigned_df = job.result().select("msg_id", "point_id", "cluster_no", "distance")
    assert_matches_sql(assigned_df, streams_sql.STREAM_ASSIGN_NEAREST, given.folder)
    assert_matches_sql(
        job.quarantined().select("msg_id"), BROKEN_MESSAGES, given.folder
    )


@pytest.mark.parametrize(
    "max_values", [frames.MAX_MODEL_VALUES, 4000], ids=["small", "sliced"]
)
def test_classify_messages_reuses_model_after_restart(
    run_with_restart, given, monkeypatch, max_values
):
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", max_values)
    training_sets = iter([given.labeled(), given.labeled().limit(0)])

    def start(feed, folder):
        return scoring.classify_messages(feed, next(training_sets), SENSOR_GRID, folder)

    job = run_with_restart("vector_feed", start)
    predictions_df = job.result().select("msg_id", "prediction", "votes")
    assert_matches_sql(predictions_df, streams_sql.STREAM_BAYES_SCORING, given.folder)
    assert_matches_sql(
        job.quarantined().select("msg_id"), BROKEN_MESSAGES, given.folder
    )


def test_train_bayes_handles_new_labels(run_with_restart, given):
    def start(df, folder):
        return monitors.train_bayes(df.filter("folder = 'train'"), CODED_GRID, folder)

    job = run_with_restart(
        "binned_vectors", start, lambda table: table["label"].to_numpy() == 0
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_BAYES_COUNTS, given.folder)


def test_drift_monitor_updates_earlier_days(run_with_restart, given):
    def start(feed, folder):
        return monitors.monitor_cluster_drift(feed, given.centers("main"), folder)

    job = run_with_restart("vector_feed", start)
    assert_matches_sql(job.result(), streams_sql.STREAM_CLUSTER_DRIFT, given.folder)


def test_accuracy_monitor_updates_earlier_hours(run_with_restart, given):
    def start(feed, folder):
        models = given.linear_models("baseline", "challenger")
        return monitors.monitor_accuracy(feed, models, SENSOR_DIM, folder)

    job = run_with_restart("vector_feed", start)
    assert_matches_sql(job.result(), streams_sql.STREAM_LOGISTIC_ACCURACY, given.folder)


def _deduplicated_early_messages(table):
    """Return a mask selecting the first occurrence of each message from the first two days."""
    is_first = np.zeros(len(table), dtype=bool)
    is_first[np.unique(table["msg_id"], return_index=True)[1]] = True
    return is_first & (table["arrived_at"].to_numpy() < np.datetime64("2025-03-04"))


def test_online_kmeans_is_unaffected_by_restart(spark, run_with_restart, given):
    def start(feed, folder):
        return online.train_online_kmeans(feed, given.centers("main"), folder)

    actual = run_with_restart(
        "vector_feed", start, _deduplicated_early_messages
    ).result()
    expected = streams.stream_online_kmeans(spark, given.folder)
    assert_same_rows(
        collect_sorted_rows(actual.drop("batch_no")),
        collect_sorted_rows(expected.drop("batch_no")),
    )


def test_online_logistic_is_unaffected_by_restart(spark, run_with_restart, given):
    def start(feed, folder):
        return online.train_online_logistic(feed, SENSOR_DIM, folder)

    actual = run_with_restart(
        "vector_feed", start, _deduplicated_early_messages
    ).result()
    expected = streams.stream_online_logistic(spark, given.folder)
    assert_same_rows(
        collect_sorted_rows(actual.drop("batch_no")),
        collect_sorted_rows(expected.drop("batch_no")),
    )
    count_sql = f"SELECT count(*) FROM {inputs_sql.MESSAGES} WHERE label IN (0, 1)"
    assert (
        collect_sorted_rows(actual.groupBy().sum("total"))
        == run_sql(count_sql, given.folder)[1]
    )


def test_duplicates_are_reduced_before_shuffle(spark, given, tmp_path):
    feed = pq.read_table(given.path("vector_feed"))
    pq.write_table(feed.take([0] * 30_000), tmp_path / "flood.parquet")
    duplicates = stream_table(
        spark, str(tmp_path / "flood.parquet"), SCHEMAS["vector_feed"]
    )
    job = scoring.assign_messages(
        duplicates, given.centers("main"), str(tmp_path / "job")
    ).finish()
    assert job.result().count() + job.quarantined().count() == 1
    [state] = job.query.lastProgress["stateOperators"]
    assert state["customMetrics"]["numDroppedDuplicateRows"] < 10


def test_rejects_restart_with_different_model(given, tmp_path):
    feed = given.stream("vector_feed")
    assign_dir = str(tmp_path / "a")
    monitor_dir = str(tmp_path / "w")
    scoring.assign_messages(feed, given.centers("main"), assign_dir).finish()
    with pytest.raises(ValueError, match="other settings: centers"):
        scoring.assign_messages(feed, given.centers("some"), assign_dir)

    baseline, challenger = given.linear_models("baseline", "challenger").values()
    monitors.monitor_accuracy(
        feed, {"live": baseline}, SENSOR_DIM, monitor_dir
    ).finish()
    with pytest.raises(ValueError, match="other settings: models"):
        monitors.monitor_accuracy(feed, {"live": challenger}, SENSOR_DIM, monitor_dir)
