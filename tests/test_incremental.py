"""Stored results must be the same when batches are reordered, replayed or interrupted."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparing import assert_matches_sql, collect_sorted_rows
from vectormill import frames, storage
from vectormill.plans.incremental import CurrentAssignments, IncrementalBayesModel
from vectormill.plans.refit import StoredClustering
from vectormill.queries.inputs import SENSOR_DIM, Tables
from vectormill.queries.workflows_sql import ASSIGNMENT_UPSERT, BAYES_MODEL_MERGE
from vectormill.sources import journal, models

LATER_DAYS = "arrived_at >= timestamp'2025-03-04 00:00:00Z'"


def test_upserts_are_order_independent_and_idempotent(
    spark, tmp_path, odd_tables, monkeypatch
):
    monkeypatch.setattr(journal, "MAX_PARTS", 2)
    tables = Tables(spark, odd_tables)
    feed_df = tables.read("vector_feed")
    centers = tables.centers("main")
    for batch_df in (feed_df.filter(LATER_DAYS), feed_df, feed_df):
        assignments = CurrentAssignments(spark, str(tmp_path), centers)
        assignments.start(tables.read("point_vectors"))
        assignments.upsert(batch_df)
    days = [batch_id.partition("@")[0] for batch_id in assignments.table.batches]
    assert days == ["start", "2025-03-04", "2025-03-06", "2025-03-02", "2025-03-03"]
    assert_matches_sql(
        assignments.read().drop("observed_at"), ASSIGNMENT_UPSERT, odd_tables
    )


def test_interrupted_merge_leaves_consistent_model(
    spark, tmp_path, odd_tables, monkeypatch
):
    tables = Tables(spark, odd_tables)
    feed_df = tables.read("vector_feed")
    write_json = storage.write_json

    def open_model(name):
        model = IncrementalBayesModel(
            spark, str(tmp_path / name), tables.read("bin_edges"), SENSOR_DIM
        )
        model.start(tables.read("labeled_vectors"))
        return model

    def fail_on_third_day(spark, path, entry):
        if "2025-03-04" in str(entry.get("batches")):
            raise InterruptedError
        write_json(spark, path, entry)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_json", fail_on_third_day)
        open_model("stopped").merge(feed_df)
    open_model("first_days").merge(feed_df.filter(f"NOT {LATER_DAYS}"))
    assert collect_sorted_rows(open_model("stopped").read()) == collect_sorted_rows(
        open_model("first_days").read()
    )

    open_model("stopped").merge(feed_df)
    open_model("stopped").merge(feed_df)
    assert_matches_sql(
        open_model("stopped").read().drop("prior"), BAYES_MODEL_MERGE, odd_tables
    )


def test_existing_table_rejects_mismatched_centers_or_bin_edges(
    spark, tmp_path, odd_tables
):
    tables = Tables(spark, odd_tables)
    CurrentAssignments(spark, str(tmp_path / "a"), tables.centers("main"))
    with pytest.raises(ValueError, match="other settings: centers"):
        CurrentAssignments(spark, str(tmp_path / "a"), tables.centers("some"))

    edges_df = tables.read("bin_edges")
    IncrementalBayesModel(spark, str(tmp_path / "b"), edges_df, SENSOR_DIM)
    with pytest.raises(ValueError, match="other settings: cuts"):
        IncrementalBayesModel(
            spark, str(tmp_path / "b"), edges_df.filter("feature > 1"), SENSOR_DIM
        )


def test_late_rows_complete_partially_ingested_days(
    spark, tmp_path, odd_tables, monkeypatch
):
    monkeypatch.setattr(journal, "MAX_PARTS", 2)
    tables = Tables(spark, odd_tables)
    feed_df = tables.read("vector_feed")
    edges_df = tables.read("bin_edges")
    centers, batch_counts = tables.centers("main"), []
    for batch_df in (feed_df.filter("pmod(hash(msg_id), 2) = 0"), feed_df, feed_df):
        assignments = CurrentAssignments(spark, str(tmp_path / "assignments"), centers)
        assignments.start(tables.read("point_vectors"))
        assignments.upsert(batch_df)
        model = IncrementalBayesModel(
            spark, str(tmp_path / "model"), edges_df, SENSOR_DIM
        )
        model.start(tables.read("labeled_vectors"))
        model.merge(batch_df)
        batch_counts.append(len(assignments.table.batches + model.table.batches))
    assert batch_counts[0] < batch_counts[1] == batch_counts[2]
    assert_matches_sql(
        assignments.read().drop("observed_at"), ASSIGNMENT_UPSERT, odd_tables
    )
    assert_matches_sql(model.read().drop("prior"), BAYES_MODEL_MERGE, odd_tables)


def test_small_updates_do_not_rewrite_or_reaggregate_base_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "MAX_PARTS", 2)
    merged_row_counts = []

    def merge_max_values(df):
        merged_row_counts.append(df.count())
        return df.groupBy("id").agg(F.max("value").alias("value"))

    table = journal.JournaledTable(
        spark, str(tmp_path), "id long, value int", merge_max_values, key="id"
    )
    table.add("base", spark.range(5000).withColumn("value", lit(2)))
    [base_part] = table.parts
    for value in (1, 3, 4):
        table.add(
            str(value), spark.range(value, 6, 1, 1).withColumn("value", lit(value))
        )
    rows = collect_sorted_rows(table.read())
    assert len(rows) == 5000 and [row for row in rows if row[1] != 2] == [
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert table.parts[0] == base_part and max(merged_row_counts) < 20
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 1)
    assert collect_sorted_rows(table.read()) == rows


def test_writer_deletes_only_its_own_superseded_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "KEPT_VERSIONS", 2)
    journal.JournaledTable(spark, str(tmp_path), "id long").replace(spark.range(1))
    [existing_part] = (tmp_path / "data").iterdir()
    table = journal.JournaledTable(spark, str(tmp_path), "id long")
    for n_rows in range(2, 7):
        table.replace(spark.range(n_rows))
    assert existing_part.exists() and len(list((tmp_path / "data").iterdir())) == 3
    assert table.read().count() == 6


def test_interrupted_refit_keeps_previous_centers_and_assignments(
    spark, tmp_path, odd_tables, monkeypatch
):
    def fail_write(*_):
        raise InterruptedError

    tables = Tables(spark, odd_tables)
    StoredClustering(spark, str(tmp_path)).publish(
        tables.points(), tables.centers("some")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(models, "write_centers", fail_write)
        StoredClustering(spark, str(tmp_path)).refit()
    clustering = StoredClustering(spark, str(tmp_path))
    assert clustering.centers().digest() == tables.centers("some").digest()
    assert "old_cluster_no" not in clustering.assigned().columns
    with pytest.raises(ValueError, match="exactly 48 elements"):
        tables.centers("coded", 48, strict=True)
