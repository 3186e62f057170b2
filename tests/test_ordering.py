from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from vectormill import holdout_split, sample_fraction, sample_rows, with_row_index
from vectormill.frames import local_table
from vectormill.operators import ordering


def test_skewed_leading_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 1000)
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 977)) AS name"
    )
    pdf = (
        with_row_index(df, ["name", "id"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert pdf.sort_values(["name", "id"]).row_pos.tolist() == list(range(30_000))
    assert pdf.task.value_counts().max() < 1500


def test_nulls_sort_first_and_nan_last(spark):
    values = [
        None,
        None,
        float("-inf"),
        0.0,
        -0.0,
        0.0,
        1e-300,
        float("inf"),
        float("nan"),
    ]
    df = local_table(spark, list(enumerate(values))[::-1], "id bigint, `a.b` double")
    assert all(
        row.id == row.row_pos for row in with_row_index(df, ["a.b", "id"]).collect()
    )


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_running_total_sums_preceding_rows(spark, n_rows):
    df = (
        spark.range(n_rows)
        .selectExpr("id", "id % 7 * 1000000000 AS weight")
        .repartition(3)
    )
    rows = sorted(ordering.with_running_total(df, ["id"], "weight", "before").collect())
    *expected, _ = accumulate((row.weight for row in rows), initial=0)
    assert len(rows) == n_rows and [row.before for row in rows] == expected


def test_holdout_takes_every_fifth_row(spark):
    train_df, test_df = holdout_split(spark.range(-6, 12))
    assert sorted(row.id for row in test_df.collect()) == [-5, 0, 5, 10]
    assert train_df.count() == 14


@pytest.mark.parametrize("draw", [sample_fraction, sample_rows])
def test_sample_depends_on_seed_not_partitioning(spark, draw):
    df = spark.range(1000)
    sample = sorted(draw(df).collect())
    assert (
        sorted(draw(df.repartition(5).sortWithinPartitions(desc("id"))).collect())
        == sample
    )
    other_seed_ids = {row.id for row in draw(df, seed=43).collect()}
    assert len(other_seed_ids & {row.id for row in sample}) < len(sample) / 4


@pytest.mark.parametrize("bound", ["MAX_LISTED_ROWS", "MAX_MERGED_ROWS"])
def test_distributed_sample_matches_single_task_sample(spark, monkeypatch, bound):
    single_task_sample = sample_rows(spark.range(100)).collect()
    monkeypatch.setattr(ordering, bound, 5)
    assert sample_rows(spark.range(100)).collect() == single_task_sample


def test_sample_larger_than_input_returns_all_rows(spark):
    rows = sample_rows(spark.range(12), k=20).collect()
    assert (
        sorted(row.id for row in rows)
        == sorted(row.draw_no for row in rows)
        == list(range(12))
    )


@pytest.mark.parametrize(("max_merged", "n_merges"), [(1000, 0), (40, 2)])
def test_top_rows_preserves_scan_parallelism(
    spark, monkeypatch, capsys, max_merged, n_merges
):
    monkeypatch.setattr(ordering, "MAX_MERGED_ROWS", max_merged)
    df = spark.range(0, 6400, 1, 64).selectExpr(
        "id", "id % 100 key", "spark_partition_id() task"
    )
    top_df = ordering.top_rows(df, ["key", "id"], 10)
    top_df.explain()
    plan = capsys.readouterr().out
    assert "Coalesce" not in plan and plan.count("Exchange") == n_merges
    assert top_df.collect() == [(100 * task, 0, task) for task in range(10)]
