import time
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest

from vectormill.frames import scratch_tables, session_settings
from vectormill.llm import spreading


def shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_materializing_scratch_table_cleans_up_shuffle_files(spark):
    files_before = shuffle_files(spark)
    conf_before = spark.conf.getAll
    with scratch_tables(spark) as materialize:
        materialized_df = materialize(
            spark.range(1000).selectExpr("id % 7 AS key").distinct()
        )
        deadline = time.monotonic() + 5
        while shuffle_files(spark) - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not shuffle_files(spark) - files_before
        assert sorted(materialized_df.collect()) == list(zip(range(7)))
    assert spark.conf.getAll == conf_before


def test_wave_size_is_bounded_and_each_probe_member_pair_occurs_once(
    spark, monkeypatch
):
    monkeypatch.setattr(spreading, "MAX_WAVE_TILES", 5)

    def cross_join_tile(tile):
        probes, members = (
            tile.filter(tile[role])["id"] for role in ("probe", "member")
        )
        pairs = list(product(probes.to_pylist(), members.to_pylist()))
        return pa.record_batch(
            {"n": [len(tile)], "met": [[100 * p + m for p, m in pairs] or [-1]]}
        )

    role_exprs = "id % 3 > 0 AS probe", "id % 7 > 0 AS member"
    df = spark.range(90).selectExpr(
        "id", "id div 80 AS group", "id AS node", "1 AS load", *role_exprs
    )
    waves = spreading.map_tiles_in_waves(
        df, 15, cross_join_tile, "n bigint, met array<bigint>"
    )
    waves = [wave.collect() for wave in waves]
    pair_counts = Counter(
        pair for wave in waves for tile in wave for pair in tile.met if pair >= 0
    )
    all_pairs = [(p, m) for p, m in product(range(90), repeat=2) if p % 3 and m % 7]
    assert pair_counts == Counter(
        100 * p + m for p, m in all_pairs if p // 80 == m // 80
    )
    wave_sizes = [sum(tile.n for tile in wave) for wave in waves]
    assert max(wave_sizes) < 2 * 90 < sum(wave_sizes) / 2


@pytest.mark.parametrize(("n_words", "most_shuffled"), [(100, 200), (1, 3000)])
def test_join_prefilter_limits_shuffle_without_dropping_matches(
    spark, monkeypatch, n_words, most_shuffled
):
    monkeypatch.setattr(spreading, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(spreading, "FILTER_WORDS", n_words)
    df = spark.range(3000).selectExpr("nullif(id div 2, 0) AS key", "id")
    keys_df = spark.range(50).selectExpr("nullif(30 * id, 0) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spreading.join_with_prefilter(df, keys_df, ["key"], 50)
        assert sorted(joined_df.collect()) == [
            (n // 2, n) for n in range(2, 3000) if n % 60 < 2
        ]
    plan = joined_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        plan.collectLeaves()
    )
    shuffle_row_counts = [
        int(str(stage.getRuntimeStatistics().rowCount().get())) for stage in stages
    ]
    assert 98 <= max(shuffle_row_counts) <= most_shuffled


def test_tiles_run_as_separate_tasks_and_cover_neighbor_groups(spark):
    def cross_join_tile(tile):
        probes, members = (
            tile.filter(tile[role])["id"] for role in ("probe", "member")
        )
        pairs = [
            100 * p + m for p, m in product(probes.to_pylist(), members.to_pylist())
        ]
        return pa.record_batch({"n": [len(tile)], "met": [pairs]})

    def get_neighbors(group):
        return range(group, group - 4, -1)

    role_exprs = "true AS probe", "true AS member"
    df = spark.range(30).selectExpr(
        "id", "id div 5 AS group", "id AS node", "1 AS load", *role_exprs
    )
    conf_before = spark.conf.getAll
    waves = spreading.map_tiles_in_waves(
        df, 10, cross_join_tile, "n bigint, met array<bigint>", get_neighbors
    )
    tiles = [tile for wave in waves for tile in wave.collect()]
    expected = [
        100 * p + m
        for p, m in product(range(30), repeat=2)
        if m // 5 in get_neighbors(p // 5)
    ]
    assert sorted(pair for tile in tiles for pair in tile.met) == expected
    assert len(tiles) == 10 and max(tile.n for tile in tiles) == 15
    assert spark.conf.getAll == conf_before


def test_tiles_are_read_without_join_or_shuffle(spark, python_scans):
    def count_rows(tile):
        return pa.record_batch({"n": [len(tile)]})

    role_exprs = "true AS probe", "true AS member"
    df = spark.range(1000).selectExpr(
        "id", "0L AS group", "id AS node", "1 AS load", *role_exprs
    )
    waves = spreading.map_tiles_in_waves(df, 200, count_rows, "n bigint")
    n_read = 0
    for wave in waves:
        n_read += sum(tile.n for tile in wave.collect())
        plan = python_scans.pop()._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" not in plan
    assert n_read == 9000
