from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from tests.llm.corpora import read_parquet_rows
from vectormill.frames import local_table
from vectormill.llm import packing, queries

COSTS = {4: 5.0, 8: 9.0, 16: 20.0}


def make_lengths(spark, rows):
    return local_table(spark, rows, "doc_id bigint, n_tokens bigint")


def reference_best_fit(sizes, costs):
    capacities, loads, assignments = [], [], []
    for i, size in enumerate(sizes):
        candidates = [
            bin_id
            for bin_id, cap in enumerate(capacities)
            if loads[bin_id] + size <= cap
        ]
        if not candidates:
            usable = {
                cap: min(cap // size * size, sum(sizes[i:])) for cap in sorted(costs)
            }
            capacities.append(
                min(
                    filter(usable.get, usable), key=lambda cap: costs[cap] / usable[cap]
                )
            )
            candidates, loads = [len(loads)], [*loads, 0]
        assignments.append(
            min(candidates, key=lambda bin_id: capacities[bin_id] - loads[bin_id])
        )
        loads[assignments[-1]] += size
    return assignments


def assert_valid_packing(plan, token_counts, allowed_lengths):
    """Assert that each token is packed once and each sequence uses the smallest length that fits."""
    covered, used = defaultdict(int), defaultdict(int)
    for row in sorted(plan, key=lambda row: row.token_start):
        assert row.token_start == covered[row.doc_id, row.copy]
        assert row.token_start % max(allowed_lengths) == 0
        covered[row.doc_id, row.copy] += row.n_tokens
    assert Counter((doc_id, n) for (doc_id, _), n in covered.items()) == Counter(
        token_counts
    )
    for row in sorted(plan, key=lambda row: row.sequence_offset):
        assert row.sequence_offset == used[row.sequence_id]
        used[row.sequence_id] += row.n_tokens
    for row in plan:
        assert row.sequence_length == min(
            n for n in allowed_lengths if n >= used[row.sequence_id]
        )


@pytest.mark.parametrize("seed", range(10))
def test_best_fit_matches_linear_scan_reference(seed):
    sizes = sorted(Random(seed).choices(range(1 + seed % 3, 17), k=80), reverse=True)
    assert packing.best_fit(sizes, COSTS)[0] == reference_best_fit(sizes, COSTS)


def test_best_fit_selects_length_by_cost_and_shrinks_underfilled_bins():
    assert packing.best_fit([4] * 5, {4: 4, 16: 20})[2] == [4] * 5
    assert packing.best_fit([4] * 5, {4: 4, 16: 12})[2] == [16, 4]
    assert packing.best_fit([7, 7, 7], {8: 8, 16: 9})[2] == [16, 8]


def test_shards_are_bounded_and_do_not_depend_on_partitioning(spark):
    rows = [
        *enumerate(Random(0).choices(range(1, 40), k=400)),
        *[(7777, 3)] * 300,
        (8888, 5000),
    ]
    plan, repartitioned_plan = (
        packing.pack_documents(df, COSTS, pieces_per_shard=200).collect()
        for df in (
            make_lengths(spark, rows),
            make_lengths(spark, rows[::-1]).repartition(3),
        )
    )
    assert sorted(plan) == sorted(repartitioned_plan)
    assert_valid_packing(plan, rows, COSTS)
    assert (
        max(Counter(row.sequence_id // packing.IDS_PER_SHARD for row in plan).values())
        < 260
    )


def test_handles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "COUNTING_STEP", 2)
    valid_rows = [(None, 5), (1, 16), (2, 81), (3, 2), (3, 2), (3, 2)]
    df = make_lengths(spark, [*valid_rows, (4, None), (5, 0), (6, -1)]).withColumn(
        "count", lit("x")
    )
    assert_valid_packing(packing.pack_documents(df, COSTS).collect(), valid_rows, COSTS)
    assert packing.pack_documents(df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="positive"):
        packing.pack_documents(df, {0: 1})


def test_token_count_udf_is_evaluated_once_per_row(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    @arrow_udf("bigint")
    def expensive_udf(ids: pa.Array) -> pa.Array:
        rows_evaluated.add(len(ids))
        return ids

    packing.pack_documents(
        spark.range(10).toDF("doc_id").withColumn("n_tokens", expensive_udf("doc_id"))
    )
    assert rows_evaluated.value == 10


def test_fill_sequences_follows_packing_plan(spark):
    tokens = {None: [1, 2, 3], 1: list(range(10, 31)), 2: [40]}
    encoded_df = local_table(
        spark, tokens.items(), "doc_id bigint, token_ids array<int>"
    )
    plan_df = packing.pack_documents(
        encoded_df.withColumn("n_tokens", F.size("token_ids")), COSTS
    )
    assert sorted(packing.fill_sequences(plan_df, encoded_df, pad_id=0).collect()) == [
        (0, list(range(10, 26)), [1], [0]),
        (1, [26, 27, 28, 29, 30, 1, 2, 3], [1, None], [0, 5]),
        (2, [40, 0, 0, 0], [2], [0]),
    ]


def test_query_packs_all_tokens_with_high_utilization(
    spark, sample_tables, library_tokenizer
):
    docs = read_parquet_rows(sample_tables)
    token_counts = [
        (doc["doc_id"], len(library_tokenizer.encode(doc["text"]))) for doc in docs
    ]
    plan = queries.sequence_packing(spark, sample_tables).collect()
    assert_valid_packing(plan, token_counts, packing.DEFAULT_LENGTHS)
    capacity = sum({row.sequence_id: row.sequence_length for row in plan}.values())
    assert sum(n for _, n in token_counts) > 0.97 * capacity
