import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import read_parquet_rows
from vectormill.frames import local_table
from vectormill.llm import neighbours, queries
from vectormill.llm.hnsw import Graph


def make_embeddings(spark, rows):
    return local_table(spark, rows, "vec_id bigint, embedding array<double>")


def reference_neighbours(ids, vectors, query_idx, k):
    scores = vectors @ vectors[query_idx]
    top_k = [i for i in np.lexsort((ids, -scores)) if i != query_idx][:k]
    return {(ids[query_idx], ids[i]): scores[i] for i in top_k}


@pytest.mark.parametrize("shape", ["even", "mixed_lengths", "crowded"])
def test_single_hnsw_graph_has_high_recall(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    if shape == "mixed_lengths":
        vectors *= rng.lognormal(0, 1, (3000, 1))
    if shape == "crowded":
        vectors[::3] = vectors[1] + 0.05 * vectors[::3]
    graph = Graph.build(vectors, neighbours.DEGREE, neighbours.BUILD_WIDTH)
    approx = graph.search(vectors[:150], neighbours.SEARCH_WIDTH)
    exact = np.argsort(-vectors[:150] @ vectors.T, axis=1)[:, :20]
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    assert (
        np.mean([np.isin(expected, actual) for expected, actual in zip(exact, approx)])
        > 0.95
    )


def test_results_are_merged_across_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 16)
    vectors = np.random.default_rng(1).normal(size=(900, 8))
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = neighbours.build_index(df, rows_per_shard=300)
    query_df = df.filter("vec_id < 40")
    approx = neighbours.search_index(index, query_df)
    exact = neighbours.search_exactly(index, query_df)
    expected = {
        pair
        for i in range(40)
        for pair in reference_neighbours(range(900), vectors, i, 20)
    }
    assert {(row.query_id, row.vec_id) for row in exact.collect()} == expected
    assert index.select("shard").distinct().count() == 3
    assert neighbours.recall(approx, exact) > 0.98


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [0.5, 0.0]),
        (3, [2.0, 5.0]),
    ]
    rows += [
        (4, [-1e150, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid, 10),
    ]
    df = make_embeddings(spark, rows).withColumns(
        {"shard": lit("x"), "score": lit("y")}
    )
    index = neighbours.build_index(df, rows_per_shard=5)
    actual = neighbours.search_index(
        index, df.filter("vec_id = 1 OR vec_id >= 5")
    ).collect()
    assert sorted(actual) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e150)]
    assert neighbours.search_index(neighbours.build_index(df.limit(0)), df).count() == 0
    assert neighbours.search_index(index, df.limit(0)).count() == 0


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    df = make_embeddings(spark, ((vec_id, [1.0, 2.0]) for vec_id in range(2000)))
    index = neighbours.build_index(df, rows_per_shard=1000)
    actual = neighbours.search_index(index, df.filter("vec_id = 2"), k=4).orderBy(
        "rank"
    )
    assert [row.vec_id for row in actual.collect()] == [0, 1, 3, 4]


def test_query_meets_recall_target_with_exact_scores(spark, larger_tables):
    rows = read_parquet_rows(larger_tables, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    exact = {}
    for query_idx in (i for i, vec_id in enumerate(ids) if vec_id % 20 == 0):
        exact |= reference_neighbours(ids, vectors, query_idx, 20)
    result = queries.nearest_neighbours(spark, larger_tables).collect()
    approx = {(row.query_id, row.vec_id): row.score for row in result}
    assert len(approx) == len(exact) and len(approx.keys() & exact) >= 0.9 * len(exact)
    assert all(
        abs(approx[pair] - exact[pair]) < 1e-12 for pair in approx.keys() & exact
    )
