"""Approximate nearest neighbour search by inner product, merged across per-shard HNSW graphs.

Rows are hash-partitioned into shards, so a cluster of similar vectors is spread across all of them.
Each task processes one shard and one block of queries. Every block is searched against every shard.

Rows are skipped if their id is null, or their vector is null, empty, zero, or contains a null or
non-finite value. Duplicate rows count once, and an id with several vectors is ranked by its best
score. Only vectors of the same dimension are compared. Other columns are ignored, and an empty
index or query set returns an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from vectormill.frames import materialize
from vectormill.llm.arrays import to_list_column, concat_ranges, run_bounds
from vectormill.llm.hnsw import EMPTY_SLOT, BATCH_SIZE, Graph, layer_sizes

DEFAULT_K = 20
ROWS_PER_SHARD, QUERIES_PER_BLOCK = 8192, 16384
DEGREE, BUILD_WIDTH, SEARCH_WIDTH = 32, 64, 128

INDEX_SCHEMA = (
    "shard int, dim int, node int, vec_ids array<bigint>, embedding array<double>, "
    "neighbours array<int>"
)
HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"

CandidateFinder = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


def build_index(
    vectors: DataFrame,
    rows_per_shard: int = ROWS_PER_SHARD,
    degree: int = DEGREE,
    width: int = BUILD_WIDTH,
) -> DataFrame:
    """Build an index over (vec_id, embedding) rows, returned as a DataFrame in `INDEX_SCHEMA`.

    Identical vectors in a shard share one node. Its flat `neighbours` array has `degree` slots for
    each layer it is on. Larger shards are slower to build but make searches cheaper.
    """
    n_shards = _count_parts(vectors, rows_per_shard)
    shard = expr(f"int(pmod(xxhash64(vec_id, embedding), {n_shards}))")
    partitioned = (
        _filter_valid_vectors(vectors)
        .withColumn("shard", shard)
        .repartitionById(n_shards, "shard")
    )
    shards = partitioned.groupBy("shard", "dim")
    nodes = shards.applyInArrow(
        lambda rows: _build_shard(rows, degree, width), INDEX_SCHEMA
    )
    return materialize(nodes)


def search_index(
    index: DataFrame, queries: DataFrame, k: int = DEFAULT_K, width: int = SEARCH_WIDTH
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each (vec_id, embedding) query.

    Returns (query_id, rank, vec_id, score) rows. A query never matches its own id, and gets all
    candidates if there are fewer than `k`. Scores are exact, in double precision, and ties are
    broken by the lower id. A larger `width` improves recall.
    """
    return _search_and_merge(
        index, queries, k, partial(_search_graph, max(width, 2 * k))
    )


def search_exactly(
    index: DataFrame, queries: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Find the exact `k` nearest neighbours by brute force, in the format of `search_index`."""
    return _search_and_merge(index, queries, k, _all_nodes)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if there are none."""
    hits = exact.join(
        retrieved.withColumn("hit", lit(1)), ["query_id", "vec_id"], "left"
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) vec_id", "cast(embedding AS array<double>) embedding"
    )
    is_finite_nonzero = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    valid_rows = rows.filter(f"vec_id IS NOT NULL AND {is_finite_nonzero}").distinct()
    return valid_rows.withColumn("dim", F.size("embedding"))


def _count_parts(rows: DataFrame, rows_per_part: int) -> int:
    return max(1, math.ceil(rows.count() / rows_per_part))


def _build_shard(rows: pa.Table, degree: int, width: int) -> pa.Table:
    vectors, row_to_node = np.unique(
        _embedding_matrix(rows), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(len(vectors)).permutation(len(vectors))
    vectors = vectors[np.argsort(permutation)]
    row_to_node = permutation[row_to_node]
    graph = Graph.build(_scale_to_float32(vectors, axis=None), degree, width)
    sources = _adjacency_row_nodes(len(vectors))
    ids = rows["vec_id"].to_numpy()
    by_source = np.argsort(sources, kind="stable")
    by_node = np.lexsort((ids, row_to_node))
    slots = graph.neighbours[by_source].ravel()
    return pa.table(
        {
            "shard": rows["shard"][: len(vectors)],
            "dim": rows["dim"][: len(vectors)],
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": pa.ListArray.from_arrays(
                run_bounds(row_to_node[by_node]), ids[by_node]
            ),
            "embedding": to_list_column(vectors, np.float64),
            "neighbours": pa.ListArray.from_arrays(
                run_bounds(sources[by_source]) * degree, slots
            ),
        }
    )


def _search_and_merge(
    index: DataFrame, queries: DataFrame, k: int, find_candidates: CandidateFinder
) -> DataFrame:
    last_shard = index.selectExpr("coalesce(max(shard), 0)").first()[0]
    n_blocks = _count_parts(queries, QUERIES_PER_BLOCK)
    query_blocks = _filter_valid_vectors(queries).selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id, embedding), {n_blocks})) AS block",
        f"explode(sequence(0, {last_shard})) AS shard",
    )
    shards = index.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block")
    keys = ["shard", "block", "dim"]
    cogrouped = shards.groupBy(keys).cogroup(query_blocks.groupBy(keys))
    hits = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, find_candidates),
        HITS_SCHEMA,
    )
    by_pair = hits.repartition("query_id").groupBy("query_id", "vec_id")
    scores = by_pair.agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, find_candidates: CandidateFinder
) -> pa.Table:
    """Compute exact scores for the candidate nodes and return the top `k` ids for each query."""
    hits: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(shard) and len(block):
        shard = shard.sort_by("node")
        vectors = _embedding_matrix(shard)
        queries = _embedding_matrix(block)
        id_lists = shard["vec_ids"].combine_chunks()
        all_ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        capped_counts = np.minimum(np.diff(offsets), k + 1)
        candidates = find_candidates(shard, vectors, queries)
        for query_id, query, nodes in zip(
            block["vec_id"].to_pylist(), queries, candidates
        ):
            ids = all_ids[concat_ranges(offsets[nodes], capped_counts[nodes])]
            scores = np.repeat(
                (vectors[nodes] * query).sum(axis=1), capped_counts[nodes]
            )
            order = np.lexsort((ids, -scores))
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
            top_k = order[ids[order] != query_id][:k]
            hits["query_id"] += [query_id] * len(top_k)
            hits["vec_id"] += ids[top_k].tolist()
            hits["score"] += scores[top_k].tolist()
    return pa.table(hits, pa.schema(zip(hits, (pa.int64(), pa.int64(), pa.float64()))))


def _search_graph(
    width: int, shard: pa.Table, vectors: np.ndarray, queries: np.ndarray
) -> Iterator[np.ndarray]:
    by_source = np.argsort(_adjacency_row_nodes(len(vectors)), kind="stable")
    slots = (
        shard["neighbours"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(by_source), -1)
    )
    graph = Graph(_scale_to_float32(vectors, axis=None), slots[np.argsort(by_source)])
    for start in range(0, len(queries), BATCH_SIZE):
        for nodes in graph.search(
            _scale_to_float32(queries[start : start + BATCH_SIZE], axis=1), width
        ):
            yield nodes[nodes != EMPTY_SLOT]


def _all_nodes(
    shard: pa.Table, vectors: np.ndarray, queries: np.ndarray
) -> Iterator[np.ndarray]:
    return (np.arange(len(vectors)) for _ in queries)


def _adjacency_row_nodes(n_nodes: int) -> np.ndarray:
    """Return the source node for each row of a graph's `neighbours` array."""
    return np.concatenate([np.arange(size) for size in layer_sizes(n_nodes)])


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def _scale_to_float32(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Rescale and cast to float32. Scaling prevents overflow and preserves neighbour ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
