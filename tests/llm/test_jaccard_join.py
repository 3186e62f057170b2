from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    make_documents,
    with_task_failures,
    reference_components,
    random_words,
    read_parquet_rows,
    replace_random_words,
)
from vectormill.frames import local_table, materialize, session_settings
from vectormill.llm import metric_regions, queries
from vectormill.llm.components import connected_components
from vectormill.llm.jaccard_join import drop_near_duplicates, jaccard_join
from vectormill.llm.spreading import join_skewed_aggregate


def reference_links(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= threshold * len(a | b)
    ]


def reference_join(texts, width=5, threshold=0.75):
    sets = []
    for text in texts:
        words = text.encode().lower().split()
        starts = range(max(1, len(words) - width + 1) if words else 0)
        sets.append({tuple(words[i : i + width]) for i in starts})
    edges = reference_links(sets, threshold)
    degrees = Counter(sum(edges, ()))
    roots = reference_components(len(sets), edges)
    return [(i, len(shingles), roots[i], degrees[i]) for i, shingles in enumerate(sets)]


def make_set_chains(rng, n_chains, chain_length):
    """Generate chains of slightly shifted sets, so that similar pairs cross region boundaries."""
    sets = []
    for chain_id in range(n_chains):
        starts = np.cumsum(rng.choices(range(1, 8), k=chain_length)) + 10_000 * chain_id
        sets += [np.arange(start, start + rng.randint(36, 44)) for start in starts]
    return rng.sample(sets, len(sets))


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(9, 10), Fraction(1, 2)])
def test_local_recursion_emits_each_edge_once_per_direction(monkeypatch, threshold):
    monkeypatch.setattr(metric_regions, "LEAF_COMPARISONS", 4)
    sets = make_set_chains(Random(0), 3, 100)
    full_mask = np.ones(len(sets), bool)
    batches = list(metric_regions.linked_pairs(sets, full_mask, full_mask, threshold))
    edges = reference_links([set(shingles) for shingles in sets], threshold)
    windows_cover_all_sets = 1 - threshold >= metric_regions.CELL_RADIUS
    assert (len(batches) > metric_regions.N_PIVOTS) != windows_cover_all_sets
    assert sorted(pair for batch in batches for pair in zip(*batch)) == sorted(
        edges + [(right, left) for left, right in edges]
    )


def test_oversized_regions_are_split_and_then_tiled(spark):
    sets = make_set_chains(Random(1), 2, 40)
    materialized_dfs = []
    rows = [(0, node, 2, shingles.tolist()) for node, shingles in enumerate(sets)]
    sets_df = local_table(
        spark, rows, "group long, node long, copies long, shingles array<long>"
    )

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    actual = metric_regions.join_regions(
        sets_df, Fraction(3, 4), materialize_spy, max_load=2500
    ).collect()
    edges = reference_links([set(shingles) for shingles in sets], 0.75)
    assert reference_components(
        80, [row[:2] for row in actual]
    ) == reference_components(80, edges)
    endpoints = [row.node for row in actual for _ in range(row.n_links)]
    assert Counter(endpoints) == Counter(2 * sum(edges, ()))
    assert any("shingles" in df.columns for df in materialized_dfs)


def test_sets_exceeding_max_load_are_still_joined(spark):
    shingles = "sequence(1000 * id, 1000 * id + 8999) AS shingles"
    sets_df = spark.range(3).selectExpr(
        "0L AS group", "id AS node", "1L AS copies", shingles
    )
    actual = metric_regions.join_regions(
        sets_df, Fraction(3, 4), materialize, max_load=2000
    )
    assert sorted(actual.groupBy("node").sum("n_links").collect()) == [
        (0, 1),
        (1, 2),
        (2, 1),
    ]


def test_clique_edges_are_counted_without_pairwise_comparison(spark):
    shingles = "array_append(sequence(-30L, -1L), id) AS shingles"
    clique = spark.range(100_000).selectExpr(
        "0L AS group", "id AS node", "1L AS copies", shingles
    )
    actual = metric_regions.join_regions(clique, Fraction(3, 4), materialize)
    assert actual.groupBy("root", "n_links").count().collect() == [(0, 99_999, 100_000)]


@pytest.mark.parametrize(
    ("width", "threshold", "max_load"), [(5, 0.75, 4000), (2, 0.5, 400_000)]
)
def test_jaccard_join_matches_brute_force(spark, width, threshold, max_load):
    rng = Random(2)
    prefix, cluster_base, chain_words = (random_words(rng, 70) for _ in range(3))
    variants = [
        replace_random_words(rng, cluster_base, rng.randrange(4)) for _ in range(70)
    ]
    variants += [
        chain_words := replace_random_words(rng, chain_words, 1) for _ in range(30)
    ]
    variants += [prefix + random_words(rng, n) for n in range(0, 60, 2)]
    variants += [rng.choices("ab", k=n % 12) for n in range(50)]
    texts = [" ".join(words) for words in rng.sample(variants, len(variants))]
    docs = with_task_failures(make_documents(spark, enumerate(texts)))
    actual = jaccard_join(docs, width, threshold, max_load).collect()
    assert sorted(actual) == reference_join(texts, width, threshold)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(Random(3), 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (3, " \t\n"),
        (4, "One  two"),
        (None, "one TWO"),
    ]
    rows += [
        (5, "É"),
        (6, "é"),
        (7, "same"),
        (7, "same"),
        (8, long_text),
        (9, f"{long_text} end"),
    ]
    rows += [(10, "a b c d e f g"), (11, "a b c d e f g h"), (12, "b c d e f g h i j")]
    docs = make_documents(spark, rows).withColumns({"place": lit(1), "doc": lit(2)})
    expected = [(1, 0, 1, 0), (2, 0, 2, 0), (3, 0, 3, 0), (3, 0, 3, 0), (4, 1, 4, 1)]
    expected += [
        (None, 1, 4, 1),
        (5, 1, 5, 0),
        (6, 1, 6, 0),
        (7, 1, 7, 1),
        (7, 1, 7, 1),
    ]
    expected += [(8, 99_996, 8, 1), (9, 99_997, 8, 1), (10, 3, 10, 1), (11, 4, 10, 1)]
    assert Counter(jaccard_join(docs).collect()) == Counter([*expected, (12, 5, 12, 0)])
    deduped = drop_near_duplicates(docs).drop("text").collect()
    assert sorted(deduped) == [
        (doc_id, 1, 2) for doc_id in (1, 2, 3, 3, 4, 5, 6, 7, 8, 10, 12)
    ]
    assert jaccard_join(docs.limit(0)).count() == 0


def test_connected_components_converges_quickly_on_path_and_star_graphs(spark):
    edges = [*pairwise(range(64)), *((900, leaf) for leaf in range(100, 400))]
    iterations = []

    def materialize_spy(df):
        iterations.append(df)
        return materialize(df)

    actual = connected_components(
        local_table(spark, edges, "node long, root long"), materialize_spy
    ).collect()
    assert dict(actual) == {n: 0 for n in range(1, 64)} | {
        n: 100 for n in [*range(101, 400), 900]
    }
    assert len(iterations) <= 8


def test_aggregate_join_uses_aqe_skew_join_for_hot_key(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    skewed_df = spark.range(0, 9000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with session_settings(spark, skew_join_conf):
        joined = join_skewed_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        assert Counter(row["count"] for row in joined.collect()) == {
            3000: 3000,
            1: 6000,
        }
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_query_matches_brute_force(spark, sample_tables):
    docs = sorted(read_parquet_rows(sample_tables), key=lambda doc: doc["doc_id"])
    ids = [doc["doc_id"] for doc in docs]
    reference = reference_join(doc["text"] for doc in docs)
    expected = [
        (ids[i], size, ids[root], n_links) for i, size, root, n_links in reference
    ]
    assert (
        sorted(queries.jaccard_components(spark, sample_tables).collect()) == expected
    )
