"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Links are found by the metric-space join in `metric_regions`. Unrelated texts are all at a distance
of nearly 1 from any pivot, so the triangle inequality cannot prune them. Three linear preprocessing
steps therefore build the initial regions, without losing any link:

1. Deduplicate documents with identical shingle sets into one node.
2. Prune nodes with too many shingles that occur in no other node.
3. Partition the remaining nodes into regions connected by their rarest shingles (prefix filtering).

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, struct

from vectormill.batches import BatchStream
from vectormill.frames import Materializer, materialize, scratch_tables
from vectormill.llm.arrays import to_list_column, batch_texts, iter_texts
from vectormill.llm.components import connected_components
from vectormill.llm.documents import ROW_KEY, with_row_key, row_key
from vectormill.llm.metric_regions import MAX_REGION_LOAD, join_regions
from vectormill.llm.private_shingles import count_exclusive_shingles
from vectormill.llm.shingles import set_digest, shingle_set
from vectormill.llm.spreading import (
    broadcast_if_small,
    join_skewed_aggregate,
    join_with_prefilter,
)
from vectormill.operators.ordering import preceding_sum_sql

DEFAULT_WIDTH, DEFAULT_THRESHOLD = 5, 0.75

# Counting shingles in a fraction of the hash range is enough to prove that a node is isolated. That
# fraction is this multiple of the fraction of a node's shingles that a match may be missing.
PRUNING_MARGIN = 1.5

ROW_ID_COLUMNS = [*ROW_KEY, "doc_id"]
SET_KEY = ["digest", "check", "n_shingles"]
SET_FIELDS = "digest bigint, check bigint, n_shingles bigint, shingles array<bigint>"


def jaccard_join(
    docs: DataFrame,
    width: int = DEFAULT_WIDTH,
    threshold: float = DEFAULT_THRESHOLD,
    max_region_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for every (doc_id, text) row.

    Two rows are linked if the Jaccard similarity of their `shingle_set`s is at least `threshold`,
    using integer arithmetic. `component_id` is the lowest id in the row's connected component, and
    `n_links` counts the other rows it is directly linked to, including duplicates.

    Null, empty and blank texts have no shingles and no links. Duplicate rows are linked to each
    other. Rows with a null id are included, but `component_id` is null only if the component has no
    other id. Other columns are ignored, and empty input gives an empty result.
    """
    components = _assign_components(docs, width, threshold, max_region_load)
    return components.selectExpr(
        "doc_id", "n_shingles", "leader.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = DEFAULT_WIDTH, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the row with the lowest id in each `jaccard_join` component, with all its columns."""
    linked_rows = _assign_components(docs, width, threshold, MAX_REGION_LOAD).filter(
        "n_links > 0"
    )
    is_leader = expr("place = leader.place AND text_hash = leader.text_hash AS leads")
    keys = (
        linked_rows.groupBy(*ROW_KEY, is_leader)
        .count()
        .filter("NOT leads OR count > 1")
    )
    duplicate_keys = materialize(keys)
    rows = with_row_key(docs)
    deduped = rows.join(broadcast_if_small(duplicate_keys), ROW_KEY, "left_anti")
    if n_duplicate_leaders := duplicate_keys.filter("leads").count():
        leaders = broadcast_if_small(
            duplicate_keys.filter("leads"), n_duplicate_leaders
        )
        deduped = deduped.union(
            rows.join(leaders, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
        )
    return deduped.select("doc.*")


def _assign_components(
    docs: DataFrame, width: int, similarity: float, max_load: int
) -> DataFrame:
    """Return each row's key, id, shingle count, link count and component `leader`."""
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = docs.select(*row_key(), expr("bigint(doc_id) AS doc_id"), "text")

    with scratch_tables(docs.sparkSession) as persist:
        rows = persist(_with_shingles(texts, width, listed=False).drop("shingles"))
        nodes = persist(_distinct_sets(rows, texts, width, threshold))
        sets = _candidate_sets(nodes, texts, width, persist)
        region_roots = connected_components(
            _prefix_filter_links(sets, threshold), persist
        )
        regions = sets.join(
            broadcast_if_small(region_roots), "node", "left"
        ).selectExpr("coalesce(root, node) AS group", "node", "copies", "shingles")
        links = persist(join_regions(regions, threshold, persist, max_load))

        link_summary = broadcast_if_small(
            persist(_summarize_links(nodes, links, persist))
        )
        joined = rows.join(link_summary, SET_KEY, "left").fillna(0, ["n_links"])
        return materialize(
            joined.withColumn("leader", coalesce("leader", struct(*ROW_ID_COLUMNS)))
        )


def _distinct_sets(
    rows: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one `node` per distinct shingle set, with its `first` row and number of `copies`.

    `alone` flags nodes that provably match no other node.
    """
    fraction = min(1, PRUNING_MARGIN * (1 - threshold))
    total = rows.agg(F.sum("n_shingles")).first()[0]
    by_set = rows.filter("n_shingles > 0").groupBy(*SET_KEY)
    distinct = by_set.agg(
        F.min(struct(*ROW_ID_COLUMNS)).alias("first"), count("*").alias("copies")
    )
    with_counts = distinct.join(
        count_exclusive_shingles(texts, width, fraction, total or 0), "digest", "left"
    )
    is_isolated_sql = f"coalesce(n_private, 0) > {_spare(threshold)} AS alone"
    return with_counts.selectExpr(
        "*", is_isolated_sql, "monotonically_increasing_id() AS node"
    )


def _candidate_sets(
    nodes: DataFrame, texts: DataFrame, width: int, persist: Materializer
) -> DataFrame:
    """Return the shingle sets of non-isolated nodes, deduplicated in case input rows repeat."""
    candidates = nodes.filter("NOT alone").select(
        "first.place", "first.text_hash", "node", "copies"
    )
    matched = join_with_prefilter(
        texts, candidates, ROW_KEY, n_candidates := candidates.count()
    )
    shingled = _with_shingles(
        matched.select("node", "copies", "text"), width, listed=True
    )
    sets = persist(shingled.drop("digest", "check"))
    return sets if sets.count() == n_candidates else persist(sets.distinct())


def _with_shingles(texts: DataFrame, width: int, listed: bool) -> DataFrame:
    """Replace `text` with `SET_FIELDS`. The `shingles` arrays are empty unless `listed` is true."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes)
    return texts.mapInArrow(
        partial(_shingle_batches, width, listed), f"{schema}, {SET_FIELDS}"
    )


def _shingle_batches(width: int, listed: bool, batches: BatchStream) -> BatchStream:
    for batch in batches:
        remaining = batch.drop_columns("text")
        for texts in batch_texts(iter_texts(batch["text"])):
            sets = [shingle_set(text, width) for text in texts]
            digests = np.concatenate([set_digest(shingles) for shingles in sets])
            set_columns = {
                "digest": digests[::2],
                "check": digests[1::2],
                "n_shingles": [len(shingles) for shingles in sets],
                "shingles": to_list_column(
                    [s if listed else s[:0] for s in sets], np.int64
                ),
            }
            chunk = remaining[: len(texts)]
            remaining = remaining[len(texts) :]
            yield pa.record_batch(
                dict(zip(chunk.column_names, chunk.columns)) | set_columns
            )


def _spare(threshold: Fraction) -> str:
    """Return SQL for the maximum number of a set's shingles that a match may be missing."""
    return f"n_shingles * {threshold.denominator - threshold.numerator} div {threshold.denominator}"


def _prefix_filter_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (node, root) links that connect any two similar sets, at most one per shingle.

    With shingles globally ordered by ascending frequency, similar sets must share one within their
    first `_spare` + 1 shingles. Both sets are linked to the lowest node containing that shingle.
    """
    postings = sets.selectExpr("node", "n_shingles", "explode(shingles) AS shingle")
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("root")
    )
    shared = join_skewed_aggregate(
        postings, frequencies.filter("holders > 1"), "shingle"
    )
    shared_counts = shared.groupBy("node", "n_shingles", "holders", "root").count()
    unshared_sql = "n_shingles - sum(count) OVER (PARTITION BY node)"
    rank_sql = f"{unshared_sql} + {preceding_sum_sql('count', ['node'], ['holders', 'root'])} AS rarer"
    ranked = shared_counts.selectExpr("*", rank_sql)
    return ranked.filter(f"rarer <= {_spare(threshold)}").select("node", "root")


def _summarize_links(
    nodes: DataFrame, links: DataFrame, persist: Materializer
) -> DataFrame:
    """Return `n_links` and `leader` for each shingle set whose rows have at least one link."""
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("partners"))
    roots = connected_components(links, persist)
    with_roots = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    linked = with_roots.selectExpr(
        *SET_KEY,
        "first",
        "coalesce(root, node) AS root",
        "copies - 1 + coalesce(partners, 0) AS n_links",
    ).filter("n_links > 0")
    leaders = linked.groupBy("root").agg(F.min("first").alias("leader"))
    return join_skewed_aggregate(linked, leaders, "root").select(
        *SET_KEY, "n_links", "leader"
    )
