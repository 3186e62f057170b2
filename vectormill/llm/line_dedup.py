"""Corpus-wide removal of exact and near-duplicate lines.

The first pass starts by shuffling only hashes. Identical lines collapse into one node, a pigeonhole
join groups nodes with close SimHashes, and the text of those candidates is fetched to verify their
edit similarity. This connects large near-duplicate clusters cheaply. No SimHash radius guarantees
full recall at an edit similarity threshold, though, so an exact join of all lines of comparable
length adds the remaining edges. Its task sizes are bounded and its shuffle and disk usage are
linear, but its total work is quadratic in the number of distinct lines.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    monotonically_increasing_id,
    struct,
)

from vectormill.batches import BatchStream
from vectormill.frames import (
    Materializer,
    materialize,
    scratch_tables,
    session_settings,
)
from vectormill.functions.literals import nested_literal
from vectormill.llm.arrays import concat_ranges, run_slices, batch_texts, iter_texts
from vectormill.llm.components import connected_components
from vectormill.llm.documents import ROW_KEY, with_row_key, row_key
from vectormill.llm.edit_distance import allowed_edits, within_edits
from vectormill.llm.edit_join import link_similar
from vectormill.llm.simhash import (
    LineSimHasher,
    group_similar_signatures,
    hamming_distance,
)
from vectormill.llm.spreading import (
    TEXT_COMPRESSION_CONF,
    broadcast_if_small,
    plan_group_splits,
    join_skewed_aggregate,
    join_with_prefilter,
    map_tiles_in_waves,
    map_group_batches,
    assign_tiles,
)

DEFAULT_MAX_BITS, DEFAULT_SIMILARITY = 5, 0.8

# A line's load is its length plus this per-row overhead, which also bounds the rows per task.
ROW_LOAD = 1000
MAX_GROUP_LOAD = 2_000_000

# The exact join compares lines in bulk, so it uses a lower per-row overhead and larger partitions.
BULK_ROW_LOAD, BULK_LOAD_FACTOR = 100, 8

# Growth ratio of the length buckets, and the maximum buckets per class (a ratio of about 1.25).
LENGTH_STEP, MAX_CLASS_STEPS = 1.005, 45

OCCURRENCE_KEY = [*ROW_KEY, "line_no"]
OCCURRENCES_SCHEMA = (
    "place bigint, text_hash bigint, line_no int, digest bigint, signature bigint"
)
FORMS_SCHEMA = "place bigint, text_hash bigint, line_no int, form string"


def dedup_lines(
    docs: DataFrame,
    max_bits: int = DEFAULT_MAX_BITS,
    min_similarity: float = DEFAULT_SIMILARITY,
    max_group_load: int = MAX_GROUP_LOAD,
) -> DataFrame:
    """Remove duplicate lines from each (doc_id, text) row and add their count as `n_removed`.

    Lines are split on line feeds. Two lines match if `1 - edit distance / longer length` of their
    normalised text is at least `min_similarity`. The first occurrence in each connected component,
    ordered by id and then line number, is kept verbatim. `max_bits` is the SimHash radius of the
    first pass and does not affect the result.

    Lines without a letter or digit are always kept. Null text stays null, and text with all its
    lines removed becomes empty. Null ids sort last. Rows with the same id and text are treated as
    one document and get the same result. Other columns pass through, except that an existing
    `n_removed` is replaced. Empty input returns an empty result.
    """
    if not 0 <= max_bits < 16 or not 0 <= min_similarity <= 1:
        raise ValueError(
            "max_bits must be from 0 to 15, and min_similarity from 0 to 1"
        )
    texts = docs.select(*row_key(), "text")
    with scratch_tables(docs.sparkSession) as persist:
        occurrences = persist(
            texts.mapInArrow(_compute_line_signatures, OCCURRENCES_SCHEMA)
        )
        distinct = occurrences.groupBy("signature", "digest").agg(
            F.min(struct(*OCCURRENCE_KEY)).alias("first")
        )
        lines = persist(
            distinct.drop("digest").withColumn("node", monotonically_increasing_id())
        )
        candidates = persist(_find_candidates(texts, lines, max_bits, persist))
        verify = partial(
            _verify_links, max_bits=max_bits, min_similarity=min_similarity
        )
        roots = _find_components(candidates, verify, max_group_load, persist)
        with session_settings(docs.sparkSession, TEXT_COMPRESSION_CONF):
            forms = persist(_distinct_forms(texts, lines, roots))
        edges = _remaining_links(
            forms, min_similarity, BULK_LOAD_FACTOR * max_group_load, persist
        )
        near_dups = _find_duplicate_lines(
            lines, connected_components(edges.union(roots), persist)
        )
        exact_dups = occurrences.join(
            lines.select("first.*"), OCCURRENCE_KEY, "left_anti"
        )
        removed = exact_dups.select(OCCURRENCE_KEY).union(near_dups).groupBy(*ROW_KEY)
        removed = materialize(removed.agg(collect_set("line_no").alias("removed")))
    return _remove_lines(docs, removed)


def _compute_line_signatures(batches: BatchStream) -> BatchStream:
    hasher = LineSimHasher()
    for batch in batches:
        keys = batch.select(ROW_KEY)
        for chunk in batch_texts(iter_texts(batch["text"])):
            line_numbers, digests, signatures = hasher.sign("\n".join(chunk))
            doc_offsets = np.cumsum([0, *(text.count("\n") + 1 for text in chunk)])
            rows = np.searchsorted(doc_offsets, line_numbers, side="right") - 1
            columns = {
                "line_no": (line_numbers - doc_offsets[rows]).astype(np.int32),
                "digest": digests,
                "signature": signatures,
            }
            yield pa.record_batch(
                {name: keys[name].take(rows) for name in ROW_KEY} | columns
            )
            keys = keys[len(chunk) :]


def _find_candidates(
    texts: DataFrame, lines: DataFrame, max_bits: int, persist: Materializer
) -> DataFrame:
    """Return candidate lines with their text, in groups that cover every close SimHash pair."""
    signatures = persist(lines.groupBy("signature").count())
    collisions = signatures.filter("count > 1").selectExpr(
        "signature AS group", "signature"
    )
    groups = (
        group_similar_signatures(signatures, max_bits, persist)
        .union(collisions)
        .groupBy("signature")
    )
    groups = persist(groups.agg(collect_set("group").alias("groups")))
    candidates = persist(
        lines.join(broadcast_if_small(groups), "signature").select("*", "first.*")
    )
    per_document = candidates.groupBy(*ROW_KEY).agg(
        expr("collect_list(struct(line_no, node, signature, groups)) AS wanted")
    )
    extract_expr = "transform(wanted, w -> struct(w.node, w.signature, w.groups, lines[w.line_no] line))"
    fetched = join_with_prefilter(texts, per_document, ROW_KEY, candidates.count())
    fetched = fetched.selectExpr(
        f"inline({_with_lines('text', extract_expr)})"
    ).distinct()
    load_expr = f"length(line) + {ROW_LOAD} AS load"
    return fetched.selectExpr(
        "explode(groups) AS group", "node", "signature", "line", load_expr
    )


def _find_components(
    candidates: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    max_load: int,
    persist: Materializer,
) -> DataFrame:
    """Find connected components of the verified edges, in linear time even for large clusters.

    A group too large for one task is hash-partitioned with two different salts, which connects
    almost all of a near-duplicate cluster. Only the lines outside its largest component are then
    compared with the whole group.
    """
    singletons = candidates.selectExpr(
        "*", "node AS root", "true AS probe", "true AS member"
    )
    oversized = persist(plan_group_splits(singletons, max_load).filter("parts > 1"))
    oversized = broadcast_if_small(oversized, n_oversized := oversized.count())
    tile_id_expr = (
        "xxhash64(group, way, pmod(xxhash64(group, way, node), coalesce(parts, 1)))"
    )
    tiles_expr = f"explode(transform(if(parts > 1, array(0, 1), array(0)), way -> {tile_id_expr})) AS tile"
    salted = singletons.join(oversized, "group", "left").selectExpr("*", tiles_expr)
    roots = connected_components(verify(salted), persist)
    if not n_oversized:
        return roots

    skewed = candidates.join(oversized, "group", "left_semi").join(
        roots, "node", "left"
    )
    skewed = persist(skewed.withColumn("root", coalesce("root", "node")))
    sizes = skewed.groupBy("group", "root").count()
    largest = persist(
        sizes.groupBy("group").agg(expr("max(struct(count, root)).root AS main"))
    )
    joined = skewed.join(broadcast_if_small(largest, n_oversized), "group")
    tiles = assign_tiles(
        joined.selectExpr("*", "root != main AS probe", "true AS member"),
        max_load,
        persist,
    )
    return connected_components(verify(tiles).union(roots), persist)


def _verify_links(tiles: DataFrame, max_bits: int, min_similarity: float) -> DataFrame:
    """Verify each tile's candidate pairs and return (node, root) edges between merged `root`s."""

    def verify(table: pa.Table) -> BatchStream:
        forms = LineSimHasher().normal_forms("\n".join(iter_texts(table["line"])))
        old_roots, signatures, probes, members = (
            table[name].to_numpy() for name in ("root", "signature", "probe", "member")
        )
        new_roots = old_roots.copy()
        for tile in run_slices(table["group_key"].to_numpy()):
            pending = members[tile].copy()
            roots = new_roots[tile]
            tile_forms = forms[tile]
            is_self_join = (probes[tile] & members[tile]).all()
            for probe in np.flatnonzero(probes[tile]):
                pending[probe] &= not is_self_join
                in_radius = (
                    hamming_distance(signatures[tile], signatures[tile][probe])
                    <= max_bits
                )
                for other in np.flatnonzero(
                    in_radius & pending & (roots != roots[probe])
                ):
                    low, high = sorted(roots[[probe, other]])
                    if low != high and _is_similar(
                        tile_forms[probe], tile_forms[other], min_similarity
                    ):
                        roots[roots == high] = low
        yield pa.record_batch(
            {
                "node": old_roots[new_roots != old_roots],
                "root": new_roots[new_roots != old_roots],
            }
        )

    rows = tiles.select("tile", "root", "signature", "line", "probe", "member")
    return map_group_batches(rows, col("tile"), verify, "node bigint, root bigint")


def _is_similar(left: str, right: str, min_similarity: float) -> bool:
    return within_edits(
        left, right, allowed_edits(max(len(left), len(right)), min_similarity)
    )


def _normalise_lines(batches: BatchStream) -> BatchStream:
    hasher = LineSimHasher()
    for batch in batches:
        keys = batch.select(ROW_KEY)
        for chunk in batch_texts(iter_texts(batch["text"])):
            line_counts = np.array([text.count("\n") + 1 for text in chunk])
            rows = np.repeat(np.arange(len(chunk)), line_counts)
            columns = {
                "line_no": concat_ranges(
                    np.zeros_like(line_counts), line_counts
                ).astype(np.int32),
                "form": hasher.normal_forms("\n".join(chunk)),
            }
            yield pa.record_batch(
                {name: keys[name].take(rows) for name in ROW_KEY} | columns
            )
            keys = keys[len(chunk) :]


def _distinct_forms(texts: DataFrame, lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each node with its current root, normalised text and normalised length."""
    nodes = lines.join(broadcast_if_small(roots), "node", "left")
    nodes = nodes.selectExpr("first.*", "node", "coalesce(root, node) AS root")
    forms = (
        texts.mapInArrow(_normalise_lines, FORMS_SCHEMA)
        .join(nodes, OCCURRENCE_KEY)
        .distinct()
    )
    return forms.selectExpr("node", "root", "form", "length(form) AS length")


def _remaining_links(
    forms: DataFrame, min_similarity: float, max_load: int, persist: Materializer
) -> DataFrame:
    """Return (node, root) edges that connect the `root`s of all similar lines.

    Each line probes its own length class and every class that may contain a shorter match.
    """
    forms = forms.selectExpr("*", f"length + {BULK_ROW_LOAD} AS load")
    bucket_loads = forms.groupBy(_length_bucket("length")).sum("load").collect()
    classes = _length_classes(dict(bucket_loads), max_load)

    def find_edges(tile: pa.Table) -> pa.RecordBatch:
        old_roots, probes, members = (
            tile[name].to_numpy() for name in ("root", "probe", "member")
        )
        new_roots = link_similar(
            tile["form"].to_pylist(), old_roots, probes, members, min_similarity
        )
        return pa.record_batch(
            {
                "node": old_roots[new_roots != old_roots],
                "root": new_roots[new_roots != old_roots],
            }
        )

    length_class = nested_literal(classes, "array<bigint>")[_length_bucket("length")]
    rows = forms.withColumn("group", length_class).selectExpr(
        "group", "node", "root", "form", "load", "true AS probe", "true AS member"
    )
    get_candidate_classes = partial(_candidate_classes, classes, min_similarity)
    edges = forms.select("node", "root").limit(0)
    for wave in map_tiles_in_waves(
        rows, max_load, find_edges, "node bigint, root bigint", get_candidate_classes
    ):
        edges = persist(wave.union(edges).distinct())
    return edges


def _length_bucket(length_col: str) -> Column:
    """Bucket lengths on a log scale, giving at most a few thousand buckets for any input."""
    return expr(f"int(floor(log({LENGTH_STEP}D, {length_col})))")


def _length_classes(bucket_loads: dict[int, int], max_load: int) -> list[int]:
    """Map each length bucket to a class, starting a new class when one fills a tile partition.

    Classes are therefore narrow in dense length ranges, so few lines are shuffled to a tile where
    length alone rules out a match.
    """
    classes = []
    class_id = 0
    first_bucket = 0
    class_load = 0
    for bucket in range(max(bucket_loads, default=0) + 1):
        load = bucket_loads.get(bucket, 0)
        if load and (
            class_load + load > max_load or bucket - first_bucket >= MAX_CLASS_STEPS
        ):
            class_id = class_id + 1
            first_bucket = bucket
            class_load = 0
        class_load += load
        classes.append(class_id)
    return classes


def _candidate_classes(classes: list[int], min_similarity: float, own: int) -> range:
    """Return the classes that may contain a match for a line in `own`, descending from `own`."""
    min_length = min_similarity * LENGTH_STEP ** bisect_left(classes, own)

    # Include one extra bucket to allow for rounding error.
    min_bucket = int(math.log(max(1, min_length), LENGTH_STEP)) - 1
    return range(own, classes[max(0, min_bucket)] - 1, -1)


def _find_duplicate_lines(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the first occurrence of each line that is not the earliest in its component."""
    members = roots.union(roots.selectExpr("root AS node", "root").distinct())
    clustered = lines.join(broadcast_if_small(members, 2 * roots.count()), "node")
    earliest = clustered.groupBy("root").agg(F.min("first").alias("earliest"))
    return (
        join_skewed_aggregate(clustered, earliest, "root")
        .filter("first != earliest")
        .select("first.*")
    )


def _remove_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    retained_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    deduped_expr = _with_lines("doc.text", f"array_join({retained_expr}, '\\n')")
    text = expr(f"if(removed IS NULL, doc.text, {deduped_expr})")
    n_removed = expr("bigint(coalesce(array_size(removed), 0))")
    updated = col("doc").withField("text", text).withField("n_removed", n_removed)
    return (
        with_row_key(docs)
        .join(removed, ROW_KEY, "left")
        .select(updated.alias("doc"))
        .select("doc.*")
    )


def _with_lines(text: str, body: str) -> str:
    """Build SQL that splits `text` only once and evaluates `body` with the result as `lines`."""
    return f"transform(array(split({text}, '\\n')), lines -> {body})[0]"
