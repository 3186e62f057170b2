"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum length. Pieces are hash-partitioned into shards
of bounded size to avoid skew from any one source or id, and each shard is packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from vectormill.frames import materialize

DEFAULT_LENGTHS = (512, 1024, 2048, 4096)
PIECES_PER_SHARD = 20_000

# sequence_id = shard * IDS_PER_SHARD + the sequence's index within the shard.
IDS_PER_SHARD = 1 << 32

# Maximum length of the arrays generated to number replicated rows.
COUNTING_STEP = 1 << 16

PLAN_SCHEMA = (
    "doc_id bigint, copy bigint, token_start bigint, n_tokens int, "
    "sequence_id bigint, sequence_length int, sequence_offset int"
)


def training_costs(
    lengths: Sequence[int] = DEFAULT_LENGTHS, model_width: int = 4096
) -> dict[int, float]:
    """Estimate the transformer cost of each sequence length: per-token cost plus attention."""
    return {length: length * (1 + length / (12 * model_width)) for length in lengths}


def pack_documents(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build a packing plan assigning every token of (doc_id, n_tokens) rows to one sequence.

    `costs` maps each allowed sequence length to its cost and defaults to `training_costs()`. The
    result has one row per piece, in `PLAN_SCHEMA`: the `n_tokens` from `token_start` of a document
    go to `sequence_offset` of a sequence. It is independent of input order and partitioning.

    Rows with a null, zero or negative count produce no pieces. Null ids are packed like any other.
    Duplicate rows are all packed and are distinguished by `copy`. Pieces of equal size are placed
    in id order. Other columns are ignored, and empty input returns an empty plan.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "give at least one length, and only positive lengths and costs"
        )
    max_length = max(costs)

    token_counts = lengths.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(n_tokens) AS total"
    )
    # Filtering any earlier would make Catalyst evaluate an expensive token count twice.
    documents = materialize(token_counts.groupBy("doc_id", "total").count()).filter(
        "total > 0"
    )
    piece_counts = documents.withColumn(
        "n_pieces", expr(f"(total - 1) div {max_length} + 1")
    )
    n_pieces = piece_counts.selectExpr("sum(n_pieces * count)").first()[0] or 1
    n_shards = math.ceil(n_pieces / pieces_per_shard)
    pieces = _replicate_rows(
        _replicate_rows(piece_counts, "count", "copy"), "n_pieces", "piece"
    ).selectExpr(
        f"pmod(xxhash64(doc_id, total, copy, piece), {n_shards}) AS shard",
        "doc_id",
        "copy",
        f"piece * {max_length} AS token_start",
        f"int(least({max_length}, total - piece * {max_length})) AS n_tokens",
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (column, "ascending") for column in ("doc_id", "copy", "token_start")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
        bins, offsets, capacities = best_fit(shard["n_tokens"].to_pylist(), costs)
        assignments = {
            "sequence_id": shard["shard"].to_numpy() * IDS_PER_SHARD + bins,
            "sequence_length": np.array(capacities, np.int32)[bins],
            "sequence_offset": np.array(offsets, np.int32),
        }
        return pa.table(
            {name: shard[name] for name in shard.column_names[1:]} | assignments
        )

    return pieces.groupBy("shard").applyInArrow(pack_shard, PLAN_SCHEMA)


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack descending `sizes`, returning each piece's bin and offset and each bin's final capacity.

    Each piece goes to the open bin with the tightest fit, regardless of capacity. If none fits, a
    bin is opened with the capacity that has the lowest cost per token, assuming it is filled with
    pieces of this size up to the number of remaining tokens. Finally, each bin is shrunk to the
    cheapest capacity that holds its contents. Ties are broken by the smaller capacity.
    """
    capacities, remaining = sorted(costs), sum(sizes)
    open_bins: list[tuple[int, int]] = []
    loads, bins, offsets = [], [], []

    def get_feasible_capacities(size: int) -> list[int]:
        return capacities[bisect_left(capacities, size) :]

    def choose_capacity(size: int, tokens_left: int) -> int:
        return min(
            get_feasible_capacities(size),
            key=lambda cap: costs[cap] / min(cap - cap % size, tokens_left),
        )

    for size in sizes:
        if (best_idx := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_idx)
        else:
            free_space = choose_capacity(size, remaining)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining -= size
        if free_space - size >= sizes[-1]:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bins,
        offsets,
        [min(get_feasible_capacities(load), key=costs.get) for load in loads],
    )


def fill_sequences(plan: DataFrame, encoded: DataFrame, pad_id: int) -> DataFrame:
    """Apply a packing plan to (doc_id, token_ids) rows. There must be exactly one row per id.

    Returns (sequence_id, token_ids, doc_ids, starts): the padded tokens, plus each piece's document
    id and start offset for masking attention between documents.
    """
    piece_expr = (
        "struct(token_start, n_tokens, sequence_id, sequence_length, sequence_offset)"
    )
    doc_pieces = plan.groupBy(col("doc_id").alias("planned"), "copy").agg(
        expr(f"collect_list({piece_expr}) AS pieces")
    )
    documents = encoded.select("doc_id", "token_ids").join(
        doc_pieces, expr("doc_id <=> planned")
    )
    tokens_expr = "transform(sequence(p.token_start, p.token_start + p.n_tokens - 1), i -> token_ids[i])"
    part_expr = f"struct(p.sequence_offset, doc_id, {tokens_expr} AS tokens) AS part"
    parts = documents.selectExpr(
        f"inline(transform(pieces, p -> struct(p.sequence_id, p.sequence_length, {part_expr})))"
    )
    sequences = parts.groupBy("sequence_id", "sequence_length").agg(
        expr("sort_array(collect_list(part)) AS parts"),
        expr("int(sum(size(part.tokens))) AS used"),
    )
    padding_expr = f"array_repeat({int(pad_id)}, sequence_length - used)"
    return sequences.selectExpr(
        "sequence_id",
        f"concat(flatten(parts.tokens), {padding_expr}) AS token_ids",
        "parts.doc_id AS doc_ids",
        "parts.sequence_offset AS starts",
    )


def _replicate_rows(df: DataFrame, count: str, name: str) -> DataFrame:
    """Repeat each row `count` times, indexed from 0. Explodes in two stages to limit array size."""
    steps = df.selectExpr(
        "*", f"explode(sequence(0, {count} - 1, {COUNTING_STEP})) AS step"
    )
    indices_expr = f"sequence(step, least(step + {COUNTING_STEP}, {count}) - 1)"
    return steps.selectExpr("* EXCEPT (step)", f"explode({indices_expr}) AS {name}")
