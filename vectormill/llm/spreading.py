"""Skew-aware join and partitioning helpers that avoid loading an entire hot group in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

from vectormill import storage
from vectormill.batches import BatchStream
from vectormill.frames import (
    SHUFFLE_CLEANUP_CONF,
    Materializer,
    local_table,
    session_settings,
    store,
    task_slots,
)
from vectormill.llm.arrays import run_slices

# Maximum row count for broadcasting a table with a few numeric columns.
MAX_BROADCAST_ROWS = 250_000

# Bloom filter settings for larger tables: size in 64-bit words, and bits set per key.
FILTER_WORDS, FILTER_BITS_PER_KEY = 250_000, 3

# A wave of tiles is large enough to keep all cores busy, and small enough to be planned quickly.
WAVE_TILES_PER_SLOT, MAX_WAVE_TILES = 10, 2000
PARTS_SCHEMA = "group bigint, first_part int, parts int"

# Prevent Spark from merging a union of single-partition DataFrames into one task.
UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}

# Compression for temporary tables that hold about as much text as the input.
TEXT_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most `MAX_BROADCAST_ROWS` rows.

    Larger inputs use a shuffle join, where adaptive query execution (AQE) splits hot keys.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def join_with_prefilter(
    rows: DataFrame, lookup_df: DataFrame, on: list[str], n_lookup: int
) -> DataFrame:
    """Inner-join wide `rows` to at most `n_lookup` narrow rows, avoiding a full shuffle of `rows`.

    If `lookup_df` is too large to broadcast, a Bloom filter of its join keys prefilters `rows`. The
    filter has a fixed size, so it gets less selective as it fills, but never drops a matching row.
    """
    if n_lookup > MAX_BROADCAST_ROWS:
        key_hash = f"xxhash64({', '.join(on)})"
        word_index = expr(
            f"pmod({key_hash} >> {6 * FILTER_BITS_PER_KEY}, {FILTER_WORDS})"
        )
        bits = (
            f"(1L << int(({key_hash} >> {6 * i}) & 63))"
            for i in range(FILTER_BITS_PER_KEY)
        )
        mask = expr(" | ".join(bits))
        bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        may_match = (word_index == col("_word")) & (
            mask.bitwiseAND(bitwise_not("_bits")) == 0
        )
        rows = rows.join(broadcast(bloom_df), may_match, "left_semi")
    return rows.join(broadcast_if_small(lookup_df, n_lookup), on)


def join_skewed_aggregate(
    rows: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows with a potentially skewed `key` to an aggregate with one row per key.

    AQE splits a hot key only if both sides come directly from a shuffle. Passing the key through
    `explode` hides the aggregate's existing partitioning from the planner, forcing a new shuffle.
    """
    reshuffled = agg_df.selectExpr(
        f"* EXCEPT ({key})", f"explode(array({key})) AS {key}"
    )
    return rows.join(reshuffled, key, how)


def map_group_batches(
    df: DataFrame,
    key: Column,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle by an integer `key` and apply `func` to tables of whole groups sorted by `group_key`.

    Unlike `applyInArrow`, this transfers many small groups per batch. Group sizes must be bounded.
    """
    shuffled = (
        df.repartition(key)
        .withColumn("group_key", key)
        .sortWithinPartitions("group_key")
    )

    def process_partition(batches: BatchStream) -> BatchStream:
        for table in _iter_group_batches(batches):
            if results := list(func(table)):
                yield pa.concat_batches(results)

    return shuffled.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: Column, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` once per group, using `map_group_batches`."""

    def apply_per_group(table: pa.Table) -> Iterator[pa.RecordBatch]:
        return (func(table[run]) for run in run_slices(table["group_key"].to_numpy()))

    return map_group_batches(df, key, apply_per_group, schema)


def plan_group_splits(rows: DataFrame, max_load: int) -> DataFrame:
    """Count the partitions of about `max_load` needed for each group's member and probe rows."""
    return rows.groupBy("group").agg(
        expr(f"int(ceil(sum(if(member, load, 0)) / {max_load})) AS parts"),
        expr(f"int(ceil(sum(if(probe, load, 0)) / {max_load})) AS probe_parts"),
    )


def assign_tiles(
    rows: DataFrame, max_load: int, materialize: Materializer
) -> DataFrame:
    """Replicate (group, node, load, probe, member) rows into tiles.

    Each tile holds at most two partitions, as sized by `plan_group_splits`. Every probe-member pair
    within a group appears in exactly one `tile`.
    """
    splits = materialize(
        plan_group_splits(rows, max_load).filter("parts > 0 AND probe_parts > 0")
    )
    member_part = "pmod(xxhash64(node), parts)"
    probe_part = "pmod(xxhash64(node), probe_parts)"
    member_tiles = (
        f"transform(sequence(0L, probe_parts - 1), i -> i * parts + {member_part})"
    )
    probe_tiles = f"transform(sequence(0L, parts - 1), j -> {probe_part} * parts + j)"
    tiles = f"array_union(if(member, {member_tiles}, array()), if(probe, {probe_tiles}, array()))"
    with_splits = rows.join(broadcast_if_small(splits), "group")
    return with_splits.selectExpr("*", f"explode({tiles}) AS place").selectExpr(
        "* EXCEPT (group, load, probe, member, parts, probe_parts, place)",
        "xxhash64(group, place) AS tile",
        f"probe AND place div parts = {probe_part} AS probe",
        f"member AND place % parts = {member_part} AS member",
    )


def map_tiles_in_waves(
    rows: DataFrame,
    max_load: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    candidate_groups: Callable[[int], Iterable[int]] = lambda group: [group],
) -> Iterator[DataFrame]:
    """Apply `func` to each tile of a few large groups, yielding one DataFrame per wave.

    `rows` has the same schema as the input to `assign_tiles`. Each probe is paired with each member
    of its group's `candidate_groups` in exactly one tile.

    Total tile size is quadratic in group size, so rows are not replicated. Each is written once, to
    a partition of about `max_load`, and each tile's task reads the partitions it needs.
    A wave's result is only readable until the iteration ends.
    """

    def process_tile(batches: BatchStream) -> BatchStream:
        if buffered := list(filter(len, batches)):
            yield func(pa.Table.from_batches(buffered))

    def read_tile(probe_part: int, member_parts: list[int]) -> DataFrame:
        in_list = ", ".join(map(str, member_parts))
        roles = (
            f"probe AND part = {probe_part} AS probe",
            f"member AND part IN ({in_list}) AS member",
        )
        tile_df = stored.filter(f"part IN ({probe_part}, {in_list})")
        return tile_df.selectExpr("* EXCEPT (part, probe, member)", *roles).coalesce(1)

    spark, parts, n_parts = rows.sparkSession, {}, 0
    loads = dict(sorted(rows.groupBy("group").sum("load").collect(), reverse=True))
    if not loads:
        return
    for group, load in loads.items():
        parts[group] = range(n_parts, n_parts := n_parts + max(1, -(-load // max_load)))
    ranges = (
        (group, part_ids.start, len(part_ids)) for group, part_ids in parts.items()
    )
    assigned = rows.join(
        broadcast(local_table(spark, ranges, PARTS_SCHEMA)), "group"
    ).selectExpr(
        "* EXCEPT (group, node, load, first_part, parts)",
        "int(first_part + pmod(xxhash64(node), parts)) AS part",
    )
    n_tiles = min(WAVE_TILES_PER_SLOT * task_slots(spark), MAX_WAVE_TILES)
    with storage.temporary_folder(spark) as temp_dir:
        with session_settings(spark, TEXT_COMPRESSION_CONF | SHUFFLE_CLEANUP_CONF):
            stored = store(
                assigned.repartitionById(n_parts, "part"), f"{temp_dir}/parts", "part"
            )
        for wave_id, wave in enumerate(
            batched(_iter_tiles(parts, loads, max_load, candidate_groups), n_tiles)
        ):
            with session_settings(spark, UNION_PARTITIONING_CONF):
                tiles = reduce(DataFrame.union, (read_tile(*tile) for tile in wave))
                result = store(
                    tiles.mapInArrow(process_tile, schema), f"{temp_dir}/{wave_id}"
                )
            yield result


def _iter_tiles(
    parts: Mapping[int, range],
    loads: Mapping[int, int],
    max_load: int,
    candidate_groups: Callable[[int], Iterable[int]],
) -> Iterator[tuple[int, list[int]]]:
    """Pair each probe partition with its candidate member partitions, in bins of `max_load`."""
    for group, probe_parts in parts.items():
        bins, remaining_capacity = [], -1
        for member_group in filter(parts.get, candidate_groups(group)):
            load = loads[member_group] / len(parts[member_group])
            for part in parts[member_group]:
                if load > remaining_capacity:
                    bins.append([])
                    remaining_capacity = max_load
                bins[-1].append(part)
                remaining_capacity -= load
        yield from product(probe_parts, bins)


def _iter_group_batches(batches: BatchStream) -> Iterator[pa.Table]:
    buffered, buffered_key = [], None
    for batch in filter(len, batches):
        keys = batch["group_key"].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if keys[-1] != buffered_key and (buffered or last_group_start):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
        buffered_key = keys[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)
