"""An exact similarity join of shingle sets using recursive Voronoi partitioning.

Pivots partition a region into cells. Each set is a probe in its home cell, that of its nearest
pivot, and is replicated to every other cell whose window contains it. By the triangle inequality,
all matches of a probe are then in its home cell, so cells are joined independently and each edge is
counted exactly once per endpoint. Spark splits regions until they fit in a task, and tasks split
them further.

A large region that pivots cannot split effectively is usually a dense cluster of near-duplicates.
The sets within half the distance threshold of its center (its core) all match each other, so they
are counted without being compared. The remaining pairs, which involve a non-core set, are joined in
tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, row_number, xxhash64

from vectormill.frames import Materializer
from vectormill.llm.arrays import list_rows, mix64
from vectormill.llm.components import union_roots
from vectormill.llm.shingles import SetOverlapIndex
from vectormill.llm.spreading import (
    broadcast_if_small,
    plan_group_splits,
    join_skewed_aggregate,
    map_groups,
    assign_tiles,
)

N_PIVOTS = 16

# Sets that are further than this from every pivot share one outer cell. Among sparse sets nearly
# all distances are close to 1, so they would otherwise be replicated to every cell.
CELL_RADIUS = 0.5
ROUNDING_TOLERANCE = 1e-9

# Accept a split only if it needs at most this fraction of the region's comparisons.
MAX_SPLIT_COST_RATIO = 0.8
LEAF_COMPARISONS = 128 * 128
PROBES_PER_STEP = 128

# A set's load is its shingle count plus this per-row overhead, which also bounds the rows per task.
ROW_LOAD = 128
MAX_REGION_LOAD = 400_000

LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"
CELLS_SCHEMA = (
    "group bigint, node bigint, cell bigint, at_home boolean, in_core boolean"
)


def join_regions(
    sets: DataFrame,
    threshold: Fraction,
    persist: Materializer,
    max_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Self-join (group, node, copies, shingles) rows by similarity within each initial `group`.

    Returns rows in `LINKS_SCHEMA` rather than the matching pairs. The (node, root) edges form the
    same components as the pairs, and a node's `n_links` sum to the total `copies` of its matches.
    """
    load_expr = f"size(shingles) + {ROW_LOAD} AS load"
    regions = sets.selectExpr("*", "true AS probe", "true AS member", load_expr)
    tiles, core_edges = [], []
    while regions is not None:
        oversized = persist(plan_group_splits(regions, max_load).filter("parts > 1"))
        oversized = broadcast_if_small(oversized, n_oversized := oversized.count())
        small_regions = regions.join(oversized, "group", "left_anti")
        tiles.append(small_regions.withColumnRenamed("group", "tile").drop("load"))
        if not n_oversized:
            break
        cells = persist(
            _assign_cells(regions.join(oversized, "group"), float(1 - threshold))
        )
        regions = regions.join(oversized, "group", "left_semi")
        splits = persist(_select_splits(cells))
        splits = broadcast_if_small(splits, n_splits := splits.count())
        if n_splits < n_oversized:
            dense_regions = cells.join(splits, "group", "left_anti").select(
                "group", "node", "in_core"
            )
            dense_regions = persist(
                regions.join(dense_regions.distinct(), ["group", "node"])
            )
            core_edges.append(_core_links(dense_regions))
            tiles.append(
                assign_tiles(_non_core_groups(dense_regions), max_load, persist)
            )
        regions = (
            persist(_subregions(regions, cells.join(splits, "group")))
            if n_splits
            else None
        )
    tiles = reduce(DataFrame.unionByName, tiles)
    tile_edges = map_groups(
        tiles, col("tile"), partial(_join_tile, threshold), LINKS_SCHEMA
    )
    return reduce(DataFrame.union, core_edges, tile_edges)


def voronoi_cells(
    distances: np.ndarray, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home cell and each cell's membership mask, given pivot-by-set distances.

    A cell's members include every set within `max_distance` of a set with that home cell.
    """
    nearest = distances.min(axis=0)
    max_distance = max_distance + ROUNDING_TOLERANCE
    home_cells = np.where(
        nearest <= CELL_RADIUS, distances.argmin(axis=0), len(distances)
    )
    windows = distances <= np.minimum(
        nearest + 2 * max_distance, CELL_RADIUS + max_distance
    )
    return home_cells, np.vstack([windows, nearest >= CELL_RADIUS - max_distance])


def linked_pairs(
    sets: Sequence[np.ndarray],
    probes: np.ndarray,
    members: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching (probe, member) indices in bounded batches, excluding self-matches."""
    regions = [(np.arange(len(sets)), probes, members)]
    while regions:
        rows, probes, members = regions.pop()
        overlaps = SetOverlapIndex([sets[row] for row in rows])
        probe_rows = np.flatnonzero(probes)
        if (comparisons := len(probe_rows) * members.sum()) > LEAF_COMPARISONS:
            distances = overlaps.distances(probe_rows[:N_PIVOTS])
            home_cells, windows = voronoi_cells(distances, float(1 - threshold))
            cells = [
                (probes & (home_cells == c), members & windows[c])
                for c in set(home_cells[probes])
            ]
            if (
                sum(is_probe.sum() * is_member.sum() for is_probe, is_member in cells)
                <= MAX_SPLIT_COST_RATIO * comparisons
            ):
                for is_probe, is_member in cells:
                    in_cell = is_probe | is_member
                    regions.append(
                        (rows[in_cell], is_probe[in_cell], is_member[in_cell])
                    )
                continue
        for start in range(0, len(probe_rows), PROBES_PER_STEP):
            batch = probe_rows[start : start + PROBES_PER_STEP]
            n_shared = overlaps.shared(batch)
            required = threshold.numerator * overlaps.united(batch, n_shared)
            probe, member = np.nonzero(
                (threshold.denominator * n_shared >= required) & members
            )
            not_self = batch[probe] != member
            yield rows[batch[probe[not_self]]], rows[member[not_self]]


def _join_tile(threshold: Fraction, tile: pa.Table) -> pa.RecordBatch:
    columns = [tile[name].to_numpy() for name in ("node", "copies", "probe", "member")]
    order = np.argsort(mix64(columns[0].view(np.uint64)))
    sets = list_rows(tile["shingles"])
    nodes, copies, probes, members = (column[order] for column in columns)
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for probe, member in linked_pairs(
        [sets[row] for row in order], probes, members, threshold
    ):
        np.add.at(n_links, probe, copies[member])
        union_roots(roots, probe, member)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    result = {"node": nodes, "root": min_nodes[roots], "n_links": n_links}
    is_linked = (n_links > 0) | (result["root"] != nodes)
    return pa.record_batch({name: column[is_linked] for name, column in result.items()})


def _assign_cells(regions: DataFrame, max_distance: float) -> DataFrame:
    """Assign sets to cells, using the same pivots for every partition of an oversized region."""
    sample_window = Window.partitionBy("group").orderBy(xxhash64("group", "node"))
    ranked = regions.filter("probe").withColumn(
        "pivot", row_number().over(sample_window)
    )
    pivots = ranked.filter(col("pivot") <= N_PIVOTS).selectExpr(
        "group AS region",
        "explode(sequence(0, parts - 1)) AS part",
        "pivot",
        "shingles AS center",
    )
    rows = regions.selectExpr(
        "group", "int(pmod(xxhash64(node), parts)) AS part", "node", "probe", "shingles"
    )

    def assign(part: pa.Table, region_pivots: pa.Table) -> pa.Table:
        centers = list_rows(region_pivots.sort_by("pivot")["center"])
        centers.append(_majority_shingles(centers))
        overlaps = SetOverlapIndex(centers + list_rows(part["shingles"]))
        distances = overlaps.distances(np.arange(len(centers)))[:, len(centers) :]
        home_cells, windows = voronoi_cells(distances[:-1], max_distance)
        cell, row = np.nonzero(windows)
        assignments = {
            "cell": cell,
            "at_home": part["probe"].to_numpy()[row] & (home_cells[row] == cell),
            "in_core": 2 * distances[-1, row] < max_distance - ROUNDING_TOLERANCE,
        }
        return pa.table(
            {name: part[name].take(row) for name in ("group", "node")} | assignments
        )

    cogrouped = rows.groupBy("group", "part").cogroup(pivots.groupBy("region", "part"))
    return cogrouped.applyInArrow(assign, CELLS_SCHEMA)


def _majority_shingles(pivots: list[np.ndarray]) -> np.ndarray:
    """Return the shingles in most pivots, which approximate the source text of near-duplicates."""
    shingles, counts = np.unique(np.concatenate(pivots), return_counts=True)
    return shingles[2 * counts > len(pivots)]


def _core_links(dense_regions: DataFrame) -> DataFrame:
    core = dense_regions.filter("in_core")
    totals = core.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    joined = join_skewed_aggregate(core, totals, "group")
    return joined.selectExpr("node", "root", "if(probe, total - copies, 0) AS n_links")


def _non_core_groups(dense_regions: DataFrame) -> DataFrame:
    """Build two groups per region: non-core probes vs. all sets, core probes vs. non-core sets."""
    roles_expr = (
        "stack(2, 0, probe AND NOT in_core, true, 1, probe AND in_core, NOT in_core)"
    )
    sides = dense_regions.selectExpr(
        "* EXCEPT (probe, member, in_core)", f"{roles_expr} (side, probe, member)"
    )
    return sides.withColumn("group", xxhash64("group", "side")).drop("side")


def _subregions(regions: DataFrame, cells: DataFrame) -> DataFrame:
    joined = regions.join(
        cells.filter("array_contains(inhabited, cell)"), ["group", "node"]
    )
    updates = {"group": xxhash64("group", "cell"), "probe": col("at_home")}
    return joined.withColumns(updates).select(regions.columns)


def _select_splits(cells: DataFrame) -> DataFrame:
    """Return each `group` whose split saves enough comparisons, with its cells that have probes."""
    comparisons = expr(
        "double(count_if(at_home)) * count(*)"
        " - double(count_if(at_home AND in_core)) * count_if(in_core) AS comparisons"
    )
    by_cell = cells.groupBy("group", "cell").agg(
        comparisons, bool_or("at_home").alias("used")
    )
    by_group = by_cell.filter("used").groupBy("group")
    split_costs = by_group.agg(
        expr("sum(comparisons) remaining"), expr("array_agg(cell) inhabited")
    )
    members = cells.groupBy("group", "node", "in_core").agg(
        bool_or("at_home").alias("at_home")
    )
    costs = split_costs.join(members.groupBy("group").agg(comparisons), "group")
    return costs.filter(f"remaining < {MAX_SPLIT_COST_RATIO} * comparisons").select(
        "group", "inhabited"
    )
