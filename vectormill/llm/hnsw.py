"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2016).

Similarity is the inner product. Nodes arrive in random order, and each layer holds the first
sixteenth of the one below, so a layer is a matrix with one row of neighbour slots per node.
Searches and insertions run in batches so that each step can be vectorized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vectormill.llm.arrays import concat_ranges, run_bounds

EMPTY_SLOT = -1
LAYER_RATIO = 16
BATCH_SIZE = 256
EXPANDED_PER_STEP = 4

# Maximum number of reverse links that a node considers per insertion batch.
MAX_NEW_NEIGHBOURS = 8


@dataclass(frozen=True)
class Graph:
    """HNSW index. `neighbours` concatenates the adjacency rows of all layers, base layer first."""

    vectors: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> Graph:
        """Insert the vectors in order, linking each to `degree // 2` of `beam_width` candidates."""
        graph = cls(
            vectors,
            np.full((sum(layer_sizes(len(vectors))), degree), EMPTY_SLOT, np.int32),
        )
        start = 1
        while start < len(vectors):
            batch = np.arange(start, min(len(vectors), start + min(start, BATCH_SIZE)))
            graph._insert(batch, beam_width)
            start += len(batch)
        return graph

    @property
    def layers(self) -> list[np.ndarray]:
        return np.split(self.neighbours, np.cumsum(layer_sizes(len(self.vectors)))[:-1])

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return `beam_width` approximate nearest nodes per query, padded with `EMPTY_SLOT`."""
        nodes, (base_layer, *upper_layers) = (
            np.zeros((len(queries), 1), np.int32),
            self.layers,
        )
        for layer in reversed(upper_layers):
            nodes, _ = self._walk(layer, queries, nodes[:, 0], 1)
        return self._walk(base_layer, queries, nodes[:, 0], beam_width)[0]

    def _insert(self, batch: np.ndarray, beam_width: int) -> None:
        queries = self.vectors[batch]
        nodes = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            new_ids = batch[batch < len(layer)]
            layer_beam_width = beam_width if len(new_ids) else 1
            nodes, scores = self._walk(
                layer[: batch[0]], queries, nodes[:, 0], layer_beam_width
            )
            if not len(new_ids):
                continue
            batch_scores = queries[: len(new_ids)] @ queries[: len(new_ids)].T
            np.fill_diagonal(batch_scores, -np.inf)
            candidates = np.hstack(
                [nodes[: len(new_ids)], np.broadcast_to(new_ids, batch_scores.shape)]
            )
            similarity = np.hstack([scores[: len(new_ids)], batch_scores])
            ranked = _top_k(similarity, beam_width, candidates)
            selected, similarity = self._diverse(*ranked, layer.shape[1] // 2)
            layer[new_ids, : selected.shape[1]] = selected
            rows, slots = np.nonzero(selected != EMPTY_SLOT)
            self._link_back(
                layer, selected[rows, slots], new_ids[rows], similarity[rows, slots]
            )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search a layer best-first. An implicit edge to the next node keeps all nodes reachable."""
        nodes = np.full((len(queries), beam_width), EMPTY_SLOT, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        active = np.arange(len(queries))
        nodes[:, 0], scores[:, 0] = entry_points, np.vecdot(
            queries, self.vectors[entry_points]
        )
        visited[:, EMPTY_SLOT] = visited[active, entry_points] = unexpanded[:, 0] = True
        while len(active):
            slots = np.argsort(~unexpanded[active], axis=1, kind="stable")[
                :, :EXPANDED_PER_STEP
            ]
            expanded = np.maximum(nodes[active[:, None], slots], 0)
            unexpanded[active[:, None], slots] = False
            neighbours = layer[expanded].reshape(len(active), -1)
            successors = expanded + 1
            candidates = np.sort(
                np.hstack([neighbours, successors % len(layer)]), axis=1
            )
            unvisited = ~visited[active[:, None], candidates]
            unvisited[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            query_ids = np.repeat(active, unvisited.sum(axis=1))
            node_ids = candidates[unvisited]
            visited[query_ids, node_ids] = True
            new_scores = np.full(candidates.shape, -np.inf, np.float32)
            new_scores[unvisited] = np.vecdot(
                queries.take(query_ids, 0), self.vectors.take(node_ids, 0)
            )
            scores[active], nodes[active], unexpanded[active] = _top_k(
                np.hstack([scores[active], new_scores]),
                beam_width,
                np.hstack([nodes[active], np.where(unvisited, candidates, EMPTY_SLOT)]),
                np.hstack([unexpanded[active], unvisited]),
            )
            active = active[unexpanded[active].any(axis=1)]
        return nodes, scores

    def _diverse(
        self, scores: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select up to `k` neighbours from sorted candidates with the HNSW diversity heuristic.

        Prefers candidates that are closer to the node than to any higher-ranked selected candidate.
        """
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.mT.copy() > scores[:, None]
        selected = np.isfinite(scores)
        for rank in range(scores.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                selected[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        order = np.argsort(~selected, axis=1, kind="stable")[:, :k]
        scores, candidates = (
            np.take_along_axis(array, order, 1) for array in (scores, candidates)
        )
        return np.where(np.isfinite(scores), candidates, EMPTY_SLOT), scores

    def _link_back(
        self,
        layer: np.ndarray,
        targets: np.ndarray,
        sources: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        order = np.lexsort((-scores, targets))
        bounds = run_bounds(targets[order])
        nodes = targets[order[bounds[:-1]]]
        counts = np.minimum(np.diff(bounds), MAX_NEW_NEIGHBOURS)
        new_links = np.full((len(nodes), MAX_NEW_NEIGHBOURS), EMPTY_SLOT, np.int32)
        slot_mask = np.arange(MAX_NEW_NEIGHBOURS) < counts[:, None]
        new_links[slot_mask] = sources[order[concat_ranges(bounds[:-1], counts)]]
        new_links[(new_links[:, :, None] == layer[nodes, None]).any(axis=2)] = (
            EMPTY_SLOT
        )

        links = -np.sort(-np.hstack([layer[nodes], new_links]), axis=1)
        degree = layer.shape[1]
        layer[nodes] = links[:, :degree]
        overflow_rows = np.flatnonzero(links[:, degree] != EMPTY_SLOT)
        for rows in np.split(
            overflow_rows, range(BATCH_SIZE, len(overflow_rows), BATCH_SIZE)
        ):
            similarity = np.vecdot(
                self.vectors[nodes[rows], None], self.vectors[links[rows]]
            )
            similarity[links[rows] == EMPTY_SLOT] = -np.inf
            ranked = _top_k(similarity, links.shape[1], links[rows])
            layer[nodes[rows]] = self._diverse(*ranked, degree)[0]


def layer_sizes(n_nodes: int) -> list[int]:
    return [n_nodes, *layer_sizes(n_nodes // LAYER_RATIO)] if n_nodes else []


def _top_k(scores: np.ndarray, k: int, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return each row's top `k` scores in descending order and the matching entries of `arrays`."""
    order = np.argsort(-scores, axis=1)[:, :k]
    order += np.arange(len(scores))[:, None] * scores.shape[1]
    return [array.take(order) for array in (scores, *arrays)]
