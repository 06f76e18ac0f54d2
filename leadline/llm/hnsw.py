"""Hierarchical navigable small-world (HNSW) index for a single shard (Malkov and Yashunin, 2018).

Searches and insertions are batched so that they can be vectorised with NumPy.
"""

from __future__ import annotations

import numpy as np

from leadline.llm.arrays import group_offsets, group_indices, concat_ranges, runs

_NO_NODE = -1
_SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
# Nodes inserted in the same batch cannot link to each other, so a batch must be small relative to the graph.
_NODES_PER_INSERT = 16


class HnswGraph:
    """An HNSW graph, stored as vectors and one flat adjacency array for all nodes.

    Each node has 2 * `degree` slots for layer 0, followed by `degree` for each higher layer up to
    its level; unused slots hold -1. Nodes are sorted by descending level, so node 0 is the entry point.
    """

    def __init__(
        self, vectors: np.ndarray, levels: np.ndarray, neighbours: np.ndarray
    ) -> None:
        self.vectors = vectors
        self.levels = levels
        self.neighbours = neighbours
        self.degree = len(neighbours) // int((levels + 2).sum())
        self.slots = self.degree * (levels + 2)
        self._offsets = group_offsets(self.slots)

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, breadth: int, seed: int
    ) -> HnswGraph:
        """Build a graph with beam width `breadth` (efConstruction). Vectors should be in random order."""
        levels = (
            np.sort(
                np.random.default_rng(seed).geometric(1 - 1 / degree, len(vectors))
            )[::-1]
            - 1
        )
        graph = cls(
            vectors, levels, np.full(degree * (levels + 2).sum(), _NO_NODE, np.int32)
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            batch_size = min(
                max(num_inserted // _NODES_PER_INSERT, 1), _SEARCH_BATCH_SIZE
            )
            nodes = num_inserted + np.flatnonzero(
                levels[num_inserted : num_inserted + batch_size] == levels[num_inserted]
            )
            graph._insert(nodes, breadth)
            num_inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, breadth: int) -> np.ndarray:
        """Return `breadth` approximate nearest neighbours per query, sorted by distance and padded with -1."""
        batches = (
            queries[start : start + _SEARCH_BATCH_SIZE]
            for start in range(0, len(queries), _SEARCH_BATCH_SIZE)
        )
        return np.vstack(
            [
                self._search_layer(batch, self._descend(batch, 0), 0, breadth)
                for batch in batches
            ]
        )

    def _insert(self, nodes: np.ndarray, breadth: int) -> None:
        level = self.levels[nodes[0]]
        queries = self.vectors[nodes]
        nearest = self._descend(queries, level)
        for layer in range(level, -1, -1):
            nearest = self._search_layer(
                queries, nearest, layer, max(breadth, self.degree)
            )
            selected = self._diverse(nodes, nearest, self.degree)
            self.neighbours[self._slots_of(nodes, layer)[:, : self.degree]] = selected
            rows, columns = np.nonzero(selected != _NO_NODE)
            self._link(selected[rows, columns], nodes[rows], layer)

    def _link(self, sources: np.ndarray, targets: np.ndarray, layer: int) -> None:
        """Add edges, reselecting the neighbours of any node that runs out of slots."""
        order = np.argsort(sources, kind="stable")
        starts, sizes = runs(sources[order])
        nodes = sources[order][starts]
        new_neighbours = np.full((len(nodes), sizes.max()), _NO_NODE)
        new_neighbours[group_indices(sizes), concat_ranges(0, sizes)] = targets[order]
        slots = self._slots_of(nodes, layer)
        capacity = slots.shape[1]
        merged = -np.sort(-np.hstack([self.neighbours[slots], new_neighbours]), axis=1)
        overflow_rows = np.flatnonzero(merged[:, capacity] != _NO_NODE)
        for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
            rows = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
            merged[rows, :capacity] = self._diverse(nodes[rows], merged[rows], capacity)
        self.neighbours[slots] = merged[:, :capacity]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours by distance, ranking last those closer to a selected neighbour than to the node."""
        deltas = self.vectors[candidates] - self.vectors[nodes][:, None]
        distances = np.where(candidates == _NO_NODE, np.inf, _squared_norms(deltas))
        occludes = distances[:, :, None] < 2 * (deltas @ deltas.transpose(0, 2, 1))
        pruned = candidates == _NO_NODE
        rows = np.arange(len(nodes))
        selected = np.zeros_like(pruned)
        for columns in np.argsort(distances, axis=1).T:
            selected[rows, columns] = is_eligible = ~pruned[rows, columns]
            pruned |= occludes[rows, columns] & is_eligible[:, None]
        return np.take_along_axis(
            candidates, np.lexsort((distances, ~selected))[:, :max_neighbours], axis=1
        )

    def _descend(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Search greedily from the entry point through the layers above `layer`."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for upper_layer in range(self.levels[0], layer, -1):
            nearest = self._search_layer(queries, nearest, upper_layer, 1)
        return nearest

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, breadth: int
    ) -> np.ndarray:
        """Run a best-first search that keeps the `breadth` nearest nodes and stops once all are expanded."""
        rows = np.arange(len(queries))[:, None]
        # Index -1 maps to the extra last column, so empty slots always count as visited.
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, _NO_NODE] = visited[rows, entry_points] = True
        beam = np.full((len(queries), breadth), _NO_NODE)
        distances = np.full(beam.shape, np.inf)
        pending = np.zeros(beam.shape, bool)
        frontier = entry_points
        while True:
            query_indices, columns = np.nonzero(frontier != _NO_NODE)
            frontier_distances = np.full(frontier.shape, np.inf)
            frontier_distances[query_indices, columns] = self._distances(
                queries, query_indices, frontier[query_indices, columns]
            )
            distances = np.hstack([distances, frontier_distances])
            top_indices = (
                np.argsort(distances, axis=1)[:, :breadth] + rows * distances.shape[1]
            )
            beam = np.hstack([beam, frontier]).take(top_indices)
            distances = distances.take(top_indices)
            pending = np.hstack([pending, frontier != _NO_NODE]).take(top_indices)
            if not pending.any():
                return beam
            next_frontier = []
            for _ in range(min(_EXPANSIONS_PER_STEP, breadth)):
                nearest = pending.argmax(axis=1)[:, None]
                adjacent = self.neighbours[
                    self._slots_of(np.maximum(beam[rows, nearest][:, 0], 0), layer)
                ]
                adjacent = np.where(
                    pending[rows, nearest] & ~visited[rows, adjacent],
                    adjacent,
                    _NO_NODE,
                )
                pending[rows, nearest], visited[rows, adjacent] = False, True
                next_frontier.append(adjacent)
            frontier = np.hstack(next_frontier)

    def _distances(
        self, queries: np.ndarray, query_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute the squared distance of each (query, node) pair, in chunks that fit in the CPU cache."""
        result = np.empty(len(nodes))
        for start in range(0, len(nodes), 4 * _SEARCH_BATCH_SIZE):
            chunk = slice(start, start + 4 * _SEARCH_BATCH_SIZE)
            deltas = self.vectors.take(nodes[chunk], axis=0)
            deltas -= queries.take(query_indices[chunk], axis=0)
            result[chunk] = _squared_norms(deltas)
        return result

    def _slots_of(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        start = 0 if layer == 0 else (layer + 1) * self.degree
        return self._offsets[nodes][:, None] + np.arange(
            start, (layer + 2) * self.degree
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return squared L2 norms, clamped to finite values because infinity marks an empty slot."""
    return np.minimum(
        np.einsum("...i,...i->...", vectors, vectors), np.finfo(float).max
    )
