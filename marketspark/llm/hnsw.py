"""A per-shard hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018), in flat NumPy arrays.

Searches and inserts are batched, so that each step takes only a few vectorised operations.
"""

from __future__ import annotations

import numpy as np

NO_NEIGHBOUR = -1
MAX_NODES = 1 << 20

_BATCH_ROWS = 128
_EXPANSION_BATCH_SIZE = 4
# Each beam entry is packed into one integer: the high bits of the squared distance, the node id and an expanded flag.
_ENTRY_TAIL = 2 * MAX_NODES - 1
_EMPTY = np.iinfo(np.int64).max


class HnswGraph:
    """An HNSW index with nodes numbered by descending level.

    Node 0 is the entry point, and each layer contains a prefix of the nodes. ``layers[l][n]`` lists the neighbours of
    node ``n`` in layer ``l``, padded with ``NO_NEIGHBOUR``. Each list holds up to ``degree`` neighbours, or twice as
    many in the bottom layer.
    """

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, degree: int) -> None:
        if len(vectors) >= MAX_NODES:
            raise ValueError(f"A shard must hold fewer than {MAX_NODES} vectors")
        self.vectors = vectors
        self.levels = levels
        self.degree = degree
        self.layers = [
            np.full(
                (np.count_nonzero(levels >= level), degree if level else 2 * degree),
                NO_NEIGHBOUR,
                np.int32,
            )
            for level in range(levels[0] + 1)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph from distinct, randomly ordered vectors. Layer sizes shrink by a factor of ``degree``."""
        quantiles = (np.arange(len(vectors)) + 0.5) / len(vectors)
        graph = cls(
            _downcast_if_lossless(vectors),
            (-np.log(quantiles) / np.log(degree)).astype(np.int32),
            degree,
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted, min(n_inserted + min(n_inserted, _BATCH_ROWS), len(vectors))
            )
            graph._insert(batch, beam)
            n_inserted += len(batch)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, levels: np.ndarray, neighbours: np.ndarray
    ) -> HnswGraph:
        """Reconstruct a graph from the ``neighbours`` array returned by ``to_flat``."""
        graph = cls(vectors, levels, len(neighbours) // int(np.sum(levels + 2)))
        for layer, indices in zip(graph.layers, graph._flat_places()):
            layer[:] = neighbours[indices]
        return graph

    def to_flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all neighbour lists in one array, ordered by node then ascending layer, and the length per node."""
        lengths = (self.levels + 2) * self.degree
        neighbours = np.empty(lengths.sum(), np.int32)
        for layer, indices in zip(self.layers, self._flat_places()):
            neighbours[indices] = layer
        return neighbours, lengths

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, nearest first and padded with ``NO_NEIGHBOUR``."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.layers))):
            nearest = self._search_layer(
                queries, nearest, level, self.degree if level else beam
            )
        return nearest

    def _flat_places(self) -> list[np.ndarray]:
        lengths = (self.levels + 2) * self.degree
        offsets = np.cumsum(lengths) - lengths
        return [
            offsets[: len(layer), None]
            + (level + 1 if level else 0) * self.degree
            + np.arange(layer.shape[1])
            for level, layer in enumerate(self.layers)
        ]

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> np.ndarray:
        """Run a best-first search from the entry points until each query has expanded its ``beam`` nearest nodes."""
        layer = self.layers[level]
        # Each query's visited flags start with an always-set sentinel, which NO_NEIGHBOUR maps to.
        visited = np.zeros(len(queries) * (len(layer) + 1), bool)
        visited[:: len(layer) + 1] = True
        active = np.arange(len(queries))
        beams = np.full((len(queries), beam), _EMPTY)
        frontier = entry_points[:, None, :]
        while len(active):
            unvisited = np.empty(frontier.shape, bool)
            for step in range(frontier.shape[1]):
                flag_indices = (
                    active[:, None] * (len(layer) + 1) + 1 + frontier[:, step]
                )
                unvisited[:, step] = ~visited.take(flag_indices)
                visited[flag_indices] = True
            nodes = frontier[unvisited]
            diffs = self.vectors.take(nodes, axis=0)
            diffs -= np.repeat(queries[active], unvisited.sum(axis=(1, 2)), axis=0)
            candidates = np.full(frontier.shape, _EMPTY)
            distances = np.einsum("ij,ij->i", diffs, diffs).astype(np.float64)
            candidates[unvisited] = distances.view(np.int64) & ~_ENTRY_TAIL | nodes << 1
            merged = np.sort(
                np.hstack([beams[active], candidates.reshape(len(active), -1)]), axis=1
            )[:, :beam]

            expand_indices = np.argsort(
                (merged & 1).astype(bool), axis=1, kind="stable"
            )[:, :_EXPANSION_BATCH_SIZE]
            selected = np.take_along_axis(merged, expand_indices, axis=1)
            np.put_along_axis(merged, expand_indices, selected | 1, axis=1)
            beams[active] = merged
            unfinished = selected[:, 0] & 1 == 0
            active = active[unfinished]
            selected = selected[unfinished]
            frontier = layer[
                (np.where(selected & 1, selected[:, :1], selected) & _ENTRY_TAIL) >> 1
            ]
        return np.where(beams == _EMPTY, NO_NEIGHBOUR, (beams & _ENTRY_TAIL) >> 1)

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        nearest = np.zeros((len(batch), 1), np.int64)
        for level in reversed(range(len(self.layers))):
            new_nodes = batch[self.levels[batch] >= level]
            nearest = self._search_layer(
                self.vectors[batch], nearest, level, beam if len(new_nodes) else 1
            )
            if len(new_nodes):
                candidates = np.hstack(
                    [nearest[: len(new_nodes)], self._nearest_among(new_nodes)]
                )
                neighbours = self._diverse(new_nodes, candidates, self.degree)
                self.layers[level][new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(new_nodes, neighbours, self.layers[level])

    def _nearest_among(self, nodes: np.ndarray) -> np.ndarray:
        """Find nearest neighbours within a batch by brute force, as its nodes are not yet reachable in the graph."""
        distances = _pairwise_squared_distances(
            (self.vectors[nodes] - self.vectors[nodes[0]])[None]
        )[0]
        nearest = nodes[
            np.argsort(distances, axis=1, kind="stable")[:, : self.degree + 1]
        ]
        return np.where(nearest == nodes[:, None], NO_NEIGHBOUR, nearest)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select up to ``max_degree`` candidates per node using the HNSW neighbour selection heuristic.

        Candidates closer to the node than to any already selected neighbour come first. They point in different
        directions, which keeps dense clusters connected to the rest of the graph. The nearest pruned candidates
        fill any remaining slots.
        """
        diffs = self.vectors.take(candidates, axis=0)
        diffs -= self.vectors[nodes, None]
        distances = np.where(
            candidates == NO_NEIGHBOUR, np.inf, np.einsum("ijk,ijk->ij", diffs, diffs)
        )
        occludes = _pairwise_squared_distances(diffs) < distances[:, None, :]
        order = np.argsort(distances, axis=1, kind="stable")
        rows = np.arange(len(nodes))
        pruned = np.empty(order.shape, bool)
        occluded = candidates == NO_NEIGHBOUR
        for rank, column in enumerate(order.T):
            pruned[:, rank] = occluded[rows, column]
            occluded |= occludes[rows, column] & ~pruned[:, rank, None]
        selected = np.take_along_axis(
            order, np.argsort(pruned, axis=1, kind="stable")[:, :max_degree], axis=1
        )
        return np.take_along_axis(candidates, selected, axis=1)

    def _link_back(
        self, nodes: np.ndarray, neighbours: np.ndarray, layer: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, pruning overflowing neighbour lists with the selection heuristic."""
        sources = np.repeat(nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        is_new_edge = (targets != NO_NEIGHBOUR) & (
            layer[targets] != sources[:, None]
        ).all(axis=1)
        order = np.flatnonzero(is_new_edge)[
            np.argsort(targets[is_new_edge], kind="stable")
        ]
        sources = sources[order]
        targets = targets[order]
        max_degree = layer.shape[1]
        while len(targets):
            unique_targets, offsets, rows = np.unique(
                targets, return_index=True, return_inverse=True
            )
            ranks = np.arange(len(targets)) - offsets[rows]
            in_round = ranks < max(self.degree // 2, 1)
            new_neighbours = np.full(
                (len(unique_targets), ranks[in_round].max() + 1), NO_NEIGHBOUR
            )
            new_neighbours[rows[in_round], ranks[in_round]] = sources[in_round]
            merged = -np.sort(
                -np.hstack([layer[unique_targets], new_neighbours]), axis=1
            )
            layer[unique_targets] = merged[:, :max_degree]
            overflowing = np.flatnonzero(merged[:, max_degree] != NO_NEIGHBOUR)
            for start in range(0, len(overflowing), _BATCH_ROWS):
                batch = overflowing[start : start + _BATCH_ROWS]
                layer[unique_targets[batch]] = self._diverse(
                    unique_targets[batch], merged[batch], max_degree
                )
            sources = sources[~in_round]
            targets = targets[~in_round]


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Downcast to float32 for speed, if the cast is lossless and the squared values stay within float32 range."""
    max_abs = np.abs(vectors).max(axis=1)
    can_downcast = (
        1e-9 < max_abs.min()
        and max_abs.max() < 1e15
        and np.array_equal(vectors.astype(np.float32), vectors)
    )
    return vectors.astype(np.float32) if can_downcast else vectors


def _pairwise_squared_distances(points: np.ndarray) -> np.ndarray:
    """Compute the pairwise squared Euclidean distances within each point set of a batch."""
    products = points @ points.transpose(0, 2, 1)
    squared_norms = np.einsum("ijj->ij", products).copy()
    products *= -2
    products += squared_norms[:, :, None]
    products += squared_norms[:, None, :]
    return products
