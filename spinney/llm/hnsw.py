"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) over one shard of unit vectors.

Queries traverse the graph in batches, so each step takes only a few vectorised operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spinney.llm.arrays import Groups, expand_ranges

# Number of links created when a node is inserted (M), and the maximum degree of a node (M_max).
_NEW_LINKS = 12
DEGREE = 24

_BUILD_BEAM = 24
_LAYER_RATIO = 16
_BATCH_SIZE = 512
# Each beam entry is packed into an int64. From high to low bits: distance, node id, expanded flag.
_EMPTY_SLOT = np.iinfo(np.int64).max


def layer_sizes(n_nodes: int) -> list[int]:
    """Return layer sizes from the bottom up. Each layer is a prefix of the one below; the top has a single node."""
    sizes = [n_nodes]
    while sizes[-1] > 1:
        sizes.append(max(1, sizes[-1] // _LAYER_RATIO))
    return sizes


@dataclass(frozen=True)
class Graph:
    """An HNSW graph: float32 unit ``vectors`` in random order, and per-layer adjacency lists padded with -1."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        sizes = layer_sizes(len(vectors))
        graph = cls(vectors, [np.full((size, DEGREE), -1, np.int32) for size in sizes])
        start = 1
        while start < len(vectors):
            stop = min(
                2 * start,
                start + _BATCH_SIZE,
                *(size for size in sizes if size > start),
            )
            graph._insert(np.arange(start, stop))
            start = stop
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, node) index pairs in the final beams with a similarity of at least ``min_cosine``."""
        hits = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int64)
            for layer in self.layers[:0:-1]:
                nodes, _ = self._walk(layer, batch, nodes[:, 0], 1)
            nodes, cosines = self._walk(self.layers[0], batch, nodes[:, 0], beam_width)
            rows, columns = np.nonzero(cosines >= min_cosine)
            hits.append((rows + start, nodes[rows, columns]))
        return tuple(map(np.concatenate, zip(*hits)))

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, ...]:
        """Beam-search one layer and return each query's nearest nodes found and their similarities, best first."""
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        active = np.arange(len(queries))
        frontier = entry_points[:, None]
        while len(active):
            unvisited = ~visited[active[:, None], frontier]
            visited[active[:, None], frontier] = True
            distances = (
                2
                - np.matmul(
                    self.vectors.take(frontier, axis=0), queries[active, :, None]
                )[..., 0]
            )
            candidates = np.where(
                unvisited,
                distances.view(np.int32).astype(np.int64) << 32 | frontier << 1,
                _EMPTY_SLOT,
            )
            merged = np.sort(np.concatenate([beams[active], candidates], axis=1))[
                :, :beam_width
            ]
            rows = np.arange(len(active))
            best = np.argmin(merged & 1, axis=1)
            selected = merged[rows, best]
            merged[rows, best] |= 1
            beams[active] = merged
            can_expand = selected & 1 == 0
            active = active[can_expand]
            frontier = layer[(selected[can_expand] & 0xFFFFFFFF) >> 1]
        filled = beams != _EMPTY_SLOT
        cosines = 2 - (beams * filled >> 32).astype(np.int32).view(np.float32)
        return np.where(filled, (beams & 0xFFFFFFFF) >> 1, -1), np.where(
            filled, cosines, -np.inf
        )

    def _insert(self, nodes: np.ndarray) -> None:
        """Insert a batch of nodes with the same top layer, linking them to existing nodes and to each other."""
        vectors = self.vectors[nodes]
        k = min(_NEW_LINKS, len(nodes))
        batch_neighbours = nodes[
            np.argpartition(-(vectors @ vectors.T), k - 1, axis=1)[:, :k]
        ]
        nearest = np.zeros((len(nodes), 1), np.int64)
        for layer in reversed(self.layers):
            in_layer = nodes[0] < len(layer)
            nearest, _ = self._walk(
                layer, vectors, nearest[:, 0], _BUILD_BEAM if in_layer else 1
            )
            if in_layer:
                layer[nodes, :_NEW_LINKS] = self._diverse(
                    nodes, np.hstack([nearest, batch_neighbours]), _NEW_LINKS
                )
                self._link_back(layer, nodes)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        rows, columns = np.nonzero(layer[nodes] >= 0)
        sources = nodes[rows]
        targets = layer[nodes[rows], columns]
        missing = (layer[targets] != sources[:, None]).all(axis=1)
        sources = sources[missing]
        targets = targets[missing]
        groups = Groups.by(targets)
        nearest_first = np.lexsort(
            (
                -np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets]),
                targets,
            )
        )
        candidates = np.full((len(groups), max(1, groups.sizes.max(initial=0))), -1)
        flat_idx = expand_ranges(
            np.arange(len(groups)) * candidates.shape[1], groups.sizes
        )
        candidates.ravel()[flat_idx] = sources[nearest_first]
        targets = targets[groups.examples]
        links = -np.sort(-np.hstack([layer[targets], candidates[:, :_NEW_LINKS]]))
        needs_pruning = links[:, DEGREE] >= 0
        if needs_pruning.any():
            links[needs_pruning, :DEGREE] = self._diverse(
                targets[needs_pruning], links[needs_pruning], DEGREE
            )
        layer[targets] = links[:, :DEGREE]

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select up to ``k`` neighbours per node, nearest first, pruning any closer to a selected one than to the node."""
        cosines = np.matmul(
            self.vectors.take(candidates, axis=0), self.vectors[nodes, :, None]
        )[..., 0]
        cosines[(candidates < 0) | (candidates == nodes[:, None])] = -np.inf
        order = np.argsort(-cosines, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.vectors.take(candidates, axis=0)
        occludes = np.matmul(vectors, vectors.transpose(0, 2, 1)) > cosines[:, None, :]
        selected = np.isfinite(cosines)
        for rank in range(candidates.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                occludes[:, rank, rank + 1 :] & selected[:, rank, None]
            )
        top_k = np.argsort(~selected, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(np.where(selected, candidates, -1), top_k, 1)
