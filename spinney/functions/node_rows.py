"""Per-node row indices, histograms and split search for one block of training data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

from spinney.functions.chunks import BagBlock
from spinney.functions.gini import find_best_candidates
from spinney.functions.growth import ROOT, GrowingTree, Split

# Rows per histogram batch, sized so that the working arrays fit in the CPU cache.
_ROWS_PER_COUNT = 2048
# Values per sort batch, also sized for the CPU cache.
_VALUES_PER_SORT = 1 << 14


class NodeRows:
    """Tracks which rows of a block reach each node of a growing tree."""

    def __init__(self, block: BagBlock, tree: GrowingTree) -> None:
        self.block = block
        self.tree = tree
        self._rows = {ROOT: np.arange(len(block.labels))}

    def __getitem__(self, node_no: int) -> np.ndarray:
        if node_no not in self._rows:
            split = self.tree.splits[node_no // 2]
            rows = self[split.node_no]
            left_mask = self.block.columns[split.feature - 1][rows] <= split.threshold
            self._rows[2 * split.node_no] = rows.compress(left_mask)
            self._rows[2 * split.node_no + 1] = rows.compress(~left_mask)
            del self._rows[split.node_no]
        return self._rows[node_no]

    def splits_at_values(self, node_size: int) -> Iterator[Split]:
        """Yield the best exact split per pending node and feature. The block must contain the whole bag."""
        for node_no in self.tree.pending:
            rows = self[node_no]
            weights = self.block.copies.take(rows)
            positives = weights * self.block.labels.take(rows)
            features_per_batch = max(1, _VALUES_PER_SORT // len(rows))
            for start in range(0, len(self.block.columns), features_per_batch):
                values = self.block.columns[start : start + features_per_batch].take(
                    rows, axis=1
                )
                order = values.argsort(axis=1)
                values = np.take_along_axis(values, order, axis=1)
                n_left = weights.take(order).cumsum(axis=1)
                positive_left = positives.take(order).cumsum(axis=1)
                # Only the last value in a run of ties is a valid threshold.
                n_left[:, :-1] *= values[:, :-1] < values[:, 1:]
                for i, split_idx, counts in _iter_best_splits(
                    n_left, positive_left, node_size
                ):
                    yield Split(
                        node_no,
                        start + i + 1,
                        float(values[i, split_idx]) + 0.0,
                        *counts,
                    )

    def pending_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of all pending nodes and, for each row, its node's index in ``tree.pending``."""
        rows_by_node = [self[node_no] for node_no in self.tree.pending]
        return np.concatenate(rows_by_node), np.arange(len(rows_by_node)).repeat(
            [len(rows) for rows in rows_by_node]
        )


class BinnedRows(NodeRows):
    """`NodeRows` with histogram support. ``bin_ids`` is indexed by feature, then row."""

    def __init__(
        self, block: BagBlock, tree: GrowingTree, bin_ids: np.ndarray, bins: int
    ) -> None:
        super().__init__(block, tree)
        self._shape = (2, len(bin_ids), bins)
        n_cells = math.prod(self._shape)
        self._first_cells = np.arange(
            0, n_cells, bins, dtype=np.min_scalar_type(n_cells)
        ).reshape(2, -1)
        self._by_row = np.ascontiguousarray(bin_ids.T)
        # Repeating a few rows is faster than a weighted count over all rows.
        self._weighted = block.copies.sum() > 2 * len(block.copies)
        self._repeats = (
            None
            if self._weighted or block.copies.max() == 1
            else block.copies.astype(np.intp)
        )
        self._parents = []
        self._parent_histogram = np.empty(0)

    def histogram(self, nodes: Sequence[int]) -> np.ndarray:
        counts = np.zeros((2, len(nodes), *self._shape[1:]))
        for i, node_no in enumerate(nodes):
            for start in range(0, len(self[node_no]), _ROWS_PER_COUNT):
                rows = self[node_no][start : start + _ROWS_PER_COUNT]
                rows = (
                    rows
                    if self._repeats is None
                    else rows.repeat(self._repeats.take(rows))
                )
                cells = self._first_cells.take(self.block.labels.take(rows), axis=0)
                cells += self._by_row.take(rows, axis=0)
                weights = (
                    self.block.copies.take(rows).repeat(self._shape[1])
                    if self._weighted
                    else None
                )
                counts[:, i] += np.bincount(
                    cells.ravel(), weights, math.prod(self._shape)
                ).reshape(self._shape)
        counts[0] += counts[1]
        return np.cumsum(counts, axis=3, out=counts)

    def splits_at_edges(self, node_size: int) -> Iterator[Split]:
        """Find the best bin-edge split per pending node. Requires the whole bag and one call per level, in order."""
        smaller_histogram = self.histogram(self.tree.smaller_siblings())
        histogram = derive_sibling_histograms(
            self.tree, smaller_histogram, self._parents, self._parent_histogram
        )
        self._parents, self._parent_histogram = self.tree.pending, histogram
        return splits_at_edges(self.tree.pending, histogram, node_size)


def derive_sibling_histograms(
    tree: GrowingTree,
    smaller_histogram: np.ndarray,
    parents: Sequence[int],
    parent_histogram: np.ndarray,
) -> np.ndarray:
    """Build histograms for all pending nodes, deriving each larger sibling as its parent minus the smaller one."""
    smaller_idx = {node_no: i for i, node_no in enumerate(tree.smaller_siblings())}
    parent_idx = {node_no: i for i, node_no in enumerate(parents)}
    histogram = np.empty((2, len(tree.pending), *smaller_histogram.shape[2:]))
    for i, node_no in enumerate(tree.pending):
        if node_no in smaller_idx:
            histogram[:, i] = smaller_histogram[:, smaller_idx[node_no]]
        else:
            parent = parent_histogram[:, parent_idx[node_no // 2]]
            sibling = smaller_histogram[:, smaller_idx[node_no ^ 1]]
            np.subtract(parent, sibling, out=histogram[:, i])
    return histogram


def splits_at_edges(
    nodes: Sequence[int], histogram: np.ndarray, node_size: int
) -> Iterator[Split]:
    """Yield the best bin-edge split for each node, with the edge index as its threshold."""
    bins = histogram.shape[3]
    for i, split_idx, counts in _iter_best_splits(
        *histogram.reshape(2, len(nodes), -1), node_size
    ):
        yield Split(nodes[i], split_idx // bins + 1, split_idx % bins, *counts)


def _iter_best_splits(
    n_left: np.ndarray, positive_left: np.ndarray, node_size: int
) -> Iterator[tuple[int, int, list]]:
    """Yield (row, column, counts) for each row's best candidate, if any. The last input column holds the totals."""
    n_rows = n_left[:, -1]
    n_positive = positive_left[:, -1]
    best = find_best_candidates(n_rows, n_positive, n_left, positive_left, node_size)
    rows = np.flatnonzero(best >= 0)
    cols = best[rows]
    counts = np.array(
        [n_rows[rows], n_positive[rows], n_left[rows, cols], positive_left[rows, cols]],
        np.int64,
    )
    return zip(rows.tolist(), cols.tolist(), counts.T.tolist(), strict=True)
