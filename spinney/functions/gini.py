"""Gini split selection from class counts.

A node's impurity is 2 * positives * negatives / rows, and a split's gain is the decrease in
impurity. A candidate split is described by ``n_left`` and ``positive_left``, the row count and
positive count of its left child. A histogram stores these two cumulative counts for every bin edge
and has shape (2, n_nodes, n_features, n_bins). Its last bin holds the node's totals, and histograms
of separate sets of rows can be merged by addition.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

# Gains within this relative tolerance may be misordered by floating-point rounding.
_TOLERANCE = 1e-9
# Up to this many rows, every product in a gain is exact in floating point.
_EXACT_ROWS = 1 << 14


def gain_terms(
    n_rows: int, n_positive: int, n_left: int, positive_left: int
) -> tuple[int, int]:
    """Return the exact numerator and denominator of a split's gain."""
    imbalance = positive_left * n_rows - n_positive * n_left
    return 2 * imbalance * imbalance, n_rows * n_left * (n_rows - n_left)


def scaled_gains(
    n_rows: np.ndarray,
    n_positive: np.ndarray,
    n_left: np.ndarray,
    positive_left: np.ndarray,
    node_size: int,
) -> np.ndarray:
    """Return each candidate's gain scaled by ``n_rows / 2``, or 0 if a child has fewer than ``node_size`` rows."""
    gains = positive_left * n_rows
    gains -= n_positive * n_left
    gains *= gains
    size_products = n_rows - n_left
    size_products *= n_left
    size_products[
        size_products < node_size * np.maximum(n_rows - node_size, node_size)
    ] = np.inf
    gains /= size_products
    return gains


def find_best_candidates(
    n_rows: np.ndarray,
    n_positive: np.ndarray,
    n_left: np.ndarray,
    positive_left: np.ndarray,
    node_size: int,
) -> np.ndarray:
    """Return the index of each node's first candidate with the highest gain, or -1 if no gain is positive.

    The totals have one entry per node and the left counts have one row per node. For large nodes,
    near ties are resolved with exact arithmetic.
    """
    gains = scaled_gains(
        n_rows[:, None], n_positive[:, None], n_left, positive_left, node_size
    )
    best_indices = gains.argmax(axis=1)
    best_gains = gains[np.arange(len(best_indices)), best_indices]
    for node in np.flatnonzero((n_rows > _EXACT_ROWS) & (best_gains > 0)):
        near_ties = np.flatnonzero(gains[node] >= best_gains[node] * (1 - _TOLERANCE))
        totals = int(n_rows[node]), int(n_positive[node])
        exact_gains = [
            Fraction(
                *gain_terms(*totals, int(n_left[node, i]), int(positive_left[node, i]))
            )
            for i in near_ties
        ]
        best_indices[node] = near_ties[exact_gains.index(max(exact_gains))]
    return np.where(best_gains > 0, best_indices, -1)


def find_candidate_bins(
    histogram: np.ndarray, node_size: int, per_feature: bool = False, slack: float = 0
) -> np.ndarray:
    """Return a mask, indexed by node, feature and bin, of the bins that may contain a node's best threshold.

    The gain is convex in the left child's positive and negative counts. Within a bin, it is therefore
    bounded by four corner cases: sending none, all, only the positives or only the negatives of the
    bin left. Bins whose upper bound is below the best gain at a bin edge are pruned, as are bins
    that could improve the gain by no more than ``slack`` times the node's row count. With
    ``per_feature``, each feature is pruned independently.
    """
    n_left, positive_left = histogram
    bin_counts, bin_positives = np.diff(histogram, prepend=0)
    totals = n_left[:, :1, -1:], positive_left[:, :1, -1:]
    edge_gains = scaled_gains(*totals, n_left, positive_left, node_size)
    best_edge_gain = edge_gains.max(axis=2 if per_feature else (1, 2), keepdims=True)
    corner_gains = [
        scaled_gains(
            *totals,
            n_left - excluded_negatives - excluded_positives,
            positive_left - excluded_positives,
            1,
        )
        for excluded_negatives in (0, bin_counts - bin_positives)
        for excluded_positives in (0, bin_positives)
    ]
    upper_bound = np.maximum.reduce(corner_gains)
    may_improve = (
        upper_bound >= best_edge_gain * (1 - _TOLERANCE) + slack * totals[0] ** 2 / 2
    )
    return (
        (bin_counts > 0)
        & (upper_bound > 0)
        & (may_improve | (edge_gains == best_edge_gain))
    )
