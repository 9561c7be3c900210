"""Choose bin edges for each feature from class counts over all rows, and map values to bin indices.

Edges are a matrix with one ascending row per feature. A value's bin is the number of edges below
it, so bin b holds the values up to and including edge b.

A few thousand split *candidates*, sampled equally from each class, first divide a feature into fine histogram
*cells*: one per candidate and one per interval around them. No cell then holds much of either class, however rare.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinney.functions.arrow import (
    Columns,
    as_binary_array,
    as_transposed_matrix,
    iter_feature_columns,
    group_batches,
    map_batches,
)
from spinney.functions.gini import scaled_gains

DEFAULT_BINS = 64

# Up to this many edges, comparing a value with all of them is faster than a binary search.
_FEW_EDGES = 128
_SORT_BATCH_BYTES = 32 << 20


def quantile_ranks(n_rows: int, bins: int) -> np.ndarray:
    """Return the 1-based ranks ceil(n_rows * k / bins) for k = 1 .. bins - 1."""
    return -(-n_rows * np.arange(1, bins) // bins)


def count_per_cell(values: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Count the sorted ``values`` below the first candidate, equal to it, between it and the next, and so on."""
    cell_ends = np.column_stack(
        [np.searchsorted(values, candidates, side) for side in ("left", "right")]
    )
    return np.diff(cell_ends.ravel(), prepend=0, append=len(values))


def count_cells(
    df: DataFrame, candidates_by_feature: list[np.ndarray]
) -> list[np.ndarray]:
    """Count rows by class and cell for each feature, in a single pass over the data."""

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = [
            np.zeros((2, 2 * len(candidates) + 1), np.int64)
            for candidates in candidates_by_feature
        ]
        for batch_group in group_batches(batches, _SORT_BATCH_BYTES):
            labels = np.concatenate(
                [batch["label"].to_numpy() for batch in batch_group]
            )
            indices_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
            for position, values in enumerate(iter_feature_columns(batch_group)):
                for label, indices in enumerate(indices_by_class):
                    counts[position][label] += count_per_cell(
                        np.sort(values.take(indices)), candidates_by_feature[position]
                    )
            batch_group.clear()
        yield {
            "position": range(len(candidates_by_feature)),
            "counts": [histogram.tobytes() for histogram in counts],
        }

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = {}
        for record in (row for batch in batches for row in batch.to_pylist()):
            totals[record["position"]] = totals.get(
                record["position"], 0
            ) + np.frombuffer(record["counts"], np.int64)
        yield {
            "position": list(totals),
            "counts": [histogram.tobytes() for histogram in totals.values()],
        }

    schema = "position int, counts binary"
    histograms = dict(
        map_batches(
            map_batches(df, compute_partial_counts, schema).repartition("position"),
            merge_counts,
            schema,
        ).collect()
    )
    defaults = [
        bytes(16 * (2 * len(candidates) + 1)) for candidates in candidates_by_feature
    ]
    return [
        np.frombuffer(histograms.get(position, zeros), np.int64).reshape(2, -1)
        for position, zeros in enumerate(defaults)
    ]


def choose_edges(candidates: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Choose the bin edges of one feature from its counts by class and cell.

    A quarter of the edges are the splits of a single-feature tree. The rest are quantiles of the mean of
    both class distributions, spaced more densely in the tails. The result is padded with the last edge.
    """
    cum_counts = np.column_stack([[0, 0], counts.cumsum(axis=1)]).astype(float)
    # Boundary p follows cell p - 1. The edge after an interval is the largest float below the next candidate.
    thresholds = np.r_[
        np.nan, np.column_stack([np.nextafter(candidates, -np.inf), candidates]).ravel()
    ]
    boundaries = np.flatnonzero(counts[:, :-1].any(axis=0)) + 1
    if len(boundaries) >= bins:
        tree_splits = _find_best_splits(cum_counts, (bins + 2) // 4)
        mean_cdf = (cum_counts[:, boundaries] / np.maximum(cum_counts[:, -1:], 1)).sum(
            axis=0
        ) / np.count_nonzero(cum_counts[:, -1])
        widths = np.diff(np.arccos(1 - 2 * mean_cdf), prepend=0)
        # Cap widths at one bin, so a frequent value gets its own bin instead of using up several edges.
        cum_widths = np.minimum(widths, np.pi / (bins - len(tree_splits))).cumsum()
        targets = np.linspace(0, cum_widths[-1], bins - len(tree_splits) + 1)[1:-1]
        boundaries = np.union1d(
            tree_splits, boundaries[np.searchsorted(cum_widths, targets)]
        ).astype(int)
    edges = thresholds[boundaries] if len(boundaries) else candidates[:1]
    return np.pad(edges, (0, bins - 1 - len(edges)), "edge") + 0.0


def _find_best_splits(cum_counts: np.ndarray, count: int) -> list[int]:
    """Return the boundary indices of the first ``count`` splits of a best-first tree, from cumulative class counts."""
    n_rows = cum_counts.sum(axis=0)
    positives = cum_counts[1]
    heap = []
    splits = []

    def push_best_split(start: int, stop: int) -> None:
        n_left = n_rows[start : stop + 1] - n_rows[start]
        positive_left = positives[start : stop + 1] - positives[start]
        gains = scaled_gains(n_left[-1], positive_left[-1], n_left, positive_left, 1)
        if gains[best := gains.argmax()] > 0:
            heapq.heappush(heap, (-gains[best] / n_left[-1], start, start + best, stop))

    push_best_split(0, len(n_rows) - 1)
    while heap and len(splits) < count:
        _, start, split, stop = heapq.heappop(heap)
        splits.append(split)
        push_best_split(start, split)
        push_best_split(split, stop)
    return splits


def bin_numbers(columns: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the bin indices of a matrix with one row per feature, in the smallest dtype that fits."""
    bin_indices = np.empty(columns.shape, np.min_scalar_type(edges.shape[1]))
    for feature, (values, feature_edges) in enumerate(zip(columns, edges, strict=True)):
        if len(feature_edges) <= _FEW_EDGES:
            bin_indices[feature] = (
                (values > feature_edges[:, None])
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
            )
        else:
            bin_indices[feature] = np.searchsorted(feature_edges, values)
    return bin_indices


def binned(df: DataFrame, edges: np.ndarray) -> DataFrame:
    """Encode each labelled row's features as a byte string of bin indices, an eighth of the original size."""

    def encode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            bin_indices = bin_numbers(as_transposed_matrix(batch["features"]), edges)
            yield {
                "row_id": batch["row_id"],
                "label": batch["label"],
                "features": as_binary_array(bin_indices.T),
            }

    return map_batches(df, encode_features, "row_id bigint, label int, features binary")
