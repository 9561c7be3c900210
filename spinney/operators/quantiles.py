"""Per-feature quantiles, either exact or with a guaranteed rank error bound.

Sampled values divide each feature into fine-grained histogram cells: one per sampled value and one per
gap between adjacent values. The first pass counts the rows in each cell, which gives the exact ranks
of the sampled values. If none of them is close enough to a target rank, a second pass shuffles and
ranks only the values in the gap containing it. Frequent values appear in the sample, so no gap is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from spinney.functions.arrow import (
    Columns,
    as_transposed_matrix,
    map_batches,
    coalesce_batches,
    create_small_df,
)
from spinney.operators.binning import quantile_ranks, count_per_cell
from spinney.operators.training_set import TrainingSet

_SORT_BUFFER_BYTES = 32 << 20


def compute_quantiles(
    training_set: TrainingSet, bins: int, rank_error: float = 0.0
) -> np.ndarray:
    """Return each feature's values at the `quantile_ranks`, accurate to ``rank_error`` as a fraction of the row count."""
    edges = np.zeros((training_set.n_features, bins - 1))
    if training_set.n_rows == 0:
        return edges
    target_ranks = quantile_ranks(training_set.n_rows, bins)
    sampled_values = training_set.marks
    unresolved_targets = []
    for feature_index, cell_counts in enumerate(
        counts.sum(axis=0) for counts in training_set.cells
    ):
        cumulative_counts = cell_counts.cumsum()
        n_below, n_at_or_below = (
            cumulative_counts[offset : 2 * len(sampled_values[feature_index]) : 2, None]
            for offset in (0, 1)
        )
        errors = np.maximum(n_below + 1 - target_ranks, target_ranks - n_at_or_below)
        edges[feature_index] = sampled_values[feature_index][errors.argmin(axis=0)]
        for edge_no in np.flatnonzero(
            errors.min(axis=0) > rank_error * training_set.n_rows
        ):
            cell = np.searchsorted(cumulative_counts, target_ranks[edge_no])
            rank_in_cell = (
                target_ranks[edge_no] - cumulative_counts[cell] + cell_counts[cell]
            )
            unresolved_targets.append(
                {
                    "position": feature_index,
                    "edge_no": edge_no,
                    "cell": cell,
                    "rank": rank_in_cell,
                }
            )
    for feature_index, edge_no, value in (
        _select_values_at_ranks(
            training_set.rows, sampled_values, unresolved_targets
        ).collect()
        if unresolved_targets
        else []
    ):
        edges[feature_index, edge_no] = value
    return edges + 0.0


def _select_values_at_ranks(
    df: DataFrame, sampled_values: list[np.ndarray], targets: list[dict]
) -> DataFrame:
    """Return the ``value`` at each target's ``rank`` within its ``cell``; there is at most one per feature and edge."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sorted_batches = (
            np.sort(as_transposed_matrix(batch["features"]))
            for batch in coalesce_batches(batches, _SORT_BUFFER_BYTES)
        )
        for feature_index, values in chain.from_iterable(
            map(enumerate, sorted_batches)
        ):
            cell_counts = count_per_cell(values, sampled_values[feature_index])
            is_target_cell = np.isin(
                np.arange(len(cell_counts)),
                [
                    target["cell"]
                    for target in targets
                    if target["position"] == feature_index
                ],
            )
            distinct_values, counts = np.unique(
                values[np.repeat(is_target_cell, cell_counts)], return_counts=True
            )
            cells = 2 * np.searchsorted(sampled_values[feature_index], distinct_values)
            yield {
                "position": feature_index,
                "cell": cells,
                "value": distinct_values,
                "n": counts,
            }

    targets_df = create_small_df(
        df.sparkSession, targets, "position int, cell int, edge_no int, rank bigint"
    )
    return (
        map_batches(df, count_values, "position int, cell int, value double, n bigint")
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY position, cell ORDER BY value ROWS UNBOUNDED PRECEDING) AS up_to",
        )
        .join(broadcast(targets_df), ["position", "cell"])
        .where("rank > up_to - n AND rank <= up_to")
        .select("position", "edge_no", "value")
    )
