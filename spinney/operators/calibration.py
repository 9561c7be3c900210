"""Isotonic calibration: the non-decreasing mapping from score to probability that best fits the labels."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinney.functions.arrow import (
    Columns,
    get_ddl_fields,
    map_batches,
    coalesce_batches,
    find_run_starts,
)

_STEP_COLUMNS = ("min_score", "max_score", "n_rows", "n_positive")
_POOLED_BYTES = 16 << 20


def fit_isotonic_steps(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a step function per group from one row of ``positives`` and ``negatives`` per group and ``score``.

    Adjacent violators always end up in the same step, regardless of the surrounding points. Each score
    range is therefore pooled independently, and only the resulting steps are shuffled by group. A range
    of n rows yields at most about n ** (2 / 3) steps, since their positive rates are distinct fractions.
    """

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in coalesce_batches(batches, _POOLED_BYTES):
            steps = _pool_adjacent_violators(pa.concat_batches([*pending, batch]), keys)
            last_group_start = find_run_starts(steps, keys)[-1]
            pending = [steps[last_group_start:]]
            yield dict(zip(steps.column_names, steps[:last_group_start].columns))
        yield from (dict(zip(steps.column_names, steps.columns)) for steps in pending)

    points_df = counts_df.selectExpr(
        *keys, "score + 0D", "score + 0D", "positives + negatives", "positives"
    )
    points_df = points_df.toDF(*keys, *_STEP_COLUMNS)
    schema = ", ".join(get_ddl_fields(points_df, points_df.columns))
    sort_keys = [*keys, "min_score"]
    partial_steps_df = map_batches(
        points_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        pool_partition,
        schema,
    )
    return map_batches(
        partial_steps_df.repartition(*keys).sortWithinPartitions(*sort_keys),
        pool_partition,
        schema,
    ).selectExpr(
        *keys,
        f"bigint(row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY min_score)) AS step_no",
        *_STEP_COLUMNS,
        "n_positive / n_rows AS probability",
    )


def _pool_adjacent_violators(
    steps: pa.RecordBatch, keys: Sequence[str]
) -> pa.RecordBatch:
    """Pool adjacent violators within each group of sorted steps, comparing positive rates as exact fractions."""
    cum_rows, cum_positives = (
        np.append(0, steps[name].to_numpy().cumsum()).tolist()
        for name in _STEP_COLUMNS[2:]
    )
    starts = []
    for group_start, group_stop in pairwise(
        [*find_run_starts(steps, keys).tolist(), len(steps)]
    ):
        boundaries = [group_start]
        for end in range(group_start + 1, group_stop + 1):
            while len(boundaries) > 1:
                start, middle = boundaries[-2:]
                scaled_left_rate = (cum_positives[middle] - cum_positives[start]) * (
                    cum_rows[end] - cum_rows[middle]
                )
                if scaled_left_rate < (cum_positives[end] - cum_positives[middle]) * (
                    cum_rows[middle] - cum_rows[start]
                ):
                    break
                boundaries.pop()
            boundaries.append(end)
        starts += boundaries[:-1]
    pooled = {name: steps[name].take(starts) for name in [*keys, "min_score"]}
    pooled["max_score"] = steps["max_score"].take(
        np.array([*starts[1:], len(steps)]) - 1
    )
    pooled |= {
        name: np.add.reduceat(steps[name].to_numpy(), starts)
        for name in _STEP_COLUMNS[2:]
    }
    return pa.RecordBatch.from_pydict(pooled, steps.schema)
