"""Row numbers and running totals over data that is too large to sort in one task.

Rows are range-partitioned into roughly equal sizes, even if the leading sort columns are skewed. Each
range is sorted independently and then offset by the totals of the preceding ranges. The range
boundaries are literals in the query plan, so a retried task produces the same rows.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr, get

from spinney.functions.lookups import array_literal, with_bucket_index
from spinney.functions.numbers import sum_columns
from spinney.runtime import compute_task_count

RANGE_COLUMN = "range_no"

# One in this many rows is sampled to choose the range boundaries; results do not depend on the boundaries.
ROWS_PER_PROBE = 256
_MAX_PROBES = 1 << 19
_MAX_RANGES = 1 << 16
_ROWS_PER_RANGE = 500_000


class RangePartitioning:
    """Boundaries that split ``df``, ordered by ``columns``, into ranges of similar size."""

    def __init__(self, df: DataFrame, columns: Sequence[str]) -> None:
        self.columns = list(columns)
        self._key = columns[0] if len(columns) == 1 else f"struct({', '.join(columns)})"
        keys_df = df.selectExpr(f"{self._key} AS key")
        self._key_type = keys_df.schema["key"].dataType.simpleString()
        samples = (
            keys_df.sample(1 / ROWS_PER_PROBE, seed=0)
            .groupBy(expr(f"pmod(hash(key), {_MAX_PROBES})"))
            .agg(expr("min_by(key, xxhash64(key)) AS key"), expr("count(*) AS hits"))
            .orderBy("key")
            .limit(_MAX_PROBES)
            .selectExpr("to_json(array(key)) AS key", "hits")
            .collect()
        )
        self.estimated_rows = ROWS_PER_PROBE * sum(sample.hits for sample in samples)
        n_tasks = compute_task_count(
            df.sparkSession, self.estimated_rows / _ROWS_PER_RANGE
        )
        self.count = min(n_tasks, _MAX_RANGES, len(samples) + 1)
        boundary_indices = (
            range_no * len(samples) // self.count for range_no in range(1, self.count)
        )
        self._cuts = [json.loads(samples[index].key)[0] for index in boundary_indices]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``range_no`` column that is non-decreasing in sort order."""
        return with_bucket_index(
            df, RANGE_COLUMN, self._key, self._cuts, self._key_type
        )

    def in_cut_groups(self, bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose leading columns ``keys`` match a boundary of their range (at most two groups per range)."""
        matches_lower = " AND ".join(
            f"get(_cuts, {RANGE_COLUMN} - 1).{key} = {key}" for key in keys
        )
        matches_upper = " AND ".join(
            f"get(_cuts, {RANGE_COLUMN}).{key} = {key}" for key in keys
        )
        return bucketed_df.withColumn(
            "_cuts", array_literal(self._cuts, self._key_type)
        ).where(f"{matches_lower} OR {matches_upper}")


class RowNumbering:
    """Consecutive zero-based row numbers for rows that are unique on the columns of ``partitioning``.

    ``sizes`` maps each non-empty range to its row count.
    """

    def __init__(
        self, partitioning: RangePartitioning, sizes: Mapping[int, int]
    ) -> None:
        self._ranges = partitioning
        self._starts = [
            0,
            *accumulate(
                sizes.get(range_no, 0) for range_no in range(partitioning.count)
            ),
        ]
        self.n_rows = self._starts[-1]

    def apply(self, df: DataFrame, name: str, *intervals: range) -> DataFrame:
        """Add the row number as column ``name`` to any projection of the numbered rows.

        If ``intervals`` are given, return only the rows numbered within them and shuffle only their ranges.
        """
        bucketed_df = self._ranges.assign(df)
        if intervals:
            bucketed_df = bucketed_df.where(
                _build_range_predicate(RANGE_COLUMN, map(self._ranges_of, intervals))
            )
        local_index_expr = f"row_number() OVER (PARTITION BY {RANGE_COLUMN} ORDER BY {', '.join(self._ranges.columns)}) - 1"
        position = get(array_literal(self._starts, "bigint"), RANGE_COLUMN) + expr(
            local_index_expr
        )
        numbered_df = (
            bucketed_df.repartitionById(self._ranges.count, RANGE_COLUMN)
            .withColumn(name, position)
            .drop(RANGE_COLUMN)
        )
        return (
            numbered_df.where(_build_range_predicate(name, intervals))
            if intervals
            else numbered_df
        )

    def values_at(self, df: DataFrame, positions: Iterable[int]) -> dict[int, Row]:
        """Collect the sort column values at the given positions, skipping any that are out of bounds."""
        intervals = (range(position, position + 1) for position in positions)
        matched_df = self.apply(
            df.select(*self._ranges.columns), "position", *intervals
        )
        return {row.position: row for row in matched_df.collect()}

    def _ranges_of(self, interval: range) -> range:
        return range(
            bisect_right(self._starts, interval.start) - 1,
            bisect_left(self._starts, interval.stop),
        )


def _build_range_predicate(name: str, intervals: Iterable[range]) -> str:
    return " OR ".join(
        f"{name} >= {interval.start} AND {name} < {interval.stop}"
        for interval in intervals
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    counts: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``running_<count>`` and ``total_<count>`` within each group of ``keys``, plus ``range_no``.

    Running totals include the current row. Rows must be unique on ``keys`` and ``order_cols`` combined,
    and keys must not be null. A large group spans many ranges, and each range is one partition of the
    result. ``df`` is read three times, so checkpoint it if it is expensive to compute.
    """
    direction = "DESC" if descending else "ASC"
    keys_sql = ", ".join(keys)
    partitioning = RangePartitioning(df, [*keys, *order_cols])
    bucketed_df = partitioning.assign(df)

    # Only groups that span a range boundary need offsets, so at most 2 * _MAX_RANGES rows are broadcast.
    preceding_window = f"PARTITION BY {keys_sql} ORDER BY {RANGE_COLUMN} {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        partitioning.in_cut_groups(bucketed_df, keys)
        .groupBy(*keys, RANGE_COLUMN)
        .agg(*sum_columns(*counts))
        .selectExpr(
            *keys,
            RANGE_COLUMN,
            *(
                f"sum({count_col}) OVER ({preceding_window}) AS _before_{count_col}"
                for count_col in counts
            ),
            *(
                f"sum({count_col}) OVER (PARTITION BY {keys_sql}) AS _all_{count_col}"
                for count_col in counts
            ),
        )
    )
    window_spec = f"PARTITION BY {keys_sql}, {RANGE_COLUMN} ORDER BY {', '.join(f'{name} {direction}' for name in order_cols)}"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return (
        bucketed_df.repartitionById(partitioning.count, RANGE_COLUMN)
        .join(broadcast(offsets_df), [*keys, RANGE_COLUMN], "left")
        .selectExpr(
            *bucketed_df.columns,
            *(
                f"coalesce(_before_{count_col}, 0) + sum({count_col}) {running_window} AS running_{count_col}"
                for count_col in counts
            ),
            *(
                f"coalesce(_all_{count_col}, sum({count_col}) {full_window}) AS total_{count_col}"
                for count_col in counts
            ),
        )
    )
