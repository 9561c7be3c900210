"""Accuracy and ROC analysis for many evaluations at once.

A row is predicted positive if its score is at least 0.5. The AUC is the probability that a positive
row scores higher than a negative row, with ties counting half. It is derived from the *pair margin*
(the ``lead`` column): concordant pairs minus discordant pairs. Scores are range-partitioned and
sorted, and each contiguous segment is reduced to a partial aggregate of class counts and pair margin.
Only these partials are merged, so neither a frequent score nor a large group causes task skew.
Undefined metrics are null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spinney.functions.arrow import (
    Columns,
    get_ddl_fields,
    map_batches,
    coalesce_batches,
    find_run_starts,
    split_batches,
)
from spinney.functions.draws import poisson_series
from spinney.functions.numbers import sum_columns
from spinney.operators.ordering import with_running_totals
from spinney.runtime import checkpoint, compute_task_count

_CLASS_COUNT_COLUMNS = ("positives", "negatives")
_PART_BYTES = 4 << 20
# Sized so that the working arrays fit in the CPU cache.
_DRAWS_PER_BATCH = 125_000
_DRAWS_PER_TASK = 100_000_000
# Below this row count, pair counts fit in a 64-bit integer.
_BIGINT_SAFE_ROW_LIMIT = 1 << 31


def count_labels_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group of ``keys`` and ``score``."""
    count_exprs = expr("count_if(label = 1) AS positives"), expr(
        "count_if(label = 0) AS negatives"
    )
    return scored_df.groupBy(*keys, "score").agg(*count_exprs)


def evaluate(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `evaluate_counts` metrics from ``score`` and ``label`` rows, computing the input only once."""
    return evaluate_counts(count_labels_by_score(scored_df, keys), keys)


def evaluate_counts(
    counts: DataFrame, keys: Sequence[str], row_key: str | None = None
) -> DataFrame:
    """Compute exact metrics per group of ``keys`` from ``score``, ``positives`` and ``negatives``.

    Returns ``n_rows``, ``tp``, ``fp``, ``tn``, ``fn``, ``accuracy``, ``auc`` (``half_wins`` divided
    by ``half_pairs``), and the totals of all count columns. If a score can have many rows, pass a
    ``row_key`` that uniquely identifies them; duplicate rows are then dropped.
    """
    count_cols = [
        name for name in counts.columns if name not in (*keys, "score", row_key)
    ]

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, _PART_BYTES):
            score_starts = find_run_starts(batch, [*keys, "score"])
            # The first and last scores may span batch boundaries, so each gets its own partial aggregate.
            segment_starts = np.union1d(
                find_run_starts(batch, keys), [*score_starts[:2], score_starts[-1]]
            )
            columns = {name: batch[name].to_numpy() for name in count_cols}
            predicted_positive = batch["score"].fill_null(0).to_numpy() >= 0.5
            columns |= {
                "tp": columns["positives"] * predicted_positive,
                "fp": columns["negatives"] * predicted_positive,
            }
            counts_per_score = (
                np.add.reduceat(columns[name], score_starts)
                for name in _CLASS_COUNT_COLUMNS
            )
            yield {
                **{name: batch[name].take(segment_starts) for name in [*keys, "score"]},
                **{
                    name: np.add.reduceat(values, segment_starts)
                    for name, values in columns.items()
                },
                "lead": _compute_pair_margins(
                    *counts_per_score, np.searchsorted(score_starts, segment_starts)
                ).tolist(),
            }

    # Adding zero normalizes -0.0 to 0.0.
    counts = counts.withColumn("score", expr("score + 0D"))
    if row_key is None:
        partitioned_df = counts.repartitionByRange(*keys, "score")
    else:
        partitioned_df = (
            counts.repartitionByRange(*keys, "score", row_key).distinct().drop(row_key)
        )
    sum_cols = [*count_cols, "tp", "fp"]
    schema = [
        *get_ddl_fields(counts, [*keys, "score"]),
        *(f"{name} bigint" for name in sum_cols),
        "lead decimal(38, 0)",
    ]
    partials_df = map_batches(
        partitioned_df.sortWithinPartitions(*keys, "score"),
        compute_partials,
        ", ".join(schema),
    )
    return _compute_metrics_from_partials(partials_df, keys, sum_cols)


def evaluate_few_scores(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `evaluate_counts` metrics without its sort, for low-cardinality scores such as vote shares or bins."""
    confusion_exprs = (
        "IF(score >= 0.5D, positives, 0) AS tp",
        "IF(score >= 0.5D, negatives, 0) AS fp",
    )
    return _compute_metrics_from_partials(
        counts.selectExpr("*", *confusion_exprs, "0 AS lead"),
        keys,
        [*_CLASS_COUNT_COLUMNS, "tp", "fp"],
    )


def _compute_metrics_from_partials(
    parts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Merge partial aggregates into metrics, using exact decimals because pair counts overflow bigint at a few billion rows."""
    return _merge_partials(parts, keys, sum_cols, "DECIMAL(18, 0)").selectExpr(
        "*",
        "positives + negatives AS n_rows",
        "negatives - fp AS tn",
        "positives - tp AS fn",
        "try_divide(tp + negatives - fp, positives + negatives) AS accuracy",
    )


def _compute_pair_margins(
    positives: np.ndarray, negatives: np.ndarray, segment_starts: np.ndarray
) -> np.ndarray:
    """Compute each segment's pair margin from class counts whose last axis runs over ascending distinct scores."""
    if (positives + negatives).sum(axis=-1).max() >= _BIGINT_SAFE_ROW_LIMIT:
        positives = positives.astype(object)
        negatives = negatives.astype(object)

    def compute_margin_vs_lower_scores(
        pos_counts: np.ndarray, neg_counts: np.ndarray
    ) -> np.ndarray:
        return pos_counts * neg_counts.cumsum(axis=-1) - neg_counts * pos_counts.cumsum(
            axis=-1
        )

    def sum_by_segment(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, segment_starts, axis=-1)

    return sum_by_segment(
        compute_margin_vs_lower_scores(positives, negatives)
    ) - compute_margin_vs_lower_scores(
        sum_by_segment(positives), sum_by_segment(negatives)
    )


def _merge_partials(
    parts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], pair_count_type: str
) -> DataFrame:
    """Sum the pair margins within and between partials and derive the AUC, counting pairs as ``pair_count_type``.

    Partials with the same score are peers in the window frame, so their cross terms cancel.
    """

    def build_pair_count_expr(left: str, right: str) -> str:
        return f"CAST({left} AS {pair_count_type}) * CAST({right} AS {pair_count_type})"

    running_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY score)"
    concordant = build_pair_count_expr("positives", f"sum(negatives) {running_window}")
    discordant = build_pair_count_expr("negatives", f"sum(positives) {running_window}")
    total_pairs = build_pair_count_expr("positives", "negatives")
    return (
        parts.withColumn("lead", expr(f"lead + {concordant} - {discordant}"))
        .groupBy(*keys)
        .agg(*sum_columns("lead", *sum_cols))
        .selectExpr(
            "* EXCEPT (lead)",
            f"lead + {total_pairs} AS half_wins",
            f"2 * {total_pairs} AS half_pairs",
        )
        .selectExpr("*", "try_divide(double(half_wins), double(half_pairs)) AS auc")
    )


def compute_roc_curve(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score, numbered in descending score order, with the score as ``threshold``."""
    points_df = checkpoint(
        counts.select(*keys, "score", "positives", "negatives")
    ).selectExpr("*", "1L AS points")
    return with_running_totals(
        points_df,
        keys,
        ["score"],
        ["points", "positives", "negatives"],
        descending=True,
    ).selectExpr(
        *keys,
        "running_points AS point_no",
        "score AS threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "try_divide(running_positives, total_positives) AS tpr",
        "try_divide(running_negatives, total_negatives) AS fpr",
        "(running_positives + total_negatives - running_negatives) / (total_positives + total_negatives) AS accuracy",
        "positives",
        "negatives",
        "total_positives",
        "total_negatives",
    )


def downsample_roc_curve(
    counts: DataFrame, keys: Sequence[str], max_points: int = 1000
) -> DataFrame:
    """Return ``fpr`` and ``tpr`` arrays of at most ``max_points``, and their AUC, for each group with both classes.

    Points are spaced evenly along the curve rather than by score, so the AUC is within about
    2 / ``max_points`` of the exact value regardless of the score distribution.
    """

    def build_bucket_expr(tp: str, fp: str) -> str:
        return f"floor((({tp}) / total_positives + ({fp}) / total_negatives) * {max_points} / 2)"

    has_both_classes = "total_positives > 0 AND total_negatives > 0"
    starts_new_bucket = f"{build_bucket_expr('tp', 'fp')} > {build_bucket_expr('tp - positives', 'fp - negatives')}"
    curve_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY point_no)"
    return (
        compute_roc_curve(counts, keys)
        .where(f"IF({has_both_classes}, {starts_new_bucket}, false)")
        .selectExpr(
            "*",
            f"(fpr - lag(fpr, 1, 0) {curve_window}) * (tpr + lag(tpr, 1, 0) {curve_window}) / 2 AS area",
        )
        .groupBy(
            *keys,
            expr("total_positives AS n_positive"),
            expr("total_negatives AS n_negative"),
        )
        .agg(
            # Both rates are non-decreasing along the curve, so they can be sorted independently.
            expr("sort_array(collect_list(fpr)) AS fpr"),
            expr("sort_array(collect_list(tpr)) AS tpr"),
            expr("sum(area) AS auc"),
        )
    )


def bootstrap_auc(
    counts: DataFrame, keys: Sequence[str], n_resamples: int = 100, seed: int = 42
) -> DataFrame:
    """Compute ``auc`` and its Poisson(1) bootstrap ``std_error`` for each group with both classes.

    ``counts`` has one row per score. The n rows that share a score and label get a single Poisson(n)
    weight, so rows are never replicated: each segment of scores is aggregated for all resamples at once.
    """

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, math.ceil(_DRAWS_PER_BATCH / n_resamples)):
            resampled_counts = {}
            for name in _CLASS_COUNT_COLUMNS:
                # Resample 0 holds the original counts.
                class_counts = batch[name].to_numpy()
                seeds = batch[f"{name}_seed"].to_numpy()
                resampled_counts[name] = np.vstack(
                    [class_counts, poisson_series(class_counts, seeds, n_resamples).T]
                )
            segment_starts = find_run_starts(batch, keys)
            yield {
                **{
                    name: batch[name].take(np.tile(segment_starts, n_resamples + 1))
                    for name in [*keys, "score"]
                },
                **{
                    name: np.add.reduceat(weights, segment_starts, axis=1).ravel()
                    for name, weights in resampled_counts.items()
                },
                "resample": np.repeat(np.arange(n_resamples + 1), len(segment_starts)),
                "lead": _compute_pair_margins(
                    *resampled_counts.values(), segment_starts
                )
                .astype(float)
                .ravel(),
            }

    counts = checkpoint(counts)
    n_tasks = compute_task_count(
        counts.sparkSession, counts.count() * n_resamples / _DRAWS_PER_TASK
    )
    seed_exprs = (
        f"xxhash64({seed}L, {', '.join(keys)}, score, '{name}') AS {name}_seed"
        for name in _CLASS_COUNT_COLUMNS
    )
    sorted_df = counts.repartitionByRange(n_tasks, *keys, "score").sortWithinPartitions(
        *keys, "score"
    )
    schema = [
        *get_ddl_fields(counts, [*keys, "score", *_CLASS_COUNT_COLUMNS]),
        "resample int",
        "lead double",
    ]
    partials_df = map_batches(
        sorted_df.selectExpr("*", *seed_exprs), compute_partials, ", ".join(schema)
    )
    resample_window = f"PARTITION BY {', '.join(keys)} ORDER BY resample DESC"
    return (
        _merge_partials(
            partials_df, [*keys, "resample"], _CLASS_COUNT_COLUMNS, "DOUBLE"
        )
        # Aggregate each group's resamples in a fixed order so the floating-point result is deterministic.
        .selectExpr(
            "*",
            f"stddev(IF(resample > 0, auc, NULL)) OVER ({resample_window}) AS std_error",
        )
        .where("resample = 0 AND auc IS NOT NULL")
        .selectExpr(
            *keys,
            "positives AS n_positive",
            "negatives AS n_negative",
            "auc",
            "std_error",
        )
    )
