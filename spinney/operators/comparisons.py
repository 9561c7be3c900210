"""Compare ensembles on the same rows, and compare the distributions of two tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit, when

from spinney.functions.arrow import (
    Columns,
    as_transposed_matrix,
    as_matrix,
    iter_feature_columns,
    group_batches,
    map_batches,
)
from spinney.functions.lookups import array_literal
from spinney.functions.numbers import sum_columns
from spinney.operators.joins import join_lookup
from spinney.operators.metrics import count_labels_by_score
from spinney.operators.ordering import with_running_totals
from spinney.runtime import checkpoint

# Each task accumulates sums for every pair of ensembles, which takes 100 MB at this limit.
MAX_COMPARED = 2048

_COUNT_BATCH_BYTES = 32 << 20
_PAIR_SUMS_SCHEMA = (
    "a int, b int, only_a_right bigint, only_b_right bigint, zeros double, ones double"
)


def compare_ensemble_pairs(scored_df: DataFrame, ensembles: DataFrame) -> DataFrame:
    """Compare all pairs of ``ensembles`` with DeLong's method, using their ``score`` per ``row_id`` and ``label``.

    A row's *placement value* is the fraction of the opposite class it is correctly ranked against, and
    the AUC is the mean placement of either class. Placements are centred on that mean before they are
    compared, so the variance of a small AUC difference is not lost to rounding.
    """
    ids = sorted(
        row.ensemble_id
        for row in ensembles.select("ensemble_id").take(MAX_COMPARED + 1)
    )
    if len(ids) > MAX_COMPARED:
        raise ValueError(
            f"at most {MAX_COMPARED} ensembles can be compared with each other"
        )
    scored_df = checkpoint(scored_df.select("ensemble_id", "row_id", "label", "score"))
    placements_df = _compute_placements(scored_df)
    totals = (
        placements_df.groupBy("ensemble_id", "total_negatives", "total_positives")
        .agg(
            expr(
                "sum(CAST(positives AS decimal(18, 0)) * CAST(half_wins[1] AS decimal(19, 0))) AS half_wins"
            )
        )
        .collect()
    )
    n_neg, n_pos = totals[0][1:3] if totals else (0, 0)
    aucs = [
        int(row.half_wins) / max(1, 2 * n_neg * n_pos) for row in sorted(totals)
    ] or [0.0] * len(ids)

    join_key_expr = "struct(ensemble_id, score) AS scored"
    outcome_expr = "struct(ensemble_id, (score >= 0.5D) = (label = 1) AS right, half_wins[label] AS half_wins)"
    outcomes_df = (
        join_lookup(
            scored_df.selectExpr("*", join_key_expr),
            placements_df.selectExpr(join_key_expr, "half_wins"),
            "scored",
            salt_by="row_id",
        )
        .groupBy("row_id", "label")
        .agg(expr(f"sort_array(collect_list({outcome_expr})) AS answers"))
        .select("label", "answers.right", "answers.half_wins")
    )
    pair_sums_df = map_batches(
        outcomes_df,
        partial(_compute_pair_sums, np.array(aucs), np.array([n_pos, n_neg])),
        _PAIR_SUMS_SCHEMA,
    )
    left_indices_df = scored_df.sparkSession.range(len(ids) - 1).selectExpr(
        "int(id) AS a"
    )
    all_pairs_df = left_indices_df.selectExpr(
        "a", f"explode(sequence(a + 1, {len(ids) - 1}))", "0L", "0L", "0D", "0D"
    )
    id_array = array_literal(ids, "bigint")
    auc_array = array_literal(aucs, "double")
    variance_expr = f"try_divide(ones, {n_pos * (n_pos - 1)}D) + try_divide(zeros, {n_neg * (n_neg - 1)}D)"
    return (
        pair_sums_df.union(all_pairs_df)
        .groupBy("a", "b")
        .agg(*sum_columns("only_a_right", "only_b_right", "zeros", "ones"))
        .select(
            get(id_array, "a").alias("ensemble_a"),
            get(id_array, "b").alias("ensemble_b"),
            lit(n_neg + n_pos).cast("bigint").alias("n_test"),
            "only_a_right",
            "only_b_right",
            when(
                lit(n_neg * n_pos > 0), get(auc_array, "a") - get(auc_array, "b")
            ).alias("auc_gap"),
            expr(f"sqrt({variance_expr}) AS std_error"),
        )
    )


def _compute_placements(scored_df: DataFrame) -> DataFrame:
    """Compute ``half_wins`` per ensemble, score and label: 2 per correctly ranked opposite-class row, 1 per tie."""
    counts_df = checkpoint(count_labels_by_score(scored_df, ["ensemble_id"]))
    running_totals_df = with_running_totals(
        counts_df, ["ensemble_id"], ["score"], ["positives", "negatives"]
    )
    half_wins_expr = "array(2 * (total_positives - running_positives) + positives, 2 * running_negatives - negatives)"
    return checkpoint(
        running_totals_df.selectExpr("*", f"{half_wins_expr} AS half_wins")
    )


def _compute_pair_sums(
    aucs: np.ndarray, n_others: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Aggregate a partition into one row per ensemble pair.

    Counts the rows that only one of the two classifies correctly, and sums the squared differences
    of their centred placements for each class.
    """
    discordant = np.zeros((len(aucs), len(aucs)))
    squared_diffs = np.zeros((2, len(aucs), len(aucs)))
    for batch in batches:
        labels = batch["label"].to_numpy()
        correct = as_matrix(batch["right"]).astype(float)
        discordant += correct.T @ (1 - correct)
        centred = (
            as_transposed_matrix(batch["half_wins"])
            / np.maximum(1, 2 * n_others[labels])
            - aucs[:, None]
        )
        for i, placements in enumerate(centred):
            squared_diffs[:, i, i:] += (
                np.array([1 - labels, labels]) @ ((centred[i:] - placements) ** 2).T
            )
    a, b = np.triu_indices(len(aucs), 1)
    neg_sums, pos_sums = squared_diffs[:, a, b]
    yield {
        "a": a,
        "b": b,
        "only_a_right": discordant[a, b],
        "only_b_right": discordant[b, a],
        "zeros": neg_sums,
        "ones": pos_sums,
    }


def compute_ks_distances(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between two labelled datasets for each ``position``.

    Position 0 is the label, followed by the features. Returns ``n_train``, ``n_test``, the ``distance`` and
    ``at_value``, the lowest value that attains it. CDF differences are compared as exact integers.
    The result is empty if both inputs are empty.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_group in group_batches(batches, _COUNT_BATCH_BYTES):
            labels = np.concatenate(
                [batch["label"].to_numpy() for batch in batch_group]
            )
            for position, values in enumerate(
                chain([labels], iter_feature_columns(batch_group))
            ):
                distinct_values, counts = np.unique(values + 0.0, return_counts=True)
                yield {"position": position, "value": distinct_values, "n": counts}
            batch_group.clear()

    schema = "position int, value double, n bigint"
    train_counts_df, test_counts_df = (
        map_batches(df.drop("row_id"), count_values, schema) for df in (train, test)
    )
    counts_df = train_counts_df.selectExpr("*", "0L AS m").union(
        test_counts_df.selectExpr("position", "value", "0L", "n")
    )
    totals_df = checkpoint(
        counts_df.groupBy("position", "value").agg(*sum_columns("n", "m"))
    )
    decimal_casts = {
        name: f"CAST({name} AS decimal(18, 0))"
        for name in ("running_n", "running_m", "total_n", "total_m")
    }
    cdf_diff_expr = "abs({running_n} * {total_m} - {running_m} * {total_n})".format(
        **decimal_casts
    )
    return (
        with_running_totals(totals_df, ["position"], ["value"], ["n", "m"])
        .groupBy("position", expr("total_n AS n_train"), expr("total_m AS n_test"))
        .agg(expr(f"min(struct(-{cdf_diff_expr} AS lead, value)) AS widest"))
        .withColumn(
            "distance",
            expr("try_divide(double(-widest.lead), double(n_train) * n_test)"),
        )
        .selectExpr(
            "* EXCEPT (widest)", "nvl2(distance, widest.value, NULL) AS at_value"
        )
    )
