"""Ensemble vote analysis: prefix vote counts, pairwise disagreement and greedy member selection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spinney.functions.arrow import Columns, as_binary_array
from spinney.functions.chunks import BagBlock
from spinney.functions.numbers import sum_columns
from spinney.operators.packing import PackedBags, PackingStats, deal_by_column
from spinney.operators.passes import State, FitStep
from spinney.operators.scoring import Ensembles
from spinney.operators.stored_trees import members

_SELECTION_STATE_SCHEMA = "chosen array<int>, n_correct array<bigint>, done boolean"
_STEP_SCHEMA = "ensemble_id bigint, step int, position int, n_correct bigint"


def count_prefix_votes(ensembles: Ensembles, test_df: DataFrame) -> DataFrame:
    """Count ``positives`` and ``negatives`` by ``score``, the vote share of the first ``num_models`` trees."""

    def count_batch(
        model_nos: np.ndarray, probs: np.ndarray, batch: pa.RecordBatch
    ) -> Columns:
        labels = batch["label"].to_numpy()
        cumulative_votes = (probs >= 0.5).cumsum(axis=0)
        histograms = [np.bincount(2 * votes + labels) for votes in cumulative_votes]
        nonzero_bins = [np.flatnonzero(histogram) for histogram in histograms]
        votes, label = np.divmod(np.concatenate(nonzero_bins), 2)
        return {
            "num_models": np.repeat(
                np.arange(1, len(nonzero_bins) + 1),
                [len(bins) for bins in nonzero_bins],
            ),
            "votes": votes,
            "label": label,
            "n": np.concatenate(
                [histogram[bins] for histogram, bins in zip(histograms, nonzero_bins)]
            ),
        }

    zero_counts = members(ensembles.models).selectExpr(
        "ensemble_id",
        "position + 1 AS num_models",
        "0 AS votes",
        "0 AS label",
        "0L AS n",
    )
    return (
        ensembles.combined(
            test_df, count_batch, "num_models int, votes int, label int, n bigint"
        )
        .unionByName(zero_counts)
        .groupBy("ensemble_id", "num_models", expr("votes / num_models AS score"))
        .agg(
            expr("sum(n * label) AS positives"),
            expr("sum(n * (1 - label)) AS negatives"),
        )
    )


def count_pairwise_outcomes(ensembles: Ensembles, test_df: DataFrame) -> DataFrame:
    """Compute ``n_test``, ``n_differ`` and ``n_both_wrong`` for each pair of trees in an ensemble.

    Each batch multiplies its error matrix by its transpose, which avoids self-joining or exploding
    the rows. Two binary votes differ if and only if exactly one of them is wrong.
    """

    def count_batch(
        model_nos: np.ndarray, probs: np.ndarray, batch: pa.RecordBatch
    ) -> Columns:
        errors = ((probs >= 0.5) != batch["label"].to_numpy()).astype(float)
        joint_errors = errors @ errors.T
        a, b = np.triu_indices(len(joint_errors), 1)
        return {
            "model_a": model_nos[a],
            "model_b": model_nos[b],
            "n_test": len(batch),
            "n_differ": joint_errors[a, a]
            + joint_errors[b, b]
            - 2 * joint_errors[a, b],
            "n_both_wrong": joint_errors[a, b],
        }

    count_cols = ("n_test", "n_differ", "n_both_wrong")
    if test_df.isEmpty():
        trees = (
            members(ensembles.models)
            .groupBy("ensemble_id")
            .agg(expr("collect_list(model_no) AS trees"))
        )
        return trees.selectExpr("*", "explode(trees) AS model_a").selectExpr(
            "ensemble_id",
            "model_a",
            "explode(filter(trees, tree -> tree > model_a)) AS model_b",
            *(f"0L AS {name}" for name in count_cols),
        )
    schema = (
        "model_a int, model_b int, n_test bigint, n_differ bigint, n_both_wrong bigint"
    )
    return (
        ensembles.combined(test_df, count_batch, schema, summed=count_cols)
        .groupBy("ensemble_id", "model_a", "model_b")
        .agg(*sum_columns(*count_cols))
    )


def select_members_greedily(
    ensembles: Ensembles, test_df: DataFrame, max_steps: int
) -> DataFrame:
    """Return, per ensemble and ``step``, the ``model_no`` whose addition maximizes the selected trees' accuracy.

    The rows are scored once and the votes are packed in the same format as a bag. Each step is one
    pass over the packed votes that counts the correct predictions with each candidate tree added.
    """
    trees = members(ensembles.models)
    n_rows = test_df.count()
    sizes = trees.selectExpr("count_if(position = 0)", "coalesce(max(position), 0) + 1")
    n_ensembles, max_members = sizes.collect()[0]
    if n_rows == 0:
        return trees.where(f"position < {max_steps}").selectExpr(
            "ensemble_id", "position + 1 AS step", "model_no", "0L AS n_correct"
        )
    initial_state = {"chosen": [], "n_correct": [], "done": False}

    def encode_votes(
        model_nos: np.ndarray, probs: np.ndarray, batch: pa.RecordBatch
    ) -> Columns:
        return {"features": as_binary_array((probs >= 0.5).T)}

    def add_best_candidate(state: State, n_correct: np.ndarray) -> State:
        n_correct[state["chosen"]] = -1
        chosen = [*state["chosen"], int(n_correct.argmax())]
        done = len(chosen) >= min(max_steps, len(n_correct))
        return {
            "chosen": chosen,
            "n_correct": [*state["n_correct"], int(n_correct.max())],
            "done": done,
        }

    def build_step_rows(state: State) -> Iterator[Columns]:
        steps = range(1, len(state["chosen"]) + 1)
        yield {
            "ensemble_id": state["bag"],
            "step": steps,
            "position": state["chosen"],
            "n_correct": state["n_correct"],
        }

    votes = ensembles.combined(
        test_df, encode_votes, "features binary", keep=["label"]
    ).selectExpr("*", "ensemble_id AS bag", f"{n_rows}L AS bag_rows")
    packing_stats = PackingStats(
        np.uint8, max_members, n_ensembles, n_rows * n_ensembles, n_rows
    )
    packed = PackedBags.pack(votes, deal_by_column, packing_stats)
    steps = packed.iterate(
        initial_state,
        FitStep(
            _SELECTION_STATE_SCHEMA, _count_correct_per_candidate, add_best_candidate
        ),
        build_step_rows,
        _STEP_SCHEMA,
    )
    return steps.join(trees, ["ensemble_id", "position"]).select(
        "ensemble_id", "step", "model_no", "n_correct"
    )


def _count_correct_per_candidate(state: State, block: BagBlock) -> np.ndarray:
    """Count the correct majority-vote predictions when each tree is added to the chosen set. Ties predict 1."""
    chosen_votes = block.columns[state["chosen"]].sum(axis=0, dtype=np.int64)
    n_members = len(state["chosen"]) + 1
    correct_if_0, correct_if_1 = (
        (2 * (chosen_votes + vote) >= n_members) == block.labels for vote in (0, 1)
    )
    n_gained = block.columns.compress(correct_if_1 > correct_if_0, axis=1).sum(
        axis=1, dtype=float
    )
    n_lost = block.columns.compress(correct_if_1 < correct_if_0, axis=1).sum(
        axis=1, dtype=float
    )
    return correct_if_0.sum() + n_gained - n_lost
