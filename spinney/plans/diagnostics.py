"""Node, member, vote and feature diagnostics for stored ensembles, computed on the test set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spinney.operators.metrics import evaluate_few_scores
from spinney.operators.stored_trees import (
    NODE_KEY,
    TREE_KEY,
    filter_rooted_trees,
    compute_split_gains,
    count_terminal_rows,
    with_visit_counts,
)
from spinney.operators.votes import (
    count_pairwise_outcomes,
    count_prefix_votes,
    select_members_greedily,
)
from spinney.sources.labelled import read_test_rows
from spinney.sources.model_store import load_ensembles

_QUALITY_EXPRS = ("n_rows AS n_test", "accuracy", "auc")


def _compute_node_visits(spark: SparkSession, folder: str) -> DataFrame:
    ensembles = load_ensembles(spark, folder)
    return with_visit_counts(
        filter_rooted_trees(ensembles.models),
        count_terminal_rows(ensembles, read_test_rows(spark, folder)),
    )


def node_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the test rows that reach and stop at each node, to find unused branches and inaccurate leaves."""
    return _compute_node_visits(spark, sf_dir).selectExpr(
        *NODE_KEY,
        "n_rows",
        "n_positive",
        "n_stopped",
        "try_divide(n_positive, n_rows) AS positive_share",
    )


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feature importance per ensemble from the decrease in Gini impurity on the test set."""
    return (
        compute_split_gains(_compute_node_visits(spark, sf_dir))
        .groupBy("ensemble_id", "feature")
        .agg(expr("count(*) AS n_splits"), expr("sum(gain) AS gain"))
        .selectExpr(
            "*",
            "try_divide(gain, sum(gain) OVER (PARTITION BY ensemble_id)) AS importance",
        )
    )


def member_tree_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each stored tree individually, using the class counts at its leaves."""
    ensembles = load_ensembles(spark, sf_dir)
    counts = (
        ensembles.models.join(
            count_terminal_rows(ensembles, read_test_rows(spark, sf_dir)),
            NODE_KEY,
            "left",
        )
        .where("n_rows > 0 OR node_no = 1")
        .fillna(0, ["n_rows", "n_positive"])
        .groupBy(*TREE_KEY, expr("prob AS score"))
        .agg(
            expr("sum(n_positive) AS positives"),
            expr("sum(n_rows - n_positive) AS negatives"),
        )
    )
    return evaluate_few_scores(counts, TREE_KEY).selectExpr(*TREE_KEY, *_QUALITY_EXPRS)


def stored_prefix_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the vote of the first ``num_models`` trees of each stored ensemble, for every prefix length."""
    counts = count_prefix_votes(
        load_ensembles(spark, sf_dir), read_test_rows(spark, sf_dir)
    )
    prefix_key = ["ensemble_id", "num_models"]
    return evaluate_few_scores(counts, prefix_key).selectExpr(
        *prefix_key, *_QUALITY_EXPRS
    )


def vote_tie_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report tie counts, accuracy under each tie-breaking rule, and how often the vote and mean labels differ."""
    ensembles = load_ensembles(spark, sf_dir)
    tie_stats = (
        ensembles.scores(read_test_rows(spark, sf_dir), keep=["label"])
        .groupBy("ensemble_id")
        .agg(
            expr("count(*) AS n_test"),
            expr("count_if(2 * votes = n_models) AS n_tied"),
            expr("count_if(vote_label = label) / count(*) AS accuracy_tie_zero"),
            expr(
                "count_if(int(2 * votes >= n_models) = label) / count(*) AS accuracy_tie_one"
            ),
            expr("count_if(vote_label != mean_label) AS n_mean_differs"),
        )
    )
    valid_ensemble_ids = (
        ensembles.models.where("node_no = 1").select("ensemble_id").distinct()
    )
    return valid_ensemble_ids.join(tie_stats, "ensemble_id", "left").fillna(
        0, ["n_test", "n_tied", "n_mean_differs"]
    )


def member_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise disagreement between an ensemble's trees, a measure of the diversity bagging depends on."""
    counts = count_pairwise_outcomes(
        load_ensembles(spark, sf_dir), read_test_rows(spark, sf_dir)
    )
    return counts.selectExpr("*", "try_divide(n_differ, n_test) AS disagreement")


def greedy_member_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedily select up to ten trees per stored ensemble by majority-vote accuracy, to reduce scoring cost."""
    return select_members_greedily(
        load_ensembles(spark, sf_dir), read_test_rows(spark, sf_dir), max_steps=10
    )
