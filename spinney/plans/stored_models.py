"""Scoring, evaluation and maintenance jobs for stored ensembles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spinney.designs import AGGREGATIONS, MAJORITY_VOTE
from spinney.operators.comparisons import compare_ensemble_pairs
from spinney.operators.joins import join_lookup
from spinney.operators.metrics import evaluate
from spinney.operators.scoring import Ensembles
from spinney.operators.stored_trees import (
    NODE_KEY,
    dealt_stop_counts,
    audit_trees,
    build_tree_records,
    with_visit_counts,
)
from spinney.operators.training_set import TrainingSet
from spinney.runtime import checkpoint, make_scratch_path
from spinney.sources.files import require_safe_outputs, write_parquet
from spinney.sources.labelled import (
    select_labelled_rows,
    read_test_rows,
    require_columns,
    select_scorable_rows,
    with_row_ids,
)
from spinney.sources.model_store import load_ensembles, get_model_paths
from spinney.sources.tables import feature_names, read_table, table_path

_ROW_COLUMNS = ["row_id", "label"]


def run_scoring(
    spark: SparkSession, model_folder: str, rows_path: str, scores_path: str
) -> DataFrame:
    """Write each stored ensemble's majority-vote and mean-probability scores for every row with finite features.

    Labels are not required. If ``row_id`` is missing, rows are numbered by file name and position in the file.
    """
    require_safe_outputs(
        spark, [*get_model_paths(model_folder), rows_path], [scores_path]
    )
    scorable_df = select_scorable_rows(
        with_row_ids(require_columns(spark.read.parquet(rows_path), feature_names()))
    )
    return write_parquet(
        load_ensembles(spark, model_folder).scores(scorable_df, keep=["row_id"]),
        scores_path,
    )


def run_export(spark: SparkSession, model_folder: str, export_path: str) -> DataFrame:
    """Write one compact record per tree, partitioned by ensemble, overwriting any previous export."""
    require_safe_outputs(spark, get_model_paths(model_folder), [export_path])
    return write_parquet(
        build_tree_records(read_table(spark, model_folder, "tree_nodes")),
        export_path,
        ["ensemble_id"],
    )


def run_refit(
    spark: SparkSession, model_folder: str, train_path: str, refitted_folder: str
) -> DataFrame:
    """Write a copy of the trees with probabilities refitted on new training rows and splits unchanged.

    Rows are assigned round-robin to the trees of each ensemble. Unvisited nodes keep their
    probabilities, so refitting on the same rows is idempotent.
    """
    output_path = table_path(refitted_folder, "tree_nodes")
    require_safe_outputs(
        spark, [*get_model_paths(model_folder), train_path], [output_path]
    )
    ensembles = load_ensembles(spark, model_folder)
    terminal_counts = dealt_stop_counts(ensembles, TrainingSet.read(spark, train_path))
    refitted_prob = expr("coalesce(try_divide(n_positive, n_rows), prob)")
    return write_parquet(
        with_visit_counts(ensembles.models, terminal_counts)
        .withColumn("prob", refitted_prob)
        .drop("n_stopped"),
        output_path,
    )


def ensemble_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each stored tree for scoring jobs as one record of arrays over its reachable nodes."""
    return run_export(spark, sf_dir, make_scratch_path(spark, "export"))


def leaf_probability_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training row counts and refitted probability for every stored node."""
    refitted_df = run_refit(
        spark,
        sf_dir,
        table_path(sf_dir, "train_rows"),
        make_scratch_path(spark, "refitted"),
    )
    return refitted_df.select(*NODE_KEY, "n_rows", "n_positive", "prob")


def stored_ensemble_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each listed ensemble has all its trees, has no malformed splits and is within its size limits."""
    tree_stats_df = (
        audit_trees(read_table(spark, sf_dir, "tree_nodes"))
        .groupBy("ensemble_id")
        .agg(
            expr("int(count(*)) AS n_trees"),
            expr("sum(n_nodes) AS n_nodes"),
            expr("int(count_if(NOT has_root)) AS n_rootless"),
            expr("sum(n_broken) AS n_broken"),
            expr("int(max(n_leaves)) AS most_leaves"),
            expr("max(depth) AS depth"),
        )
    )
    count_columns = ["n_trees", "n_nodes", "n_rootless", "n_broken", "most_leaves"]
    return (
        read_table(spark, sf_dir, "ensembles")
        .join(tree_stats_df, "ensemble_id", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "ensemble_id",
            *count_columns,
            "depth",
            """n_nodes > 0 AND n_trees = num_models AND n_rootless = 0 AND n_broken = 0
               AND depth <= max_depth AND most_leaves <= max_nodes AS is_sound""",
        )
    )


def tree_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-tree probabilities for every stored ensemble and test row."""
    return load_ensembles(spark, sf_dir).probabilities(
        read_test_rows(spark, sf_dir), keep=_ROW_COLUMNS
    )


def majority_vote_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every test row by each stored ensemble's majority vote; a tie predicts class 0."""
    scores_df = load_ensembles(spark, sf_dir).scores(
        read_test_rows(spark, sf_dir), keep=_ROW_COLUMNS
    )
    return scores_df.selectExpr(
        "ensemble_id",
        *_ROW_COLUMNS,
        "votes",
        "vote_score AS score",
        "vote_label AS predicted_label",
    )


def mean_probability_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every test row by each stored ensemble's mean probability; exactly 0.5 predicts class 1."""
    scores_df = load_ensembles(spark, sf_dir).scores(
        read_test_rows(spark, sf_dir), keep=_ROW_COLUMNS
    )
    return scores_df.selectExpr(
        "ensemble_id",
        *_ROW_COLUMNS,
        "mean_score AS score",
        "mean_label AS predicted_label",
    )


def read_usable_ensembles(spark: SparkSession, model_folder: str) -> DataFrame:
    """Return ``ensemble_id``, ``aggregation`` and ``n_trees`` for listed ensembles with a tree and a known aggregation."""
    roots_df = read_table(spark, model_folder, "tree_nodes").where("node_no = 1")
    return checkpoint(
        read_table(spark, model_folder, "ensembles")
        .selectExpr(
            "ensemble_id", f"coalesce(aggregation, '{MAJORITY_VOTE}') AS aggregation"
        )
        .where(col("aggregation").isin(*AGGREGATIONS))
        .join(
            roots_df.groupBy("ensemble_id").agg(expr("int(count(*)) AS n_trees")),
            "ensemble_id",
        )
    )


def predictions(
    ensembles_df: DataFrame, model_folder: str, rows_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return ``score`` and ``predicted_label`` for each row and usable ensemble, using that ensemble's aggregation."""
    nodes_df = read_table(rows_df.sparkSession, model_folder, "tree_nodes").join(
        ensembles_df, "ensemble_id", "left_semi"
    )
    scores_df = Ensembles.of_nodes(nodes_df).scores(rows_df, keep=["row_id", *keep])
    is_majority_vote = f"aggregation = '{MAJORITY_VOTE}'"
    return join_lookup(
        scores_df, ensembles_df, "ensemble_id", salt_by="row_id"
    ).selectExpr(
        "ensemble_id",
        "row_id",
        *keep,
        f"IF({is_majority_vote}, vote_score, mean_score) AS score",
        f"IF({is_majority_vote}, vote_label, mean_label) AS predicted_label",
    )


def classify_table(table: DataFrame, model_folder: str) -> DataFrame:
    """Return `predictions` for the usable rows of ``table``; only ``label`` and the feature columns are required."""
    require_columns(table, ["label", *feature_names()])
    labelled_df = select_labelled_rows(with_row_ids(table))
    ensembles_df = read_usable_ensembles(table.sparkSession, model_folder)
    return predictions(
        ensembles_df, model_folder, labelled_df, ["label", "features"]
    ).drop("row_id")


def run_classification(
    spark: SparkSession, model_folder: str, rows_path: str, output_path: str
) -> DataFrame:
    """Write every labelled row with each stored ensemble's score and predicted class; ``row_id`` is not required."""
    require_safe_outputs(
        spark, [*get_model_paths(model_folder), rows_path], [output_path]
    )
    return write_parquet(
        classify_table(spark.read.parquet(rows_path), model_folder), output_path
    )


def stored_ensemble_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the accuracy and AUC of every usable stored ensemble, using its configured aggregation."""
    ensembles_df = read_usable_ensembles(spark, sf_dir)
    predictions_df = predictions(
        ensembles_df, sf_dir, read_test_rows(spark, sf_dir), ["label"]
    )
    return ensembles_df.join(
        evaluate(predictions_df, ["ensemble_id"]), "ensemble_id", "left"
    ).selectExpr(
        *ensembles_df.columns, "coalesce(n_rows, 0) AS n_test", "accuracy", "auc"
    )


def paired_ensemble_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare usable ensembles pairwise: test rows only one classifies correctly, and the AUC difference and its error."""
    ensembles_df = read_usable_ensembles(spark, sf_dir)
    return compare_ensemble_pairs(
        predictions(ensembles_df, sf_dir, read_test_rows(spark, sf_dir), ["label"]),
        ensembles_df,
    )
