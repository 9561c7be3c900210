"""Decision tree and random forest baselines, evaluated on their own and against the bagged ensemble."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from spinney.designs import MEAN_PROBABILITY, Bagging, Design
from spinney.functions.arrow import create_small_df
from spinney.functions.records import Emit, format_record
from spinney.operators.baseline import (
    DECISION_TREE,
    RANDOM_FOREST,
    Baseline,
    baseline_scores,
    fit_baselines,
)
from spinney.operators.search import QUALITY_SCHEMA, SearchPlan, evaluate_scores
from spinney.plans.experiments import read_train_test
from spinney.runtime import run_concurrently
from spinney.sources.labelled import read_test_rows, read_train_rows
from spinney.sources.tables import get_train_test_paths


def evaluate_baselines(baselines: Sequence[Baseline], test_df: DataFrame) -> list[dict]:
    """Evaluate the baselines with the same metrics as the ensembles and return one flat row for each."""
    exploded_scores = posexplode(
        array(*(baseline.name for baseline in baselines))
    ).alias("position", "score")
    results = evaluate_scores(
        baseline_scores(baselines, test_df).select("label", exploded_scores),
        len(baselines),
        test_df,
    )
    return [
        {**baseline._asdict(), "model": baseline.name, **vars(metrics)}
        for baseline, metrics in zip(baselines, results, strict=True)
    ]


def run_baselines(
    spark: SparkSession, train_path: str, test_path: str, emit: Emit = print
) -> DataFrame:
    """Fit and evaluate both baselines, and emit a RESULT line with the training time of each."""
    train, test_df = read_train_test(spark, train_path, test_path)
    rows = evaluate_baselines(fit_baselines(train.rows, in_turn=True), test_df)
    for row in rows:
        metrics = {"accuracy": row["accuracy"], "auc": row["auc"]}
        emit(
            format_record(
                "RESULT",
                model=row["model"],
                trainSeconds=f"{row['train_seconds']:.2f}",
                **metrics,
            )
        )
    return create_small_df(
        spark, rows, f"model string, num_trees int, n_train bigint, {QUALITY_SCHEMA}"
    )


def baseline_tree_and_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate a depth-6 decision tree and a 40-tree random forest, both fitted on all training rows."""
    return run_baselines(spark, *get_train_test_paths(sf_dir))


def baseline_forest_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each test row's positive-class probability from the baseline decision tree and random forest."""
    scores = baseline_scores(
        fit_baselines(read_train_rows(spark, sf_dir)), read_test_rows(spark, sf_dir)
    )
    return scores.withColumnsRenamed(
        {DECISION_TREE: "tree_score", RANDOM_FOREST: "forest_score"}
    )


def baseline_vs_ensemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare a 40-tree bagged ensemble with both baselines, including each model's AUC gap to the random forest."""
    train, test_df = read_train_test(spark, *get_train_test_paths(sf_dir))
    plan = SearchPlan([Design(Bagging(40), aggregation=MEAN_PROBABILITY)])
    rows, (ensemble_metrics,) = run_concurrently(
        spark,
        lambda: evaluate_baselines(fit_baselines(train.rows), test_df),
        lambda: plan.run(train, test_df),
    )
    rows.append({"model": "BaggedTrees", **vars(ensemble_metrics)})
    forest_auc = next(row["auc"] for row in rows if row["model"] == RANDOM_FOREST)
    auc_gap = col("auc") - lit(forest_auc).cast("double")
    return create_small_df(spark, rows, f"model string, {QUALITY_SCHEMA}").withColumn(
        "auc_gap", auc_gap
    )
