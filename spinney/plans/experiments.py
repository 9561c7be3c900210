"""Standalone experiments that train an ensemble, score the test set and report metrics."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from spinney.designs import (
    AGGREGATIONS,
    MAJORITY_VOTE,
    MEAN_PROBABILITY,
    MEDIUM_TREE,
    SMALL_TREE,
    STUMP,
    Bagging,
    Design,
    build_design_grid,
)
from spinney.functions.arrow import create_small_df
from spinney.functions.records import Emit, format_record
from spinney.operators.learners import Learner
from spinney.operators.logistic import Ridge, fit_logistic
from spinney.operators.search import QUALITY_SCHEMA, SearchPlan, build_result_rows
from spinney.operators.training_set import TrainingSet
from spinney.operators.trees import fit_exact_trees, fit_trees, count_training_samples
from spinney.plans.ingest import (
    DEFAULT_TEST_SIZE,
    Size,
    a_tenth,
    resolve_size,
    run_conversion,
)
from spinney.plans.training import trained_totals
from spinney.runtime import run_concurrently, make_scratch_path
from spinney.sources.files import (
    exists,
    is_write_complete,
    compute_listing_digest,
    write_small_text,
)
from spinney.sources.labelled import read_labelled
from spinney.sources.tables import get_train_test_paths, table_path

# Aggregation names used in the output of `run_lever_comparison`.
_AGGREGATION_LABELS = {
    MAJORITY_VOTE: "majority-vote",
    MEAN_PROBABILITY: "mean-probability",
}


def read_train_test(
    spark: SparkSession, train_path: str, test_path: str
) -> tuple[TrainingSet, DataFrame]:
    """Read the valid training and test rows."""
    return TrainingSet.read(spark, train_path), read_labelled(spark, test_path)


def run_experiment(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    num_models: int = 10,
    emit: Emit = print,
    learner: Learner = fit_trees,
) -> DataFrame:
    """Train default trees on disjoint bags and evaluate their majority vote."""
    plan = SearchPlan([Design(Bagging(num_models))])
    train, test_df = read_train_test(spark, train_path, test_path)
    (row,) = build_result_rows(
        plan.designs, plan.run(train, test_df, learner), n_train=train.n_rows
    )
    emit(
        format_record(
            "RESULT",
            numModels=num_models,
            maxDepth=row["max_depth"],
            maxNodes=row["max_nodes"],
            nodeSize=row["node_size"],
            testCount=row["n_test"],
            accuracy=row["accuracy"],
            auc=row["auc"],
        )
    )
    return create_small_df(
        spark,
        [row],
        f"num_models int, max_depth int, max_nodes int, node_size int, n_train bigint, {QUALITY_SCHEMA}",
    )


def run_exact_experiment(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    num_models: int = 10,
    emit: Emit = print,
) -> DataFrame:
    """Train default trees with exact (unbinned) splits, report both aggregations, and return each test row's scores."""
    plan = SearchPlan(
        Design(Bagging(num_models), aggregation=aggregation)
        for aggregation in AGGREGATIONS
    )
    train, test_df = read_train_test(spark, train_path, test_path)
    ensemble = plan.fit(train, fit_exact_trees)
    for row in build_result_rows(plan.designs, plan.evaluate(ensemble, test_df)):
        metrics = {
            "testCount": row["n_test"],
            "accuracy": row["accuracy"],
            "auc": row["auc"],
        }
        emit(
            format_record(
                "RESULT",
                aggregation=row["aggregation"],
                numModels=num_models,
                **metrics,
            )
        )
    if not train.n_rows:
        return test_df.selectExpr(
            "row_id",
            "label",
            "double(NULL) AS vote_score",
            "double(NULL) AS mean_score",
        )
    return ensemble.scores(test_df, keep=["row_id", "label"]).select(
        "row_id", "label", "vote_score", "mean_score"
    )


def run_lever_comparison(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    num_models: int = 10,
    emit: Emit = print,
    learner: Learner = fit_trees,
) -> DataFrame:
    """Compare both sampling methods and both aggregations, then reconcile the fitted trees' training row counts."""
    plan = SearchPlan(build_design_grid(num_models))
    train, test_df = read_train_test(spark, train_path, test_path)
    train.prepare()
    metrics, checks = run_concurrently(
        spark,
        lambda: plan.run(train, test_df, learner),
        lambda: trained_totals(train, num_models, learner, STUMP),
    )
    rows = build_result_rows(plan.designs, metrics)
    for row in rows:
        row["sampling"] = (
            "disjoint"
            if row["fraction"] is None
            else f"sampled-fraction({row['fraction']})"
        )
        row["aggregation"] = _AGGREGATION_LABELS[row["aggregation"]]
        emit(
            format_record(
                "RESULT",
                sampling=row["sampling"],
                aggregation=row["aggregation"],
                numModels=num_models,
                testCount=row["n_test"],
                accuracy=row["accuracy"],
                auc=row["auc"],
            )
        )
    for check in checks:
        totals = {"total": check.total_trained, "expected": check.expected_total}
        emit(format_record("[levers]", sampling=check.sampling, **totals))
        check.require()
    return create_small_df(
        spark,
        rows,
        f"sampling string, aggregation string, num_models int, {QUALITY_SCHEMA}",
    )


def run_fraction_sweep(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    percents: Sequence[int] = (5, 10, 50, 100),
) -> DataFrame:
    """Train ten trees at each sampling percentage and report metrics alongside the total number of sampled rows."""
    plan = SearchPlan(
        Design(Bagging(10, percent / 100), MEDIUM_TREE, MEAN_PROBABILITY)
        for percent in percents
    )
    train, test_df = read_train_test(spark, train_path, test_path)
    ensembles = plan.fit(train).checkpointed()
    sample_counts = count_training_samples(ensembles)
    rows = build_result_rows(
        plan.designs, plan.evaluate(ensembles, test_df), n_train=train.n_rows
    )
    for row, percent, ensemble_id in zip(rows, percents, plan.ensemble_ids):
        row.update(fraction_pct=percent, total_trained=sample_counts[ensemble_id][0])
    schema = "fraction_pct int, n_train bigint, n_test bigint, total_trained bigint, accuracy double, auc double"
    return create_small_df(spark, rows, schema)


def run_cross_validation(
    spark: SparkSession,
    train_path: str,
    folds: int = 5,
    num_models: int = 10,
    emit: Emit = print,
    learner: Learner = fit_trees,
) -> DataFrame:
    """Run k-fold cross-validation on equal, contiguous row ranges to measure how metrics vary with the split.

    Each fold builds its own training set, so held-out rows do not leak into the bin edges.
    """
    if folds < 2:
        raise ValueError(f"there must be at least 2 folds, not {folds}")
    dataset = TrainingSet.read(spark, train_path)
    plan = SearchPlan([Design(Bagging(num_models))])
    fold_ranges = [
        range(*bounds)
        for bounds in pairwise(
            -(-dataset.n_rows * fold // folds) for fold in range(folds + 1)
        )
    ]

    def evaluate_fold(fold: int, holdout_filter: str) -> dict:
        train = dataset.where(f"NOT {holdout_filter}")
        test_df = dataset.where(holdout_filter).rows
        (metrics,) = plan.run(train, test_df, learner)
        return {
            "fold": fold,
            "n_train": train.n_rows,
            "n_positive": test_df.where("label = 1").count(),
            **vars(metrics),
        }

    rows = run_concurrently(
        spark,
        *(
            partial(evaluate_fold, *fold)
            for fold in enumerate(dataset.rank_filters(*fold_ranges))
        ),
    )
    for row in rows:
        metrics = {
            "testCount": row["n_test"],
            "accuracy": row["accuracy"],
            "auc": row["auc"],
        }
        emit(format_record("RESULT", fold=row["fold"], numModels=num_models, **metrics))
    schema = "fold int, n_train bigint, n_test bigint, n_positive bigint, accuracy double, auc double"
    return create_small_df(spark, rows, schema)


def run_raw_experiment(
    spark: SparkSession,
    input_path: str,
    work_folder: str,
    test_size: Size = DEFAULT_TEST_SIZE,
    num_models: int = 10,
    emit: Emit = print,
    learner: Learner = fit_trees,
) -> DataFrame:
    """Convert CSV files into ``work_folder`` and run the default experiment on the result.

    A rerun with the same ``work_folder`` reuses a completed conversion if the input files and
    test size are unchanged. Otherwise, the conversion runs again.
    """
    paths = get_train_test_paths(work_folder)
    note_path = f"{work_folder}/converted.txt"
    note = format_record("[convert]", files=compute_listing_digest(spark, input_path))
    if _is_converted(spark, paths, note_path, note, test_size):
        emit(format_record("[convert]", reused=work_folder))
    else:
        write_small_text(spark, note_path, [])
        run_conversion(
            spark,
            input_path,
            *paths,
            test_size,
            table_path(work_folder, "rejected_lines"),
            emit=emit,
        )
        write_small_text(spark, note_path, [note])
    return run_experiment(spark, *paths, num_models, emit, learner)


def _is_converted(
    spark: SparkSession,
    paths: Sequence[str],
    note_path: str,
    note: str,
    test_size: Size,
) -> bool:
    if not exists(spark, note_path) or not all(
        is_write_complete(spark, path) for path in paths
    ):
        return False
    n_train, n_test = (spark.read.parquet(path).count() for path in paths)
    return spark.read.text(note_path).take(1) == [(note,)] and n_test == resolve_size(
        test_size, n_train + n_test
    )


def ensemble_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the default ensemble: ten trees trained on disjoint bags and combined by majority vote."""
    return run_experiment(spark, *get_train_test_paths(sf_dir))


def exact_split_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each test row's vote and mean scores from the default ensemble trained with exact splits."""
    return run_exact_experiment(spark, *get_train_test_paths(sf_dir))


def ensemble_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the default ensemble with 5-fold cross-validation on the training set."""
    return run_cross_validation(spark, table_path(sf_dir, "train_rows"))


def design_lever_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare disjoint with bootstrap bags and majority vote with mean probability, using ten trees."""
    return run_lever_comparison(spark, *get_train_test_paths(sf_dir))


def bootstrap_fraction_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report metrics and sampled row counts for bags of 5, 10, 50 and 100 percent of the training rows."""
    return run_fraction_sweep(spark, *get_train_test_paths(sf_dir))


def raw_csv_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and evaluate the default ensemble end to end from the raw CSV lines."""
    result = run_raw_experiment(
        spark,
        table_path(sf_dir, "csv_lines"),
        make_scratch_path(spark, "raw-experiment"),
        a_tenth,
    )
    return result.select("num_models", "n_train", "n_test", "accuracy", "auc")


def stump_ensemble_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate ten decision stumps under both aggregations, as a baseline for ensembles of deeper trees."""
    plan = SearchPlan(
        Design(Bagging(10), STUMP, aggregation) for aggregation in AGGREGATIONS
    )
    metrics = plan.run(
        *read_train_test(spark, *get_train_test_paths(sf_dir)), fit_exact_trees
    )
    return create_small_df(
        spark,
        build_result_rows(plan.designs, metrics),
        f"aggregation string, {QUALITY_SCHEMA}",
    )


def learner_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare binned trees, exact-split trees and logistic regression on the same ten bags, under both aggregations.

    Shows how much binning degrades the metrics and how much of the signal a linear model would miss.
    """
    train, test_df = read_train_test(spark, *get_train_test_paths(sf_dir))
    n_train = train.n_rows
    learner_specs = (
        ("BinnedTrees", fit_trees, SMALL_TREE),
        ("ExactTrees", fit_exact_trees, SMALL_TREE),
        ("Logistic", fit_logistic, Ridge()),
    )

    def evaluate_learner(name: str, learner: Learner, params: Hashable) -> list[dict]:
        plan = SearchPlan(
            Design(Bagging(10), params, aggregation) for aggregation in AGGREGATIONS
        )
        return build_result_rows(
            plan.designs,
            plan.run(train, test_df, learner),
            learner=name,
            n_train=n_train,
        )

    results = run_concurrently(
        spark, *(partial(evaluate_learner, *spec) for spec in learner_specs)
    )
    schema = f"learner string, aggregation string, n_train bigint, {QUALITY_SCHEMA}"
    return create_small_df(spark, [row for rows in results for row in rows], schema)
