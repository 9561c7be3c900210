"""Hyperparameter searches over ensemble designs."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spinney.designs import (
    MEAN_PROBABILITY,
    SMALL_TREE,
    SWEEP_TREES,
    Bagging,
    Design,
    sweep_grid,
)
from spinney.functions.arrow import create_small_df
from spinney.functions.records import Emit, format_record
from spinney.operators.learners import Learner
from spinney.operators.search import (
    NAIVE,
    QUALITY_SCHEMA,
    SHARED,
    ResultCheckError,
    SearchPlan,
    evaluate_prefixes,
    build_result_rows,
    train_ensemble,
)
from spinney.operators.training_set import TrainingSet
from spinney.operators.trees import fit_trees
from spinney.plans.experiments import read_train_test
from spinney.runtime import cached, run_concurrently, make_scratch_path
from spinney.sources.files import require_safe_outputs
from spinney.sources.model_store import get_model_paths, save_ensemble
from spinney.sources.tables import get_train_test_paths, spread

# Test rows needed to justify a task's overhead, given that every tree in the sweep scores each row.
_SWEPT_ROWS_PER_TASK = 1000
_SWEEP_SCHEMA = (
    "num_models int, max_depth int, sampling string, aggregation string, max_nodes int, "
    "n_train bigint, n_test bigint, training_passes int, accuracy double, auc double"
)


def timed_sweep(
    plan: SearchPlan,
    train: TrainingSet,
    test: DataFrame,
    label: str,
    emit: Emit,
    learner: Learner = fit_trees,
) -> list[dict]:
    """Run a sweep, emitting a start line, a RESULT line per design and a SCALING line with the elapsed time.

    Both inputs are cached (spilling to disk if needed) before the timer starts.
    Ranking and binning the rows are part of training, so they are included in the elapsed time.
    """
    run_info = {"label": label, "mode": plan.mode}
    plan_stats = {
        "sweepSize": len(plan.designs),
        "trainingPasses": plan.training_passes,
    }
    with cached(train.rows) as train_df, cached(
        spread(test, _SWEPT_ROWS_PER_TASK)
    ) as test_df:
        n_train, n_test = run_concurrently(
            test.sparkSession, train_df.count, test_df.count
        )
        row_counts = {"trainRows": n_train, "testRows": n_test}
        emit(format_record("[scaling]", **run_info, **row_counts, **plan_stats))
        start_time = time.perf_counter()
        metrics = plan.run(train, test_df, learner)
        seconds = time.perf_counter() - start_time
    common_fields = {
        "n_train": n_train,
        "training_passes": plan.training_passes,
        "seconds": seconds,
    }
    rows = build_result_rows(plan.designs, metrics, **common_fields)
    for row in rows:
        emit(
            format_record(
                "RESULT",
                label=label,
                numModels=row["num_models"],
                maxDepth=row["max_depth"],
                maxNodes=row["max_nodes"],
                sampling=row["sampling"]
                + ("" if row["fraction"] is None else f"({row['fraction']})"),
                aggregation=row["aggregation"],
                **row_counts,
                accuracy=row["accuracy"],
                auc=row["auc"],
            )
        )
    emit(
        format_record(
            "SCALING",
            **run_info,
            trainRows=n_train,
            **plan_stats,
            elapsedSeconds=f"{seconds:.2f}",
        )
    )
    return rows


def run_sweep(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    label: str | None = None,
    mode: str = SHARED,
    designs: Sequence[Design] | None = None,
    emit: Emit = print,
    learner: Learner = fit_trees,
) -> DataFrame:
    """Evaluate a grid of designs, by default the standard 48. Both modes give the same metrics."""
    plan = SearchPlan(sweep_grid() if designs is None else designs, mode)
    train, test = read_train_test(spark, train_path, test_path)
    rows = timed_sweep(
        plan, train, test, train_path if label is None else label, emit, learner
    )
    return create_small_df(spark, rows, _SWEEP_SCHEMA)


def run_tree_setting_search(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    emit: Emit = print,
    learner: Learner = fit_trees,
) -> DataFrame:
    """Compare the sweep's three tree sizes in ten-tree ensembles, failing on a missing result or out-of-range AUC.

    A separate ensemble is trained for each size, so log lines are tagged ``[naive]`` rather than ``[prefix]``.
    """
    plan = SearchPlan(Design(Bagging(10), limits) for limits in SWEEP_TREES)
    rows = build_result_rows(
        plan.designs, plan.run(*read_train_test(spark, train_path, test_path), learner)
    )
    for row in rows:
        metrics = {"accuracy": row["accuracy"], "auc": row["auc"]}
        emit(
            format_record(
                "[naive]",
                maxDepth=row["max_depth"],
                maxNodes=row["max_nodes"],
                **metrics,
            )
        )
        if row["auc"] is not None and not 0 <= row["auc"] <= 1:
            raise ResultCheckError(f"an AUC of {row['auc']} is outside [0, 1]")
    return create_small_df(
        spark, rows, f"max_depth int, max_nodes int, {QUALITY_SCHEMA}"
    )


def run_prefix_search(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    sizes: Sequence[int] = (5, 10, 20),
    emit: Emit = print,
    learner: Learner = fit_trees,
) -> DataFrame:
    """Compare ensemble sizes by training the largest ensemble and evaluating the vote of its first N trees.

    A shorter prefix is trained on fewer rows than a standalone ensemble of the same size. Only the largest
    size matches a standalone run, which is verified by retraining.
    """
    designs = [Design(Bagging(size)) for size in sorted(set(sizes))]
    reference_plan = SearchPlan(designs[-1:])
    sizes = [design.bagging.num_models for design in designs]
    train, test = read_train_test(spark, train_path, test_path)
    ensemble = train_ensemble(train, designs[-1], learner)
    metrics, (reference_metrics,) = run_concurrently(
        spark,
        lambda: evaluate_prefixes(ensemble, sizes, test),
        lambda: reference_plan.run(train, test, learner),
    )
    rows = build_result_rows(designs, metrics)
    rows_per_bag, remainder = divmod(train.n_rows, sizes[-1])
    for size, row in zip(sizes, rows):
        row["n_train_used"] = size * rows_per_bag + min(size, remainder)
        emit(
            format_record(
                "[prefix]", numModels=size, accuracy=row["accuracy"], auc=row["auc"]
            )
        )
    if reference_metrics != metrics[-1]:
        raise ResultCheckError(
            f"the longest prefix gives {metrics[-1]}, but a fresh run gives {reference_metrics}"
        )
    return create_small_df(
        spark, rows, f"num_models int, n_train_used bigint, {QUALITY_SCHEMA}"
    )


def run_selection(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_folder: str,
    sizes: Sequence[int] = (10, 40),
    learner: Learner = fit_trees,
) -> DataFrame:
    """Select the design with the best validation AUC, refit it on all training rows, save it and test it once.

    The validation set is the last tenth of the training rows. Ties go to the smaller design.
    The test set is not used for selection.
    """
    require_safe_outputs(spark, [train_path, test_path], get_model_paths(model_folder))
    search_plan = SearchPlan(
        Design(Bagging(size), limits, MEAN_PROBABILITY)
        for size in sorted(set(sizes))
        for limits in SWEEP_TREES
    )
    train, test = read_train_test(spark, train_path, test_path)
    n_fit = train.n_rows - train.n_rows // 10
    fit_set, val_set = train.slices(range(n_fit), range(n_fit, train.n_rows))
    val_metrics = search_plan.run(fit_set, val_set.rows, learner)
    best_idx = max(
        range(len(val_metrics)),
        key=lambda i: -1 if val_metrics[i].auc is None else val_metrics[i].auc,
    )

    refit_plan = SearchPlan([search_plan.designs[best_idx]])
    ensemble = refit_plan.fit(train, learner)
    saved_ensemble = replace(
        ensemble, models=save_ensemble(ensemble, refit_plan.designs[0], model_folder)
    )
    (test_metrics,) = refit_plan.evaluate(saved_ensemble, test)
    rows = [
        {
            **design.settings,
            "n_validation": metrics.n_test,
            "validation_auc": metrics.auc,
            "chosen": i == best_idx,
            "test_auc": test_metrics.auc if i == best_idx else None,
        }
        for i, (design, metrics) in enumerate(zip(search_plan.designs, val_metrics))
    ]
    return create_small_df(
        spark,
        rows,
        "num_models int, max_depth int, n_validation bigint, validation_auc double, chosen boolean, test_auc double",
    )


def run_plateau_search(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    step: Bagging = Bagging(10, fraction=0.05),
    max_models: int = 80,
    min_improvement: float = 0.001,
    learner: Learner = fit_trees,
) -> DataFrame:
    """Grow the ensemble by ``step.num_models`` bootstrap trees at a time, stopping early when the AUC plateaus."""
    if step.is_disjoint:
        raise ValueError("only bags that are drawn with replacement can be added to")
    train, test = read_train_test(spark, train_path, test_path)
    rows: list[dict] = []
    ensemble = None
    with cached(train.binned()[1] if learner is fit_trees else train.rows):
        for first_model in range(0, max_models, step.num_models):
            plan = SearchPlan(
                [
                    Design(
                        replace(step, first_model=first_model),
                        SMALL_TREE,
                        MEAN_PROBABILITY,
                    )
                ]
            )
            new_trees = plan.fit(train, learner).checkpointed()
            ensemble = new_trees if ensemble is None else ensemble.union(new_trees)
            (metrics,) = plan.evaluate(ensemble, test)
            should_stop = metrics.auc is None or (
                bool(rows) and metrics.auc < rows[-1]["auc"] + min_improvement
            )
            rows.append({"num_models": first_model + step.num_models, **vars(metrics)})
            if should_stop:
                break
    return create_small_df(spark, rows, f"num_models int, {QUALITY_SCHEMA}")


def design_sweep_shared(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the 48 standard designs by training 24 ensembles and scoring each with both aggregations."""
    return run_sweep(spark, *get_train_test_paths(sf_dir))


def design_sweep_naive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and evaluate each of the 48 standard designs separately, as a cost baseline for shared training."""
    return run_sweep(spark, *get_train_test_paths(sf_dir), mode=NAIVE)


def tree_setting_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate ten-tree ensembles of small, medium and large trees."""
    return run_tree_setting_search(spark, *get_train_test_paths(sf_dir))


def nested_prefix_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the first 5, 10 and 20 trees of a single 20-tree ensemble."""
    return run_prefix_search(spark, *get_train_test_paths(sf_dir))


def select_and_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation AUC of six designs and the test AUC of the best one after refitting."""
    return run_selection(
        spark, *get_train_test_paths(sf_dir), make_scratch_path(spark, "selected-model")
    )


def grow_until_plateau(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the ensemble after every ten added bootstrap trees until the AUC plateaus."""
    return run_plateau_search(spark, *get_train_test_paths(sf_dir))
