"""Experiment suites and scaling studies with per-run logs and a combined summary."""

from __future__ import annotations

import traceback
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spinney.designs import sweep_grid
from spinney.functions.arrow import create_small_df
from spinney.functions.records import SUMMARY_PREFIXES, Emit, format_record, is_record
from spinney.operators.log_records import count, number
from spinney.operators.search import QUALITY_SCHEMA, ResultCheckError, SearchPlan
from spinney.operators.training_set import TrainingSet, shared_training_sets
from spinney.plans.baselines import run_baselines
from spinney.plans.experiments import (
    read_train_test,
    run_experiment,
    run_lever_comparison,
)
from spinney.plans.ingest import Subset, elevenths
from spinney.plans.searches import (
    run_prefix_search,
    run_sweep,
    run_tree_setting_search,
    timed_sweep,
)
from spinney.runtime import get_cluster_size, make_scratch_path
from spinney.sources.files import exists, write_small_text
from spinney.sources.tables import get_train_test_paths, table_path


def _run_searches(
    spark: SparkSession, train_path: str, test_path: str, emit: Emit
) -> None:
    run_tree_setting_search(spark, train_path, test_path, emit=emit)
    run_prefix_search(spark, train_path, test_path, emit=emit)


SUITE = {
    "scaling": run_sweep,
    "experiment": run_experiment,
    "hpsearch": _run_searches,
    "levers": run_lever_comparison,
    "baseline": run_baselines,
}


@contextmanager
def _capture_run_log(
    spark: SparkSession, folder: str, name: str
) -> Iterator[list[str]]:
    """Buffer a run's log lines and write them on exit, including the traceback if the run fails."""
    log_lines: list[str] = []
    try:
        yield log_lines
    except Exception:
        log_lines += [f"  {line}" for line in traceback.format_exc().splitlines()]
        raise
    finally:
        write_small_text(spark, f"{folder}/{name}.log", log_lines)


def run_suite(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    experiments: Mapping[str, Callable] = SUITE,
    emit: Emit = print,
) -> DataFrame:
    """Run all experiments sequentially, continuing after a failure or missing input.

    Writes ``<experiment>.log`` for each experiment and collects the RESULT and SCALING lines in ``summary.txt``.
    Every experiment fits its own models, but the training rows are counted and binned only once.
    """
    input_paths = get_train_test_paths(data_folder)
    results = []
    with shared_training_sets():
        for position, (name, experiment) in enumerate(experiments.items(), start=1):
            missing_paths = [path for path in input_paths if not exists(spark, path)]
            status = "skipped" if missing_paths else "ok"
            try:
                with _capture_run_log(spark, output_folder, name) as log_lines:
                    if missing_paths:
                        log_lines.append(f"skipped: {missing_paths[0]} is missing")
                    else:
                        experiment(spark, *input_paths, emit=log_lines.append)
            except Exception:
                status = "failed"
            emit(
                format_record(
                    "[suite]",
                    experiment=name,
                    status=status,
                    log=f"{output_folder}/{name}.log",
                )
            )
            summary_lines = [
                line for line in log_lines if line.startswith(SUMMARY_PREFIXES)
            ]
            results.append(
                {
                    "position": position,
                    "experiment": name,
                    "status": status,
                    "summary": summary_lines,
                }
            )
    write_small_text(
        spark,
        f"{output_folder}/summary.txt",
        (line for row in results for line in row["summary"]),
    )
    return (
        create_small_df(
            spark,
            results,
            "position int, experiment string, status string, summary array<string>",
        )
        .selectExpr("*", "explode_outer(summary) AS line")
        .groupBy("position", "experiment", "status")
        .agg(
            expr("int(count(line)) AS summary_lines"),
            F.max(number("auc")).alias("best_auc"),
        )
    )


def _run_sweep_series(
    spark: SparkSession,
    folder: str,
    labels: Sequence[str],
    sweep: Callable[[str, Emit], list[dict]],
    emit: Emit,
) -> list[dict]:
    """Run one sweep per label, stopping at the first failure; write a log per sweep and a timing summary."""
    results, timing_lines = [], []
    try:
        for label in labels:
            with _capture_run_log(spark, folder, f"scaling_{label}") as log_lines:
                results += [
                    {**row, "label": label} for row in sweep(label, log_lines.append)
                ]
            timing_lines.append(log_lines[-1])
            emit(log_lines[-1])
    finally:
        write_small_text(spark, f"{folder}/summary.txt", timing_lines)
    return results


def run_size_study(
    spark: SparkSession,
    rows_path: str,
    output_folder: str,
    subsets: Sequence[Subset],
    emit: Emit = print,
) -> DataFrame:
    """Run the standard sweep on prefixes of a table, smallest first, stopping at the first failure."""
    dataset = TrainingSet.read(spark, rows_path)
    sorted_subsets = sorted(
        subsets, key=lambda subset: subset.sides(dataset.n_rows)[1].stop
    )
    slices = iter(
        dataset.slices(
            *(
                row_range
                for subset in sorted_subsets
                for row_range in subset.sides(dataset.n_rows)
            )
        )
    )
    train_test_splits = {
        subset.name: (next(slices), next(slices).rows) for subset in sorted_subsets
    }

    def run_subset_sweep(label: str, log: Emit) -> list[dict]:
        return timed_sweep(
            SearchPlan(sweep_grid()), *train_test_splits[label], label, log
        )

    design_schema = "num_models int, max_depth int, sampling string, aggregation string"
    results = _run_sweep_series(
        spark, output_folder, list(train_test_splits), run_subset_sweep, emit
    )
    return create_small_df(
        spark,
        results,
        f"label string, {design_schema}, n_train bigint, {QUALITY_SCHEMA}",
    )


def run_speedup_study(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_folder: str,
    emit: Emit = print,
) -> DataFrame:
    """Time the standard sweep on the current cluster and compare it with previous runs in ``output_folder``.

    Submit once per cluster size, using the same folder. Each run is labelled with its actual executor and
    core counts and overwrites any log for the same cluster size. Returns one row per logged run with the
    same training row count, with speedup and efficiency relative to the run with the fewest cores.
    """
    executors, cores = get_cluster_size(spark)
    label = f"{executors}x{cores}"
    with _capture_run_log(spark, output_folder, f"scaling_{label}") as log_lines:
        results = timed_sweep(
            SearchPlan(sweep_grid()),
            *read_train_test(spark, train_path, test_path),
            label,
            log_lines.append,
        )
        if get_cluster_size(spark) != (executors, cores):
            raise ResultCheckError(
                "the cluster changed its size during the sweep; turn dynamic allocation off"
            )
        log_lines[-1] += f" executors={executors} cores={cores}"
    emit(log_lines[-1])
    timings_df = (
        spark.read.text(output_folder, pathGlobFilter="scaling_*.log")
        .toDF("line")
        .where(is_record("SCALING"))
    )
    runs_df = timings_df.select(
        count("executors").cast("int").alias("executors"),
        count("cores").cast("int").alias("cores"),
        count("trainRows").alias("n_train"),
        count("sweepSize").cast("int").alias("sweep_size"),
        number("elapsedSeconds").alias("seconds"),
    ).where(f"cores > 0 AND n_train = {results[0]['n_train']}")
    baseline_window = (
        "OVER (PARTITION BY n_train, sweep_size ORDER BY cores, executors)"
    )
    return runs_df.withColumn(
        "speedup", expr(f"first(seconds) {baseline_window} / seconds")
    ).withColumn(
        "efficiency", expr(f"speedup * first(cores) {baseline_window} / cores")
    )


def experiment_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the five experiments and return the status, summary line count and best AUC of each."""
    return run_suite(spark, sf_dir, make_scratch_path(spark, "suite"))


def input_size_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the 48 standard designs on the first 1/11, 3/11, 6/11 and 11/11 of the training rows."""
    subsets = [
        Subset(str(numerator), elevenths(numerator)) for numerator in (1, 3, 6, 11)
    ]
    results_df = run_size_study(
        spark,
        table_path(sf_dir, "train_rows"),
        make_scratch_path(spark, "size-study"),
        subsets,
    )
    return results_df.selectExpr("int(label) AS elevenths", "* EXCEPT (label)")


def cluster_speedup_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Time the standard sweep on this session's executors and cores as a single run of a speedup study."""
    return run_speedup_study(
        spark, *get_train_test_paths(sf_dir), make_scratch_path(spark, "speedup-study")
    )
