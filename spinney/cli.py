"""Command-line interface with one subcommand per job.

A job's required parameters become positional arguments. Its optional parameters become options
if they are listed in ``_ARGUMENTS``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spinney.designs import AGGREGATIONS, Bagging, Design, TreeLimits
from spinney.operators.binning import DEFAULT_BINS
from spinney.operators.learners import Learner
from spinney.operators.search import MODES
from spinney.operators.trees import fit_exact_trees, fit_trees
from spinney.plans import (
    bags,
    baselines,
    diagnostics,
    evaluations,
    experiments,
    features,
    ingest,
    requests,
    run_logs,
    searches,
    stored_models,
    studies,
    training,
)
from spinney.runtime import build_session
from spinney.sources.files import require_safe_outputs, write_parquet
from spinney.sources.model_store import load_ensembles
from spinney.sources.tables import table_path
from spinney.streaming import logs, predictions, rows
from spinney.streaming.replay import BATCH_BYTES, StreamConfig, read_parquet_stream

_REPORT_MODULES = (
    *(bags, baselines, diagnostics, evaluations, experiments, features, ingest),
    *(
        requests,
        run_logs,
        searches,
        stored_models,
        studies,
        training,
        logs,
        predictions,
        rows,
    ),
)

# Built-in queries over a table directory, keyed by name.
REPORTS = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
}

# Source table and start function for each streaming job.
STREAMS = {
    "csv": ("csv_lines", rows.start_csv_ingest),
    "scores": ("test_rows", rows.start_scoring),
    "stumps": ("train_rows", rows.start_stump_training),
    "hourly-accuracy": ("predictions", predictions.start_hourly_accuracy),
    "metrics": ("predictions", predictions.start_running_metrics),
    "results": ("log_lines", logs.start_results_table),
    "progress": ("log_lines", logs.start_progress),
}

_MAX_DISPLAY_ROWS = 50


def train(
    spark: SparkSession,
    train_path: str,
    model_folder: str,
    num_models: int = Bagging.num_models,
    fraction: float | None = None,
    seed: int = Bagging.seed,
    max_depth: int = TreeLimits.max_depth,
    max_nodes: int = TreeLimits.max_nodes,
    node_size: int = TreeLimits.node_size,
    aggregation: str = Design.aggregation,
    learner: Learner = fit_trees,
) -> DataFrame:
    """Train and save one ensemble. Bags are disjoint unless a sampling fraction is given."""
    design = Design(
        Bagging(num_models, fraction, seed),
        TreeLimits(max_depth, max_nodes, node_size),
        aggregation,
    )
    return training.run_training(spark, train_path, model_folder, design, learner)


def report(
    spark: SparkSession,
    report_name: str,
    data_folder: str,
    output_path: str | None = None,
) -> DataFrame:
    """Run a built-in query on a table directory, and write the full result if an output path is given."""
    if output_path is None:
        return REPORTS[report_name](spark, data_folder)
    require_safe_outputs(spark, [data_folder], [output_path])
    return write_parquet(REPORTS[report_name](spark, data_folder), output_path)


def follow(
    spark: SparkSession,
    stream_name: str,
    input_folder: str,
    output_folder: str,
    data_folder: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
    state_partitions: int = StreamConfig.state_partitions,
) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory, resuming from its last checkpoint."""
    table, start_query = STREAMS[stream_name]
    static_loaders = {
        "scores": partial(load_ensembles, spark),
        "results": partial(table_path, name="job_runs"),
    }
    if stream_name in static_loaders and data_folder is None:
        raise ValueError(f"the {stream_name} stream needs --data-folder")
    static_inputs = (
        [static_loaders[stream_name](data_folder)]
        if stream_name in static_loaders
        else []
    )
    stream_df = read_parquet_stream(spark, input_folder, table, batch_bytes)
    start_query(
        stream_df,
        *static_inputs,
        output_folder,
        pace=StreamConfig(interval, state_partitions),
    ).awaitTermination()


JOBS: dict[str, Callable] = {
    "convert": ingest.run_conversion,
    "validate": ingest.run_validation,
    "subsets": ingest.run_subsets,
    "experiment": experiments.run_experiment,
    "exact-experiment": experiments.run_exact_experiment,
    "cross-validate": experiments.run_cross_validation,
    "raw-experiment": experiments.run_raw_experiment,
    "levers": experiments.run_lever_comparison,
    "fractions": experiments.run_fraction_sweep,
    "sweep": searches.run_sweep,
    "tree-search": searches.run_tree_setting_search,
    "prefix-search": searches.run_prefix_search,
    "plateau-search": searches.run_plateau_search,
    "select": searches.run_selection,
    "requests": requests.run_requests,
    "baseline": baselines.run_baselines,
    "train": train,
    "file-trees": training.run_source_file_trees,
    "replication-check": training.run_replication_check,
    "conservation-check": training.run_conservation_check,
    "score": stored_models.run_scoring,
    "classify": stored_models.run_classification,
    "export": stored_models.run_export,
    "refit": stored_models.run_refit,
    "suite": studies.run_suite,
    "size-study": studies.run_size_study,
    "speedup-study": studies.run_speedup_study,
    "result-lines": evaluations.run_result_lines,
    "summary": run_logs.run_summary,
    "folder-summary": run_logs.run_folder_summary,
    "report": report,
    "follow": follow,
}

# These jobs do not print their own results, so the CLI displays them as a table.
_DISPLAY_COMMANDS = (
    "fractions",
    "plateau-search",
    "select",
    "requests",
    "speedup-study",
    "report",
)


def _parse_learner(text: str) -> Learner:
    if text == "exact":
        return fit_exact_trees
    return (
        fit_trees if int(text) == DEFAULT_BINS else partial(fit_trees, bins=int(text))
    )


def _parse_subset(text: str) -> ingest.Subset:
    name, size, test_size = text.split(":")
    return ingest.Subset(name, int(size), int(test_size))


_ARGUMENTS: dict[str, dict] = {
    "aggregation": {
        "choices": AGGREGATIONS,
        "help": "how the trees' answers are combined",
    },
    "batch_bytes": {"type": int, "help": "most input in one batch"},
    "data_folder": {"help": "a folder of tables"},
    "folds": {"type": int, "help": "stretches of the rows that are held out in turn"},
    "fraction": {"type": float, "help": "mean copies of a row in each bag"},
    "interval": {
        "help": "time between batches, like '1 minute'; without it the job ends when it has caught up"
    },
    "label": {
        "help": "name of this run in its result lines; without it, the train path"
    },
    "learner": {
        "type": _parse_learner,
        "default": str(DEFAULT_BINS),
        "metavar": "BINS|exact",
        "help": "bins per feature at whose edges trees split, or 'exact' for splits at any value",
    },
    "max_depth": {"type": int, "help": "deepest level of a tree, the root being 0"},
    "max_models": {"type": int, "help": "largest ensemble to try"},
    "max_nodes": {"type": int, "help": "most leaves in a tree"},
    "min_improvement": {
        "type": float,
        "help": "smallest rise in AUC that is worth more trees",
    },
    "mode": {"choices": MODES, "help": "whether designs share their trainings"},
    "node_size": {"type": int, "help": "fewest rows in a leaf"},
    "num_models": {"type": int, "help": "models in the ensemble"},
    "output_path": {"help": "where the result is written, replacing an earlier one"},
    "percents": {
        "type": int,
        "nargs": "+",
        "help": "bag sizes, as percentages of the training rows",
    },
    "quarantine_path": {"help": "where rejected lines are written"},
    "report_name": {
        "choices": sorted(REPORTS),
        "metavar": "report_name",
        "help": "one of %(choices)s",
    },
    "run_file": {"help": "pattern of a log file's path, whose group is the run id"},
    "seed": {"type": int, "help": "seed of the bags that are drawn with replacement"},
    "sizes": {"type": int, "nargs": "+", "help": "ensemble sizes to compare"},
    "state_partitions": {
        "type": int,
        "help": "partitions of the state, fixed at the first start",
    },
    "stream_name": {"choices": STREAMS},
    "subsets": {"type": _parse_subset, "nargs": "+", "metavar": "NAME:ROWS:TEST_ROWS"},
    "test_size": {"type": int, "help": "number of last rows to hold out"},
    "trainings_at_once": {
        "type": int,
        "help": "trainings after which results are stored",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spinney", description="Train, apply, tune and audit bagged ensembles."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in JOBS.items():
        description = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **_ARGUMENTS.get(name, {}))
            elif name in _ARGUMENTS:
                option = subparser.add_argument(
                    f"--{name.replace('_', '-')}", **_ARGUMENTS[name]
                )
                option.default = _ARGUMENTS[name].get("default", parameter.default)
                if parameter.default is not None:
                    option.help += " (default: %(default)s)"
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    try:
        result = JOBS[command](build_session(f"spinney {command}"), **arguments)
    except ValueError as exc:
        raise SystemExit(f"spinney {command}: {exc}") from exc
    if command in _DISPLAY_COMMANDS:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
