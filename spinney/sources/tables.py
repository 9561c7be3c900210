"""Schemas and readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from spinney.runtime import compute_task_count
from spinney.sources.files import (
    count_input_files,
    read_row_group_sizes,
    get_size_bytes,
)

N_FEATURES = 28

_MAX_FOOTER_READS = 32
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def feature_names(n_features: int = N_FEATURES) -> list[str]:
    return [f"f{number}" for number in range(1, n_features + 1)]


_ROWS_SCHEMA = "row_id bigint, source_file string, label double, " + ", ".join(
    f"{name} double" for name in feature_names()
)

SCHEMAS = {
    "csv_lines": "file_name string, line_no bigint, line string",
    "train_rows": _ROWS_SCHEMA,
    "test_rows": _ROWS_SCHEMA,
    "ensembles": (
        "ensemble_id bigint, num_models int, max_depth int, max_nodes int, sampling string, "
        "fraction double, aggregation string, saved_at timestamp"
    ),
    "tree_nodes": (
        "ensemble_id bigint, model_no int, node_no bigint, feature int, threshold double, prob double"
    ),
    "experiment_requests": (
        "request_id bigint, num_models int, max_depth int, max_nodes int, node_size int, "
        "sampling string, fraction double, aggregation string"
    ),
    "predictions": "eval_id bigint, row_no bigint, score double, label int, scored_at timestamp",
    "job_runs": (
        "run_id bigint, study_id bigint, job string, core_nodes int, state string, started_at timestamp"
    ),
    "log_lines": "run_id bigint, line_no bigint, logged_at timestamp, line string",
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def get_train_test_paths(folder: str) -> tuple[str, str]:
    """Return the paths of the train and test tables."""
    return table_path(folder, "train_rows"), table_path(folder, "test_rows")


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet path with the declared schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return read_with_schema(spark, table_path(folder, name), name)


def spread(df: DataFrame, rows_per_task: int = 16_000) -> DataFrame:
    """Repartition a small Parquet input to increase parallelism before expensive per-row work.

    Spark cannot split a row group or a small file. The shuffle is skipped if the input already uses
    half the cores, or has too few rows to give several tasks ``rows_per_task`` each.
    """
    spark = df.sparkSession
    n_cores = compute_task_count(spark)
    if count_input_files(df) >= min(n_cores / 2, _MAX_FOOTER_READS):
        return df
    n_rows = n_splits = 0
    for path in (unquote(uri) for uri in df.inputFiles() if uri.endswith(".parquet")):
        row_group_sizes = read_row_group_sizes(spark, path)
        n_rows += sum(row_group_sizes)
        n_splits += min(
            len(row_group_sizes),
            math.ceil(get_size_bytes(spark, path) / _MIN_SPLIT_BYTES),
        )
    n_partitions = min(n_cores, n_rows // rows_per_task)
    return df.repartition(n_partitions) if n_partitions > 2 * n_splits else df
