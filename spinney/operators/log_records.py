"""Parse experiment job logs into typed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from spinney.designs import MAJORITY_VOTE
from spinney.functions.numbers import parse_count, parse_decimal
from spinney.functions.records import is_record, token
from spinney.operators.joins import join_lookup

# The columns that identify a logged ensemble configuration.
CONFIGURATION_COLUMNS = (
    "num_models",
    "max_depth",
    "max_nodes",
    "sampling",
    "aggregation",
)
CONFIGURATION_SCHEMA = "num_models bigint, max_depth bigint, max_nodes bigint, sampling string, aggregation string"


def text(key: str) -> Column:
    return token(key)


def count(*keys: str) -> Column:
    """Return the value of the first of ``keys`` that parses as a count."""
    return coalesce(*(parse_count(token(key)) for key in keys))


def number(*keys: str) -> Column:
    """Return the value of the first of ``keys`` that parses as a finite decimal."""
    return coalesce(*(parse_decimal(token(key)) for key in keys))


def read_records(
    log_lines: DataFrame, record_types: Sequence[str], **fields: Column
) -> DataFrame:
    """Extract ``run_id``, ``line_no`` and the given fields from each matching record, without deduplicating.

    Lines are filtered and parsed map-side, so only the requested fields are ever shuffled.
    """
    columns = (column.alias(name) for name, column in fields.items())
    parsed_df = log_lines.where(is_record(*record_types)).select(
        "run_id", "line_no", struct(*columns).alias("record")
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-parse each field.
    return parsed_df.selectExpr("run_id", "line_no", "inline(array(record))")


def read_sweep_results(log_lines: DataFrame, **extra_fields: Column) -> DataFrame:
    """Read RESULT records that have an ``auc`` and a complete configuration.

    Legacy records without an aggregation default to majority vote.
    """
    return read_records(
        log_lines,
        ["RESULT"],
        num_models=count("numModels"),
        max_depth=count("maxDepth"),
        max_nodes=count("maxNodes"),
        sampling=text("sampling"),
        aggregation=coalesce(text("aggregation"), lit(MAJORITY_VOTE)),
        auc=number("auc"),
        **extra_fields,
    ).dropna(subset=["auc", *CONFIGURATION_COLUMNS])


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per group by the SQL ``order_by`` clause, with the row number in ``place``.

    Spark applies the limit within each partition before the shuffle, so a large group does not cause skew.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", row_number_expr).where(f"place <= {limit}")


def get_latest_results(results_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate results, keeping the last one logged per run, configuration and ``extra_keys``."""
    keys = ["run_id", *CONFIGURATION_COLUMNS, *extra_keys]
    latest_exprs = (
        expr(f"max_by({name}, line_no) AS {name}")
        for name in results_df.columns
        if name not in keys
    )
    return results_df.groupBy(*keys).agg(*latest_exprs)


def join_job_runs(
    records_df: DataFrame, job_runs_df: DataFrame, *columns: str
) -> DataFrame:
    """Inner join records to job runs on ``run_id``, adding the given run columns."""
    return join_lookup(
        records_df, job_runs_df.select("run_id", *columns), "run_id", salt_by="line_no"
    )


def read_sweep_timings(log_lines: DataFrame, job_runs_df: DataFrame) -> DataFrame:
    """Read the distinct valid SCALING records of completed runs, with their ``study_id`` and ``core_nodes``."""
    timings_df = read_records(
        log_lines,
        ["SCALING"],
        mode=coalesce(text("mode"), lit("unknown")),
        sweep_size=count("sweepSize"),
        n_train=count("trainRows"),
        seconds=number("elapsedSeconds"),
    ).where("sweep_size IS NOT NULL AND n_train > 0 AND seconds > 0")
    return join_job_runs(
        timings_df.distinct(),
        job_runs_df.where("state = 'COMPLETED'"),
        "study_id",
        "core_nodes",
    )
