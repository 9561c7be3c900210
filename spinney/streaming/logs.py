"""Result and progress tables maintained incrementally from streaming job logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when
from pyspark.sql.streaming import StreamingQuery

from spinney.functions.numbers import sum_columns
from spinney.functions.records import is_record
from spinney.operators.joins import join_lookup
from spinney.operators.log_records import (
    CONFIGURATION_COLUMNS,
    CONFIGURATION_SCHEMA,
    count,
    number,
    read_sweep_results,
    text,
)
from spinney.runtime import checkpoint, make_scratch_path
from spinney.sources.keyed_table import KeyedTable
from spinney.sources.tables import read_with_schema, table_path
from spinney.streaming.replay import StreamConfig, replay_table, start

_RESULT_KEY = ["study_id", "label", *CONFIGURATION_COLUMNS]
_RESULT_SCHEMA = (
    f"study_id bigint, label string, {CONFIGURATION_SCHEMA}, "
    "run_id bigint, accuracy double, auc double, n_versions bigint"
)
_RUN_KEY = ["run_id", "label", *CONFIGURATION_COLUMNS]
_RUN_SCHEMA = f"{_RESULT_SCHEMA}, line_no bigint, started_at timestamp"
_PROGRESS_SCHEMA = (
    "run_id bigint, n_lines bigint, n_results bigint, best_auc double, planned bigint, "
    "finished boolean, last_logged_at timestamp"
)


def get_results_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/results", _RESULT_KEY, _RESULT_SCHEMA)


def start_results_table(
    log_lines: DataFrame,
    runs_path: str,
    folder: str,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Upsert the latest result for each study, label and configuration updated in a micro-batch.

    The most recently started run takes precedence, regardless of arrival order. The runs table is reloaded
    for every batch. Results with no matching run are buffered until the first batch in which the run exists.
    """
    spark = log_lines.sparkSession
    results_table = get_results_table(spark, folder)
    per_run_table = KeyedTable(spark, f"{folder}/by_run", _RUN_KEY, _RUN_SCHEMA)

    def upsert_results(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        unmatched_df = per_run_table.read(
            per_run_table.keys_where("study_id IS NULL")
        ).where("study_id IS NULL")
        updates_df = batch_df.unionByName(
            unmatched_df.select(batch_df.columns).join(batch_df, _RUN_KEY, "left_anti")
        )
        runs_df = read_with_schema(spark, runs_path, "job_runs").select(
            "run_id", "study_id", "started_at"
        )
        updates_df = checkpoint(
            join_lookup(updates_df, runs_df, "run_id", salt_by="line_no", how="left")
        )
        matched_df = updates_df.where("study_id IS NOT NULL")
        existing_df = per_run_table.read(matched_df.select(*_RESULT_KEY)).join(
            matched_df, _RUN_KEY, "left_anti"
        )
        latest_df = (
            matched_df.unionByName(existing_df)
            .groupBy(*_RESULT_KEY)
            .agg(
                expr("max(struct(started_at, run_id, accuracy, auc)) AS winner"),
                *sum_columns("n_versions"),
            )
        )
        # Keep this order so that a batch that fails between the two upserts can be retried without data loss.
        results_table.upsert(
            latest_df.select(
                *_RESULT_KEY,
                "winner.run_id",
                "winner.accuracy",
                "winner.auc",
                "n_versions",
            )
        )
        per_run_table.upsert(updates_df)

    latest_per_run_df = (
        read_sweep_results(log_lines, label=text("label"), accuracy=number("accuracy"))
        .where("label IS NOT NULL")
        .dropDuplicates(["run_id", "line_no"])
        .groupBy(*_RUN_KEY)
        .agg(
            expr("max(struct(line_no, accuracy, auc)) AS last"),
            expr("count(*) AS n_versions"),
        )
    )
    return start(
        latest_per_run_df.select(*_RUN_KEY, "last.*", "n_versions"),
        upsert_results,
        folder,
        "update",
        pace,
    )


def get_progress_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/runs", ["run_id"], _PROGRESS_SCHEMA)


def start_progress(
    log_lines: DataFrame, folder: str, pace: StreamConfig = StreamConfig()
) -> StreamingQuery:
    """Upsert the progress and the best result so far for each run updated in a micro-batch."""
    table = get_progress_table(log_lines.sparkSession, folder)
    progress_df = (
        log_lines.select(
            "run_id",
            "line_no",
            "logged_at",
            is_record("RESULT").alias("is_result"),
            is_record("SCALING").alias("is_end"),
            when(is_record("RESULT"), number("auc")).alias("auc"),
            when(is_record("[scaling]"), count("sweepSize")).alias("planned"),
        )
        .dropDuplicates(["run_id", "line_no"])
        .groupBy("run_id")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(is_result) AS n_results"),
            expr("max(auc) AS best_auc"),
            expr("max(planned) AS planned"),
            expr("count_if(is_end) > 0 AS finished"),
            expr("max(logged_at) AS last_logged_at"),
        )
    )
    return start(
        progress_df, lambda batch_df, _: table.upsert(batch_df), folder, "update", pace
    )


def results_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all log lines and return each study's latest result per label and configuration."""
    output_dir = make_scratch_path(spark, "results")
    runs_path = table_path(sf_dir, "job_runs")
    replay_table(
        spark,
        sf_dir,
        "log_lines",
        lambda stream, pace: start_results_table(stream, runs_path, output_dir, pace),
    )
    return get_results_table(spark, output_dir).read()


def stream_sweep_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all log lines and return each run's progress and best result."""
    output_dir = make_scratch_path(spark, "progress")
    replay_table(
        spark,
        sf_dir,
        "log_lines",
        lambda stream, pace: start_progress(stream, output_dir, pace=pace),
    )
    return get_progress_table(spark, output_dir).read()
