"""Tests for streaming jobs that restart and reprocess their last micro-batch, and for their keyed output tables."""

import pyarrow.parquet as pq
import pytest

from spinney.runtime import get_shared_folder
from spinney.sources import keyed_table
from spinney.sources.files import list_names
from spinney.sources.keyed_table import KeyedTable
from spinney.sources.model_store import load_ensembles
from spinney.sources.tables import table_path
from spinney.streaming import (
    logs,
    logs_sql,
    predictions,
    predictions_sql,
    replay,
    rows,
    rows_sql,
)
from spinney.streaming.replay import (
    StreamConfig,
    read_parquet_stream,
    read_appended_batches,
    replay_table,
    start,
)
from tests import made_up_tables
from tests.compare import assert_matches_sql

JOBS = {
    "csv": (
        "csv_lines",
        rows.start_csv_ingest,
        None,
        lambda spark, output_dir: read_appended_batches(
            spark, f"{output_dir}/rows", rows.ROW_SCHEMA
        ),
        rows_sql.STREAM_CSV_INGEST,
    ),
    "scores": (
        "test_rows",
        rows.start_scoring,
        load_ensembles,
        lambda spark, output_dir: read_appended_batches(
            spark, f"{output_dir}/scores", rows.SCORE_SCHEMA
        ),
        rows_sql.STREAM_ENSEMBLE_SCORING,
    ),
    "stumps": (
        "train_rows",
        rows.start_stump_training,
        None,
        lambda spark, output_dir: rows.get_stump_table(spark, output_dir).read(),
        rows_sql.STREAM_BAG_STUMPS,
    ),
    "hours": (
        "predictions",
        predictions.start_hourly_accuracy,
        None,
        lambda spark, output_dir: predictions.get_hourly_table(
            spark, output_dir
        ).read(),
        predictions_sql.STREAM_HOURLY_ACCURACY,
    ),
    "metrics": (
        "predictions",
        predictions.start_running_metrics,
        None,
        lambda spark, output_dir: predictions.get_metrics_table(
            spark, output_dir
        ).read(),
        predictions_sql.STREAM_PREDICTION_METRICS,
    ),
    "results": (
        "log_lines",
        logs.start_results_table,
        lambda spark, data_dir: table_path(data_dir, "job_runs"),
        lambda spark, output_dir: logs.get_results_table(spark, output_dir).read(),
        logs_sql.RESULTS_TABLE_UPSERT,
    ),
    "progress": (
        "log_lines",
        logs.start_progress,
        None,
        lambda spark, output_dir: logs.get_progress_table(spark, output_dir).read(),
        logs_sql.STREAM_SWEEP_PROGRESS,
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_restart_does_not_drop_or_duplicate_rows(spark, odd_tables, tmp_path, job):
    table, start_job, load_static, read_output, sql = JOBS[job]
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    source_rows = pq.read_table(table_path(odd_tables, table))
    static_args = [load_static(spark, odd_tables)] if load_static else []
    config = StreamConfig(state_partitions=4)

    def write_and_process(filename, batch):
        pq.write_table(batch, input_dir / filename)
        start_job(
            read_parquet_stream(spark, str(input_dir), table, 1),
            *static_args,
            str(output_dir),
            pace=config,
        ).awaitTermination()

    write_and_process("early.parquet", source_rows[: len(source_rows) // 3])
    # Clear the commit log to simulate a failure after the batch's output was written but before it was committed.
    for commit_file in (output_dir / "checkpoint/commits").iterdir():
        commit_file.unlink()
    write_and_process("late.parquet", source_rows[len(source_rows) // 3 :])
    assert_matches_sql(read_output(spark, str(output_dir)), sql, odd_tables)
    if job == "csv":
        assert sum(
            len(pq.read_table(output_dir / name)) for name in ("rows", "quarantine")
        ) == len(source_rows)


def test_replay_emits_all_rows_in_bounded_batches_and_cleans_up_staging(
    spark, odd_tables, tmp_path, monkeypatch
):
    def collect_batch_sizes(data_dir, name):
        sizes = []

        def start_counting_query(stream, pace):
            return start(
                stream,
                lambda batch, _: sizes.append(batch.count()),
                str(tmp_path / name),
                "append",
                pace,
            )

        replay_table(spark, data_dir, "train_rows", start_counting_query)
        return sizes

    sizes = collect_batch_sizes(odd_tables, "copied")
    assert len(sizes) == 3 and sum(sizes) == 700
    assert not any(
        name.startswith("staging")
        for name in list_names(spark, get_shared_folder(spark))
    )

    train_df = spark.read.parquet(table_path(odd_tables, "train_rows"))
    train_df.write.option("maxRecordsPerFile", 100).parquet(
        table_path(tmp_path, "train_rows")
    )
    monkeypatch.setattr(replay, "BATCH_BYTES", 1000)
    assert collect_batch_sizes(str(tmp_path), "in place") == [100] * 7


def test_results_are_retained_when_run_metadata_arrives_late(spark, tmp_path):
    line_template = "RESULT label=a numModels=10 maxDepth=5 maxNodes=20 sampling=Disjoint aggregation=MajorityVote auc={}"
    input_dir = tmp_path / "arrivals"
    runs_dir = tmp_path / "runs"
    output_dir = str(tmp_path / "output")

    def write_row_atomically(target_dir, table, run_id, *values):
        target_dir.mkdir(exist_ok=True)
        pq.write_table(
            made_up_tables.to_arrow_table(table, [(run_id, *values)]),
            target_dir / ".unfinished",
        )
        (target_dir / ".unfinished").rename(target_dir / f"{run_id}.parquet")

    def await_results():
        query.processAllAvailable()
        return (
            logs.get_results_table(spark, output_dir)
            .read()
            .select("run_id", "auc", "n_versions")
            .collect()
        )

    write_row_atomically(
        runs_dir, "job_runs", 1, 9, "sweep", 2, "RUNNING", made_up_tables.START
    )
    write_row_atomically(input_dir, "log_lines", 2, 1, None, line_template.format(0.7))
    stream = read_parquet_stream(spark, str(input_dir), "log_lines")
    query = logs.start_results_table(
        stream, str(runs_dir), output_dir, StreamConfig("1 second", state_partitions=3)
    )
    try:
        assert await_results() == []
        write_row_atomically(
            runs_dir, "job_runs", 2, 9, "sweep", 2, "RUNNING", made_up_tables.START
        )
        write_row_atomically(
            input_dir, "log_lines", 1, 1, None, line_template.format(0.6)
        )
        assert await_results() == [(2, 0.7, 2)]
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    finally:
        query.stop()


def test_upsert_replaces_rows_by_key_and_is_atomic(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FULL_VERSION_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, version int")
    expected = {}
    assert table.read().collect() == []
    for version in range(4):
        updates_df = spark.range(version, version + 2, numPartitions=1)
        with pytest.raises(Exception, match="stopped"):
            table.upsert(
                updates_df.selectExpr("id", "int(raise_error('stopped')) AS version")
            )
        assert dict(table.read().collect()) == expected
        table.upsert(updates_df.selectExpr("id", f"{version} AS version"))
        expected |= {version: version, version + 1: version}
    assert sorted(table.read().collect()) == sorted(expected.items())


def test_writer_removes_only_its_own_stale_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FULL_VERSION_EVERY", 2)
    previous_writer, current_writer = (
        KeyedTable(spark, str(tmp_path), ["id"], "id bigint") for _ in range(2)
    )
    for version in range(7):
        (current_writer if version else previous_writer).upsert(
            spark.range(version, version + 1, numPartitions=1)
        )
    assert sorted(version_dir.name[-1] for version_dir in tmp_path.iterdir()) == [
        "0",
        "4",
        "5",
        "6",
    ]
    assert current_writer.read().count() == 7
