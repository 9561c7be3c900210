"""Read tables as streams and start streaming jobs with suitable state store settings."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinney.runtime import session_settings, compute_task_count
from spinney.sources.files import (
    count_input_files,
    is_folder,
    get_size_bytes,
    staging_folder,
)
from spinney.sources.tables import SCHEMAS, read_table, table_path

# Default maximum input size per micro-batch, and minimum number of micro-batches per replay.
BATCH_BYTES = 16 << 30
MIN_BATCHES = 3

_BYTES_PER_STATE_PARTITION = 4 << 30
_MIN_ROWS_PER_FILE = 16_000

# State is retained indefinitely to handle late data, so store it on disk (RocksDB) rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and state partitioning settings for a streaming job.

    The job triggers every ``interval`` or, if unset, processes all available data and stops. ``state_partitions``
    cannot change after the first start, so size it for the expected key cardinality, not the current core count.
    """

    interval: str | None = None
    state_partitions: int = 200


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files that arrive in ``path`` as a stream with the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession,
    folder: str,
    table: str,
    start_job: Callable[[DataFrame, StreamConfig], StreamingQuery],
) -> None:
    """Backfill a streaming job from a stored table in several bounded micro-batches, and await termination.

    A table with enough files is read in place. Otherwise it is split into more files in a staging folder
    for the duration of the job, because a micro-batch cannot read less than one file.
    """
    path = table_path(folder, table)
    df = read_table(spark, folder, table)
    with staging_folder(spark) as staging_dir:
        if not is_folder(spark, path) or count_input_files(df) < MIN_BATCHES:
            rows_per_batch = math.ceil(df.count() / MIN_BATCHES)
            files_per_batch = max(
                1, min(compute_task_count(spark), rows_per_batch // _MIN_ROWS_PER_FILE)
            )
            path = f"{staging_dir}/{table}"
            df.write.option(
                "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
            ).parquet(path)
        n_bytes = get_size_bytes(spark, path)
        # File sizes vary slightly, so leave some headroom in the batch size limit.
        batch_bytes = min(BATCH_BYTES, math.ceil(n_bytes / (MIN_BATCHES - 0.5)))
        pace = StreamConfig(
            state_partitions=compute_task_count(
                spark, n_bytes / _BYTES_PER_STATE_PARTITION
            )
        )
        start_job(
            read_parquet_stream(spark, path, table, batch_bytes), pace
        ).awaitTermination()


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: str,
    output_mode: str,
    pace: StreamConfig,
) -> StreamingQuery:
    """Start a query checkpointed under ``folder``. State store settings already set on the session take precedence."""
    spark = stream.sparkSession
    settings = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    trigger = (
        {"availableNow": True}
        if pace.interval is None
        else {"processingTime": pace.interval}
    )
    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with session_settings(
        spark, {**settings, "spark.sql.shuffle.partitions": pace.state_partitions}
    ):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently append a micro-batch to a Parquet folder. A retried batch overwrites its own partition."""
    batch_df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")


def read_appended_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows written by `append_batch`."""
    return spark.read.schema(schema).parquet(path).drop("batch")
