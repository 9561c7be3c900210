"""Spark session configuration, task sizing and checkpointing utilities."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maximum size, in bytes, of the packed rows that a task holds at once.
BLOCK_BYTES = "spark.spinney.blockBytes"
# Broadcast threshold in bytes; larger tables use a shuffle join.
BROADCAST_BYTES = "spark.spinney.broadcastBytes"
# Maximum number of tasks that the library creates per stage.
MAX_TASKS = "spark.spinney.maxTasks"
# Number of sample rows, half from each class, whose values set the bin edges for the feature histograms of all rows.
MARK_ROWS = "spark.spinney.markRows"

_DEFAULTS = {
    BLOCK_BYTES: 128 << 20,
    BROADCAST_BYTES: 64 << 20,
    MAX_TASKS: 200_000,
    MARK_ROWS: 4096,
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression slows planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Searches repeat the same stages many times; these settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Large values transfer to Python about twice as fast in small batches, and faster over a Unix socket than TCP.
    _ARROW_BATCH_BYTES: "4m",
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return a SparkSession tuned for this library's jobs, which also run in any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_SETTINGS, **(conf or {})})
        .getOrCreate()
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a size is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, _SESSION_SETTINGS[_ARROW_BATCH_BYTES])


def get_size_setting(spark: SparkSession, key: str) -> int:
    """Read one of the library's size settings from the session."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def compute_task_count(spark: SparkSession, estimated_tasks: float = 0) -> int:
    """Round ``estimated_tasks`` up to a positive multiple of the core count, capped by the `MAX_TASKS` setting."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        cores * max(1, math.ceil(estimated_tasks / cores)),
        get_size_setting(spark, MAX_TASKS),
    )


def get_cluster_size(spark: SparkSession) -> tuple[int, int]:
    """Return the current executor count and total core count. A local session counts as one executor."""
    jvm_context = spark.sparkContext._jsc.sc()
    task_slots = jvm_context.maxNumConcurrentTasks(
        jvm_context.resourceProfileManager().defaultResourceProfile()
    )
    return max(1, len(jvm_context.statusTracker().getExecutorInfos()) - 1), task_slots


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which survives executor loss.

    The setting is optional only in local mode, where it defaults to a temporary directory that is
    removed at process exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="spinney-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared checkpoint directory, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` in memory, spilling to disk, for the duration of a ``with`` block."""
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
