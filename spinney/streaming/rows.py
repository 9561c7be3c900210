"""Streaming ingestion, scoring and training on feature rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from spinney.designs import STUMP
from spinney.functions.arrow import arrow_schema
from spinney.functions.growth import ROOT
from spinney.functions.node_rows import splits_at_edges
from spinney.operators.csv_rows import parse_lines, rejected_lines, select_valid_rows
from spinney.operators.scoring import Ensembles
from spinney.runtime import cached, make_scratch_path
from spinney.sources.keyed_table import KeyedTable
from spinney.sources.labelled import select_labelled_rows, select_scorable_rows
from spinney.sources.model_store import load_ensembles
from spinney.sources.tables import N_FEATURES
from spinney.streaming.replay import (
    StreamConfig,
    append_batch,
    read_appended_batches,
    replay_table,
    start,
)

ROW_SCHEMA = "file_name string, line_no bigint, label double, features array<double>"
SCORE_SCHEMA = "ensemble_id bigint, row_id bigint, vote_score double, vote_label int, mean_score double, mean_label int"
STUMP_SCHEMA = "bag_id int, n_rows bigint, n_positive bigint, feature int, threshold double, n_left bigint, positive_left bigint"

# Quantiles of a stream are not known up front, so stumps split on a fixed grid of thresholds.
GRID_START, GRID_END, GRID_STEP = -4.0, 4.0, 0.125


def start_csv_ingest(
    lines: DataFrame, folder: str, pace: StreamConfig = StreamConfig()
) -> StreamingQuery:
    """Ingest each CSV line exactly once: parsed rows go to ``rows``, rejected lines to ``quarantine`` with a reason."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(batch_df)) as parsed_df:
            append_batch(select_valid_rows(parsed_df), f"{folder}/rows", batch_id)
            append_batch(rejected_lines(parsed_df), f"{folder}/quarantine", batch_id)

    return start(lines, ingest_batch, folder, "append", pace)


def start_scoring(
    rows: DataFrame,
    ensembles: Ensembles,
    folder: str,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Score incoming rows with finite features, appending each ensemble's vote and mean predictions to ``scores``."""

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            ensembles.scores(batch_df, keep=["row_id"]).drop("n_models", "votes"),
            f"{folder}/scores",
            batch_id,
        )

    return start(select_scorable_rows(rows), score_batch, folder, "append", pace)


def get_stump_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/model", ["bag_id"], STUMP_SCHEMA)


def start_stump_training(
    rows: DataFrame,
    folder: str,
    num_models: int = 10,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Upsert decision stumps after each micro-batch. Bags are assigned by ``row_id``, as a stream cannot be ranked.

    The state is one class histogram per bag, whose size does not grow with the stream.
    """
    table = get_stump_table(rows.sparkSession, folder)
    clamped_expr = f"least(greatest(value, {GRID_START}D), {GRID_END + GRID_STEP}D)"
    bin_expr = (
        f"int(ceil({clamped_expr} / {GRID_STEP}D)) - {round(GRID_START / GRID_STEP)}"
    )
    histograms = (
        select_labelled_rows(rows)
        .selectExpr(
            f"int(pmod(row_id, {num_models})) AS bag_id",
            "label",
            "posexplode(features) AS (position, value)",
        )
        .groupBy("bag_id", "position", expr(f"{bin_expr} AS bin"))
        .agg(expr("count(*) AS n_rows"), expr("sum(label) AS n_positive"))
    )
    return start(
        histograms,
        lambda batch_df, _: table.upsert(_select_best_stumps(batch_df)),
        folder,
        "complete",
        pace,
    )


def _select_best_stumps(histograms: DataFrame) -> DataFrame:
    schema = arrow_schema(STUMP_SCHEMA)
    n_bins = int((GRID_END - GRID_START) / GRID_STEP) + 2

    def fit_stump(bin_stats: pa.Table) -> pa.Table:
        counts = np.zeros((2, 1, N_FEATURES, n_bins))
        counts[:, 0, bin_stats["position"].to_numpy(), bin_stats["bin"].to_numpy()] = (
            bin_stats["n_rows"],
            bin_stats["n_positive"],
        )
        cumulative_counts = counts.cumsum(axis=3)
        n_rows, n_positive = map(int, cumulative_counts[:, 0, 0, -1])
        stump = {
            "bag_id": bin_stats["bag_id"][0].as_py(),
            "n_rows": n_rows,
            "n_positive": n_positive,
        }
        for split in splits_at_edges([ROOT], cumulative_counts, STUMP.node_size):
            stump |= split._replace(
                threshold=GRID_START + GRID_STEP * split.threshold
            )._asdict()
        return pa.Table.from_pylist([stump], schema)

    return histograms.groupBy("bag_id").applyInArrow(fit_stump, STUMP_SCHEMA)


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all CSV lines and return the valid parsed rows."""
    output_dir = make_scratch_path(spark, "csv-ingest")
    replay_table(
        spark,
        sf_dir,
        "csv_lines",
        lambda stream, pace: start_csv_ingest(stream, output_dir, pace=pace),
    )
    return read_appended_batches(spark, f"{output_dir}/rows", ROW_SCHEMA)


def stream_ensemble_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all test rows, labelled or not, and return the scores from the stored ensembles."""
    output_dir = make_scratch_path(spark, "scoring")
    ensembles = load_ensembles(spark, sf_dir)
    replay_table(
        spark,
        sf_dir,
        "test_rows",
        lambda stream, pace: start_scoring(stream, ensembles, output_dir, pace),
    )
    return read_appended_batches(spark, f"{output_dir}/scores", SCORE_SCHEMA)


def stream_bag_stumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all training rows and return the ten trained decision stumps."""
    output_dir = make_scratch_path(spark, "stumps")
    replay_table(
        spark,
        sf_dir,
        "train_rows",
        lambda stream, pace: start_stump_training(stream, output_dir, pace=pace),
    )
    return get_stump_table(spark, output_dir).read()
