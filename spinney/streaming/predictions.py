"""Running metrics over a prediction stream with late and duplicate records.

Late data is never dropped, so there is no watermark, and all deduplication keys stay in the state
store. They are partitioned by row number; after that, only partial aggregates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from spinney.operators.metrics import evaluate_few_scores
from spinney.plans.evaluations import IS_VALID_PREDICTION, deduplicate_predictions
from spinney.runtime import make_scratch_path
from spinney.sources.keyed_table import KeyedTable
from spinney.streaming.replay import StreamConfig, replay_table, start

# A power of two, so that binning is exact and 0.5 is the lower edge of a bin.
SCORE_BINS = 1024

_MICROS_PER_HOUR = 3_600_000_000


def get_hourly_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "eval_id bigint, hour_start timestamp, n_rows bigint, n_correct bigint, accuracy double, mean_score double"
    return KeyedTable(spark, f"{folder}/hours", ["eval_id", "hour_start"], schema)


def start_hourly_accuracy(
    predictions: DataFrame, folder: str, pace: StreamConfig = StreamConfig()
) -> StreamingQuery:
    """Upsert the accuracy for each evaluation and UTC hour updated in a micro-batch."""
    table = get_hourly_table(predictions.sparkSession, folder)
    hour_start = f"timestamp_micros(unix_micros(scored_at) - pmod(unix_micros(scored_at), {_MICROS_PER_HOUR}))"
    hourly_df = (
        deduplicate_predictions(
            predictions.where(f"{IS_VALID_PREDICTION} AND scored_at IS NOT NULL")
        )
        .groupBy("eval_id", expr(f"{hour_start} AS hour_start"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(int(score >= 0.5D) = label) AS n_correct"),
            expr("avg(score) AS mean_score"),
        )
        .selectExpr("*", "n_correct / n_rows AS accuracy")
    )
    return start(
        hourly_df, lambda batch_df, _: table.upsert(batch_df), folder, "update", pace
    )


def get_metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "eval_id bigint, n_rows bigint, accuracy double, binned_auc double"
    return KeyedTable(spark, f"{folder}/metrics", ["eval_id"], schema)


def start_running_metrics(
    predictions: DataFrame, folder: str, pace: StreamConfig = StreamConfig()
) -> StreamingQuery:
    """Maintain class counts per score bin, and upsert the metrics for each evaluation updated in a micro-batch."""
    spark = predictions.sparkSession
    metrics_table = get_metrics_table(spark, folder)
    bin_schema = "eval_id bigint, score double, positives bigint, negatives bigint"
    bins_table = KeyedTable(spark, f"{folder}/bins", ["eval_id", "score"], bin_schema)

    def upsert_metrics(batch_df: DataFrame, _: int) -> None:
        updated_eval_ids = bins_table.upsert(batch_df).select("eval_id").distinct()
        metrics_df = evaluate_few_scores(
            bins_table.read(matching=updated_eval_ids), ["eval_id"]
        )
        metrics_table.upsert(
            metrics_df.selectExpr("eval_id", "n_rows", "accuracy", "auc AS binned_auc")
        )

    bin_counts = (
        deduplicate_predictions(predictions.where(IS_VALID_PREDICTION))
        .groupBy(
            "eval_id", expr(f"floor(score * {SCORE_BINS}) / {SCORE_BINS} AS score")
        )
        .agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label = 0) AS negatives"),
        )
    )
    return start(bin_counts, upsert_metrics, folder, "update", pace)


def stream_hourly_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all predictions and return each evaluation's hourly accuracy."""
    output_dir = make_scratch_path(spark, "hourly-accuracy")
    replay_table(
        spark,
        sf_dir,
        "predictions",
        lambda stream, pace: start_hourly_accuracy(stream, output_dir, pace=pace),
    )
    return get_hourly_table(spark, output_dir).read()


def stream_prediction_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all predictions and return each evaluation's accuracy and binned AUC."""
    output_dir = make_scratch_path(spark, "running-metrics")
    replay_table(
        spark,
        sf_dir,
        "predictions",
        lambda stream, pace: start_running_metrics(stream, output_dir, pace=pace),
    )
    return get_metrics_table(spark, output_dir).read()
