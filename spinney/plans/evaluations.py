"""Metrics for previous evaluations, computed from their stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit

from spinney.functions.numbers import format_ratio
from spinney.operators.calibration import fit_isotonic_steps
from spinney.operators.metrics import (
    evaluate_counts,
    bootstrap_auc,
    compute_roc_curve,
    count_labels_by_score,
    downsample_roc_curve,
)
from spinney.runtime import checkpoint, make_scratch_path
from spinney.sources.files import require_safe_outputs
from spinney.sources.tables import read_with_schema, read_table, table_path
from spinney.sources.text_files import write_lines

# Null and NaN values do not satisfy this predicate.
IS_VALID_PREDICTION = "score BETWEEN 0 AND 1 AND label IN (0, 1)"


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Drop duplicate predictions. Having ``row_no`` in the key distributes a large evaluation across all tasks."""
    return predictions.dropDuplicates(["eval_id", "row_no"])


def compute_evaluation_metrics(predictions: DataFrame) -> DataFrame:
    """Compute metrics over the valid rows of each ``eval_id`` and count its invalid rows as ``n_invalid``."""
    counts = predictions.withColumn(
        "valid", expr(f"coalesce({IS_VALID_PREDICTION}, false)")
    ).selectExpr(
        "eval_id",
        "row_no",
        "IF(valid, score, NULL) AS score",
        "int(valid AND label = 1) AS positives",
        "int(valid AND label = 0) AS negatives",
        "int(NOT valid) AS n_invalid",
    )
    return evaluate_counts(counts, ["eval_id"], row_key="row_no")


def run_result_lines(
    spark: SparkSession, predictions_path: str, output_path: str
) -> DataFrame:
    """Write one RESULT line per evaluation to text files, overwriting any existing output."""
    require_safe_outputs(spark, [predictions_path], [output_path])
    predictions = read_with_schema(spark, predictions_path, "predictions")
    line = concat(
        expr("concat('RESULT label=', eval_id, ' testCount=', n_rows, ' accuracy=')"),
        format_ratio("tp + tn", "n_rows"),
        lit(" auc="),
        format_ratio("half_wins", "half_pairs"),
    )
    lines = checkpoint(
        compute_evaluation_metrics(predictions).select("eval_id", line.alias("line"))
    )
    write_lines(lines, output_path)
    return lines


def _read_valid_score_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_labels_by_score(
        deduplicate_predictions(
            read_table(spark, folder, "predictions").where(IS_VALID_PREDICTION)
        ),
        ["eval_id"],
    )


def prediction_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row counts, confusion matrix, accuracy and exact AUC of each evaluation."""
    return compute_evaluation_metrics(
        read_table(spark, sf_dir, "predictions")
    ).selectExpr(
        "eval_id", "n_rows", "n_invalid", "tp", "fp", "tn", "fn", "accuracy", "auc"
    )


def roc_curve_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full ROC curve of each evaluation, with the accuracy at each threshold."""
    return compute_roc_curve(
        _read_valid_score_counts(spark, sf_dir), ["eval_id"]
    ).select("eval_id", "point_no", "threshold", "tp", "fp", "tpr", "fpr", "accuracy")


def approximate_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample each evaluation's ROC curve to at most 1,000 points and compute the area under it."""
    return downsample_roc_curve(_read_valid_score_counts(spark, sf_dir), ["eval_id"])


def auc_bootstrap_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each evaluation's AUC and its standard error over 100 bootstrap resamples."""
    return bootstrap_auc(_read_valid_score_counts(spark, sf_dir), ["eval_id"])


def score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the isotonic calibration steps that map each evaluation's scores to observed positive rates."""
    return fit_isotonic_steps(_read_valid_score_counts(spark, sf_dir), ["eval_id"])


def result_line_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return one machine-readable RESULT line per evaluation."""
    return run_result_lines(
        spark,
        table_path(sf_dir, "predictions"),
        make_scratch_path(spark, "result-lines"),
    )
