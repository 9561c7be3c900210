"""Tests for accuracy and AUC against pairwise counting, and for the error bounds of approximate ROC curves."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from spinney.operators import metrics
from spinney.plans import evaluations
from spinney.runtime import session_settings
from spinney.sources.tables import read_table, table_path
from tests import brute_force

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


@pytest.fixture(scope="module")
def two_class_evaluations(odd_tables):
    rows = pd.read_parquet(table_path(odd_tables, "predictions")).drop_duplicates(
        ["eval_id", "row_no"]
    )
    valid = rows[rows.score.between(0, 1) & rows.label.isin([0, 1])]
    return {
        eval_id: scored
        for eval_id, scored in valid.groupby("eval_id")
        if scored.label.nunique() == 2
    }


def test_auc_counts_ties_as_half_across_batches_and_partitions(
    spark, odd_tables, two_class_evaluations, monkeypatch
):
    monkeypatch.setattr(metrics, "_PART_BYTES", 1)
    with session_settings(spark, SMALL_PARTITION_CONF):
        actual = dict(
            evaluations.prediction_metrics(spark, odd_tables)
            .select("eval_id", "auc")
            .dropna()
            .collect()
        )
    expected = {
        eval_id: brute_force.auc(rows.score, rows.label)
        for eval_id, rows in two_class_evaluations.items()
    }
    assert actual == pytest.approx(expected, abs=1e-12)


def test_auc_matches_spark_ml(spark, odd_tables):
    scored_df = (
        read_table(spark, odd_tables, "predictions")
        .where("eval_id = 2")
        .selectExpr("*", "'votes' AS name")
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored_df)
    assert metrics.evaluate(scored_df, ["name"]).first().auc == pytest.approx(
        expected, abs=1e-12
    )


def test_pair_counts_are_exact_for_trillions_of_rows(spark):
    class_counts = [(10**12 + 3 * i, 10**12 - 10**11 * i) for i in range(6)]
    rows = [(0, i / 10, *pair) for i, pair in enumerate(class_counts)]
    counts_df = spark.createDataFrame(
        rows, "key int, score double, positives bigint, negatives bigint"
    )
    actual = metrics.evaluate_counts(counts_df, ["key"]).first()
    u_statistic = sum(
        positives
        * negatives
        * (
            Fraction(1, 2)
            if negative_rank == positive_rank
            else negative_rank < positive_rank
        )
        for positive_rank, (positives, _) in enumerate(class_counts)
        for negative_rank, (_, negatives) in enumerate(class_counts)
    )
    assert actual.half_wins == 2 * u_statistic


def test_downsampled_roc_has_exact_points_and_approximate_auc(
    spark, odd_tables, many_ranges, two_class_evaluations
):
    curves = evaluations.approximate_auc(spark, odd_tables).collect()
    assert {curve.eval_id for curve in curves} == two_class_evaluations.keys()
    for curve in curves:
        rows = two_class_evaluations[curve.eval_id]
        negative_scores, positive_scores = (
            rows.score[rows.label == label].to_numpy() for label in (0, 1)
        )
        exact_points = {
            ((negative_scores >= score).mean(), (positive_scores >= score).mean())
            for score in rows.score
        }
        points = list(zip(curve.fpr, curve.tpr, strict=True))
        assert (curve.n_positive, curve.n_negative) == (
            len(positive_scores),
            len(negative_scores),
        )
        assert (
            len(points) <= 1000
            and points[-1] == (1, 1)
            and points == sorted(exact_points & set(points))
        )
        assert curve.auc == pytest.approx(
            np.trapezoid([0, *curve.tpr], [0, *curve.fpr])
        )
        assert curve.auc == pytest.approx(
            brute_force.auc(rows.score, rows.label), abs=0.002
        )


def test_bootstrap_errors_match_theory_regardless_of_partitioning(
    spark, odd_tables, two_class_evaluations
):
    errors = sorted(evaluations.auc_bootstrap_error(spark, odd_tables).collect())
    assert [row.eval_id for row in errors] == sorted(two_class_evaluations)
    for row in errors:
        scored = two_class_evaluations[row.eval_id]
        concordance = brute_force.compute_pairwise_concordance(
            scored.score, scored.label
        )
        variance = (
            concordance.mean(axis=1).var() / row.n_positive
            + concordance.mean(axis=0).var() / row.n_negative
        )
        assert row.auc == pytest.approx(concordance.mean())
        assert row.std_error == pytest.approx(np.sqrt(variance), rel=0.3)
    with session_settings(spark, SMALL_PARTITION_CONF):
        assert (
            sorted(evaluations.auc_bootstrap_error(spark, odd_tables).collect())
            == errors
        )


def test_writing_result_lines_is_idempotent(spark, odd_tables, tmp_path):
    for _ in range(2):
        lines_df = evaluations.run_result_lines(
            spark, table_path(odd_tables, "predictions"), str(tmp_path)
        )
    written_lines = [
        line
        for file in tmp_path.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(written_lines) == sorted(row.line for row in lines_df.collect())
    assert "RESULT label=-8 testCount=128 accuracy=0.007813 auc=NaN" in written_lines
