"""Test paired comparisons, calibration and scoring of tables without row IDs against reference implementations."""

from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pytest

from spinney.designs import AGGREGATIONS, MAJORITY_VOTE
from spinney.operators.scoring import Ensembles
from spinney.plans import evaluations, stored_models
from spinney.runtime import BROADCAST_BYTES, session_settings
from spinney.sources.labelled import read_test_rows
from spinney.sources.tables import feature_names, read_table, table_path
from tests import brute_force, made_up_tables
from tests.compare import assert_same_rows


def score_stored_ensembles(folder):
    """Return the usable test rows and each valid ensemble's scores and predicted labels for them."""
    test, nodes = brute_force.read_usable_rows(folder, "test_rows"), pd.read_parquet(
        table_path(folder, "tree_nodes")
    )
    aggregation_by_id = (
        pd.read_parquet(table_path(folder, "ensembles"))
        .set_index("ensemble_id")
        .aggregation.fillna(MAJORITY_VOTE)
    )
    nodes, predictions = (
        nodes.astype({"feature": "Int64"}).astype(object).replace({np.nan: None}),
        {},
    )
    for ensemble_id, aggregation in sorted(aggregation_by_id.items()):
        trees = [
            {
                node.node_no: brute_force.Node(node.feature, node.threshold, node.prob)
                for node in tree.itertuples()
            }
            for _, tree in nodes[nodes.ensemble_id == ensemble_id].groupby("model_no")
        ]
        if aggregation in AGGREGATIONS and (
            trees := [tree for tree in trees if 1 in tree]
        ):
            probs = brute_force.probabilities(
                trees, brute_force.get_feature_matrix(test)
            )
            votes = (probs >= 0.5).mean(axis=0)
            means = sum(probs) / len(probs)
            predictions[ensemble_id] = (
                (votes, votes > 0.5)
                if aggregation == MAJORITY_VOTE
                else (means, means >= 0.5)
            )
    return test, predictions


@pytest.mark.parametrize(
    ("tables", "route"), [("medium_tables", "spark"), ("odd_tables", "no_broadcasts")]
)
def test_paired_comparison_matches_brute_force_for_all_ensemble_pairs(
    spark, request, many_ranges, tables, route
):
    folder, _ = map(request.getfixturevalue, (tables, route))
    test, predictions = score_stored_ensembles(folder)
    rows = sorted(stored_models.paired_ensemble_comparison(spark, folder).collect())
    assert [row[:2] for row in rows] == list(combinations(predictions, 2)) != []
    for id_a, id_b, n_test, *actual in rows:
        paired_scores = predictions[id_a][0], predictions[id_b][0]
        correct_a, correct_b = (
            (scores >= 0.5) == test.label for scores in paired_scores
        )
        diffs = brute_force.compute_pairwise_concordance(
            paired_scores[0], test.label
        ) - brute_force.compute_pairwise_concordance(paired_scores[1], test.label)
        std_error = np.sqrt(
            sum(
                means.var(ddof=1) / len(means)
                for means in (diffs.mean(axis=0), diffs.mean(axis=1))
            )
        )
        expected = [
            (correct_a & ~correct_b).sum(),
            (correct_b & ~correct_a).sum(),
            diffs.mean(),
            std_error,
        ]
        assert n_test == len(test) and actual == pytest.approx(
            expected, rel=1e-9, abs=1e-14
        )


@pytest.mark.parametrize(
    ("labels", "has_gap"), [([], False), ([1, 1, 1], False), ([1, 1, 0], True)]
)
def test_comparison_statistics_are_null_with_too_few_rows(
    spark, tmp_path, labels, has_gap
):
    rows = [(i, None, float(label), *[i / 2] * 28) for i, label in enumerate(labels)]
    folder = made_up_tables.write(
        tmp_path, {**made_up_tables.generate_edge_case_tables(), "test_rows": rows}
    )
    comparisons = stored_models.paired_ensemble_comparison(spark, folder).collect()
    assert {
        (row.n_test, row.auc_gap is not None, row.std_error) for row in comparisons
    } == {(len(labels), has_gap, None)}


def test_comparison_and_calibration_return_no_rows_for_empty_tables(
    spark, empty_tables
):
    assert stored_models.paired_ensemble_comparison(spark, empty_tables).collect() == []
    assert evaluations.score_calibration(spark, empty_tables).collect() == []


def test_scoring_without_row_ids_preserves_duplicates(spark, odd_tables, tmp_path):
    (test, predictions), input_path = score_stored_ensembles(odd_tables), str(
        tmp_path / "plain.parquet"
    )
    pd.read_parquet(table_path(odd_tables, "test_rows"))[
        [*feature_names()[::-1], "label"]
    ].to_parquet(input_path)
    expected = [
        (ensemble_id, *row)
        for ensemble_id, scores_and_labels in predictions.items()
        for row in zip(
            test.label,
            brute_force.get_feature_matrix(test).tolist(),
            *scores_and_labels,
        )
    ]
    classified = stored_models.run_classification(
        spark, odd_tables, input_path, str(tmp_path / "a")
    )
    assert sorted(classified.collect()) == sorted(expected)
    assert stored_models.run_scoring(
        spark, odd_tables, input_path, str(tmp_path / "b")
    ).count() >= len(expected)
    with pytest.raises(ValueError, match="lacks the columns f7"):
        stored_models.classify_table(
            spark.read.parquet(input_path).drop("f7"), odd_tables
        )


def test_models_over_broadcast_limit_are_broadcast_in_chunks_without_shuffle(
    spark, medium_tables, monkeypatch
):
    nodes = read_table(spark, medium_tables, "tree_nodes")
    rows = read_test_rows(spark, medium_tables)
    expected = Ensembles.of_nodes(nodes).scores(rows, ["row_id"]).toArrow()
    monkeypatch.delattr("spinney.operators.scoring._scan_by_shuffle")
    with session_settings(spark, {BROADCAST_BYTES: 600_000}):
        assert nodes.count() * 64 > 600_000
        assert_same_rows(
            Ensembles.of_nodes(nodes).scores(rows, ["row_id"]).toArrow(), expected
        )


def test_calibration_matches_isotonic_regression_max_min_formula(
    spark, odd_tables, monkeypatch
):
    rows = pd.read_parquet(table_path(odd_tables, "predictions")).drop_duplicates(
        ["eval_id", "row_no"]
    )
    expected = []
    for eval_id, eval_rows in rows[
        rows.score.between(0, 1) & rows.label.isin([0, 1])
    ].groupby("eval_id"):
        counts = (
            eval_rows.groupby(eval_rows.score + 0.0)
            .label.agg(["size", "sum"])
            .astype(int)
        )
        cum_rows, cum_positives = (
            np.append(0, counts[name].cumsum()) for name in counts
        )
        fitted = []
        for i in range(len(counts)):
            positive_rates = (cum_positives[i + 1 :] - cum_positives[: i + 1, None]) / (
                cum_rows[i + 1 :] - cum_rows[: i + 1, None]
            )
            fitted.append(Fraction(positive_rates.min(axis=1).max()))
        for step_no, (positive_rate, indices) in enumerate(
            groupby(range(len(counts)), fitted.__getitem__), 1
        ):
            step = counts.iloc[list(indices)]
            expected.append(
                (
                    eval_id,
                    step_no,
                    step.index[0],
                    step.index[-1],
                    *step.sum(),
                    positive_rate,
                )
            )
    monkeypatch.setattr("spinney.operators.calibration._POOLED_BYTES", 1)
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, small_batch_conf):
        assert (
            sorted(evaluations.score_calibration(spark, odd_tables).collect())
            == expected
        )
