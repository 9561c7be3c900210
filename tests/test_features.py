"""Tests that approximate feature statistics stay within their error bounds of the exact values."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from spinney.designs import Bagging
from spinney.operators.binning import bin_numbers, choose_edges, count_per_cell
from spinney.operators.quantiles import compute_quantiles
from spinney.operators.training_set import TrainingSet
from spinney.plans import features
from spinney.runtime import MARK_ROWS, session_settings
from spinney.sources.tables import table_path
from tests import brute_force


@pytest.fixture(params=["odd_tables", "medium_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_value_ranges(spark, tables):
    table = pq.read_table(table_path(tables, "train_rows"))
    ranges = sorted(features.feature_value_ranges(spark, tables).collect())
    assert [row.feature for row in ranges] == list(range(1, 29))
    for row in ranges:
        values = table[f"f{row.feature}"].drop_null().to_numpy()
        finite = values[np.isfinite(values)].tolist()
        assert row[1:4] == (
            len(finite),
            len(table) - len(values),
            len(values) - len(finite),
        )
        assert (row.min_value, row.max_value) == (
            min(finite, default=None),
            max(finite, default=None),
        )
        assert row.n_distinct == pytest.approx(len(set(finite)), rel=0.03)


def test_quantile_edges_are_observed_values_within_rank_error(spark, tables):
    columns = brute_force.get_feature_matrix(brute_force.read_usable_rows(tables)).T
    n_rows = columns.shape[1]
    with session_settings(spark, {MARK_ROWS: 500}):
        edges = sorted(features.feature_quantile_edges(spark, tables).collect())
    assert len(edges) == (28 * 31 if n_rows else 0)
    assert edges == sorted(edges, key=lambda row: (row.feature, row.edge))
    for row in edges:
        values = columns[row.feature - 1]
        quantile = row.edge_no / 32
        assert row.n_rows == n_rows and row.edge in values
        assert (values < row.edge).sum() <= n_rows * (quantile + 0.001)
        assert (values <= row.edge).sum() >= n_rows * (quantile - 0.001)


@pytest.mark.parametrize("sample_rows", [5, 300])
def test_exact_quantiles_are_independent_of_sample_size(
    spark, medium_tables, sample_rows
):
    data = TrainingSet(TrainingSet.in_folder(spark, medium_tables).table.repartition(3))
    values = brute_force.get_feature_matrix(brute_force.read_usable_rows(medium_tables))
    expected = np.quantile(values, np.arange(1, 32) / 32, axis=0, method="inverted_cdf")
    with session_settings(spark, {MARK_ROWS: sample_rows}):
        assert np.array_equal(compute_quantiles(data, 32), expected.T)


def test_binning_separates_dominant_value_from_rare_neighbours():
    values = np.array([-1.0, *[5.0] * 998, 9.0])
    edges = choose_edges(
        np.unique(values), np.array([count_per_cell(values, np.unique(values))] * 2), 64
    )
    assert len(np.unique(bin_numbers(values[None], edges[None]))) == 3


@pytest.mark.parametrize("route", ["spark", "tiny_blocks"])
def test_approximate_root_splits_are_near_optimal_with_exact_counts(
    spark, tables, request, route
):
    request.getfixturevalue(route)
    bags = brute_force.bags(brute_force.read_usable_rows(tables), Bagging(40))
    splits = features.approximate_root_splits(spark, tables).collect()
    assert sorted(split.bag_id for split in splits) == list(bags)
    for split in splits:
        values, labels = (
            brute_force.get_feature_matrix(bags[split.bag_id]),
            bags[split.bag_id].label.to_numpy(),
        )
        left_mask = values[:, split.feature - 1] <= split.threshold
        parent, *children = (
            (len(subset), subset.sum())
            for subset in (labels, labels[left_mask], labels[~left_mask])
        )
        gain = brute_force.weighted_gini_impurity(*parent) - sum(
            brute_force.weighted_gini_impurity(*child) for child in children
        )
        assert (split.n_rows, split.n_positive, split.n_left, split.positive_left) == (
            *parent,
            *children[0],
        )
        assert min(children)[0] >= 5 and split.gain == pytest.approx(float(gain))
        assert (
            gain
            >= brute_force.find_best_split(values, labels, 5)[0]
            - 0.003 * len(labels)
            - 1
        )


def test_shift_report_returns_ks_distance_at_lowest_maximizing_value(
    spark, tables, many_ranges
):
    train, test = (
        brute_force.read_usable_rows(tables, name)
        for name in ("train_rows", "test_rows")
    )
    report = features.holdout_shift_report(spark, tables).collect()
    assert sorted(row.column_name for row in report) == sorted(train.columns[2:])
    for name, n_train, n_test, *actual in report:
        assert (n_train, n_test) == (len(train), len(test))
        if not n_train:
            assert actual == [None] * 3
            continue
        values = np.union1d(train[name], test[name])
        cumulative_counts = [
            np.searchsorted(np.sort(rows[name]), values, "right")
            for rows in (train, test)
        ]
        cdf_diffs = np.abs(
            cumulative_counts[0] * n_test - cumulative_counts[1] * n_train
        ) / (n_train * n_test)
        scale = np.sqrt(n_train * n_test / (n_train + n_test))
        assert actual == [
            pytest.approx(cdf_diffs.max()),
            values[cdf_diffs.argmax()],
            pytest.approx(cdf_diffs.max() * scale),
        ]
