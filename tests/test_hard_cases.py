"""Tests for training on synthetic edge cases: class imbalance, outliers, deep trees and huge sampling fractions."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from spinney.designs import Bagging, Design, TreeLimits
from spinney.functions.draws import poisson, random_bits
from spinney.operators import packing
from spinney.operators.learners import TrainingSpec, pack_bags
from spinney.operators.search import ResultCheckError, train_ensemble
from spinney.operators.training_set import TrainingSet
from spinney.operators.trees import fit_exact_trees, fit_trees
from spinney.plans import requests, searches
from spinney.runtime import BLOCK_BYTES, BROADCAST_BYTES, session_settings
from spinney.sources.tables import feature_names, get_train_test_paths
from tests import made_up_tables
from tests.compare import assert_same_rows, get_shuffle_write_bytes


def make_labelled_rows(features, labels):
    rows = pd.DataFrame(features, columns=feature_names(features.shape[1]))
    return rows.assign(
        row_id=rows.index,
        label=labels.astype(float),
        source_file=(rows.index % 2).astype(str),
    )


@pytest.fixture(scope="module")
def rare_class(tmp_path_factory):
    """Write train and test sets with about 0.3% positives: the upper tail of f1 and a narrow central range of f2."""
    data_dir = tmp_path_factory.mktemp("rare")
    rng = np.random.default_rng(0)
    for path, n_rows in zip(get_train_test_paths(data_dir), (200_000, 30_000)):
        features = rng.standard_normal((n_rows, 28)).round(3)
        labels = (features[:, 0] > 2.8) | (np.abs(features[:, 1] - 0.3) < 0.0005)
        make_labelled_rows(features, labels).sort_values("f1").to_parquet(
            path, index=False, row_group_size=25_000
        )
    return str(data_dir)


@pytest.fixture(params=[1 << 27, 1 << 20], ids=["in one task", "sharded"])
def both_routes(spark, request):
    with session_settings(spark, {BLOCK_BYTES: request.param}):
        yield


@pytest.mark.parametrize(
    "search", [searches.run_tree_setting_search, searches.run_prefix_search]
)
def test_binned_trees_preserve_exact_tree_auc_on_imbalanced_data(
    spark, rare_class, search
):
    paths = get_train_test_paths(rare_class)
    binned, exact = (
        search(spark, *paths, learner=learner).collect()
        for learner in (fit_trees, fit_exact_trees)
    )
    assert all(
        actual.auc > max(0.9, baseline.auc - 0.02)
        for actual, baseline in zip(binned, exact, strict=True)
    )


def test_forty_full_bags_shuffle_less_than_dataset_size(spark, rare_class):
    data = TrainingSet.in_folder(spark, rare_class)
    design = Design(Bagging(40, 1.0), TreeLimits(2, 4))
    expected = train_ensemble(data, design).models.toArrow()
    bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, {BLOCK_BYTES: 4 << 20}):
        assert_same_rows(train_ensemble(data, design).models.toArrow(), expected)
    assert get_shuffle_write_bytes(spark) - bytes_before < data.n_rows * data.n_features


def test_bag_that_fits_one_task_is_sharded_across_idle_cores(spark, rare_class):
    data = TrainingSet.in_folder(spark, rare_class)
    with session_settings(spark, {BLOCK_BYTES: 64 << 20}):
        bags = pack_bags(data, [TrainingSpec(Bagging(1), {})], data.rows)
    assert bags.most_shards == spark.sparkContext.defaultParallelism


def test_states_exceeding_broadcast_limit_are_sent_in_chunks(
    spark, odd_tables, monkeypatch
):
    data = TrainingSet.in_folder(spark, odd_tables)
    design = Design(Bagging(3, 1.0), TreeLimits(3, 8))
    expected = train_ensemble(data, design).models.toArrow()
    monkeypatch.setattr(packing, "_LIKELY_STATE_BYTES", 1)
    with session_settings(spark, {BLOCK_BYTES: 8000, BROADCAST_BYTES: 450}):
        assert_same_rows(train_ensemble(data, design).models.toArrow(), expected)


def test_node_number_overflow_raises(spark):
    values = np.arange(200.0)
    data = TrainingSet(
        spark.createDataFrame(make_labelled_rows(values[:, None], values % 2)), 1
    )

    def get_fitted_depth(max_depth):
        nodes = train_ensemble(
            data, Design(Bagging(1), TreeLimits(max_depth, 500, 1)), fit_exact_trees
        ).models
        return nodes.selectExpr("max(node_no)").first()[0].bit_length() - 1

    assert get_fitted_depth(62) == 62
    with pytest.raises(Exception, match="below depth 62"):
        get_fitted_depth(150)


def test_huge_sampling_fractions_return_results_alongside_normal_requests(
    spark, tmp_path
):
    rows = [(i, None, float(i % 2), *[i % 2 + 0.5] * 28) for i in range(200)]
    fractions = [1.0, 2e9, 1e13, 1e300]
    request_rows = [
        (i, 3, None, None, None, "SampledFraction", fraction, None)
        for i, fraction in enumerate(fractions)
    ]
    data_dir = made_up_tables.write(
        tmp_path,
        {
            "train_rows": rows,
            "test_rows": rows[:10],
            "experiment_requests": request_rows,
        },
    )
    results = requests.requested_experiments(spark, data_dir).select(
        "request_id", "n_test", "accuracy", "auc"
    )
    assert sorted(results.collect()) == [
        (0, 10, 1, 1),
        (1, 10, 1, 1),
        (2, 10, 1, 1),
        (3, 10, None, None),
    ]
    z_scores = (poisson(1e13, random_bits(np.arange(20_000), 0)) - 1e13) / np.sqrt(1e13)
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.03)


def test_search_raises_on_missing_ensemble(spark, odd_tables):
    def fit_and_drop_ensemble(data, specs):
        ensembles = fit_trees(data, specs)
        return replace(ensembles, models=ensembles.models.where("ensemble_id != 1"))

    with pytest.raises(ResultCheckError, match="no result"):
        searches.run_tree_setting_search(
            spark, *get_train_test_paths(odd_tables), learner=fit_and_drop_ensemble
        )


def generate_outlier_bag(outlier_value):
    rng = np.random.default_rng(0)
    features = rng.standard_normal((500, 28))
    labels = features[:, 0] + features[:, 1] + rng.standard_normal(500) > 0
    features[labels.argmin()] = outlier_value
    return features, labels
