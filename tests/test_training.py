"""Test trained models against brute-force references, and the jobs that save and extend those models."""

import math
from collections import Counter

import numpy as np
import pytest

from spinney.designs import (
    LARGE_TREE,
    MEAN_PROBABILITY,
    STUMP,
    Bagging,
    Design,
    TreeLimits,
)
from spinney.operators import passes as passes_module
from spinney.operators.learners import TrainingSpec
from spinney.operators.search import QualityMetrics, SearchPlan, train_ensemble
from spinney.operators.training_set import TrainingSet
from spinney.operators.trees import fit_exact_trees, fit_trees
from spinney.runtime import (
    BLOCK_BYTES,
    BROADCAST_BYTES,
    MARK_ROWS,
    checkpoint,
    session_settings,
)
from tests import brute_force
from tests.compare import assert_same_rows, is_near_expected_count, tokens


def assert_fitted_on(nodes, bag, limits):
    """Assert that node counts match the bag, every split reduces impurity, and the tree respects its limits."""
    n_rows, n_positive = Counter(), Counter()
    for features, label in zip(
        brute_force.get_feature_matrix(bag).tolist(), bag.label, strict=True
    ):
        visited = brute_force.path(nodes, features)
        n_rows.update(visited)
        n_positive.update(visited * label)
    for node_no, node in nodes.items():
        assert (node.n_rows, node.n_positive) == (n_rows[node_no], n_positive[node_no])
        assert node.prob == node.n_positive / node.n_rows
        if node.feature is not None:
            children = nodes[2 * node_no], nodes[2 * node_no + 1]
            assert min(child.n_rows for child in children) >= limits.node_size
            assert sum(
                brute_force.weighted_gini_impurity(*child[3:]) for child in children
            ) < brute_force.weighted_gini_impurity(*node[3:])
    assert max(nodes) < 2 ** (limits.max_depth + 1)
    assert sum(node.feature is None for node in nodes.values()) <= limits.max_nodes


def assert_near_optimal(trees, bags, limits):
    assert trees.keys() == bags.keys()
    for key, bag in bags.items():
        assert_fitted_on(trees[key], bag, limits)
    reference_trees = [brute_force.grow_tree(bag, limits) for bag in bags.values()]
    assert brute_force.total_impurity_decrease(
        trees.values()
    ) >= 0.9 * brute_force.total_impurity_decrease(reference_trees)


def test_shared_split_search_matches_brute_force_for_all_tree_limits(spark, odd_tables):
    bagging = Bagging(3, fraction=1.5)
    limits_by_ensemble = {
        0: TreeLimits(2, 50, 3),
        1: TreeLimits(30, 9, 3),
        2: TreeLimits(6, 25, 1),
        3: TreeLimits(4, 1, 3),
    }
    nodes = fit_exact_trees(
        TrainingSet.in_folder(spark, odd_tables),
        [TrainingSpec(bagging, limits_by_ensemble)],
    ).models
    trees = brute_force.collect_trees(
        nodes.selectExpr("*", "struct(ensemble_id, model_no) AS tree"), "tree"
    )
    assert trees == {
        (ensemble_id, bag_id): brute_force.grow_tree(bag, limits)
        for ensemble_id, limits in limits_by_ensemble.items()
        for bag_id, bag in brute_force.bags(
            brute_force.read_usable_rows(odd_tables), bagging
        ).items()
    }


@pytest.mark.parametrize("broadcast_bytes", [1, 1 << 26])
def test_sharding_a_bag_does_not_change_its_tree(spark, odd_tables, broadcast_bytes):
    data = TrainingSet.in_folder(spark, odd_tables)
    specs = [
        TrainingSpec(Bagging(2, 1.0), {0: TreeLimits(4, 9), 1: STUMP}),
        TrainingSpec(Bagging(9), {2: LARGE_TREE}),
    ]
    unsharded_models = fit_trees(data, specs).models.toArrow()
    with session_settings(spark, {BLOCK_BYTES: 8000, BROADCAST_BYTES: broadcast_bytes}):
        assert_same_rows(
            fit_trees(TrainingSet(data.table.repartition(3)), specs).models.toArrow(),
            unsharded_models,
        )


def test_training_recovers_from_cache_and_shuffle_loss_after_every_pass(
    spark, odd_tables, monkeypatch
):
    spark_env = spark.sparkContext._jsc.sc().env()
    checkpoints = []

    def checkpoint_and_simulate_executor_loss(states):
        checkpoints.append(checkpoint(states))
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpoints[-1]

    data = TrainingSet(TrainingSet.in_folder(spark, odd_tables).table.repartition(3))
    design = Design(Bagging(2, 1.0), TreeLimits(3, 8))
    baseline_models = train_ensemble(data, design).models.toArrow()
    monkeypatch.setattr(
        passes_module, "checkpoint", checkpoint_and_simulate_executor_loss
    )
    with session_settings(spark, {BLOCK_BYTES: 8000}):
        assert_same_rows(train_ensemble(data, design).models.toArrow(), baseline_models)
    assert len(checkpoints) > 3


def test_bin_edges_depend_only_on_usable_rows(spark, medium_tables):
    df = TrainingSet.in_folder(spark, medium_tables).table
    mostly_unusable = TrainingSet(
        df.selectExpr("* EXCEPT (label)", "IF(row_id % 4 = 0, label, NULL) AS label")
    )
    only_usable = TrainingSet(df.where("row_id % 4 = 0").repartition(3))
    with session_settings(spark, {MARK_ROWS: 200}):
        assert is_near_expected_count(max(map(len, mostly_unusable.marks)), 200)
        assert np.array_equal(mostly_unusable.edges(), only_usable.edges())


@pytest.mark.parametrize(
    ("learner", "member"), [(fit_trees, STUMP), (fit_exact_trees, STUMP)]
)
def test_every_learner_separates_two_clusters(spark, learner, member):
    points = [
        (i, float(i >= 20), i % 3 + 10.0 * (i >= 20), i % 7 / 7) for i in range(40)
    ]
    data = TrainingSet(
        spark.createDataFrame(
            points, "row_id bigint, label double, f1 double, f2 double"
        ),
        2,
    )
    plan = SearchPlan(
        [Design(Bagging(2), member), Design(Bagging(2), member, MEAN_PROBABILITY)]
    )
    assert plan.run(data, data.rows, learner) == [QualityMetrics(40, 1.0, 1.0)] * 2


def test_empty_bag_yields_no_tree_and_pure_bag_yields_single_leaf(spark):
    df = spark.createDataFrame(
        [(i, 1.0, i / 2) for i in range(3)], "row_id bigint, label double, f1 double"
    )
    trees = brute_force.collect_trees(
        train_ensemble(TrainingSet(df, 1), Design(Bagging(5))).models, "model_no"
    )
    assert trees == {model_no: {1: (None, None, 1.0, 1, 1)} for model_no in range(3)}


def assert_loss_minimized(models, bags):
    assert {model.bag_id for model in models} == bags.keys()
    for model in models:
        bag = bags[model.bag_id]
        weights = np.array(model.weights)
        design_matrix = np.column_stack(
            [np.ones(len(bag)), brute_force.get_feature_matrix(bag)]
        )
        signed_labels = 2 * bag.label.to_numpy() - 1
        losses = np.logaddexp(0, -signed_labels * (design_matrix @ weights))
        gradient = (
            design_matrix.T @ (signed_labels * np.expm1(-losses)) / len(bag)
            + 0.01 * weights
        )
        assert model.n_rows == len(bag)
        assert model.objective == pytest.approx(
            losses.mean() + 0.005 * weights @ weights, rel=1e-10
        )
        assert np.abs(gradient).max() < 1e-6
