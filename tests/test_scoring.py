"""Tests for tree traversal and the aggregation of ensemble predictions."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.designs import Bagging
from spinney.functions.forest import Forest
from spinney.operators import search, stored_trees, votes
from spinney.operators.scoring import NODE_BYTES, Ensembles
from spinney.operators.training_set import TrainingSet
from spinney.plans import stored_models
from spinney.runtime import BROADCAST_BYTES, session_settings
from spinney.sources.labelled import read_test_rows
from spinney.sources.model_store import load_ensembles
from spinney.sources.tables import SCHEMAS, read_table, table_path
from tests import brute_force, made_up_tables
from tests.compare import assert_same_frames, assert_same_rows

_values = st.integers(-2, 2).map(float)
_nodes = st.builds(
    brute_force.Node,
    st.sampled_from([1, 2, 3, 1, 2, None]),
    _values | st.none(),
    st.floats(0, 1),
)
_trees = st.dictionaries(st.integers(1, 15), _nodes, min_size=8).filter(
    lambda nodes: 1 in nodes
)


def build_forest(trees):
    rows = [
        (0, 3 * i, node_no, *node[:3])
        for i, nodes in enumerate(trees)
        for node_no, node in nodes.items()
    ]
    return Forest(made_up_tables.to_arrow_table("tree_nodes", rows))


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(_trees, min_size=1, max_size=3), st.integers(1, 140))
def test_tree_traversal_matches_brute_force(trees, n_rows):
    features = np.random.default_rng(n_rows).integers(-2, 3, (n_rows, 3)).astype(float)
    forest = build_forest(trees)
    assert np.array_equal(
        forest.probabilities(features.T), brute_force.probabilities(trees, features)
    )
    assert forest.exit_counts(features.T, np.ones(n_rows))[0].sum() == n_rows * len(
        trees
    )


def test_supports_trees_with_more_than_256_leaves():
    rng = np.random.default_rng(0)
    large_tree = {
        i: brute_force.Node(i.bit_length() if i < 1024 else None, 0.5, i / 2048)
        for i in range(1, 2048)
    }
    trees = [{1: brute_force.Node(None, None, 0.5)}, large_tree]
    features = rng.random((300, 10))
    assert np.array_equal(
        build_forest(trees).probabilities(features.T),
        brute_force.probabilities(trees, features),
    )


def test_tied_vote_predicts_0_and_mean_of_one_half_predicts_1(spark):
    nodes_df = spark.createDataFrame(
        [(0, 0, 1, None, None, 0.75), (0, 1, 1, None, None, 0.25)],
        SCHEMAS["tree_nodes"],
    )
    features_df = spark.createDataFrame(pa.table({"features": [[0.0]]}))
    (scored,) = Ensembles.of_nodes(nodes_df).scores(features_df, keep=[]).collect()
    assert (
        scored.vote_score,
        scored.vote_label,
        scored.mean_score,
        scored.mean_label,
    ) == (0.5, 0, 0.5, 1)


def test_ensembles_exceeding_broadcast_limit_are_scored_in_chunks(spark, small_tables):
    test_df = read_test_rows(spark, small_tables)
    expected = load_ensembles(spark, small_tables).scores(test_df, ["row_id"]).toArrow()
    with session_settings(spark, {BROADCAST_BYTES: 60_000}):
        assert_same_rows(
            load_ensembles(spark, small_tables).scores(test_df, ["row_id"]).toArrow(),
            expected,
        )


WHOLE_ENSEMBLE_JOBS = {
    "prefixes": lambda ensembles, data: votes.count_prefix_votes(ensembles, data.rows),
    "pairs": lambda ensembles, data: votes.count_pairwise_outcomes(
        ensembles, data.rows
    ),
    "greedy": lambda ensembles, data: votes.select_members_greedily(
        ensembles, data.rows, 3
    ),
    "out_of_bag": lambda ensembles, data: search.out_of_bag(
        ensembles, Bagging(12, fraction=1.0), data.rows
    ),
    "refit": stored_trees.dealt_stop_counts,
}


@pytest.mark.parametrize("job", WHOLE_ENSEMBLE_JOBS.values(), ids=WHOLE_ENSEMBLE_JOBS)
def test_whole_ensemble_jobs_return_same_results_when_chunked(spark, small_tables, job):
    def load_chunk(nodes):
        if len(nodes) > 30:
            raise MemoryError("a task got more nodes than the limit allows")
        return Forest(nodes)

    stumps = [
        (ensemble_id, tree, *node)
        for ensemble_id, n_trees in ((0, 12), (7, 2))
        for tree in range(n_trees)
        for node in (
            (1, tree + 1, 0.5, 0.5),
            (2, None, None, tree / 25),
            (3, None, None, 1 - tree / 30),
        )
    ]
    nodes_df = spark.createDataFrame(stumps, SCHEMAS["tree_nodes"])
    data = TrainingSet.in_folder(spark, small_tables)
    expected = job(Ensembles.of_nodes(nodes_df), data).toArrow()
    with session_settings(spark, {BROADCAST_BYTES: 30 * NODE_BYTES}):
        assert_same_rows(
            job(replace(Ensembles.of_nodes(nodes_df), load=load_chunk), data).toArrow(),
            expected,
        )
    assert len(expected) > 3


def test_export_overwrites_previous_export(spark, small_tables, odd_tables, tmp_path):
    stored_models.run_export(spark, small_tables, str(tmp_path))
    stored_models.run_export(spark, odd_tables, str(tmp_path))
    partition_dirs = {path.name for path in tmp_path.iterdir() if path.is_dir()}
    assert partition_dirs == {
        f"ensemble_id={ensemble_id}" for ensemble_id in (1, 2, 3, 5, -(2**40))
    }


def test_refit_preserves_splits_and_is_idempotent(spark, odd_tables, tmp_path):
    train_path = table_path(odd_tables, "train_rows")
    splits_df = read_table(spark, odd_tables, "tree_nodes").drop("prob")
    refit_df = stored_models.run_refit(
        spark, odd_tables, train_path, str(tmp_path / "once")
    )
    assert_same_frames(refit_df.select(*splits_df.columns), splits_df)
    assert_same_frames(
        stored_models.run_refit(
            spark, str(tmp_path / "once"), train_path, str(tmp_path / "2")
        ),
        refit_df,
    )
