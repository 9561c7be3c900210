"""Tests for the shared checkpoint directory, session settings and physical plan structure."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from spinney import runtime
from spinney.plans import bags, evaluations, stored_models


def make_fake_session(master, conf):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_session_runs_query_with_spark_ui_disabled(spark):
    assert spark.range(1, 1001).groupBy().sum().first()[0] == 500500
    assert spark.sparkContext.uiWebUrl is None


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {runtime.CHECKPOINT_DIR: "hdfs:///shared"})
    runtime.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR):
        runtime.get_shared_folder(make_fake_session("yarn", {}))


def test_settings_are_restored_after_an_error(spark):
    overrides = {runtime.MAX_TASKS: 1, "spark.sql.shuffle.partitions": 1}
    with pytest.raises(InterruptedError), runtime.session_settings(spark, overrides):
        assert runtime.compute_task_count(spark, 1000) == 1
        raise InterruptedError
    assert (
        runtime.compute_task_count(spark, 1000) >= 1000
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (stored_models.majority_vote_scores, 0),
        (bags.bootstrap_bags, 0),
        (bags.disjoint_bags, 1),
        (evaluations.prediction_metrics, 2),
        (evaluations.roc_curve_points, 3),
    ],
)
def test_plans_limit_shuffles_and_avoid_unscalable_operators(
    spark, medium_tables, capsys, query, most_shuffles
):
    plan = get_physical_plan(query(spark, medium_tables), capsys)
    assert plan.count(") Exchange") <= most_shuffles
    for operator in (
        "SinglePartition",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert operator not in plan
