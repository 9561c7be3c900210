"""End-to-end CLI tests covering argument parsing, output files and printed results."""

import pytest

from spinney import cli
from spinney.designs import LARGE_TREE, MAJORITY_VOTE, Bagging
from spinney.sources.tables import get_train_test_paths
from tests import brute_force
from tests.compare import tokens


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: spinney {command}" in capsys.readouterr().out


def test_defaults_and_subsets_are_parsed():
    parse = cli.build_parser().parse_args
    assert parse(["convert", "in", "train", "test"]).test_size == 500_000
    assert parse(["sweep", "train", "test"]).mode == "shared"
    assert parse(["subsets", "in", "out", "10k:10000:1000"]).subsets == [
        ("10k", 10_000, 1000)
    ]


def test_experiment_prints_result_line(run, odd_tables):
    kind, values = tokens(
        run("experiment", *get_train_test_paths(odd_tables), "--num-models", 3).strip()
    )
    assert (kind, values["numModels"]) == ("RESULT", "3") and float(values["auc"]) > 0.6


def test_learner_option_selects_learner(run, odd_tables):
    def get_auc(learner):
        return float(
            tokens(
                run(
                    "experiment",
                    *get_train_test_paths(odd_tables),
                    "--learner",
                    learner,
                ).strip()
            )[1]["auc"]
        )

    train, test = (
        brute_force.read_usable_rows(odd_tables, name)
        for name in ("train_rows", "test_rows")
    )
    trees = [
        brute_force.grow_tree(bag, LARGE_TREE)
        for bag in brute_force.bags(train, Bagging(10)).values()
    ]
    assert (
        get_auc("exact")
        == pytest.approx(brute_force.quality(trees, test, MAJORITY_VOTE)[1], abs=1e-6)
        != get_auc(2)
    )


def test_invalid_argument_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="fraction must be positive"):
        run("replication-check", "train", 40, 0)


def test_trained_model_passes_audit_and_batch_scores_match_streaming(
    spark, run, odd_tables, tmp_path
):
    train_path, test_path = get_train_test_paths(odd_tables)
    model_path = tmp_path / "model"
    unlabelled_path = tmp_path / "unlabelled"
    spark.read.parquet(test_path).drop("label").write.parquet(str(unlabelled_path))
    run(
        "train",
        train_path,
        model_path,
        "--num-models",
        5,
        "--fraction",
        0.5,
        "--max-nodes",
        8,
    )
    assert "true|" in run("report", "stored_ensemble_audit", model_path)
    run("score", model_path, unlabelled_path, tmp_path / "batch")
    run(
        "follow",
        "scores",
        unlabelled_path,
        tmp_path / "stream",
        "--data-folder",
        model_path,
    )
    batch_scores, stream_scores = (
        sorted(
            spark.read.parquet(str(tmp_path / folder))
            .select("row_id", "vote_score", "mean_score")
            .collect()
        )
        for folder in ("batch", "stream/scores")
    )
    assert len(batch_scores) > 100 and batch_scores == stream_scores
