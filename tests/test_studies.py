"""Tests for logging, summaries and failure handling in experiment suites and studies."""

import pytest

from spinney.designs import SMALL_TREE, build_design_grid
from spinney.plans import searches, studies
from spinney.plans.ingest import Subset, elevenths
from spinney.sources.tables import get_train_test_paths, table_path
from tests import brute_force
from tests.compare import tokens

SHORT_GRID = build_design_grid(3, SMALL_TREE)


@pytest.fixture
def short_sweeps(monkeypatch):
    monkeypatch.setattr(studies, "sweep_grid", lambda: SHORT_GRID)


def summary(output_dir):
    return (output_dir / "summary.txt").read_text().splitlines()


def test_suite_runs_all_experiments_and_collects_results(spark, small_tables, tmp_path):
    rows = sorted(studies.run_suite(spark, small_tables, str(tmp_path)).collect())
    expected_counts = {
        "scaling": 49,
        "experiment": 1,
        "hpsearch": 0,
        "levers": 4,
        "baseline": 2,
    }
    assert [row[1:4] for row in rows] == [
        (name, "ok", count) for name, count in expected_counts.items()
    ]
    assert len(summary(tmp_path)) == 56
    for row in rows:
        records = map(
            tokens, (tmp_path / f"{row.experiment}.log").read_text().splitlines()
        )
        assert row.best_auc == max(
            (float(values["auc"]) for kind, values in records if kind == "RESULT"),
            default=None,
        )


def test_suite_continues_after_failure_and_skips_experiments_without_input(
    spark, odd_tables, tmp_path
):
    def run_failing_experiment(*_, emit):
        emit("RESULT auc=0.25")
        raise RuntimeError("out of luck\nRESULT auc=1")

    experiments = {
        "failing": run_failing_experiment,
        "passing": lambda *_, emit: emit("SCALING elapsedSeconds=1"),
    }
    rows = sorted(
        studies.run_suite(spark, odd_tables, str(tmp_path), experiments).collect()
    )
    assert rows == [(1, "failing", "failed", 1, 0.25), (2, "passing", "ok", 1, None)]
    assert "out of luck" in (tmp_path / "failing.log").read_text()
    assert summary(tmp_path) == ["RESULT auc=0.25", "SCALING elapsedSeconds=1"]

    messages = []
    rows = studies.run_suite(
        spark, f"{odd_tables}/absent", str(tmp_path), experiments, messages.append
    ).collect()
    assert (
        [row.status for row in rows]
        == [tokens(message)[1]["status"] for message in messages]
        == ["skipped"] * 2
    )
    assert summary(tmp_path) == []


def test_size_study_matches_standalone_sweep_on_subset(
    spark, odd_tables, short_sweeps, many_ranges, tmp_path
):
    subsets = [Subset("all", elevenths(11)), Subset("few", 200, 50)]
    results = studies.run_size_study(
        spark, table_path(odd_tables, "train_rows"), str(tmp_path), subsets
    )
    assert [tokens(line)[1]["label"] for line in summary(tmp_path)] == ["few", "all"]

    rows = brute_force.read_usable_rows(odd_tables)
    paths = get_train_test_paths(tmp_path)
    for split, path in zip((rows[:150], rows[150:200]), paths, strict=True):
        split.to_parquet(path)
    expected_df = searches.run_sweep(spark, *paths, designs=SHORT_GRID).select(
        *results.columns[1:]
    )
    assert (
        results.where("label = 'few'").drop("label").collect() == expected_df.collect()
    )
    assert results.selectExpr("max(n_train + n_test)", "max(n_test)").first() == (
        len(rows),
        len(rows) // 10,
    )


def test_size_study_stops_at_first_failure(spark, odd_tables, tmp_path, monkeypatch):
    def fake_sweep(_plan, _train, _test, label, emit):
        if label == "200":
            raise MemoryError
        emit(f"SCALING label={label}")
        return []

    monkeypatch.setattr(studies, "timed_sweep", fake_sweep)
    subsets = [Subset(str(size), size) for size in (300, 100, 200)]
    with pytest.raises(MemoryError):
        studies.run_size_study(
            spark, table_path(odd_tables, "train_rows"), str(tmp_path), subsets
        )
    assert sorted(log.name for log in tmp_path.glob("*.log")) == [
        "scaling_100.log",
        "scaling_200.log",
    ]
    assert summary(tmp_path) == ["SCALING label=100"]


def test_subset_larger_than_table_raises(spark, odd_tables, tmp_path):
    with pytest.raises(ValueError, match="asks for 701 rows"):
        studies.run_size_study(
            spark,
            table_path(odd_tables, "train_rows"),
            str(tmp_path),
            [Subset("large", 701)],
        )


def test_size_study_query_sweeps_four_prefixes(spark, medium_tables, short_sweeps):
    rows = brute_force.read_usable_rows(medium_tables)
    results = studies.input_size_study(spark, medium_tables)
    majority_vote_rows = results.where(
        "sampling = 'Disjoint' AND aggregation = 'MajorityVote'"
    ).collect()
    assert [row.elevenths for row in majority_vote_rows] == [
        1,
        3,
        6,
        11,
    ] and results.count() == 4 * len(SHORT_GRID)
    for row in majority_vote_rows:
        size = len(rows) * row.elevenths // 11
        train, test = rows[: size - size // 10], rows[size - size // 10 : size]
        trees = [
            brute_force.grow_tree(bag, SMALL_TREE)
            for bag in brute_force.bags(train, SHORT_GRID[0].bagging).values()
        ]
        expected = brute_force.quality(trees, test, row.aggregation)
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert (row.accuracy, row.auc) == pytest.approx(
            expected, abs=brute_force.metric_tolerance(test)
        )


def test_speedup_study_reports_actual_cluster_size_and_includes_logged_runs(
    spark, odd_tables, short_sweeps, tmp_path
):
    n_train = len(brute_force.read_usable_rows(odd_tables))
    cores = spark.sparkContext.defaultParallelism
    # The log entries for earlier runs are synthetic.
    line_template = "SCALING label=earlier trainRows={} sweepSize=4 elapsedSeconds=900.00 executors=1 cores=1\n"
    (tmp_path / "scaling_earlier.log").write_text(
        line_template.format(n_train) + line_template.format(5)
    )
    baseline, current = sorted(
        studies.run_speedup_study(
            spark, *get_train_test_paths(odd_tables), str(tmp_path)
        ).collect()
    )
    assert baseline == (1, 1, n_train, 4, 900, 1, 1) and current[:4] == (
        1,
        cores,
        n_train,
        4,
    )
    assert (current.speedup, current.efficiency) == pytest.approx(
        (900 / current.seconds, 900 / current.seconds / cores)
    )
    assert (tmp_path / f"scaling_1x{cores}.log").read_text().count("RESULT") == 4
