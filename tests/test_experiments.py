"""Tests for experiments and searches: holdout metrics against brute-force trees, log output and validation checks."""

import shutil
from functools import cache
from types import SimpleNamespace

import numpy as np
import pytest

from spinney.designs import (
    LARGE_TREE,
    MEAN_PROBABILITY,
    MEDIUM_TREE,
    SMALL_TREE,
    SWEEP_TREES,
    Bagging,
    Design,
    TreeLimits,
    sweep_grid,
)
from spinney.operators import search
from spinney.operators.log_records import CONFIGURATION_COLUMNS
from spinney.operators.search import ResultCheckError, QualityMetrics, SearchPlan
from spinney.operators.training_set import TrainingSet
from spinney.plans import baselines, experiments, requests, searches
from spinney.sources.tables import get_train_test_paths, table_path
from tests import brute_force, made_up_tables
from tests.compare import tokens


class BruteForceBaseline:
    """Reference accuracy and AUC from brute-force trees trained on the tables in a folder."""

    def __init__(self, folder):
        self.train = brute_force.read_usable_rows(folder)
        self.test = brute_force.read_usable_rows(folder, "test_rows")
        self.trees = cache(self._grow)

    def _grow(self, bagging, limits):
        return [
            brute_force.grow_tree(bag, limits)
            for bag in brute_force.bags(self.train, bagging).values()
        ]

    def assert_near(self, row, design, first_trees=None):
        trees = self.trees(design.bagging, design.member)[:first_trees]
        expected = brute_force.quality(trees, self.test, design.aggregation)
        assert row.n_test == len(self.test)
        assert (row.accuracy, row.auc) == pytest.approx(
            expected, abs=brute_force.metric_tolerance(self.test) - 0.03
        )


@pytest.fixture(scope="module")
def yardstick(medium_tables):
    return BruteForceBaseline(medium_tables)


@pytest.fixture(scope="module")
def sweep_lines():
    return []


@pytest.fixture(scope="module")
def sweep(spark, medium_tables, sweep_lines):
    """Run the sweep and map each design in the default grid to its result row."""
    rows = searches.run_sweep(
        spark,
        *get_train_test_paths(medium_tables),
        label="all",
        emit=sweep_lines.append,
    ).collect()
    return dict(zip(sweep_grid(), rows, strict=True))


def metrics(row):
    return row.accuracy, row.auc


def test_sweep_metrics_match_brute_force(sweep, yardstick):
    for design, row in sweep.items():
        assert all(row[name] == design.settings[name] for name in CONFIGURATION_COLUMNS)
        assert (row.n_train, row.training_passes) == (len(yardstick.train), 24)
        yardstick.assert_near(row, design)


def test_sweep_logs_header_then_results_in_grid_order_then_elapsed_time(
    sweep, sweep_lines
):
    kinds, records = zip(*map(tokens, sweep_lines), strict=True)
    assert kinds == ("[scaling]", *["RESULT"] * 48, "SCALING")
    assert (records[0]["sweepSize"], records[0]["trainingPasses"]) == ("48", "24")
    assert [float(record["auc"]) for record in records[1:-1]] == [
        row.auc for row in sweep.values()
    ]
    assert [record["sampling"] for record in records[1:5]] == ["Disjoint"] * 2 + [
        "SampledFraction(0.1)"
    ] * 2
    assert float(records[-1]["elapsedSeconds"]) > 0


def test_naive_search_matches_shared_with_twice_the_training_passes(
    spark, small_tables
):
    naive = searches.design_sweep_naive(spark, small_tables)
    shared = searches.design_sweep_shared(spark, small_tables)
    assert (
        naive.drop("training_passes").collect()
        == shared.drop("training_passes").collect()
    )
    assert (
        naive.first().training_passes
        == len(SearchPlan(sweep_grid(), search.NAIVE).trainings)
        == 48
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (searches.run_sweep, {"mode": "clever"}),
        (searches.run_sweep, {"designs": []}),
        (searches.run_prefix_search, {"sizes": []}),
        (searches.run_plateau_search, {"step": Bagging(10)}),
        (experiments.run_experiment, {"num_models": 0}),
    ],
)
def test_rejects_invalid_settings_before_reading_input(spark, job, options):
    with pytest.raises(ValueError):
        job(spark, "no-train-rows", "no-test-rows", **options)


def test_default_experiment_matches_sweep(spark, medium_tables, sweep):
    lines = []
    (row,) = experiments.run_experiment(
        spark, *get_train_test_paths(medium_tables), emit=lines.append
    ).collect()
    assert metrics(row) == metrics(sweep[Design()])
    settings = "numModels=10 maxDepth=20 maxNodes=100 nodeSize=5"
    assert lines == [
        f"RESULT {settings} testCount={row.n_test} accuracy={row.accuracy} auc={row.auc}"
    ]


def test_metrics_are_null_when_train_or_test_set_is_empty(
    spark, odd_tables, empty_tables
):
    (train, test), (empty_train, empty_test) = get_train_test_paths(
        odd_tables
    ), get_train_test_paths(empty_tables)
    n_train, n_test = (
        len(brute_force.read_usable_rows(odd_tables, name))
        for name in ("train_rows", "test_rows")
    )
    assert experiments.run_experiment(spark, empty_train, test).first()[4:] == (
        0,
        n_test,
        None,
        None,
    )
    assert experiments.run_experiment(spark, train, empty_test).first()[4:] == (
        n_train,
        0,
        None,
        None,
    )


def test_tree_setting_search_matches_sweep(spark, medium_tables, sweep):
    lines = []
    rows = searches.run_tree_setting_search(
        spark, *get_train_test_paths(medium_tables), lines.append
    ).collect()
    assert list(map(metrics, rows)) == [
        metrics(sweep[Design(member=limits)]) for limits in SWEEP_TREES
    ]
    assert [tokens(line)[1]["maxDepth"] for line in lines] == ["5", "10", "20"]


def test_sampling_and_aggregation_comparison_matches_sweep(spark, medium_tables, sweep):
    lines = []
    rows = experiments.run_lever_comparison(
        spark, *get_train_test_paths(medium_tables), emit=lines.append
    ).collect()
    assert list(map(metrics, rows)) == [
        metrics(row) for row in sweep.values() if row[:2] == (10, 20)
    ]
    assert rows[-1][:2] == ("sampled-fraction(0.1)", "mean-probability")
    assert sum(line.startswith("RESULT ") for line in lines) == 4


def test_prefixes_use_own_bags_and_longest_matches_retrained_ensemble(
    spark, medium_tables, sweep, yardstick
):
    rows = searches.run_prefix_search(
        spark, *get_train_test_paths(medium_tables), sizes=[20, 5, 10, 5]
    ).collect()
    assert [row.num_models for row in rows] == [5, 10, 20]
    for row in rows:
        assert row.n_train_used == sum(yardstick.train.index % 20 < row.num_models)
        yardstick.assert_near(row, Design(Bagging(20)), first_trees=row.num_models)
    assert metrics(rows[-1]) == metrics(sweep[Design(Bagging(20))])


def test_prefix_search_fails_when_fresh_run_differs(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(SearchPlan, "run", lambda *_: [QualityMetrics(1, 0.0, 0.0)])
    with pytest.raises(ResultCheckError, match="fresh run"):
        searches.nested_prefix_search(spark, odd_tables)


def test_fraction_sweep_reports_sample_counts_and_metrics(
    spark, medium_tables, yardstick
):
    rows = experiments.bootstrap_fraction_sweep(spark, medium_tables).collect()
    assert [row.fraction_pct for row in rows] == [5, 10, 50, 100]
    for row in rows:
        bagging = Bagging(10, row.fraction_pct / 100)
        assert row.total_trained == sum(
            map(len, brute_force.bags(yardstick.train, bagging).values())
        )
        yardstick.assert_near(row, Design(bagging, MEDIUM_TREE, MEAN_PROBABILITY))


def test_incremental_training_stops_at_plateau_and_matches_single_run(
    spark, medium_tables, yardstick
):
    rows = searches.grow_until_plateau(spark, medium_tables).collect()
    auc_gains = [
        curr.auc - prev.auc for prev, curr in zip(rows, rows[1:], strict=False)
    ]
    assert [row.num_models for row in rows] == list(range(10, 10 * len(rows) + 1, 10))
    assert all(gain >= 0.001 for gain in auc_gains[:-1]) and (
        auc_gains[-1] < 0.001 or len(rows) == 8
    )
    design = Design(Bagging(rows[-1].num_models, 0.05), SMALL_TREE, MEAN_PROBABILITY)
    yardstick.assert_near(rows[-1], design)
    (single_run,) = SearchPlan([design]).run(
        *experiments.read_train_test(spark, *get_train_test_paths(medium_tables))
    )
    assert metrics(single_run) == metrics(rows[-1])


def test_selection_refits_saves_and_evaluates_best_design(
    spark, medium_tables, sweep, yardstick, tmp_path
):
    rows = searches.run_selection(
        spark, *get_train_test_paths(medium_tables), str(tmp_path)
    ).collect()
    (chosen,) = (row for row in rows if row.chosen or row.test_auc is not None)
    assert len(rows) == 6 and chosen == max(rows, key=lambda row: row.validation_auc)
    (limits,) = (
        limits for limits in SWEEP_TREES if limits.max_depth == chosen.max_depth
    )
    assert (
        chosen.test_auc
        == sweep[Design(Bagging(chosen.num_models), limits, MEAN_PROBABILITY)].auc
    )
    assert (
        spark.read.parquet(table_path(tmp_path, "ensembles"))
        .select("num_models", "max_depth")
        .first()
        == chosen[:2]
    )

    train = yardstick.train[: -chosen.n_validation]
    validation = yardstick.train[-chosen.n_validation :]
    trees = [
        brute_force.grow_tree(bag, limits)
        for bag in brute_force.bags(train, Bagging(chosen.num_models)).values()
    ]
    _, expected = brute_force.quality(trees, validation, MEAN_PROBABILITY)
    assert chosen.n_validation == len(yardstick.train) // 10
    assert chosen.validation_auc == pytest.approx(
        expected, abs=brute_force.metric_tolerance(validation)
    )


def test_learners_are_compared_on_the_same_bags(spark, medium_tables, sweep, yardstick):
    rows = {
        row[:2]: row
        for row in experiments.learner_comparison(spark, medium_tables).collect()
    }
    design = Design(member=SMALL_TREE)
    exact_metrics = brute_force.quality(
        yardstick.trees(design.bagging, SMALL_TREE), yardstick.test, design.aggregation
    )
    assert len(rows) == 6 and rows["Logistic", MEAN_PROBABILITY].auc > 0.55
    assert metrics(rows["BinnedTrees", design.aggregation]) == metrics(sweep[design])
    assert metrics(rows["ExactTrees", design.aggregation]) == pytest.approx(
        exact_metrics
    )


def test_interrupted_search_resumes_pending_requests(
    spark, odd_tables, tmp_path, monkeypatch
):
    original_run = SearchPlan.run
    plans = []
    lines = []

    def fail_on_second_batch(plan, *inputs):
        plans.append(plan)
        if len(plans) == 2:
            raise InterruptedError
        return original_run(plan, *inputs)

    def run_search():
        inputs = table_path(odd_tables, "experiment_requests"), *get_train_test_paths(
            odd_tables
        )
        return requests.run_requests(
            spark, *inputs, str(tmp_path), trainings_at_once=2, emit=lines.append
        )

    monkeypatch.setattr(SearchPlan, "run", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        run_search()
    results = sorted(run_search().collect())
    assert [(len(plan.designs), plan.training_passes) for plan in plans] == [
        (3, 2),
        (2, 2),
        (2, 2),
    ]
    assert [row.request_id - 2**33 for row in results] == list(range(6))
    assert results[2][1:] == results[3][1:]
    assert "[requests] invalid=4 status=bad_fraction" in lines
    BruteForceBaseline(odd_tables).assert_near(
        results[1], Design(aggregation=MEAN_PROBABILITY)
    )


def test_requested_experiments_use_per_request_settings(
    spark, medium_tables, yardstick, tmp_path
):
    request_rows = [
        (1, *[None] * 7),
        (2, 3, 1, None, None, "SampledFraction", 0.5, MEAN_PROBABILITY),
        (3, 0, *[None] * 6),
    ]
    folder = made_up_tables.write(tmp_path, {"experiment_requests": request_rows})
    for source, target in zip(
        get_train_test_paths(medium_tables), get_train_test_paths(folder)
    ):
        shutil.copyfile(source, target)
    default, stumps = sorted(requests.requested_experiments(spark, folder).collect())
    yardstick.assert_near(default, Design())
    yardstick.assert_near(
        stumps, Design(Bagging(3, 0.5), TreeLimits(max_depth=1), MEAN_PROBABILITY)
    )
    assert default.auc > stumps.auc + 0.05


def test_sweep_elapsed_time_includes_binning(spark, odd_tables, monkeypatch):
    timestamps = [0.0]
    lines = []
    original_edges = TrainingSet.edges
    monkeypatch.setattr(
        searches, "time", SimpleNamespace(perf_counter=lambda: timestamps[-1])
    )
    monkeypatch.setattr(
        TrainingSet,
        "edges",
        lambda *args: timestamps.append(7.0) or original_edges(*args),
    )
    searches.run_sweep(
        spark, *get_train_test_paths(odd_tables), designs=[Design()], emit=lines.append
    )
    assert tokens(lines[-1])[1]["elapsedSeconds"] == "7.00"


def test_baseline_metrics_match_brute_force_tree_and_row_scores(
    spark, medium_tables, yardstick
):
    lines = []
    tree, forest = baselines.run_baselines(
        spark, *get_train_test_paths(medium_tables), lines.append
    ).collect()
    assert [row[:2] for row in (tree, forest)] == [
        ("DecisionTree", 1),
        ("RandomForest", 40),
    ]
    assert [list(tokens(line)[1]) for line in lines] == [
        ["model", "trainSeconds", "accuracy", "auc"]
    ] * 2
    yardstick.assert_near(
        tree, Design(Bagging(1), TreeLimits(6, 64, 1), MEAN_PROBABILITY)
    )
    assert forest.auc > tree.auc

    scored_rows = sorted(
        baselines.baseline_forest_scores(spark, medium_tables).collect()
    )
    row_ids, labels, *scores = zip(*scored_rows, strict=True)
    assert list(row_ids) == list(yardstick.test.row_id) and len(set(scores[0])) <= 64
    assert [
        brute_force.auc(model_scores, labels) for model_scores in scores
    ] == pytest.approx([tree.auc, forest.auc])


def test_baseline_comparison_reports_ensemble_metrics_and_auc_gap(
    spark, medium_tables, sweep
):
    _, forest, bagged = baselines.baseline_vs_ensemble(spark, medium_tables).collect()
    assert metrics(bagged) == metrics(
        sweep[Design(Bagging(40), LARGE_TREE, MEAN_PROBABILITY)]
    )
    assert (forest.auc_gap, bagged.auc_gap) == (0, bagged.auc - forest.auc)


def test_forest_matches_brute_force_regardless_of_partitioning(
    spark, medium_tables, yardstick, tmp_path
):
    rng = np.random.default_rng(0)
    bags = (
        yardstick.train.sample(frac=1, replace=True, random_state=rng)
        for _ in range(40)
    )
    trees = [
        brute_force.grow_tree(
            bag, TreeLimits(6, 64, 1), lambda: np.sort(rng.permutation(28)[:6])
        )
        for bag in bags
    ]
    expected = brute_force.quality(trees, yardstick.test, MEAN_PROBABILITY)
    results = baselines.baseline_tree_and_forest(spark, medium_tables).collect()
    assert metrics(results[1])[-2:] == pytest.approx(expected, abs=0.025)

    train_path, test_path = get_train_test_paths(medium_tables)
    spark.read.parquet(train_path).repartition(5).write.parquet(str(tmp_path / "train"))
    repartitioned_results = baselines.run_baselines(
        spark, str(tmp_path / "train"), test_path
    ).collect()
    assert list(map(metrics, repartitioned_results)) == list(map(metrics, results))


def test_exact_split_scores_match_brute_force_for_every_row(
    spark, medium_tables, yardstick, empty_tables
):
    lines = []
    test_path = table_path(medium_tables, "test_rows")
    probs = brute_force.probabilities(
        yardstick.trees(Bagging(10), LARGE_TREE),
        brute_force.get_feature_matrix(yardstick.test),
    )
    row_ids, labels, votes, means = zip(
        *sorted(experiments.exact_split_experiment(spark, medium_tables).collect())
    )
    assert (list(row_ids), list(labels)) == (
        list(yardstick.test.row_id),
        list(yardstick.test.label),
    )
    assert votes == pytest.approx(
        (probs >= 0.5).mean(axis=0)
    ) and means == pytest.approx(probs.mean(axis=0))

    untrained = experiments.run_exact_experiment(
        spark, get_train_test_paths(empty_tables)[0], test_path, emit=lines.append
    )
    assert [row[2:] for row in untrained.collect()] == [(None, None)] * len(
        yardstick.test
    )
    assert [tokens(line)[1]["aggregation"] for line in lines] == [
        "MajorityVote",
        "MeanProbability",
    ]


def test_cross_validation_fold_matches_standalone_experiment(
    spark, odd_tables, empty_tables, tmp_path
):
    rows = brute_force.read_usable_rows(odd_tables)
    folds = experiments.ensemble_cross_validation(spark, odd_tables).collect()
    fold_ids = 5 * rows.index // len(rows)
    holdouts = [rows[fold_ids == fold] for fold in range(5)]
    assert [row[:4] for row in folds] == [
        (fold, len(rows) - len(holdout), len(holdout), holdout.label.sum())
        for fold, holdout in enumerate(holdouts)
    ]
    for split, path in zip(
        (rows[fold_ids != 2], holdouts[2]), get_train_test_paths(tmp_path)
    ):
        split.to_parquet(path, index=False)
    assert (
        folds[2][-2:]
        == experiments.ensemble_experiment(spark, str(tmp_path)).first()[-2:]
    )
    empty_folds = experiments.ensemble_cross_validation(spark, empty_tables).collect()
    assert empty_folds == [(fold, 0, 0, 0, None, None) for fold in range(5)]
