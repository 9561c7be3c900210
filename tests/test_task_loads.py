"""Tests for per-task memory usage, shuffle volume and recomputation on large inputs."""

import tracemalloc

import numpy as np
import pyarrow as pa

from spinney.designs import STUMP, Bagging, TreeLimits
from spinney.functions import chunks
from spinney.functions.arrow import as_list_array, as_binary_array, row_to_columns
from spinney.operators import binning, comparisons, packing, training_set
from spinney.operators.learners import TrainingSpec, pack_bags
from spinney.operators.training_set import TrainingSet
from spinney.operators.trees import fit_exact_trees, fit_trees
from spinney.plans import experiments, studies
from spinney.runtime import BLOCK_BYTES, session_settings
from tests import brute_force
from tests.compare import assert_same_rows, get_shuffle_write_bytes

BATCH_ROWS, N_BATCHES = 10_000, 70


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that records the positional arguments of each subsequent call."""
    original, calls = getattr(target, name), []
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def profile_task(task_fn, batches):
    """Run a task function and return its output batch count and peak memory usage in MB, including its input."""
    arrow_bytes = [pa.total_allocated_bytes()]
    tracemalloc.start()
    try:
        arrow_bytes += [pa.total_allocated_bytes() for _ in task_fn(batches)]
        return (
            len(arrow_bytes) - 1,
            (tracemalloc.get_traced_memory()[1] + max(arrow_bytes) - arrow_bytes[0])
            >> 20,
        )
    finally:
        tracemalloc.stop()


def generate_labelled_batches():
    """Yield about 160 MB of labelled rows."""
    for ids in (np.arange(BATCH_ROWS) + BATCH_ROWS * i for i in range(N_BATCHES)):
        features = as_list_array((ids[:, None] + np.arange(28)) % 7 / 2)
        yield pa.record_batch(
            {"row_id": ids, "label": (ids % 2).astype(np.int32), "features": features}
        )


def generate_binned_batches():
    """Yield about 140 MB of binned rows in the `SharedRows` format."""
    for ids in (
        np.arange(4 * BATCH_ROWS) + 4 * BATCH_ROWS * i for i in range(N_BATCHES)
    ):
        columns = {
            "row_id": ids,
            "row_idx": ids,
            "label": ids % 2,
            "features": np.ones((len(ids), 28), np.uint8),
        }
        yield pa.record_batch(
            {name: as_binary_array(values[None]) for name, values in columns.items()}
        )


def test_exact_split_search_emits_one_batch_of_counts_per_block(
    spark, odd_tables, monkeypatch
):
    scan_calls = record_calls(monkeypatch, packing.SharedRows, "scan")
    limits = TreeLimits(3, 7)
    rows = brute_force.read_usable_rows(odd_tables)
    data = TrainingSet.in_folder(spark, odd_tables)
    with session_settings(spark, {BLOCK_BYTES: 30_000}):
        nodes = fit_exact_trees(data, [TrainingSpec(Bagging(1), {0: limits})]).models
    assert brute_force.collect_trees(nodes, "model_no") == {
        0: brute_force.grow_tree(rows, limits)
    }
    _, states, scan_fn, *_ = scan_calls[-1]
    block = chunks.BagBlock(
        brute_force.get_feature_matrix(rows).T,
        rows.label.to_numpy(),
        np.ones(len(rows)),
    )
    assert len(list(scan_fn(states.first().asDict(True), iter([block])))) == 1


def test_large_bag_does_not_force_scans_for_small_bags(spark, odd_tables, monkeypatch):
    data = TrainingSet.in_folder(spark, odd_tables)
    specs = [
        TrainingSpec(Bagging(1), {0: STUMP}),
        TrainingSpec(Bagging(20), {1: STUMP}),
    ]
    expected = fit_trees(data, specs).models.toArrow()
    scan_calls = record_calls(monkeypatch, packing.SharedRows, "scan")
    with session_settings(spark, {BLOCK_BYTES: 8000}):
        assert_same_rows(fit_trees(data, specs).models.toArrow(), expected)
    assert [states.count() for _, states, *_ in scan_calls] == [1]


def capture_shared_rows_task(spark, data_dir, bagging, monkeypatch):
    """Fit stumps with the given bagging and return the task function that computes statistics over the shared rows."""
    monkeypatch.setattr(packing.PackingStats, "block_rows", lambda *_: 50)
    map_calls = record_calls(monkeypatch, packing, "map_batches")
    fit_trees(
        TrainingSet.in_folder(spark, data_dir), [TrainingSpec(bagging, {0: STUMP})]
    )
    return map_calls[-1][1]


def test_scan_streams_large_bag_with_bounded_memory(spark, odd_tables, monkeypatch):
    task_fn = capture_shared_rows_task(spark, odd_tables, Bagging(1), monkeypatch)
    n_output_batches, peak_mb = profile_task(task_fn, generate_binned_batches())
    assert n_output_batches == 1 and peak_mb < 40


def test_identical_bags_are_shuffled_once_and_fitted_separately(spark, medium_tables):
    data = TrainingSet.in_folder(spark, medium_tables)

    def fit_and_measure_shuffle(n_specs):
        bags = pack_bags(data, [TrainingSpec(Bagging(3, 0.5), {})] * n_specs, data.rows)
        bytes_before = get_shuffle_write_bytes(spark)
        sizes = bags.fit(
            lambda bag, _: [row_to_columns(bag)], None, chunks.BAG_SCHEMA
        ).collect()
        return sorted(sizes), get_shuffle_write_bytes(spark) - bytes_before

    (single_sizes, single_bytes), (repeated_sizes, repeated_bytes) = (
        fit_and_measure_shuffle(1),
        fit_and_measure_shuffle(6),
    )
    assert repeated_sizes == [(bag, *single_sizes[bag % 3][1:]) for bag in range(18)]
    assert repeated_bytes < 1.1 * single_bytes


def test_distributions_are_counted_without_copying_rows(spark, odd_tables, monkeypatch):
    map_calls = record_calls(monkeypatch, comparisons, "map_batches")
    train_df = TrainingSet.in_folder(spark, odd_tables).rows
    comparisons.compute_ks_distances(train_df, train_df)
    assert profile_task(map_calls[0][1], generate_labelled_batches())[1] < 50


def test_rows_are_packed_with_bounded_memory(spark, odd_tables, monkeypatch):
    map_calls = record_calls(monkeypatch, packing, "map_batches")
    data = TrainingSet.in_folder(spark, odd_tables)
    for block_bytes in (8000, 1 << 27):
        with session_settings(spark, {BLOCK_BYTES: block_bytes}):
            pack_bags(data, [TrainingSpec(Bagging(2, 0.5), {})], data.rows)
        assert profile_task(map_calls[-1][1], generate_labelled_batches())[1] < 50


def test_histogram_cells_are_counted_without_copying_rows(
    spark, odd_tables, monkeypatch
):
    map_calls = record_calls(monkeypatch, binning, "map_batches")
    TrainingSet.in_folder(spark, odd_tables).prepare()
    assert profile_task(map_calls[0][1], generate_labelled_batches())[1] < 50


def test_suite_counts_and_bins_training_rows_once(
    spark, odd_tables, tmp_path, monkeypatch
):
    expected_auc = experiments.ensemble_experiment(spark, odd_tables).first().auc
    count_calls = record_calls(monkeypatch, training_set, "count_cells")
    suite = dict.fromkeys("ab", experiments.run_experiment)
    binned_calls = record_calls(monkeypatch, TrainingSet, "binned")
    assert [
        row.best_auc
        for row in studies.run_suite(spark, odd_tables, str(tmp_path), suite).collect()
    ] == [expected_auc] * 2
    assert len(count_calls) == 1
    assert not binned_calls[0][0].binned()[1].is_cached


def test_task_loads_one_bag_at_a_time_and_releases_input_batches(
    spark, odd_tables, monkeypatch
):
    map_calls = record_calls(monkeypatch, packing, "map_batches")
    data = TrainingSet.in_folder(spark, odd_tables)
    bags = pack_bags(data, [TrainingSpec(Bagging(2), {})], data.rows)
    bags.fit(lambda bag, _: [row_to_columns(bag)], None, chunks.BAG_SCHEMA)

    def make_chunk(bag):
        ones = np.ones((1, BATCH_ROWS), np.int64)
        columns = {
            "features": np.ones((1, BATCH_ROWS, 28)),
            "labels": ones.astype(np.uint8),
            "copies": ones,
        }
        return pa.record_batch(
            {
                "bag": [bag],
                "shard": [0],
                **{name: as_binary_array(values) for name, values in columns.items()},
            }
        )

    n_fitted, peak_mb = profile_task(
        map_calls[-1][1], (make_chunk(i // 20) for i in range(40))
    )
    assert n_fitted == 2 and peak_mb < 2.5 * (20 * make_chunk(0).nbytes >> 20)
