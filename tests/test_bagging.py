"""Tests for bagging: sampling distribution, reproducibility and bag size checks."""

import math

import numpy as np
import pyarrow as pa
import pytest

from spinney.designs import Bagging, Design, TreeLimits
from spinney.functions.draws import poisson, random_bits
from spinney.operators.bagging import assign_batch_to_bags
from spinney.operators.training_set import TrainingSet
from spinney.plans import bags
from tests import brute_force
from tests.compare import assert_same_frames, is_near_expected_count


@pytest.mark.parametrize("fraction", [0.0125, 0.1, 0.3, 1.0, 2.5])
def test_sample_counts_are_independent_and_poisson_distributed(fraction):
    sample_counts = brute_force.compute_sample_counts(
        Bagging(12, fraction), np.arange(-100_000, 100_000)
    )
    for count in range(8):
        probability = math.exp(-fraction) * fraction**count / math.factorial(count)
        assert is_near_expected_count(
            (sample_counts == count).sum(), probability * sample_counts.size
        )
    in_bag = (sample_counts > 0).astype(float)
    in_bag_prob = 1 - math.exp(-fraction)
    for (i, j), overlap in np.ndenumerate(in_bag @ in_bag.T):
        assert is_near_expected_count(
            overlap,
            sample_counts.shape[1] * (in_bag_prob if i == j else in_bag_prob**2),
        )
    assert is_near_expected_count(
        (in_bag[:, 1:] * in_bag[:, :-1]).sum(), in_bag_prob**2 * in_bag.size
    )


@pytest.mark.parametrize("mean", [1e-300, 0.5, 800.0, 1e9])
def test_poisson_draws_have_expected_mean_and_variance(mean):
    draws = poisson(mean, random_bits(np.arange(50_000), 0))
    assert is_near_expected_count(draws.sum(), mean * len(draws))
    assert draws.var() == pytest.approx(mean, rel=0.05)


def test_sampling_is_consistent_across_model_offsets_and_varies_with_seed():
    row_ids = np.arange(2000) * 2**35
    all_counts = brute_force.compute_sample_counts(Bagging(30, 0.05), row_ids)
    assert np.array_equal(
        brute_force.compute_sample_counts(Bagging(15, 0.05, first_model=15), row_ids),
        all_counts[15:],
    )
    assert not np.array_equal(
        brute_force.compute_sample_counts(Bagging(30, 0.05, seed=-1), row_ids),
        all_counts,
    )


def test_assignment_scales_with_sample_count_not_bag_count():
    batches = list(
        assign_batch_to_bags(
            Bagging(10**6, 1e-6), pa.record_batch({"row_id": np.arange(10_000)})
        )
    )
    assert len(batches) == 1
    assert is_near_expected_count(batches[0].copies.sum(), 10_000)


@pytest.mark.parametrize("bagging", [Bagging(7), Bagging(7, 0.2)])
def test_bags_are_independent_of_partitioning(spark, odd_tables, many_ranges, bagging):
    data = TrainingSet.in_folder(spark, odd_tables)
    repartitioned = TrainingSet(data.table.repartition(5, "f2"))
    assert_same_frames(
        bags.compute_bag_memberships(repartitioned, bagging),
        bags.compute_bag_memberships(data, bagging),
    )


def test_bootstrap_bags_match_sample_counts_of_usable_rows(spark, odd_tables):
    row_ids = brute_force.read_usable_rows(odd_tables).row_id.to_numpy()
    sample_counts = brute_force.compute_sample_counts(Bagging(10, 0.1), row_ids)
    expected = [
        (row_ids[row], bag_id, sample_counts[bag_id, row])
        for bag_id, row in np.argwhere(sample_counts)
    ]
    assert sorted(bags.bootstrap_bags(spark, odd_tables).collect()) == sorted(expected)


def test_coverage_matches_sample_counts(spark, odd_tables):
    row_ids = brute_force.read_usable_rows(odd_tables).row_id.to_numpy()
    expected = [
        (
            bag_id,
            len(row_ids),
            counts.sum(),
            sum(counts == 0),
            sum(counts == 1),
            sum(counts > 1),
        )
        for bag_id, counts in enumerate(
            brute_force.compute_sample_counts(Bagging(10, 1.0), row_ids)
        )
    ]
    assert sorted(bags.bootstrap_bag_coverage(spark, odd_tables).collect()) == expected


def test_all_sweep_bagging_configs_preserve_row_counts(spark, medium_tables):
    n_rows = len(brute_force.read_usable_rows(medium_tables))
    checks = bags.bag_conservation_check(spark, medium_tables).collect()
    assert len(checks) == 8
    for check in checks:
        assert check.passed and check.expected_total == n_rows
        size = n_rows / check.num_models
        if check.sampling == "Disjoint":
            assert (check.total, check.smallest_bag, check.largest_bag) == (
                n_rows,
                math.floor(size),
                math.ceil(size),
            )
        else:
            assert is_near_expected_count(
                check.smallest_bag, size
            ) and is_near_expected_count(check.largest_bag, size)


def test_empty_bags_are_reported(spark, empty_tables):
    coverage = bags.bootstrap_bag_coverage(spark, empty_tables)
    assert sorted(coverage.collect()) == [
        (bag_id, 0, 0, 0, 0, 0) for bag_id in range(10)
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Bagging(0),
        lambda: Bagging(3, 0.0),
        lambda: Bagging(3, math.nan),
        lambda: Bagging(3, math.inf),
        lambda: TreeLimits(node_size=0),
        lambda: Design(aggregation="Median"),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
