"""Reports on bag membership, sizes, coverage and row count reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get

from spinney.designs import DISJOINT, SWEEP_SIZES, Bagging
from spinney.functions.lookups import array_literal
from spinney.operators.bagging import assign_bags, compute_bag_sizes
from spinney.operators.training_set import TrainingSet

# Relative tolerance for reconciling the row count of sampled bags with the expected total.
SAMPLING_TOLERANCE = 0.1


def _select_row_keys(train: TrainingSet, baggings: Sequence[Bagging]) -> DataFrame:
    return train.for_bagging(train.rows.select("row_id", "label"), baggings)


def compute_bag_memberships(train: TrainingSet, bagging: Bagging) -> DataFrame:
    """Return ``row_id``, ``label``, ``bag_id`` and ``copies`` for each row-to-bag assignment used in training."""
    return assign_bags(_select_row_keys(train, [bagging]), bagging)


def reconcile_bag_counts(train: TrainingSet, baggings: Sequence[Bagging]) -> DataFrame:
    """Compare the total row copies in each ``bag_set`` with the expected total and report whether it ``passed``.

    Disjoint bags must contain every row exactly once.
    """
    bag_set_specs = [
        {
            "num_models": bagging.num_models,
            "sampling": bagging.sampling,
            "expected_total": round(train.n_rows * bagging.copies),
        }
        for bagging in baggings
    ]
    bag_sets = array_literal(
        bag_set_specs, "struct<num_models int, sampling string, expected_total bigint>"
    )
    return (
        compute_bag_sizes(_select_row_keys(train, baggings), baggings)
        .groupBy("bag_set")
        .agg(
            expr("sum(n_copies) AS total"),
            expr("min(n_copies) AS smallest_bag"),
            expr("max(n_copies) AS largest_bag"),
        )
        .withColumn("described", get(bag_sets, "bag_set"))
        .select("bag_set", "described.*", "total", "smallest_bag", "largest_bag")
        .selectExpr(
            "*",
            f"""IF(sampling = '{DISJOINT}', total = expected_total,
                   abs(total - expected_total) < {SAMPLING_TOLERANCE} * expected_total) AS passed""",
        )
    )


def disjoint_bags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each training row a contiguous index and one of ten equally sized, disjoint bags."""
    return compute_bag_memberships(
        TrainingSet.in_folder(spark, sf_dir), Bagging(10)
    ).select("row_id", "row_idx", "bag_id", "label")


def disjoint_bag_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and class balance of every disjoint bag for each ensemble size in the sweep."""
    baggings = [Bagging(size) for size in SWEEP_SIZES]
    return compute_bag_sizes(
        _select_row_keys(TrainingSet.in_folder(spark, sf_dir), baggings), baggings
    ).selectExpr(
        f"array{SWEEP_SIZES}[bag_set] AS num_models",
        "bag_id",
        "n_copies AS n_rows",
        "n_positive",
        "try_divide(n_positive, n_copies) AS positive_share",
    )


def bootstrap_bags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the copies of each row in ten bags sampled with replacement, each averaging 10% of the rows."""
    memberships = compute_bag_memberships(
        TrainingSet.in_folder(spark, sf_dir), Bagging(10, fraction=0.1)
    )
    return memberships.selectExpr("row_id", "bag_id", "int(copies)")


def bootstrap_bag_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that are out-of-bag, sampled once and repeated for each of ten full-size bootstrap bags."""
    baggings = [Bagging(10, fraction=1.0)]
    return compute_bag_sizes(
        _select_row_keys(TrainingSet.in_folder(spark, sf_dir), baggings), baggings
    ).selectExpr(
        "bag_id",
        "n_rows",
        "n_copies",
        "n_rows - n_held AS n_missed",
        "n_once",
        "n_held - n_once AS n_repeated",
    )


def bag_conservation_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each of the sweep's eight bag sets contains the expected number of training rows."""
    baggings = [
        bagging
        for size in SWEEP_SIZES
        for bagging in (Bagging(size), Bagging(size).sampled())
    ]
    return reconcile_bag_counts(TrainingSet.in_folder(spark, sf_dir), baggings).drop(
        "bag_set"
    )
