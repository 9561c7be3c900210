"""Tests for row numbering, running totals and lookup joins on skewed data."""

import pytest

from spinney.functions.lookups import with_bucket_index
from spinney.operators.joins import join_lookup
from spinney.operators.ordering import (
    RANGE_COLUMN,
    RowNumbering,
    RangePartitioning,
    with_running_totals,
)
from tests.compare import assert_same_frames


@pytest.fixture
def skewed(spark):
    return spark.range(3000, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, string(id % 500), '5 hot') AS name",
        "hash(id) * 4096L + id AS place",
        "id % 7 AS n",
    )


@pytest.mark.parametrize("n_cuts", [0, 1, 31, 32, 1100])
def test_bucket_index_counts_boundaries_below_value(spark, n_cuts):
    bucketed_df = with_bucket_index(
        spark.range(-1, 2 * n_cuts + 2),
        "below",
        "id",
        range(0, 2 * n_cuts, 2),
        "bigint",
    )
    assert all(
        row.below == min((row.id + 1) // 2, n_cuts) for row in bucketed_df.collect()
    )


def test_filter_on_large_bucket_index_avoids_plan_explosion(spark):
    bucketed_df = with_bucket_index(
        spark.range(100_000), "below", "id", range(0, 130_000, 2), "bigint"
    )
    assert [row.id for row in bucketed_df.where("below = 40000").collect()] == [
        79_999,
        80_000,
    ]


def test_row_numbers_are_contiguous_and_support_lookup(skewed, many_ranges):
    partitioning = RangePartitioning(skewed, ["name", "place"])
    sorted_rows = sorted(skewed.select("name", "place").collect())
    numbering = RowNumbering(
        partitioning,
        dict(partitioning.assign(skewed).groupBy(RANGE_COLUMN).count().collect()),
    )
    assert [
        row.position for row in sorted(numbering.apply(skewed, "position").collect())
    ] == list(range(3000))
    actual = numbering.values_at(skewed, [0, 1234, 2999, 3000])
    assert {position: row[:2] for position, row in actual.items()} == {
        i: sorted_rows[i] for i in (0, 1234, 2999)
    }


@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_running_totals_match_window_function_and_split_hot_key(
    spark, skewed, many_ranges, direction
):
    totals_df = with_running_totals(
        skewed, ["name"], ["place"], ["n"], descending=direction == "DESC"
    )
    expected_df = skewed.selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY name ORDER BY place {direction}) AS running_n",
        "sum(n) OVER (PARTITION BY name) AS total_n",
    )
    assert_same_frames(totals_df.drop(RANGE_COLUMN), expected_df)
    max_partition_rows = max(
        row["count"] for row in totals_df.groupBy(RANGE_COLUMN).count().collect()
    )
    assert max_partition_rows < 2 * 3000 / min(8, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, no_broadcasts, how):
    lookup_df = skewed.groupBy("name").count().where("name > '3'")
    assert_same_frames(
        join_lookup(skewed, lookup_df, "name", "place", how),
        skewed.join(lookup_df, "name", how),
    )
