"""Feature statistics used for split selection."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, when

from spinney.designs import STUMP, Bagging
from spinney.functions.arrow import (
    Columns,
    map_batches,
    coalesce_batches,
    prefetch_batches,
    create_small_df,
)
from spinney.functions.lookups import array_literal
from spinney.functions.numbers import gini_gain, is_finite
from spinney.operators.bagging import assign_bags
from spinney.operators.comparisons import compute_ks_distances
from spinney.operators.learners import TrainingSpec
from spinney.operators.quantiles import compute_quantiles
from spinney.operators.splits import best_split_of_each_feature
from spinney.operators.training_set import TrainingSet
from spinney.operators.trees import fit_exact_trees
from spinney.sources.labelled import (
    build_feature_vector,
    read_rows,
    read_test_rows,
    read_train_rows,
)
from spinney.sources.tables import N_FEATURES, feature_names, table_path

BINS = 32

# With 2^14 registers, a HyperLogLog estimate has a standard error of 0.8%.
_SKETCH_BITS = 14
# Maximum gain per row that an approximate split may lose relative to the optimal split.
_ROOT_GAIN_TOLERANCE = 0.003
_RANK_ERROR = 0.001
_COUNT_BUFFER_BYTES = 32 << 20


def profile_features(table: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Compute each feature's finite, null and non-finite counts, range and approximate distinct count.

    Values are pre-aggregated within each task to reduce the number of sketch updates.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(prefetch_batches(batches), _COUNT_BUFFER_BYTES):
            values = batch["features"].flatten()
            for feature_idx in range(n_features):
                counts = pc.value_counts(values[feature_idx::n_features])
                yield {
                    "feature": feature_idx + 1,
                    "value": counts.field("values"),
                    "n": counts.field("counts"),
                }

    schema = "feature int, value double, n bigint"
    zero_counts_df = create_small_df(
        table.sparkSession,
        [{"feature": i + 1, "n": 0} for i in range(n_features)],
        schema,
    )
    return (
        map_batches(
            table.select(build_feature_vector(n_features)), count_values, schema
        )
        .unionByName(zero_counts_df)
        .withColumn("finite", when(is_finite(col("value")), col("value")))
        .groupBy("feature")
        .agg(
            expr("sum(nvl2(finite, n, 0)) AS n_finite"),
            expr("sum(nvl2(value, 0, n)) AS n_null"),
            expr("sum(nvl2(value, n, 0)) - sum(nvl2(finite, n, 0)) AS n_not_finite"),
            expr("min(finite) AS min_value"),
            expr("max(finite) AS max_value"),
            expr(
                f"hll_sketch_agg(nvl2(finite, xxhash64(finite + 0D), NULL), {_SKETCH_BITS}) AS sketch"
            ),
        )
        .selectExpr("* EXCEPT (sketch)", "hll_sketch_estimate(sketch) AS n_distinct")
    )


def feature_value_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `profile_features` on all training rows, usable or not, to estimate the number of candidate thresholds."""
    return profile_features(read_rows(spark, table_path(sf_dir, "train_rows")))


def feature_quantile_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the edges of 32 equal-frequency bins per feature, with a rank error of at most 0.1%."""
    training_set = TrainingSet.in_folder(spark, sf_dir)
    rows = [
        {
            "feature": feature,
            "edge_no": edge_no,
            "n_rows": training_set.n_rows,
            "edge": edge,
        }
        for feature, edges in enumerate(
            compute_quantiles(training_set, BINS, _RANK_ERROR), start=1
        )
        for edge_no, edge in enumerate(edges, start=1)
        if training_set.n_rows
    ]
    return create_small_df(
        spark, rows, "feature int, edge_no int, n_rows bigint, edge double"
    )


def bag_class_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows and positives per disjoint bag, feature and bin, using 32 equal-width bins."""
    training_set = TrainingSet.in_folder(spark, sf_dir)
    feature_indices = range(training_set.n_features)
    min_values, max_values = training_set.rows.selectExpr(
        *(
            f"array({', '.join(f'{agg_func}(features[{i}])' for i in feature_indices)})"
            for agg_func in ("min", "max")
        )
    ).collect()[0]
    bin_expr = f"IF(hi = lo, 0, int(least(floor({BINS} * (value - lo) / (hi - lo)), {BINS - 1})))"
    return (
        assign_bags(
            training_set.numbering.apply(training_set.rows, "row_idx"), Bagging(10)
        )
        .selectExpr("bag_id", "label", "posexplode(features) AS (position, value)")
        .withColumn("lo", get(array_literal(min_values, "double"), "position"))
        .withColumn("hi", get(array_literal(max_values, "double"), "position"))
        .groupBy("bag_id", expr("position + 1 AS feature"), expr(f"{bin_expr} AS bin"))
        .agg(expr("count(*) AS n_rows"), expr("sum(label) AS n_positive"))
    )


def best_split_per_feature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the best Gini split per feature in each of ten disjoint bags, evaluating all thresholds."""
    return (
        best_split_of_each_feature(
            TrainingSet.in_folder(spark, sf_dir), Bagging(10), STUMP.node_size
        )
        .withColumn("gain", gini_gain())
        .selectExpr(
            "bag_id",
            "feature",
            "threshold",
            "gain",
            "n_left",
            "positive_left",
            "n_rows - n_left AS n_right",
            "n_positive - positive_left AS positive_right",
        )
    )


def approximate_root_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find a near-optimal root split for each of forty disjoint bags.

    Large bags skip thresholds that cannot improve the gain by more than the tolerance.
    """
    training_set = TrainingSet.in_folder(spark, sf_dir)
    return (
        fit_exact_trees(
            training_set, [TrainingSpec(Bagging(40), {0: STUMP})], _ROOT_GAIN_TOLERANCE
        )
        .models.groupBy(expr("model_no AS bag_id"))
        .agg(
            *(
                expr(f"max({name}) AS {name}")
                for name in ("n_rows", "n_positive", "feature", "threshold")
            ),
            expr("max(n_rows) FILTER (WHERE node_no = 2) AS n_left"),
            expr("max(n_positive) FILTER (WHERE node_no = 2) AS positive_left"),
        )
        .withColumn("gain", gini_gain())
    )


def holdout_shift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure train/test distribution shift for the label and each feature, using the Kolmogorov-Smirnov distance.

    Splitting by file order assumes there is no shift; a ``scaled_distance`` above about 2 indicates one.
    """
    columns = [
        {"position": i, "column_name": name}
        for i, name in enumerate(["label", *feature_names()])
    ]
    distances_df = compute_ks_distances(
        read_train_rows(spark, sf_dir), read_test_rows(spark, sf_dir)
    )
    return (
        create_small_df(spark, columns, "position int, column_name string")
        .join(distances_df, "position", "left")
        .fillna(0, ["n_train", "n_test"])
        .drop("position")
        .selectExpr(
            "*",
            "distance * sqrt(try_divide(double(n_train) * n_test, n_train + n_test)) AS scaled_distance",
        )
    )
