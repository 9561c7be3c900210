"""Spark ML decision tree and random forest models, used as independent baselines."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spinney.runtime import cached, run_concurrently
from spinney.sources.tables import N_FEATURES, spread

DECISION_TREE = "DecisionTree"
RANDOM_FOREST = "RandomForest"

# Spark ML cannot limit the number of leaves. This depth gives trees about the same size as the bagged trees.
MAX_DEPTH = 6
FOREST_SIZE = 40

_SMALLEST_TASK_ROWS = 2_000
_LARGEST_TASK_ROWS = 500_000


class Baseline(NamedTuple):
    """A fitted baseline. ``model`` is None if the training set was empty."""

    name: str
    num_trees: int
    model: Model | None
    n_train: int
    train_seconds: float


def as_ml_frame(df: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Convert features to a vector and attach ML attribute metadata so Spark ML need not infer it from the data."""
    return df.select(
        "row_id",
        col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        ),
        array_to_vector("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": n_features}}
        ),
    )


def fit_baselines(
    df: DataFrame, n_features: int = N_FEATURES, seed: int = 42, in_turn: bool = False
) -> list[Baseline]:
    """Fit the decision tree and random forest, timing each fit after the data is cached.

    The fits run concurrently by default. Set ``in_turn`` to run them sequentially when timings matter.
    """
    tree = DecisionTreeClassifier(
        maxDepth=MAX_DEPTH, seed=seed, probabilityCol=DECISION_TREE
    )
    forest = RandomForestClassifier(
        numTrees=FOREST_SIZE,
        maxDepth=MAX_DEPTH,
        seed=seed,
        probabilityCol=RANDOM_FOREST,
    )
    with cached(
        as_ml_frame(_repartition_deterministically(df), n_features)
    ) as train_df:
        n_train = train_df.count()

        def fit_baseline(estimator: Estimator, num_trees: int) -> Baseline:
            start_time = time.perf_counter()
            model = (
                estimator.fit(train_df).setPredictionCol("").setRawPredictionCol("")
                if n_train
                else None
            )
            return Baseline(
                estimator.getProbabilityCol(),
                num_trees,
                model,
                n_train,
                time.perf_counter() - start_time,
            )

        fit_fns = partial(fit_baseline, tree, 1), partial(
            fit_baseline, forest, FOREST_SIZE
        )
        return (
            [fit_fn() for fit_fn in fit_fns]
            if in_turn
            else run_concurrently(df.sparkSession, *fit_fns)
        )


def _repartition_deterministically(df: DataFrame) -> DataFrame:
    """Repartition and sort by ``row_id``, since Spark ML's sampling depends on partitioning and row order."""
    n_rows = df.count()
    n_partitions = max(
        math.isqrt(n_rows // _SMALLEST_TASK_ROWS), n_rows // _LARGEST_TASK_ROWS + 1
    )
    return df.repartition(n_partitions, "row_id").sortWithinPartitions("row_id")


def baseline_scores(
    baselines: Sequence[Baseline], df: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Return ``row_id``, ``label`` and a positive-class probability column named after each baseline."""
    scored_df = as_ml_frame(spread(df), n_features)
    score_columns = []
    for name, _, model, *_ in baselines:
        scored_df = scored_df if model is None else model.transform(scored_df)
        score_columns.append(
            (
                lit(None).cast("double") if model is None else vector_to_array(name)[1]
            ).alias(name)
        )
    return scored_df.select(
        "row_id", col("label").alias("label", metadata={}), *score_columns
    )
