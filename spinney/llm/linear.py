"""Logistic regression on hashed text features, with follow-the-regularised-leader (FTRL) training and calibration."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, octet_length, xxhash64

from spinney.llm.arrays import run_offsets
from spinney.llm.texts import (
    TEXT_CHUNK_BYTES,
    Texts,
    map_texts,
    iter_text_chunks,
    sanitized_text,
)
from spinney.runtime import checkpoint

FEATURE_BITS = 20
# Approximate bytes of training text per task. Weights are averaged across tasks.
LEARNER_BYTES = 16 << 20

_BIAS = 1 << FEATURE_BITS
_MARGIN_STEPS, _LARGEST_MARGIN = 100, 50

# Feature extractor: yields the feature hashes and per-text offsets for each feature group.
Features = Callable[[Texts], Iterable[tuple[np.ndarray, np.ndarray]]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def build_sparse_features(
    features: Features, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse feature matrix in COO format: row indices, feature indices and values.

    Values are square roots of relative frequencies, so each feature group has unit L2 norm per text.
    """
    entries = []
    for hashes, offsets in features(texts):
        sizes = np.diff(offsets)
        keys = np.repeat(np.arange(len(texts)) << FEATURE_BITS, sizes) | (
            hashes >> 64 - FEATURE_BITS
        ).view(np.int64)
        keys = np.sort(keys.astype(np.min_scalar_type(-len(texts) << FEATURE_BITS)))
        key_offsets = run_offsets(keys)
        unique_keys = keys[key_offsets[:-1]].astype(np.int64)
        rows = unique_keys >> FEATURE_BITS
        entries.append(
            (rows, unique_keys & _BIAS - 1, np.sqrt(np.diff(key_offsets) / sizes[rows]))
        )
    return tuple(map(np.concatenate, zip(*entries)))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-feature learning rates (McMahan et al., 2013).

    Trains for ``epochs`` passes, or more if needed to reach ``min_updates`` updates.
    """

    alpha: float = 0.5
    beta: float = 0.5
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 3
    min_updates: int = 5_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from each feature's adjusted gradient sum ``z`` and sum of squared gradients ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
        """Fit weights to examples of the form (unique feature indices, values, label)."""
        z, n = np.zeros((2, _BIAS + 1))
        for features, values, label in examples * max(
            self.epochs, math.ceil(self.min_updates / len(examples))
        ):
            active_z = z.take(features)
            active_n = n.take(features)
            weights = self.weights(active_z, active_n)
            gradient = (sigmoid(weights @ values) - label) * values
            updated_n = active_n + gradient**2
            z[features] = (
                active_z
                + gradient
                - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
            )
            n[features] = updated_n
        return self.weights(z, n)


@dataclass(frozen=True)
class LinearModel:
    """Linear model with one weight per hashed feature, followed by the bias. Uses 4 MB regardless of corpus size."""

    features: Features
    weights: np.ndarray

    def margins(self, texts: Texts) -> np.ndarray:
        """Compute each text's sparse dot product with the weights, plus the bias. Runs on executors."""
        rows, features, values = build_sparse_features(self.features, texts)
        return np.bincount(rows, self.weights[features] * values, len(texts)) + float(
            self.weights[_BIAS]
        )

    def probability(self) -> Column:
        """Return the predicted probability of label 1 for the ``text`` column."""
        return map_texts(lambda texts: sigmoid(self.margins(Texts.of(texts))), "double")

    def calibrated(self, examples: DataFrame) -> LinearModel:
        """Return a model calibrated on held-out labelled rows using Platt scaling (Platt, 1999).

        The slope is regularised towards 1 and the intercept towards 0, so a small sample has little effect
        and an empty one has none.
        """
        margin = map_texts(
            lambda texts: self.margins(Texts.of(texts)).clip(
                -_LARGEST_MARGIN, _LARGEST_MARGIN
            ),
            "double",
        )
        histogram = (
            examples.select(F.round(margin * _MARGIN_STEPS).alias("step"), "label")
            .groupBy("step", "label")
            .count()
        )
        bins, labels, counts = (
            np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
        )
        n_positive = counts @ labels
        n_negative = counts @ (1 - labels)
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.stack([bins / _MARGIN_STEPS, np.ones(len(bins))])
        prior = np.array([1.0, 0.0])

        # Use an upper bound on the Hessian of the logistic loss so that every step decreases the loss.
        hessian_bound = (inputs * counts) @ inputs.T / 4 + np.eye(2)
        params = prior
        step = np.ones(2)
        while np.abs(step).max() > 1e-8:
            gradient = (
                inputs @ (counts * (sigmoid(params @ inputs) - targets))
                + params
                - prior
            )
            step = np.linalg.solve(hessian_bound, gradient)
            params = params - step
        weights = self.weights * np.float32(params[0])
        weights[_BIAS] += params[1]
        return replace(self, weights=weights)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by lowest hash and return their ``doc_id``, ``text`` and ``label``.

    ``labels`` must have ``doc_id`` and ``quality`` columns. Values other than 0 and 1 are ignored, and
    conflicting labels for an id resolve to 0.
    """
    valid_labels = labels.selectExpr(
        "doc_id", "try_cast(quality AS double) AS label"
    ).where("label IN (0, 1)")
    labels_by_doc = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).groupBy("doc_id")
    sampled = (
        labels_by_doc.agg(expr("int(min(label)) AS label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return checkpoint(examples.select("doc_id", sanitized_text(), "label"))


def fit(examples: DataFrame, features: Features, learner: Ftrl) -> LinearModel:
    """Train on the output of `sample_labelled_docs` in partitions of bounded size and average the weights.

    Empty input produces all-zero weights.
    """
    n_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(1, math.ceil(n_bytes / LEARNER_BYTES))

    def fit_partition(rows: pa.Table) -> pa.Table:
        weights = learner.fit(_build_training_examples(rows.sort_by("lot"), features))
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    hashed = examples.distinct().withColumn("lot", xxhash64("doc_id", "text"))
    partitioned = hashed.withColumn(
        "learner", expr(f"int(pmod(lot, {n_partitions}))")
    ).repartitionById(n_partitions, "learner")
    partition_weights = partitioned.groupBy("learner").applyInArrow(
        fit_partition, "feature bigint, weight double"
    )
    weight_sums = (
        partition_weights.groupBy("feature")
        .agg(expr("double(sum(CAST(weight AS decimal(18, 10)))) AS weight"))
        .toArrow()
    )
    weights = np.zeros(_BIAS + 1, np.float32)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_partitions
    )
    return LinearModel(features, weights)


def _build_training_examples(
    table: pa.Table, features: Features
) -> list[tuple[np.ndarray, np.ndarray, int]]:
    text_column = table["text"].combine_chunks()
    examples = []
    for chunk in iter_text_chunks(text_column, TEXT_CHUNK_BYTES):
        labels = table["label"][chunk].to_pylist()
        rows, feature_ids, values = build_sparse_features(
            features, Texts.of(text_column[chunk])
        )
        bias_keys = np.arange(len(labels)) * 2 * _BIAS + _BIAS
        keys, inverse = np.unique(
            np.append(rows * 2 * _BIAS + feature_ids, bias_keys), return_inverse=True
        )
        values = np.bincount(inverse, np.append(values, np.ones(len(labels)))).astype(
            np.float32
        )
        row_ends = np.searchsorted(keys, bias_keys, "right")
        examples += zip(
            np.split((keys % (2 * _BIAS)).astype(np.int32), row_ends),
            np.split(values, row_ends),
            labels,
        )
    return examples
