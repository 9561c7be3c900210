"""Ensemble configuration: bagging strategy, tree size limits and prediction aggregation."""

from __future__ import annotations

import math
from collections.abc import Hashable
from dataclasses import dataclass

DISJOINT = "Disjoint"
SAMPLED_FRACTION = "SampledFraction"
SAMPLINGS = (DISJOINT, SAMPLED_FRACTION)

MAJORITY_VOTE = "MajorityVote"
MEAN_PROBABILITY = "MeanProbability"
AGGREGATIONS = (MAJORITY_VOTE, MEAN_PROBABILITY)


@dataclass(frozen=True)
class TreeLimits:
    """Per-tree limits: maximum depth (the root is 0), maximum number of leaves, and minimum rows per leaf."""

    max_depth: int = 20
    max_nodes: int = 100
    node_size: int = 5

    def __post_init__(self) -> None:
        if min(self.max_depth, self.max_nodes, self.node_size) < 1:
            raise ValueError(f"tree limits must be at least 1: {self}")


@dataclass(frozen=True)
class Bagging:
    """Settings for assigning training rows to bags, with one bag per model.

    If ``fraction`` is None, the bags are disjoint: rows are assigned round-robin in ``row_id`` order.
    Otherwise, every bag gets an independent Poisson(``fraction``) number of copies of every row.
    Bag ids start at ``first_model``, so a sampled ensemble can be extended with more bags later.
    """

    num_models: int = 10
    fraction: float | None = None
    seed: int = 42
    first_model: int = 0

    def __post_init__(self) -> None:
        if self.num_models < 1:
            raise ValueError(
                f"the number of models must be at least 1, not {self.num_models}"
            )
        if self.fraction is not None and not 0 < self.fraction < math.inf:
            raise ValueError(
                f"the fraction must be positive and finite, not {self.fraction}"
            )

    def sampled(self) -> Bagging:
        """Return settings that sample with replacement, with the same expected bag size as disjoint bagging."""
        return Bagging(
            self.num_models, 1 / self.num_models, self.seed, self.first_model
        )

    @property
    def bag_ids(self) -> range:
        return range(self.first_model, self.first_model + self.num_models)

    @property
    def is_disjoint(self) -> bool:
        return self.fraction is None

    @property
    def sampling(self) -> str:
        return DISJOINT if self.is_disjoint else SAMPLED_FRACTION

    @property
    def copies(self) -> float:
        """The expected number of copies of a row across all bags."""
        return 1 if self.is_disjoint else self.num_models * self.fraction

    def is_countable(self, n_rows: int) -> bool:
        """Return whether the expected row count across all bags fits a bigint, with headroom for sampling variance."""
        return self.copies * n_rows < 2**62

    @property
    def row_share(self) -> float:
        """The expected fraction of rows that appear at least once in a given bag."""
        return 1 / self.num_models if self.is_disjoint else -math.expm1(-self.fraction)


@dataclass(frozen=True)
class Design:
    """One ensemble configuration. ``member`` holds the base learner's hyperparameters."""

    bagging: Bagging = Bagging()
    member: Hashable = TreeLimits()
    aggregation: str = MAJORITY_VOTE

    def __post_init__(self) -> None:
        if self.aggregation not in AGGREGATIONS:
            raise ValueError(
                f"unknown aggregation {self.aggregation!r}; use one of {AGGREGATIONS}"
            )

    @property
    def settings(self) -> dict[str, object]:
        """All settings, keyed by column name."""
        strategies = {
            "sampling": self.bagging.sampling,
            "aggregation": self.aggregation,
        }
        return {**vars(self.bagging), **vars(self.member), **strategies}


# Hyperparameter values for the standard sweep.
SWEEP_SIZES = (10, 20, 40, 80)
SMALL_TREE = TreeLimits(max_depth=5, max_nodes=20)
MEDIUM_TREE = TreeLimits(max_depth=10, max_nodes=50)
LARGE_TREE = TreeLimits(max_depth=20, max_nodes=100)
SWEEP_TREES = (SMALL_TREE, MEDIUM_TREE, LARGE_TREE)

STUMP = TreeLimits(max_depth=1, max_nodes=2)


def build_design_grid(num_models: int, limits: TreeLimits = LARGE_TREE) -> list[Design]:
    """Return every combination of sampling and aggregation strategy, all with the same expected bag size."""
    disjoint = Bagging(num_models)
    return [
        Design(bagging, limits, aggregation)
        for bagging in (disjoint, disjoint.sampled())
        for aggregation in AGGREGATIONS
    ]


def sweep_grid() -> list[Design]:
    """Return the 48 designs of the standard sweep, in reporting order."""
    return [
        design
        for num_models in SWEEP_SIZES
        for limits in SWEEP_TREES
        for design in build_design_grid(num_models, limits)
    ]
