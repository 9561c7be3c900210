"""Training, scoring and evaluating many ensemble designs as one Spark job."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, inline

from spinney.designs import MAJORITY_VOTE, Bagging, Design
from spinney.functions.arrow import Columns, as_list_array
from spinney.functions.lookups import array_literal
from spinney.operators.bagging import assign_bags, assign_batch_to_bags
from spinney.operators.learners import Learner, TrainingSpec
from spinney.operators.metrics import (
    evaluate_counts,
    evaluate_few_scores,
    count_labels_by_score,
)
from spinney.operators.scoring import Ensembles
from spinney.operators.training_set import TrainingSet
from spinney.operators.trees import fit_trees

SHARED = "shared"
NAIVE = "naive"
MODES = (SHARED, NAIVE)

QUALITY_SCHEMA = "n_test bigint, accuracy double, auc double"


class ResultCheckError(RuntimeError):
    """Raised when an experiment's results fail validation."""


@dataclass(frozen=True)
class QualityMetrics:
    """A model's evaluation metrics on ``n_test`` rows; an undefined metric is None."""

    n_test: int
    accuracy: float | None = None
    auc: float | None = None


class SearchPlan:
    """The training specs required by a list of designs, and the ``ensemble_ids`` those designs map to.

    In shared mode, designs that differ only in aggregation reuse one ensemble, and ensembles with
    the same bagging are fitted on one copy of its bags. In naive mode every design fits all its
    models from scratch, though the rows of identical bags only need to be shuffled once.
    """

    def __init__(self, designs: Iterable[Design], mode: str = SHARED) -> None:
        self.designs = list(designs)
        self.mode = mode
        if mode not in MODES:
            raise ValueError(f"unknown search mode {mode!r}; use one of {MODES}")
        if not self.designs:
            raise ValueError("a search needs at least one design")
        if mode == NAIVE:
            self.ensemble_ids = list(range(len(self.designs)))
            self.trainings = [
                TrainingSpec(design.bagging, {i: design.member})
                for i, design in enumerate(self.designs)
            ]
            return
        id_by_key: dict[tuple, int] = {}
        self.ensemble_ids = [
            id_by_key.setdefault((design.bagging, design.member), len(id_by_key))
            for design in self.designs
        ]
        by_bagging: dict[Bagging, dict] = {}
        for (bagging, member), ensemble_id in id_by_key.items():
            by_bagging.setdefault(bagging, {})[ensemble_id] = member
        self.trainings = [TrainingSpec(*pair) for pair in by_bagging.items()]

    @property
    def training_passes(self) -> int:
        return len(set(self.ensemble_ids))

    def fit(self, train: TrainingSet, learner: Learner = fit_trees) -> Ensembles:
        return learner(train, self.trainings)

    def evaluate(self, ensembles: Ensembles, test: DataFrame) -> list[QualityMetrics]:
        """Compute the metrics of each design in a single pass over the test rows."""
        designs_by_ensemble: list[list[dict]] = [
            [] for _ in range(self.training_passes)
        ]
        for position, (design, ensemble_id) in enumerate(
            zip(self.designs, self.ensemble_ids)
        ):
            designs_by_ensemble[ensemble_id].append(
                {"position": position, "by_vote": design.aggregation == MAJORITY_VOTE}
            )
        design_lookup = array_literal(
            designs_by_ensemble, "array<struct<position int, by_vote boolean>>"
        )
        scored = (
            ensembles.scores(test, keep=["label"])
            .select("*", inline(get(design_lookup, expr("int(ensemble_id)"))))
            .selectExpr(
                "position", "label", "IF(by_vote, vote_score, mean_score) AS score"
            )
        )
        only_votes = all(design.aggregation == MAJORITY_VOTE for design in self.designs)
        return evaluate_scores(scored, len(self.designs), test, only_votes)

    def run(
        self, train: TrainingSet, test: DataFrame, learner: Learner = fit_trees
    ) -> list[QualityMetrics]:
        """Fit and evaluate all designs; raise `ResultCheckError` if one with training and test rows has no result."""
        results = self.evaluate(self.fit(train, learner), test)
        unscored = [
            design
            for design, metrics in zip(self.designs, results)
            if metrics.n_test and metrics.accuracy is None
        ]
        for bagging in dict.fromkeys(
            design.bagging for design in unscored if train.n_rows
        ):
            if (
                bagging.is_disjoint
                or not assign_bags(train.rows.select("row_id"), bagging).isEmpty()
            ):
                raise ResultCheckError(f"an ensemble on {bagging} has no result")
        return results


def build_result_rows(
    designs: Sequence[Design], results: Sequence[QualityMetrics], **common: object
) -> list[dict]:
    """Build one flat row per design, with its settings, its metrics and the ``common`` values."""
    return [
        {**design.settings, **vars(metrics), **common}
        for design, metrics in zip(designs, results, strict=True)
    ]


def train_ensemble(
    train: TrainingSet, design: Design, learner: Learner = fit_trees
) -> Ensembles:
    """Fit a single design, with ``ensemble_id`` 0."""
    return SearchPlan([design]).fit(train, learner)


def evaluate_scores(
    scored: DataFrame, n_models: int, test: DataFrame, only_votes: bool = False
) -> list[QualityMetrics]:
    """Evaluate the scores of ``n_models`` models, indexed by ``position``, on the rows of ``test``."""
    evaluate = evaluate_few_scores if only_votes else evaluate_counts
    metrics = evaluate(
        count_labels_by_score(scored, ["position"]), ["position"]
    ).select("position", "n_rows", "accuracy", "auc")
    metrics_by_position = {
        position: QualityMetrics(*values) for position, *values in metrics.collect()
    }
    default_metrics = (
        QualityMetrics(test.count()) if len(metrics_by_position) < n_models else None
    )
    return [
        metrics_by_position.get(position, default_metrics)
        for position in range(n_models)
    ]


def evaluate_prefixes(
    ensemble: Ensembles, sizes: Sequence[int], test: DataFrame
) -> list[QualityMetrics]:
    """Evaluate the majority vote of the models with ``model_no`` below each size, in one pass over the test rows."""

    def compute_vote_shares(
        members: np.ndarray, probs: np.ndarray, batch: pa.RecordBatch
    ) -> Columns:
        n_voters = np.searchsorted(members, sizes)
        votes = (probs >= 0.5).cumsum(axis=0)[n_voters - 1]
        return {
            "shares": as_list_array(votes.T / np.where(n_voters > 0, n_voters, np.nan))
        }

    scored = ensemble.combined(
        test, compute_vote_shares, "shares array<double>", keep=["label"]
    )
    scored = scored.selectExpr(
        "label", "posexplode(shares) AS (position, score)"
    ).where("NOT isnan(score)")
    return evaluate_scores(scored, len(sizes), test, only_votes=True)


def out_of_bag(ensemble: Ensembles, bagging: Bagging, rows: DataFrame) -> DataFrame:
    """Score each training row with the mean prediction of the ``n_trees`` models whose bags exclude it."""
    if bagging.is_disjoint:
        raise ValueError("out-of-bag scores need bags that are drawn with replacement")

    def sum_oob_probs(
        members: np.ndarray, probs: np.ndarray, batch: pa.RecordBatch
    ) -> Columns:
        oob_mask = np.ones((bagging.num_models, len(batch)), bool)
        for assignment in assign_batch_to_bags(bagging, batch):
            oob_mask[assignment.bags - bagging.first_model, assignment.rows] = False
        member_oob_mask = oob_mask[members - bagging.first_model]
        return {
            "n_trees": member_oob_mask.sum(axis=0),
            "total": sum(probs * member_oob_mask),
        }

    totals = ensemble.combined(
        rows, sum_oob_probs, "n_trees int, total double", keep=["row_id", "label"]
    )
    return totals.selectExpr(
        "row_id", "label", "n_trees", "try_divide(total, n_trees) AS score"
    )
