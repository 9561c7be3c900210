"""Scoring rows with ensembles and aggregating their members' predictions.

Models that fit within ``spark.spinney.broadcastBytes`` are broadcast, which avoids shuffling the rows.
Larger model tables are split into chunks that are broadcast one at a time. Rows are only shuffled
when a chunk is still too large to broadcast, as with a single huge tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import groupby, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnull, struct

from spinney.functions.arrow import (
    SMALL_PREFETCH_BYTES,
    Columns,
    as_list_array,
    as_transposed_matrix,
    get_ddl_fields,
    map_batches,
    prefetch_batches,
    find_run_starts,
    split_batches,
)
from spinney.functions.forest import Forest
from spinney.functions.lookups import array_literal
from spinney.operators.joins import map_broadcast_chunks
from spinney.runtime import (
    BROADCAST_BYTES,
    checkpoint,
    get_size_setting,
    compute_task_count,
)
from spinney.sources.tables import spread

# Upper bound on the size of one row in a node table.
NODE_BYTES = 64

# Amount of work (rows times model bytes) that justifies a separate task.
_WORK_PER_TASK = 1 << 32
# Memory budget for one visitor call. Each row needs one probability per member and one flag per node.
_BYTES_PER_VISIT = 128 << 20


class Predictor(Protocol):
    """An ensemble loaded into memory within a task."""

    members: np.ndarray

    def probabilities(self, columns: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, indexed by member (in ascending order of ``members``) and row."""


# Builds a predictor from the model rows of one ensemble.
PredictorLoader = Callable[[pa.Table], Predictor]
# Computes output columns from one ensemble, a batch of rows and its feature matrix (one matrix row per feature).
BatchVisitor = Callable[[Predictor, pa.RecordBatch, np.ndarray], Columns]
# Computes output columns from all members of one ensemble, their probabilities (by member and row) and the batch.
PredictionCombiner = Callable[[np.ndarray, np.ndarray, pa.RecordBatch], Columns]


@dataclass(frozen=True)
class Ensembles:
    """A table of models keyed by ``ensemble_id`` and ``model_no``, whose size is at most ``max_bytes``."""

    models: DataFrame
    max_bytes: int
    load: PredictorLoader = Forest

    @classmethod
    def of_nodes(cls, nodes: DataFrame) -> Ensembles:
        """Create tree ensembles from a stored node table."""
        models = nodes.select(
            "ensemble_id", "model_no", "node_no", "feature", "threshold", "prob"
        )
        return cls(models, models.count() * NODE_BYTES)

    def checkpointed(self) -> Ensembles:
        """Return a checkpointed copy, which triggers training now so that the models can be reused."""
        return replace(self, models=checkpoint(self.models))

    def union(self, other: Ensembles) -> Ensembles:
        return replace(
            self,
            models=self.models.unionByName(other.models),
            max_bytes=self.max_bytes + other.max_bytes,
        )

    def probabilities(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``probs``, in ascending ``model_no`` order, for each ensemble and row."""

        def collect_probs(
            members: np.ndarray, probs: np.ndarray, batch: pa.RecordBatch
        ) -> Columns:
            return {"probs": as_list_array(probs.T)}

        return self.combined(rows, collect_probs, "probs array<double>", keep)

    def scores(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns with the vote and mean scores for each ensemble and row, in one pass.

        A member votes 1 if its probability is at least 0.5. A tied vote has ``vote_score`` 0.5 but ``vote_label``
        0, whereas a ``mean_score`` of 0.5 has ``mean_label`` 1. Probabilities are always summed in member
        order, because floating-point rounding in another order could move a mean across 0.5.
        """

        def aggregate_probs(
            members: np.ndarray, probs: np.ndarray, batch: pa.RecordBatch
        ) -> Columns:
            return {
                "n_models": len(members),
                "votes": (probs >= 0.5).sum(axis=0, dtype=np.int32),
                "total": sum(probs),
            }

        return self.combined(
            rows, aggregate_probs, "n_models int, votes int, total double", keep
        ).selectExpr(
            "ensemble_id",
            *keep,
            "n_models",
            "votes",
            "votes / n_models AS vote_score",
            "int(2 * votes > n_models) AS vote_label",
            "total / n_models AS mean_score",
            "int(total / n_models >= 0.5D) AS mean_label",
        )

    def combined(
        self,
        rows: DataFrame,
        combine: PredictionCombiner,
        schema: str,
        keep: Sequence[str] = (),
        summed: Sequence[str] = (),
    ) -> DataFrame:
        """Like `scan`, but for computations that need every member's predictions rather than the models themselves.

        No task loads an ensemble that exceeds the broadcast limit. If one does exceed it, partial predictions
        are computed and merged by ``row_id``; ``combine`` then receives the rows without their features.
        """

        def visit(
            predictor: Predictor, batch: pa.RecordBatch, columns: np.ndarray
        ) -> Columns:
            return combine(predictor.members, predictor.probabilities(columns), batch)

        def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in _split_batches_by_key(
                prefetch_batches(batches), ["ensemble_id"]
            ):
                result = combine(
                    np.asarray(batch["members"][0].values),
                    as_transposed_matrix(batch["probs"]),
                    batch,
                )
                yield {
                    "ensemble_id": batch["ensemble_id"][0].as_py(),
                    **{name: batch[name] for name in keep},
                    **result,
                }

        if self._each_fits_a_task:
            return self.scan(self.spread(rows), visit, schema, keep, summed=summed)
        predictions = self._answers_from_pieces(rows).sortWithinPartitions(
            "ensemble_id"
        )
        return map_batches(
            predictions,
            lambda batches: _sum_by_ensemble(combine_batches(batches), summed),
            _build_output_schema(rows, keep, schema),
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition a small input across as many cores as the cost of scoring it justifies."""
        return spread(rows, math.ceil(_WORK_PER_TASK / max(1, self.max_bytes)))

    def scan(
        self,
        rows: DataFrame,
        visit: BatchVisitor,
        schema: str,
        keep: Sequence[str] = (),
        divisible: bool = False,
        summed: Sequence[str] = (),
    ) -> DataFrame:
        """Call ``visit`` on every batch of ``rows`` for every non-empty ensemble.

        The result has ``ensemble_id``, the ``keep`` columns and the ``schema`` columns. If ``divisible`` is set,
        an ensemble larger than a chunk is split across chunks. If the visitor's output differs between batches
        only in the ``summed`` columns, each task pre-aggregates those columns and emits the rows once.
        """
        schema = _build_output_schema(rows, keep, schema)
        apply = partial(_apply_ensembles, self.load, visit, keep, summed)
        if self._n_shares > 1:
            return self._scan_in_shares(rows, apply, schema, divisible)
        return _scan_with_broadcast(rows, apply, schema, self._broadcast)

    @cached_property
    def _n_shares(self) -> int:
        """The number of chunks: 1 if all models can be broadcast, otherwise enough to average half the broadcast limit."""
        size_ratio = self.max_bytes / get_size_setting(
            self.models.sparkSession, BROADCAST_BYTES
        )
        return 1 if size_ratio <= 1 else math.ceil(2 * size_ratio)

    @cached_property
    def _stored_models(self) -> DataFrame:
        return checkpoint(self.models)

    @cached_property
    def _each_fits_a_task(self) -> bool:
        if self._n_shares == 1:
            return True
        ensemble_sizes = self._stored_models.groupBy("ensemble_id").count()
        largest_fraction = ensemble_sizes.selectExpr(
            "coalesce(max(count) / sum(count), 0)"
        ).first()[0]
        return largest_fraction * self.max_bytes <= get_size_setting(
            self.models.sparkSession, BROADCAST_BYTES
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.models.sparkSession.sparkContext.broadcast(
            self.models.toArrow().combine_chunks()
        )

    def _answers_from_pieces(self, rows: DataFrame) -> DataFrame:
        """Merge partial predictions into all ``members`` and their ``probs`` per ensemble and row, dropping the features."""

        def predict_batch(
            predictor: Predictor, batch: pa.RecordBatch, columns: np.ndarray
        ) -> Columns:
            members = np.tile(predictor.members, (len(batch), 1))
            return {
                "members": as_list_array(members),
                "probs": as_list_array(predictor.probabilities(columns).T),
            }

        row_cols = ["row_id", *rows.drop("row_id", "features").columns]
        return (
            self.scan(
                rows,
                predict_batch,
                "members array<int>, probs array<double>",
                row_cols,
                divisible=True,
            )
            .groupBy("ensemble_id", *row_cols)
            .agg(expr("sort_array(collect_list(struct(members, probs))) AS pieces"))
            .selectExpr(
                "ensemble_id",
                *row_cols,
                "flatten(pieces.members) AS members",
                "flatten(pieces.probs) AS probs",
            )
        )

    def _scan_in_shares(
        self, rows: DataFrame, apply: Callable, schema: str, divisible: bool
    ) -> DataFrame:
        models = checkpoint(self._in_shares(divisible))
        chunk_sizes = dict(models.groupBy("_share").count().collect())
        max_rows = (
            get_size_setting(rows.sparkSession, BROADCAST_BYTES)
            * sum(chunk_sizes.values())
            / self.max_bytes
        )
        small_chunks = [
            models.where(col("_share") == chunk_id)
            for chunk_id, size in chunk_sizes.items()
            if size <= max_rows
        ]
        results = map_broadcast_chunks(
            small_chunks, partial(_scan_with_broadcast, rows, apply, schema)
        )
        if len(small_chunks) < len(chunk_sizes) or not small_chunks:
            oversized_ids = [
                chunk_id for chunk_id, size in chunk_sizes.items() if size > max_rows
            ] or [0]
            results.append(
                _scan_by_shuffle(
                    rows,
                    apply,
                    schema,
                    models.where(col("_share").isin(oversized_ids)),
                    oversized_ids,
                )
            )
        return reduce(DataFrame.union, results)

    def _in_shares(self, divisible: bool) -> DataFrame:
        """Add the chunk ID ``_share`` to the models; consecutive parts of an ensemble go to consecutive chunks."""
        models = self._stored_models
        rows_per_chunk = max(1, math.ceil(models.count() / self._n_shares))
        offset_expr = (
            "sum(count) OVER (PARTITION BY ensemble_id ORDER BY model_no) - count"
            if divisible
            else "0"
        )
        chunk_expr = f"pmod(hash(ensemble_id) + ({offset_expr}) DIV {rows_per_chunk}, {self._n_shares}) AS _share"
        join_keys = ["ensemble_id", "model_no"]
        return models.join(
            models.groupBy(*join_keys).count().selectExpr(*join_keys, chunk_expr),
            join_keys,
        )


def _build_output_schema(rows: DataFrame, keep: Sequence[str], schema: str) -> str:
    return ", ".join(["ensemble_id bigint", *get_ddl_fields(rows, keep), schema])


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever the value of a key column changes."""
    for batch in batches:
        yield from (
            batch[start:stop]
            for start, stop in pairwise([*find_run_starts(batch, key_cols), len(batch)])
        )


def _scan_with_broadcast(
    rows: DataFrame, apply: Callable, schema: str, shipped: Broadcast
) -> DataFrame:
    return map_batches(
        rows,
        lambda batches: apply(
            shipped.value, prefetch_batches(batches, SMALL_PREFETCH_BYTES)
        ),
        schema,
    )


def _scan_by_shuffle(
    rows: DataFrame,
    apply: Callable,
    schema: str,
    models: DataFrame,
    chunk_ids: list[int],
) -> DataFrame:
    """Replicate each chunk once per core available to it, regardless of row count, and stream the salted rows through it."""
    n_salts = math.ceil(compute_task_count(rows.sparkSession) / len(chunk_ids))
    model_side = models.selectExpr(
        "_share", f"explode(sequence(0, {n_salts - 1})) AS lane", "struct(*) AS model"
    )
    row_side = rows.select(
        explode(array_literal(chunk_ids, "bigint")).alias("_share"),
        expr(f"pmod(hash(row_id), {n_salts}) AS lane"),
        struct("*").alias("row"),
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keyed_batches = _split_batches_by_key(prefetch_batches(batches), sort_cols)
        for (_, _, is_row), group in groupby(
            keyed_batches, lambda batch: [batch[name][0].as_py() for name in sort_cols]
        ):
            unpacked = (
                pa.RecordBatch.from_struct_array(batch["row" if is_row else "model"])
                for batch in group
            )
            if is_row:
                yield from apply(model_chunk, unpacked)
            else:
                model_chunk = pa.Table.from_batches(unpacked)

    sort_cols = ["_share", "lane", "is_row"]
    unioned = model_side.unionByName(row_side, allowMissingColumns=True).withColumn(
        "is_row", isnull("model")
    )
    partitioned = unioned.repartition(
        compute_task_count(rows.sparkSession, len(chunk_ids) * n_salts),
        "_share",
        "lane",
    )
    return map_batches(
        partitioned.sortWithinPartitions(*sort_cols), score_partition, schema
    )


def _apply_ensembles(
    load: PredictorLoader,
    visit: BatchVisitor,
    keep: Sequence[str],
    summed: Sequence[str],
    models: pa.Table,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    models = models.sort_by("ensemble_id")
    ensemble_ids, starts, sizes = np.unique(
        models["ensemble_id"].to_numpy(), return_index=True, return_counts=True
    )
    predictors = [
        load(models.slice(start, size))
        for start, size in zip(starts, sizes, strict=True)
    ]
    max_members = max((len(predictor.members) for predictor in predictors), default=0)
    max_batch_rows = math.ceil(
        _BYTES_PER_VISIT / (8 * max_members + sizes.max(initial=1))
    )

    def visit_batches() -> Iterator[Columns]:
        for batch in split_batches(batches, max_batch_rows):
            columns = as_transposed_matrix(batch["features"])
            passthrough = {name: batch[name] for name in keep}
            for ensemble_id, predictor in zip(ensemble_ids, predictors, strict=True):
                if len(predictor.members):
                    yield {
                        "ensemble_id": ensemble_id,
                        **passthrough,
                        **visit(predictor, batch, columns),
                    }

    return _sum_by_ensemble(visit_batches(), summed)


def _sum_by_ensemble(
    results: Iterator[Columns], summed: Sequence[str]
) -> Iterator[Columns]:
    """Sum the ``summed`` columns into one result per ensemble; if there are none, return the results unchanged."""
    if not summed:
        return results
    totals = {}
    for result in results:
        acc = totals.get(result["ensemble_id"], dict.fromkeys(summed, 0))
        totals[result["ensemble_id"]] = result | {
            name: acc[name] + result[name] for name in summed
        }
    return iter(totals.values())
