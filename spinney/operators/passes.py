"""Fit one model per bag from statistics that can be aggregated over its rows.

Each pass sends a bag's current state to the partitions holding its rows, computes partial aggregates
locally, and merges them to produce the next state. Subclasses of `Bags` define how the rows are stored.
"""

from __future__ import annotations

import io
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinney.functions.arrow import (
    Columns,
    arrow_schema,
    map_batches,
    row_to_columns,
    to_batch,
)
from spinney.functions.chunks import BAG_SCHEMA, BagBlock
from spinney.runtime import (
    BLOCK_BYTES,
    checkpoint,
    get_size_setting,
    compute_task_count,
)

# Maximum number of partial aggregates that one task merges for a bag.
FAN_IN = 64

_MEASUREMENT_SCHEMA = "bag bigint, total binary"

# Per-bag state: the ``bag`` ID, the weighted counts ``n_rows`` and ``n_positive``, and learner-specific fields.
State = Mapping[str, Any]
# Maps a bag's state and a subset of its rows, given as blocks, to output rows.
BagVisitor = Callable[[State, Iterator[BagBlock]], Iterable[Columns]]
# Combines the output of several visitor calls within one task.
ResultCombiner = Callable[[Iterable[Columns]], Iterable[Columns]]
# Maps a bag's totals and all of its rows to output rows.
SingleTaskFn = Callable[[State, BagBlock], Iterable[Columns]]


class FitStep(NamedTuple):
    """One training pass: ``measure`` results are aggregated per bag, and ``update`` maps the total to state updates.

    ``schema`` declares the learner's state columns. Columns listed in ``withheld`` are not sent to the shards.
    """

    schema: str
    measure: Callable[[State, BagBlock], np.ndarray]
    update: Callable[[State, np.ndarray], State]
    withheld: tuple[str, ...] = ()
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add


class Bags(ABC):
    """Row storage for many bags, each distributed over at most ``most_shards`` tasks."""

    most_shards: int

    @abstractmethod
    def fit(
        self,
        fit_single_task: SingleTaskFn,
        fit_distributed: Callable[[Bags], DataFrame],
        schema: str,
    ) -> DataFrame:
        """Fit single-shard bags with ``fit_single_task`` and the rest with ``fit_distributed``; both output ``schema``."""

    @abstractmethod
    def totals(self) -> DataFrame:
        """Return ``bag``, ``n_rows`` and ``n_positive`` for every non-empty bag."""

    @abstractmethod
    def scan(
        self,
        states_df: DataFrame,
        visitor: BagVisitor,
        schema: str,
        combiner: ResultCombiner = iter,
    ) -> DataFrame:
        """Apply ``visitor`` to each shard of the bags in ``states_df``, whole or in batches; ``combiner`` outputs ``schema``."""

    def iterate(
        self,
        first: State,
        step: FitStep,
        finalize: Callable[[State], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Repeat ``step`` on each bag until it is ``done``; ``finalize`` converts the final state to rows of ``schema``."""

        def fit_single_task(bag_totals: State, block: BagBlock) -> Iterable[Columns]:
            state = {**bag_totals, **first}
            while not state["done"]:
                state |= step.update(state, step.measure(state, block))
            return finalize(state)

        return self.fit(
            fit_single_task,
            lambda bags: map_states(bags.converge(first, step), finalize, schema),
            schema,
        )

    def converge(self, first: State, step: FitStep) -> DataFrame:
        """Return the final state of every bag, making one pass over the shards per step."""
        return repeat_until_done(
            self.start(first, step.schema), partial(self.advance, step=step)
        )

    def start(self, first: State, schema: str) -> DataFrame:
        """Build the initial state of every bag; ``first`` holds the initial values of the columns in ``schema``."""
        return map_states(
            self.totals(),
            lambda bag_totals: [row_to_columns({**bag_totals, **first})],
            f"{BAG_SCHEMA}, {schema}",
        )

    def advance(self, states_df: DataFrame, step: FitStep) -> DataFrame:
        """Run one step and return the updated states."""
        schema = f"{BAG_SCHEMA}, {step.schema}"
        state_arrow_schema = arrow_schema(schema)
        combiner = partial(
            _aggregate_by_bag,
            step.combine,
            get_size_setting(states_df.sparkSession, BLOCK_BYTES),
        )

        def compute_partials(
            state: State, blocks: Iterator[BagBlock]
        ) -> Iterator[Columns]:
            yield {
                "bag": state["bag"],
                "total": reduce(
                    step.combine, (step.measure(state, block) for block in blocks)
                ),
            }

        def merge_partials(measurements: pa.Table) -> np.ndarray:
            partials = (
                np.load(io.BytesIO(serialized.as_py())).astype(float)
                for serialized in measurements["total"]
            )
            return reduce(step.combine, partials)

        def merge_to_row(measurements: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "bag": measurements["bag"][:1],
                    "total": [_serialize_array(merge_partials(measurements))],
                }
            )

        def update_state(measurements: pa.Table, state_table: pa.Table) -> pa.Table:
            (state,) = state_table.to_pylist()
            updates = step.update(state, merge_partials(measurements))
            return pa.Table.from_batches(
                [to_batch(row_to_columns({**state, **updates}), state_arrow_schema)]
            )

        partials_df = self.scan(
            states_df.drop(*step.withheld),
            compute_partials,
            _MEASUREMENT_SCHEMA,
            combiner,
        )
        n_groups = self.most_shards
        while n_groups > FAN_IN:
            n_groups = math.ceil(n_groups / FAN_IN)
            grouped = partials_df.selectExpr(
                "*", f"spark_partition_id() % {n_groups} AS part"
            ).groupBy("bag", "part")
            partials_df = grouped.applyInArrow(merge_to_row, _MEASUREMENT_SCHEMA)
        return (
            partials_df.groupBy("bag")
            .cogroup(states_df.groupBy("bag"))
            .applyInArrow(update_state, schema)
        )


def map_states(
    states_df: DataFrame,
    state_to_rows: Callable[[State], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Flat-map each bag's state to rows of ``schema``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for state in batch.to_pylist():
                yield from state_to_rows(state)

    return map_batches(states_df, map_partition, schema)


def repeat_until_done(
    states_df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` to the unfinished states until all are ``done``, checkpointing after each pass."""
    finished_dfs = []
    states_df = checkpoint(states_df)
    while True:
        finished_dfs.append(states_df.where("done"))
        states_df = states_df.where("NOT done")
        if states_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs).coalesce(
                compute_task_count(states_df.sparkSession)
            )
        states_df = checkpoint(step(states_df))


def _aggregate_by_bag(
    combine: Callable, room: int, measurements: Iterable[Columns]
) -> Iterator[Columns]:
    """Combine partial aggregates map-side for as many bags as fit in ``room`` bytes, and emit the rest uncombined."""
    totals = {}
    for bag, total in (
        (measurement["bag"], measurement["total"]) for measurement in measurements
    ):
        if bag in totals:
            totals[bag] = combine(totals[bag], total)
        elif room > 0:
            totals[bag], room = total, room - total.nbytes
        else:
            yield row_to_columns({"bag": bag, "total": _serialize_array(total)})
    yield from (
        row_to_columns({"bag": bag, "total": _serialize_array(total)})
        for bag, total in totals.items()
    )


def _serialize_array(total: np.ndarray) -> bytes:
    """Serialize an array to bytes, downcasting counts to the smallest lossless integer type."""
    if total.min() >= 0 and total.max() < 2**32:
        counts = total.astype(np.min_scalar_type(int(total.max())))
        total = counts if np.array_equal(counts, total) else total
    np.save(stream := io.BytesIO(), total)
    return stream.getvalue()
