"""Two storage layouts for making repeated passes over the rows of bags.

`SharedRows` stores a single copy of the rows without shuffling and recomputes bag membership on every
pass. It suits large inputs, regardless of how many times the bags replicate each row.

`PackedBags` shuffles a separate copy of the rows to each bag. This is worthwhile when a bag fits in one
task, which then runs all passes locally, or when there are so many bags that their partial aggregates
would be larger than their rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from spinney.functions import chunks
from spinney.functions.arrow import (
    SMALL_PREFETCH_BYTES,
    Columns,
    group_batches,
    concat_binary_runs,
    map_batches,
    coalesce_batches,
    prefetch_batches,
)
from spinney.functions.chunks import (
    BAG_SCHEMA,
    CHUNK_SCHEMA,
    PART_BYTES,
    BagBlock,
    BagMembership,
)
from spinney.functions.numbers import sum_columns
from spinney.operators.joins import (
    map_broadcast_chunks,
    join_lookup,
    estimate_size_bytes,
)
from spinney.operators.passes import Bags, ResultCombiner, SingleTaskFn, BagVisitor
from spinney.runtime import (
    BLOCK_BYTES,
    BROADCAST_BYTES,
    cached,
    checkpoint,
    get_size_setting,
    compute_task_count,
    configure_arrow_batch_size,
)

# Per-row task memory in addition to the features: label, sample weight and row indices.
_WORKING_BYTES = 36
# Input buffered for bag assignment: enough per bag to amortize the chunk overhead, clamped to these bounds.
_BUFFER_BYTES_PER_BAG = 16 << 10
_BUFFER_BYTES_BOUNDS = (4 << 20, 64 << 20)
_MAX_VISIT_BYTES = 16 << 20
# Approximate state size of a tree with 100 leaves.
_LIKELY_STATE_BYTES = 32 << 10
# A bag below this fraction of a block trains faster in one task than in distributed passes, even with idle cores.
_MIN_SHARED_BAG_FRACTION = 0.25
# A prime that fits in an int. Consecutive bag IDs map to consecutive tasks, and sparse IDs are also spread out.
_TASK_MODULUS = 1_000_000_007

_SHARD_KEY = ["bag", "shard"]
_SHARDED_SCHEMA = f"{CHUNK_SCHEMA}, shard int"

# Maps a batch of rows to their bag memberships and the bag sizes (a scalar, or one per membership entry).
BagAssigner = Callable[
    [pa.RecordBatch], Iterable[tuple[BagMembership, np.ndarray | float]]
]


class PackingStats(NamedTuple):
    """Statistics of the data to pack: feature type and count, number of bags, and total and maximum bag size."""

    dtype: type
    width: int
    n_bags: int
    total_rows: float
    most_rows: float

    def block_rows(self, spark: SparkSession) -> int:
        """Return the maximum number of rows that one task may hold."""
        return max(
            1,
            get_size_setting(spark, BLOCK_BYTES)
            // (self.width * np.dtype(self.dtype).itemsize + _WORKING_BYTES),
        )

    def most_packed_rows(self, spark: SparkSession) -> float:
        """Return the largest bag size for which `PackedBags` is preferable to `SharedRows`."""
        utilization = np.clip(
            self.n_bags / compute_task_count(spark), _MIN_SHARED_BAG_FRACTION, 1
        )
        return (
            math.inf
            if self.has_many_bags(spark)
            else self.block_rows(spark) * float(utilization)
        )

    def has_many_bags(self, spark: SparkSession) -> bool:
        """Return whether the combined bag states are likely to exceed the broadcast limit."""
        return self.n_bags * _LIKELY_STATE_BYTES > get_size_setting(
            spark, BROADCAST_BYTES
        )


def deal_by_column(batch: pa.RecordBatch) -> Iterator[tuple[BagMembership, np.ndarray]]:
    """Assign rows to bags by their ``bag`` column, reading bag sizes from ``bag_rows``. Implements `BagAssigner`."""
    membership = BagMembership.one_each(batch["bag"].to_numpy())
    yield membership, batch["bag_rows"].to_numpy()[membership.rows]


def pack_preassigned_bags(df: DataFrame, sizes: DataFrame, n_features: int) -> Bags:
    """Pack unbinned rows into bags using `deal_by_column`. ``sizes`` has each bag's ``bag_rows`` and must not be empty.

    Rows of bags too large for one task are repartitioned evenly by ``row_id``; only those rows are cached.
    """
    spark = df.sparkSession
    columns = ["bag", "bag_rows", "label", "features"]
    layouts = []
    block_rows = PackingStats(float, n_features, 0, 0, 0).block_rows(spark)
    for is_large in (False, True):
        size_filter = f"(bag_rows > {block_rows}) = {is_large}"
        totals = (
            sizes.where(size_filter)
            .selectExpr("count(*)", "sum(bag_rows)", "max(bag_rows)")
            .collect()[0]
        )
        if not (stats := PackingStats(float, n_features, *totals)).n_bags:
            continue
        if is_large and not stats.has_many_bags(spark):
            repartitioned_df = df.where(size_filter).repartition(
                compute_task_count(spark, stats.total_rows / block_rows), "row_id"
            )
            layouts.append(
                SharedRows.pack(
                    repartitioned_df.select(columns),
                    stats.total_rows,
                    deal_by_column,
                    stats,
                )
            )
        else:
            layouts.append(
                PackedBags.pack(
                    df.where(size_filter).select(columns), deal_by_column, stats
                )
            )
    return MixedBags(layouts)


@dataclass(frozen=True)
class MixedBags(Bags):
    """Bags split across several storage layouts (``forms``), one layout per bag. Models do not depend on the layout."""

    forms: Sequence[Bags]

    @property
    def most_shards(self) -> int:
        return max(layout.most_shards for layout in self.forms)

    def fit(
        self,
        fit_single_task: SingleTaskFn,
        fit_distributed: Callable[[Bags], DataFrame],
        schema: str,
    ) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (
                layout.fit(fit_single_task, fit_distributed, schema)
                for layout in self.forms
            ),
        )

    def totals(self) -> DataFrame:
        return reduce(DataFrame.unionByName, (layout.totals() for layout in self.forms))

    def scan(
        self,
        states_df: DataFrame,
        visitor: BagVisitor,
        schema: str,
        combiner: ResultCombiner = iter,
    ) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (
                layout.scan(states_df, visitor, schema, combiner)
                for layout in self.forms
            ),
        )


@dataclass(frozen=True)
class SharedRows(Bags):
    """Bags that share one ``table``, in which each row stores a batch of input rows as one binary value per column."""

    table: DataFrame
    dealer: BagAssigner
    dtype: type
    visit_bytes: float
    most_shards: int

    @classmethod
    def pack(
        cls, df: DataFrame, n_rows: int, assigner: BagAssigner, stats: PackingStats
    ) -> SharedRows:
        """Pack ``features``, ``label`` and the integer columns that ``assigner`` reads, without a shuffle."""
        integer_cols = [name for name in df.columns if name != "features"]

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in coalesce_batches(
                prefetch_batches(batches, SMALL_PREFETCH_BYTES), PART_BYTES
            ):
                columns = {
                    name: [batch[name].to_numpy().astype(np.int64).tobytes()]
                    for name in integer_cols
                }
                yield {
                    **columns,
                    "features": concat_binary_runs(
                        chunks.feature_bytes(batch), np.zeros(1, int)
                    ),
                }

        spark = df.sparkSession
        configure_arrow_batch_size(spark)
        n_tasks = compute_task_count(spark, n_rows / stats.block_rows(spark))
        encoded_df = map_batches(
            df, encode_batches, ", ".join(f"{name} binary" for name in df.columns)
        ).coalesce(n_tasks)
        # Each pass buffers just enough rows for the average bag to receive PART_BYTES of them.
        visit_bytes = PART_BYTES * n_rows * stats.n_bags / stats.total_rows
        return cls(
            encoded_df,
            assigner,
            stats.dtype,
            min(visit_bytes, get_size_setting(spark, BLOCK_BYTES), _MAX_VISIT_BYTES),
            n_tasks,
        )

    def fit(
        self,
        fit_single_task: SingleTaskFn,
        fit_distributed: Callable[[Bags], DataFrame],
        schema: str,
    ) -> DataFrame:
        with cached(self.table):
            return fit_distributed(self)

    def totals(self) -> DataFrame:
        assigner = self.dealer

        def count_bag_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for decoded_batch in (
                _decode_integer_columns([batch]) for batch in batches
            ):
                yield from (
                    chunks.compute_bag_totals(
                        membership, decoded_batch["label"].to_numpy()
                    )
                    for membership, _ in assigner(decoded_batch)
                )

        counts_df = map_batches(self.table.drop("features"), count_bag_rows, BAG_SCHEMA)
        return counts_df.groupBy("bag").agg(*sum_columns("n_rows", "n_positive"))

    def scan(
        self,
        states_df: DataFrame,
        visitor: BagVisitor,
        schema: str,
        combiner: ResultCombiner = iter,
    ) -> DataFrame:
        assigner = self.dealer
        dtype = self.dtype
        visit_bytes = self.visit_bytes

        def iter_blocks(
            features: np.ndarray,
            labels: np.ndarray,
            row_indices: np.ndarray,
            weights: np.ndarray,
        ) -> Iterator[BagBlock]:
            rows_per_block = PART_BYTES // features[0].nbytes + 1
            for block_slice in (
                slice(start, start + rows_per_block)
                for start in range(0, len(row_indices), rows_per_block)
            ):
                columns = features.take(row_indices[block_slice], axis=0).T
                yield BagBlock(
                    columns,
                    labels.take(row_indices[block_slice]),
                    weights[block_slice].astype(np.float64),
                )

        def scan_with_states(broadcast_states: Broadcast) -> DataFrame:
            def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
                states_by_bag = {
                    state["bag"]: state for state in broadcast_states.value.to_pylist()
                }
                for batch_group in group_batches(batches, visit_bytes):
                    decoded_batch = _decode_integer_columns(batch_group)
                    features = np.frombuffer(
                        chunks.concat_binary_column(batch_group, "features"), dtype
                    ).reshape(len(decoded_batch), -1)
                    batch_group.clear()
                    labels = decoded_batch["label"].to_numpy().astype(np.uint8)
                    for membership, _ in assigner(decoded_batch):
                        for start, stop in pairwise(
                            [*membership.starts(), len(membership.bags)]
                        ):
                            if state := states_by_bag.get(membership.bags[start]):
                                bag_blocks = iter_blocks(
                                    features,
                                    labels,
                                    membership.rows[start:stop],
                                    membership.copies[start:stop],
                                )
                                yield from visitor(state, bag_blocks)

            return map_batches(
                self.table, lambda batches: combiner(scan_partition(batches)), schema
            )

        return reduce(
            DataFrame.union,
            map_broadcast_chunks(
                list(_split_for_broadcast(states_df)), scan_with_states
            ),
        )


def _decode_integer_columns(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    integer_cols = [name for name in batches[0].column_names if name != "features"]
    return pa.record_batch(
        [
            np.frombuffer(chunks.concat_binary_column(batches, name), np.int64)
            for name in integer_cols
        ],
        integer_cols,
    )


def _split_for_broadcast(states_df: DataFrame, bit: int = 0) -> Iterator[DataFrame]:
    """Recursively split the states by bag ID bits until each chunk fits the broadcast limit or holds a single state."""
    if (
        estimate_size_bytes(states_df)
        <= get_size_setting(states_df.sparkSession, BROADCAST_BYTES)
        or states_df.count() == 1
    ):
        yield states_df
    else:
        for bit_value in (0, 1):
            yield from _split_for_broadcast(
                states_df.where(f"getbit(bag, {bit}) = {bit_value}"), bit + 1
            )


@dataclass(frozen=True)
class PackedBags(Bags):
    """Bags stored as a ``table`` of row chunks, with the chunks of each shard co-located in one partition.

    If there are too many bags to broadcast their states, ``sent_to_shards`` selects a shuffle join instead.
    If no bag is sharded, ``twins`` can map a bag to others with identical rows; each is fitted independently.
    """

    table: DataFrame
    dtype: type
    most_shards: int
    tasks: int
    sent_to_shards: bool
    twins: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def pack(
        cls, df: DataFrame, assigner: BagAssigner, stats: PackingStats
    ) -> PackedBags:
        """Assign ``label`` and ``features`` rows to bags, then shuffle to co-locate the chunks of each shard."""
        spark = df.sparkSession
        configure_arrow_batch_size(spark)
        block_rows = stats.block_rows(spark)
        buffer_bytes = np.clip(
            stats.n_bags * _BUFFER_BYTES_PER_BAG, *_BUFFER_BYTES_BOUNDS
        )

        def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in coalesce_batches(
                prefetch_batches(batches, SMALL_PREFETCH_BYTES), buffer_bytes
            ):
                for membership, bag_rows in assigner(batch):
                    yield chunks.pack(
                        batch,
                        membership,
                        shards=np.maximum(1, np.ceil(bag_rows / block_rows)),
                    )

        # Each input partition maps to a single shard of each bag, so routing is deterministic across task retries.
        packed_df = map_batches(df, pack_partition, CHUNK_SCHEMA).selectExpr(
            "*", "spark_partition_id() % shards AS shard"
        )
        n_tasks = compute_task_count(spark, stats.total_rows / block_rows)
        shuffled_df = (
            packed_df.selectExpr(
                "*",
                f"int((pmod(bag, {_TASK_MODULUS}) * shards + shard) % {_TASK_MODULUS}) AS task",
            )
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions("bag")
        )
        return cls(
            shuffled_df,
            stats.dtype,
            math.ceil(stats.most_rows / block_rows),
            n_tasks,
            stats.has_many_bags(spark),
        )

    def fit(
        self,
        fit_single_task: SingleTaskFn,
        fit_distributed: Callable[[Bags], DataFrame],
        schema: str,
    ) -> DataFrame:
        dtype, duplicate_bags = self.dtype, self.twins

        def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for bag, bag_batches in chunks.group_by_bag(batches):
                block = chunks.unpack_chunks(bag_batches, dtype)
                totals = {
                    "n_rows": int(block.copies.sum()),
                    "n_positive": int(block.copies @ block.labels),
                }
                for bag_id in (bag, *duplicate_bags.get(bag, ())):
                    yield from fit_single_task({"bag": bag_id, **totals}, block)
                del block

        if self.most_shards <= 1:
            return map_batches(self.table, fit_partition, schema)
        compacted_df = map_batches(self.table, chunks.enlarged, _SHARDED_SCHEMA)
        if self.sent_to_shards:
            compacted_df = compacted_df.repartition(
                self.tasks, *_SHARD_KEY
            ).sortWithinPartitions(*_SHARD_KEY)
        with cached(compacted_df) as cached_df:
            single_shard_results_df = checkpoint(
                map_batches(cached_df.where("shards = 1"), fit_partition, schema)
            )
            return single_shard_results_df.unionByName(
                fit_distributed(replace(self, table=cached_df.where("shards > 1")))
            )

    def totals(self) -> DataFrame:
        return self.table.groupBy("bag").agg(*sum_columns("n_rows", "n_positive"))

    def scan(
        self,
        states_df: DataFrame,
        visitor: BagVisitor,
        schema: str,
        combiner: ResultCombiner = iter,
    ) -> DataFrame:
        dtype = self.dtype

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, bag_batches in chunks.group_by_bag(batches):
                first_batch = next(bag_batches)
                blocks = (
                    chunks.unpack_chunks([batch], dtype)
                    for batch in chain([first_batch], bag_batches)
                )
                yield from combiner(visitor(first_batch["state"][0].as_py(), blocks))

        states_df = states_df.selectExpr("bag", "struct(*) AS state")
        if not self.sent_to_shards:
            return map_batches(
                join_lookup(self.table, states_df, "bag", salt_by="shard"),
                scan_partition,
                schema,
            )
        shard_states_df = (
            self.table.select(*_SHARD_KEY).distinct().join(states_df, "bag")
        )
        return map_batches(
            self.table.join(shard_states_df.hint("merge"), _SHARD_KEY),
            scan_partition,
            schema,
        )
