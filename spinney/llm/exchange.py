"""Shuffle billions of small records as compressed messages, and count keys across a corpus.

One Spark row per word or n-gram would be several times the size of the text, so each task batches
all its records for an address into one row. Addresses are small consecutive integers, chosen so that
each receives a bounded amount of data, and Spark's shuffle co-locates the rows for each address.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession

from spinney.llm.arrays import Groups, hash_rows, hashes_to_buckets, run_offsets
from spinney.runtime import compute_task_count

ADDRESS = "address"
MESSAGE_SCHEMA = f"{ADDRESS} int, sender int, parcel binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {ADDRESS: pa.int32(), "sender": pa.int32(), "parcel": pa.binary()}
)

# Maximum number of messages a sender splits its records into; larger address counts are routed through relays.
FAN_OUT = 2048

_TASKS_PER_CORE, _ADDRESSES_PER_TASK = 32, 20


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialise and compress columns. Integer columns are split into byte planes; byte matrices are left whole."""
    layout, planes = [], []
    for column in columns:
        if column.ndim > 1:
            column_planes = [column]
        else:
            bit_width = int(
                np.bitwise_or.reduce(column.view(f"u{column.itemsize}"))
            ).bit_length()
            column_planes = list(
                column.view(np.uint8)
                .reshape(len(column), -1)
                .T[: math.ceil(bit_width / 8)]
            )
        layout.append((column.dtype.str, column.shape, len(column_planes)))
        planes += column_planes
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(plane.size for plane in planes)
    )
    blocks = (
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    )
    return b"".join([json.dumps(layout).encode(), b"\n", *blocks, stream.flush()])


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Deserialise a payload from `pack` into its original columns."""
    layout, _, body = parcel.partition(b"\n")
    planes = np.frombuffer(zstandard.decompress(body), np.uint8)
    columns = []
    for dtype, shape, n_planes in json.loads(layout):
        column = np.zeros(shape, dtype)
        for plane in column.view(np.uint8).reshape(column.size, -1).T[:n_planes]:
            plane[:], planes = planes[: column.size], planes[column.size :]
        columns.append(column)
    return columns


def _task_count(spark: SparkSession, n_addresses: int) -> int:
    """Return the task count: one task per address, or several addresses per task once each core has many tasks."""
    target_tasks = max(
        _TASKS_PER_CORE * compute_task_count(spark), n_addresses / _ADDRESSES_PER_TASK
    )
    return min(n_addresses, compute_task_count(spark, target_tasks))


def repartition_by_address(df: DataFrame, n_addresses: int) -> DataFrame:
    """Assign addresses to partitions round-robin, which balances them better than hash partitioning."""
    return df.repartitionById(_task_count(df.sparkSession, n_addresses), ADDRESS)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    # Downcast first, because NumPy uses radix sort for narrow integer types.
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def _split_into_messages(
    sender: int, stride: int, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Batch records into one message per ``stride`` addresses. The first column holds the addresses."""
    next_hops = columns[0] // stride
    order = _stable_argsort(next_hops)
    next_hops, columns = next_hops.take(order), [
        column.take(order, axis=0) for column in columns
    ]
    offsets = run_offsets(next_hops)
    payloads = [
        pack([column[start:end] for column in columns])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return pa.table(
        [next_hops[offsets[:-1]], [sender] * len(payloads), payloads],
        _MESSAGE_ARROW_SCHEMA,
    )


def _concat_columns(parts: Iterator[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(columns) for columns in zip(*parts)]


def iter_messages(messages: pa.Table) -> Iterator[list[np.ndarray]]:
    """Yield each message's decoded columns: the sender of each record, followed by the data columns."""
    return (unpack(payload.as_py())[1:] for payload in messages["parcel"])


def read_messages(messages: pa.Table) -> list[np.ndarray]:
    """Concatenate the columns from `iter_messages`, ordered by sender and then by send order."""
    columns = _concat_columns(iter_messages(messages.sort_by("sender")))
    if (np.diff(columns[0]) >= 0).all():
        return columns
    order = _stable_argsort(columns[0])
    return [column.take(order, axis=0) for column in columns]


def align_replies(
    addresses: np.ndarray, replies: pa.Table, n_columns: int
) -> list[np.ndarray]:
    """Return the reply columns in request order. Expects one reply per record sent to ``addresses``."""
    if not len(addresses):
        return [np.zeros(0, np.int64)] * n_columns
    inverse_order = np.empty(len(addresses), np.int64)
    inverse_order[_stable_argsort(addresses)] = np.arange(len(addresses))
    return [column[inverse_order] for column in read_messages(replies)[1:]]


@dataclass(frozen=True)
class Route:
    """Routes records to ``n_addresses`` receivers, preserving their order within each (sender, address) pair."""

    n_addresses: int
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    def _strides(self) -> list[int]:
        """Return the number of addresses that share a message at each hop."""
        n_hops = 1
        while self.fan_out**n_hops < self.n_addresses:
            n_hops += 1
        branching_factor = math.ceil(self.n_addresses ** (1 / n_hops))
        return [branching_factor**hop for hop in reversed(range(n_hops))]

    def send(
        self, sender: int, addresses: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Pack records into `MESSAGE_SCHEMA` rows for delivery to their addresses. Runs inside a task."""
        senders = np.full(len(addresses), sender, np.int32)
        return _split_into_messages(
            sender, self._strides()[0], [addresses.astype(np.int32), senders, *columns]
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Shuffle messages to their destination addresses."""
        return repartition_by_address(self.relay(messages), self.n_addresses)

    def relay(self, messages: DataFrame) -> DataFrame:
        """Shuffle messages through every hop but the last; a no-op when the addresses fit within the fan-out.

        Each relay has equal fan-in and fan-out, so neither message size nor
        per-task load depends on the size of the corpus.
        """
        strides = self._strides()
        for stride, next_stride in zip(strides, strides[1:]):
            bucketed = messages.withColumn(
                "sender", (messages["sender"] / (stride // next_stride)).cast("int")
            )
            n_tasks = _task_count(messages.sparkSession, self.n_addresses)
            relay_groups = bucketed.repartition(n_tasks, ADDRESS, "sender").groupBy(
                ADDRESS, "sender"
            )
            messages = _relay_messages(relay_groups, next_stride)
        return messages


def _relay_messages(relay_groups: GroupedData, stride: int) -> DataFrame:
    def repack(key, messages):
        return _split_into_messages(
            key[1].as_py(),
            stride,
            _concat_columns(unpack(payload.as_py()) for payload in messages["parcel"]),
        )

    return relay_groups.applyInArrow(repack, MESSAGE_SCHEMA)


def apply_by_address(
    func: Callable[..., pa.Table], schema: str, *dfs: DataFrame
) -> DataFrame:
    """Call ``func`` with each address and its rows in one or two DataFrames from `repartition_by_address`."""
    first, *rest = (df.groupBy(ADDRESS) for df in dfs)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda key, left, right: func(key[0].as_py(), left, right), schema
        )
    return first.applyInArrow(lambda key, rows: func(key[0].as_py(), rows), schema)


@dataclass(frozen=True)
class GlobalKeyCounter:
    """Computes corpus-wide totals for each address's keys, using one request shuffle and one reply shuffle.

    Each address sends one request per distinct key along with its local counts, so even the hottest
    key costs only one record per address. Replies come back in request order and omit the keys.
    """

    route: Route
    n_keys: int = 1

    def _buckets(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        return hashes_to_buckets(hash_rows(*keys), self.route.n_addresses)

    def ask(
        self, sender: int, keys: Sequence[np.ndarray], *counts: np.ndarray
    ) -> pa.Table:
        """Build request messages from distinct keys and their local counts. Runs inside a task."""
        return self.route.send(sender, self._buckets(keys), *keys, *counts)

    def add_up(self, requests: pa.Table) -> tuple[np.ndarray, Groups, list[np.ndarray]]:
        """Return the senders, the requests grouped by key, and the totals per key. Runs inside a bucket's task."""
        senders, *columns = read_messages(requests)
        groups = Groups.by(*columns[: self.n_keys])
        return (
            senders,
            groups,
            [groups.reduce(np.add, counts) for counts in columns[self.n_keys :]],
        )

    def answers(
        self,
        requests: DataFrame,
        finish: Callable[..., Sequence[np.ndarray]] | None = None,
    ) -> DataFrame:
        """Aggregate requests and send the totals back, optionally transformed by ``finish(bucket, *totals)``."""

        def build_replies(bucket: int, messages: pa.Table) -> pa.Table:
            senders, groups, totals = self.add_up(messages)
            return self.route.send(
                bucket,
                senders,
                *map(groups.spread, finish(bucket, *totals) if finish else totals),
            )

        return self.route.deliver(
            apply_by_address(
                build_replies, MESSAGE_SCHEMA, self.route.deliver(requests)
            )
        )

    def read(
        self, keys: Sequence[np.ndarray], replies: pa.Table, n_columns: int = 1
    ) -> list[np.ndarray]:
        """Return the reply columns aligned with the keys in request order. Runs inside a task."""
        return align_replies(self._buckets(keys), replies, n_columns)
