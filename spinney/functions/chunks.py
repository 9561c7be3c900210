"""Pack and unpack chunks. A chunk is a single Spark row that stores many rows of one bag in binary columns.

This lets Spark shuffle and cache a few large values instead of every copy of every row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinney.functions.arrow import (
    Columns,
    as_binary_array,
    as_matrix,
    concat_binary_runs,
    prefetch_batches,
    find_run_starts,
    blocked_transpose,
)

BAG_SCHEMA = "bag bigint, n_rows bigint, n_positive bigint"
CHUNK_SCHEMA = (
    f"{BAG_SCHEMA}, shards int, features binary, labels binary, copies binary"
)

# Feature bytes processed at a time: large enough to amortize call overhead, small enough for the CPU caches.
PART_BYTES = 2 << 20


class BagMembership(NamedTuple):
    """Assignment of a batch's rows to bags: parallel arrays of bag id, row index and copy count, sorted by bag."""

    bags: np.ndarray
    rows: np.ndarray
    copies: np.ndarray

    @classmethod
    def one_each(cls, bags: np.ndarray) -> BagMembership:
        """Assign one copy of each row to the corresponding bag in ``bags``."""
        rows = np.argsort(bags, kind="stable")
        return cls(bags[rows].astype(np.int64), rows, np.ones(len(rows), np.int64))

    def starts(self) -> np.ndarray:
        """Return the index of each bag's first entry."""
        return np.flatnonzero(np.r_[True, self.bags[1:] != self.bags[:-1]])


class BagBlock(NamedTuple):
    """A block of rows from one bag. ``columns`` has shape (n_features, n_rows)."""

    columns: np.ndarray
    labels: np.ndarray
    copies: np.ndarray


def feature_bytes(batch: pa.RecordBatch) -> pa.Array:
    """Return each row's features, binned or raw, as a binary value."""
    features = batch["features"]
    return (
        as_binary_array(as_matrix(features))
        if pa.types.is_list(features.type)
        else features.cast(pa.binary())
    )


def compute_bag_totals(membership: BagMembership, labels: np.ndarray) -> Columns:
    """Compute the ``BAG_SCHEMA`` row and positive counts for each bag in ``membership``."""
    starts = membership.starts()
    return {
        "bag": membership.bags[starts],
        "n_rows": np.add.reduceat(membership.copies, starts),
        "n_positive": np.add.reduceat(
            membership.copies * labels.take(membership.rows), starts
        ),
    }


def pack(
    batch: pa.RecordBatch, membership: BagMembership, shards: np.ndarray
) -> Columns:
    """Pack a batch into one chunk per non-empty bag; ``shards`` is a single value or one per ``membership`` entry."""
    features = feature_bytes(batch)
    labels = batch["label"].to_numpy().astype(np.uint8)
    starts = membership.starts()
    return {
        **compute_bag_totals(membership, labels),
        "shards": np.broadcast_to(shards, len(membership.rows))[starts],
        "features": concat_binary_runs(features.take(membership.rows), starts),
        "labels": concat_binary_runs(
            as_binary_array(labels.take(membership.rows)), starts
        ),
        "copies": concat_binary_runs(
            as_binary_array(membership.copies.astype(np.int64)), starts
        ),
    }


def unpack_chunks(batches: Iterable[pa.RecordBatch], dtype: type) -> BagBlock:
    """Unpack chunks of one bag into a `BagBlock`. Each batch can be released once the next is read."""
    buffers = {name: bytearray() for name in ("features", "labels", "copies")}
    for batch in batches:
        for name in buffers:
            buffers[name] += concat_binary_column([batch], name)
    labels = np.frombuffer(buffers["labels"], np.uint8)
    copies = np.frombuffer(buffers.pop("copies"), np.int64).astype(np.float64)
    return BagBlock(
        blocked_transpose(
            np.frombuffer(buffers["features"], dtype).reshape(len(labels), -1)
        ),
        labels,
        copies,
    )


def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of chunks at ``bag`` and ``shard`` boundaries and about every ``PART_BYTES`` of features."""
    for batch in batches:
        size_buckets = (
            pc.binary_length(batch["features"]).to_numpy().cumsum() // PART_BYTES
        )
        starts = np.union1d(
            find_run_starts(batch, ["bag", "shard"]),
            np.flatnonzero(np.diff(size_buckets)) + 1,
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def group_by_bag(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Split batches into `parts` and group them by bag. The input must be sorted by bag."""
    return groupby(parts(batches), lambda part: part["bag"][0].as_py())


def as_one(part: pa.RecordBatch) -> Columns:
    """Merge the chunks of one part into a single chunk."""
    return {
        **{name: part[name][:1] for name in ("bag", "shards", "shard")},
        **{name: [part[name].sum()] for name in ("n_rows", "n_positive")},
        **{
            name: [concat_binary_column([part], name)]
            for name in ("features", "labels", "copies")
        },
    }


def enlarged(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compact consecutive small chunks of the same bag and shard into larger ones."""
    return map(as_one, parts(prefetch_batches(batches)))


def concat_binary_column(batches: Sequence[pa.RecordBatch], name: str) -> bytes:
    """Concatenate all values of a binary column across batches."""
    return b"".join(chunk.as_buffer() for batch in batches for chunk in batch[name])
