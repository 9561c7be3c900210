"""Hashing, grouping and slicing of numpy columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_rows(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """One hash for each row of some integer columns."""
    hashes = mix(first)
    for column in others:
        hashes = mix(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def hashes_to_buckets(hashes: np.ndarray, divisor: int | np.ndarray) -> np.ndarray:
    """Hashes reduced to signed numbers below ``divisor``."""
    return (hashes % np.asarray(divisor, np.uint64)).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each item, the number of the piece that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each piece of an integer or boolean column; an empty piece has 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The members of many ranges, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def stretches(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``total``; a larger item stands alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + total, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for each that differs from the row before it."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans, in order, that some half-open spans cover; spans that touch are joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view of bytes in which element i is the integer that starts at byte i."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


@dataclass(frozen=True)
class Groups:
    """The rows of some integer columns, grouped by value; groups are numbered in ascending order."""

    order: np.ndarray
    offsets: np.ndarray

    @classmethod
    def by(cls, first: np.ndarray, *others: np.ndarray) -> Groups:
        key = first
        for column in others:
            key = _composite_sort_key(key, column)
        place_bits = len(key).bit_length()
        if _bit_width(key) + place_bits > 63:
            order = np.argsort(key)
            return cls(order, run_offsets(key.take(order)))
        # Sorting values that carry their place is several times faster than sorting places by value.
        placed = np.sort(
            key.astype(np.int64, copy=False) << place_bits | np.arange(len(key))
        )
        return cls(placed & (1 << place_bits) - 1, run_offsets(placed >> place_bits))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def examples(self) -> np.ndarray:
        """One row of each group."""
        return self.order[self.offsets[:-1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One value for each group from the values of its rows."""
        return operation.reduceat(values[self.order], self.offsets[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """For each row, the value of its group."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(values, self.sizes)
        return result

    def numbers(self) -> np.ndarray:
        """For each row, the number of its group."""
        return self.spread(np.arange(len(self)))


def _bit_width(column: np.ndarray) -> int:
    """The bits that the largest value needs; a negative one needs all."""
    joined = int(np.bitwise_or.reduce(column))
    return 64 if joined < 0 else joined.bit_length()


def _composite_sort_key(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """One integer that sorts like the two; a column that leaves no room is replaced by its ranks."""
    if _bit_width(major) + _bit_width(minor) > 63:
        major = Groups.by(major).numbers()
    if _bit_width(major) + _bit_width(minor) > 63:
        minor = Groups.by(minor).numbers()
    return major.astype(np.int64, copy=False) << _bit_width(minor) | minor.astype(
        np.int64, copy=False
    )
