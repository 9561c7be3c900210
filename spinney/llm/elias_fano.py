"""Succinct integer sequences with vectorised lookups on the encoded data.

Each structure is serialised as a list of byte arrays. `copy_to_mmap` copies these into a single memory
map and returns views of it, so a structure can be queried without decoding it first.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator, Sequence

import numpy as np

from spinney.llm.arrays import run_start_mask, sizes_to_offsets, sliding_int_view

# Lookup table from (byte, rank) to the position of the set bit with that rank.
_SELECT_IN_BYTE = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)],
    np.uint8,
)
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)


def copy_to_mmap(parts: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Copy arrays into one anonymous memory map, eight-byte aligned, and return a read-only byte view of each."""
    offsets = sizes_to_offsets(np.array([-(-part.nbytes // 8) * 8 for part in parts]))
    buffer = np.frombuffer(mmap.mmap(-1, max(1, offsets[-1])), np.uint8)
    for start, part in zip(offsets, parts):
        buffer[start : start + part.nbytes] = part.view(np.uint8)
    buffer.flags.writeable = False
    return iter(
        [buffer[start : start + part.nbytes] for start, part in zip(offsets, parts)]
    )


def _pack_bits(bit_offsets: np.ndarray, values: np.ndarray, n_bits: int) -> np.ndarray:
    """Pack values into 64-bit words at the given bit offsets. Offsets must ascend and values must not overlap."""
    words = np.zeros(n_bits // 64 + 2, np.uint64)
    word_idx = bit_offsets >> 6
    shift = (bit_offsets & 63).astype(np.uint64)
    first_idx = np.flatnonzero(run_start_mask(word_idx))
    words[word_idx[first_idx]] = np.bitwise_or.reduceat(values << shift, first_idx)
    last_idx = np.append(first_idx[1:], len(bit_offsets))[: len(first_idx)] - 1
    words[word_idx[last_idx] + 1] |= values[last_idx] >> 1 >> (63 - shift[last_idx])
    return words


class PackedInts:
    """Bit-packed integers from 0 to 2**57, stored at the bit width of the largest value."""

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        width = int(values.max(initial=0)).bit_length()
        bit_offsets = np.arange(len(values)) * width
        return [
            np.array([width], np.uint8),
            _pack_bits(bit_offsets, values.astype(np.uint64), len(values) * width),
        ]

    def __init__(self, parts: Iterator[np.ndarray]) -> None:
        self._width = int(next(parts)[0])
        self._eights = sliding_int_view(next(parts), "<i8")

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._eights[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )


class _SelectBitVector:
    """A bit vector that supports select (find the k-th set bit) using cumulative per-word popcounts."""

    @staticmethod
    def directory(words: np.ndarray) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(words)).astype(np.int32)

    def __init__(
        self, words: np.ndarray, directory: np.ndarray, inverted: bool = False
    ) -> None:
        self._words = words.view(np.uint64)
        self._before = directory.view(np.int32)
        self._inverted = inverted

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._before, ranks.astype(np.int32), "right") - 1
        words = ~self._words[word_idx] if self._inverted else self._words[word_idx]
        ranks = (ranks - self._before[word_idx]).view(np.uint64)
        cum_counts = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        )
        shift = np.bitwise_count(
            (ranks * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - cum_counts & _BYTE_MSB_MASK
        ) * np.uint64(8)
        lookup_idx = (
            (words >> shift & 255) * 8 + ranks - (cum_counts << 8 >> shift & 255)
        )
        return (
            word_idx * 64
            + shift.view(np.int64)
            + _SELECT_IN_BYTE.ravel()[lookup_idx.view(np.int64)]
        )


class EliasFano:
    """A non-empty, non-decreasing sequence of n integers up to u, encoded in about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits h of the i-th value set bit h + i of a bit
    vector, so the i-th set bit locates the i-th value and the h-th zero ends the bucket with high bits h.
    """

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        bit_offsets = (values >> low_bits) + np.arange(len(values))
        high = _pack_bits(
            bit_offsets, np.ones(len(values), np.uint64), int(bit_offsets[-1]) + 1
        )
        low_parts = PackedInts.encode(values & ((1 << low_bits) - 1))
        header = np.array([len(values), values[-1], low_bits], np.int64)
        return [
            header,
            high,
            _SelectBitVector.directory(high),
            _SelectBitVector.directory(~high),
            *low_parts,
        ]

    def __init__(self, parts: Iterator[np.ndarray]) -> None:
        self._size, self._largest, self._low_bits = map(int, next(parts).view(np.int64))
        high = next(parts)
        self._ones = _SelectBitVector(high, next(parts))
        self._zeros = _SelectBitVector(high, next(parts), inverted=True)
        self._lows = PackedInts(parts)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.select(indices) - indices) << self._low_bits | self._lows[
            indices
        ]

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self._largest + 1)
        high = targets >> self._low_bits
        low = targets & ((1 << self._low_bits) - 1)
        is_new_bucket = run_start_mask(high)
        bucket_idx = np.cumsum(is_new_bucket) - 1
        high = high[is_new_bucket]
        starts = np.where(
            high > 0, self._zeros.select(np.maximum(high - 1, 0)) - high + 1, 0
        )[bucket_idx]
        bucket_ends = (self._zeros.select(high) - high)[bucket_idx]
        # Binary search on the low bits. Sort by descending step count so the active searches are always a prefix.
        n_steps = np.frexp(bucket_ends - starts)[1].astype(np.int8)
        order = np.argsort(-n_steps, kind="stable")
        left = starts.take(order) - 1
        right = bucket_ends.take(order) - 1
        target_lows = low.take(order)
        for step in reversed(range(n_steps.max(initial=0))):
            active = slice(np.count_nonzero(n_steps > step))
            probes = np.minimum(left[active] + (1 << step), right[active])
            left[active] += (self._lows[probes] < target_lows[active]) * (
                probes - left[active]
            )
        starts[order] = left + 1
        return starts, (starts < bucket_ends) & (
            self._lows[np.minimum(starts, self._size - 1)] == low
        )


class TrieLevel:
    """One trie level: the children of the previous level's nodes, each with a word id and a quantised value.

    Child pointers are already monotonic. Word ids are made monotonic by offsetting each by the
    last value stored for the previous parent (Pibiri and Venturini, 2017).
    """

    @staticmethod
    def encode(
        n_parents: int, parents: np.ndarray, word_ids: np.ndarray, values: np.ndarray
    ) -> list[np.ndarray]:
        """Encode child nodes, which must be sorted by parent and word id."""
        pointers = sizes_to_offsets(np.bincount(parents, minlength=n_parents))
        gaps = np.where(
            run_start_mask(parents), word_ids + 1, np.diff(word_ids, prepend=0)
        )
        return [
            *EliasFano.encode(pointers),
            *EliasFano.encode(sizes_to_offsets(gaps)),
            *PackedInts.encode(values),
        ]

    def __init__(self, parts: Iterator[np.ndarray]) -> None:
        self._pointers = EliasFano(parts)
        self._words = EliasFano(parts)
        self._values = PackedInts(parts)

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word id) pair, or -1 if there is none or the parent is -1.

        Consecutive queries with the same context share lookups, so sorted queries are fastest.
        """
        is_new_query = run_start_mask(parents, word_ids)
        query_idx = np.cumsum(is_new_query) - 1
        parents = parents[is_new_query]
        word_ids = word_ids[is_new_query]
        valid_idx = np.flatnonzero(parents >= 0)
        is_new_context = run_start_mask(parents[valid_idx])
        context_idx = np.cumsum(is_new_context) - 1
        contexts = parents[valid_idx[is_new_context]]
        bases = self._words[self._pointers[contexts]]
        ends = self._pointers[contexts + 1]
        positions, is_match = self._words.successors(
            bases[context_idx] + word_ids[valid_idx] + 1
        )
        nodes = np.full(len(parents), -1)
        nodes[valid_idx] = np.where(
            is_match & (positions <= ends[context_idx]), positions - 1, -1
        )
        return nodes[query_idx]

    def values(self, nodes: np.ndarray) -> np.ndarray:
        """Return the value of each node, or 0 for a missing node (-1)."""
        return self._values[np.maximum(nodes, 0)] * (nodes >= 0)
