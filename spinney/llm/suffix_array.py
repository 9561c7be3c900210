"""Depth-limited two-stage suffix sorting (Itoh and Tanaka, 1999) and longest common prefix (LCP) arrays."""

from __future__ import annotations

import numpy as np

from spinney.llm.arrays import Groups, run_start_mask, sliding_int_view, run_offsets


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a byte array at ``starts`` by their first ``depth`` bytes.

    Each suffix must have at least ``depth`` bytes. Returns the sorted offsets and the LCP array: the
    number of leading bytes, capped at ``depth``, that each suffix shares with the previous one.
    """
    # The ascending sentinel ensures that the last suffixes can be induced from a directly sorted one.
    text = np.concatenate(
        [text, np.zeros(1, np.uint8), np.full(depth + 16, 255, np.uint8)]
    )
    s_type = _is_s_type(text)
    requested = np.zeros(len(text), bool)
    requested[starts] = True

    required, frontier = requested.copy(), starts
    while len(frontier):
        frontier = frontier[~s_type[frontier]] + 1
        frontier = frontier[~required[frontier]]
        required[frontier] = True

    data_u64 = sliding_int_view(text, "<u8")
    order = _induced_sort(
        text,
        _direct_sort(data_u64, np.flatnonzero(required & s_type), depth),
        required & ~s_type,
    )
    order = order[requested[order]]
    return order, _compute_lcp(data_u64, order, depth)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag suffixes smaller than their successor (S-type). A run of equal bytes is classified by the next byte."""
    s_type = np.append(text[:-1] < text[1:], False)
    edges = np.flatnonzero(np.diff(text[:-1] == text[1:], prepend=False, append=False))
    s_type_runs = edges.reshape(-1, 2)[s_type[edges[1::2]]]
    toggles = np.zeros(len(text), bool)
    toggles[s_type_runs.ravel()] = True
    return s_type | np.logical_xor.accumulate(toggles)


def _direct_sort(data_u64: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Stage one: sort suffixes eight bytes at a time, refining only the groups that are still tied."""
    keys = data_u64[suffixes].byteswap()
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_group_start = run_start_mask(keys[order])
    tied_indices = np.arange(len(suffixes))
    tied_suffixes = suffixes
    for offset in range(8, depth, 8):
        unresolved = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied_indices = tied_indices[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        is_group_start = is_group_start[unresolved]
        keys = data_u64[offset:][tied_suffixes]
        group_ids = np.cumsum(is_group_start, dtype=np.int32)
        needs_sort = np.zeros(len(tied_indices) + 1, bool)
        needs_sort[group_ids[run_start_mask(keys) & ~is_group_start]] = True
        targets = np.flatnonzero(needs_sort[group_ids])
        sources = targets[Groups.by(group_ids[targets], keys[targets].byteswap()).order]
        tied_suffixes[targets], keys[targets] = tied_suffixes[sources], keys[sources]
        suffixes[tied_indices[targets]] = tied_suffixes[targets]
        is_group_start |= run_start_mask(keys)
    return suffixes


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, to_induce: np.ndarray
) -> np.ndarray:
    """Stage two: scan the first-byte buckets in ascending order and enqueue each suffix's predecessor.

    L-type suffixes (larger than their successor) come first in their bucket, ordered by their
    successors, so each is already in position when the scan reaches it.
    """
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = [s_suffixes[:0]]

    def scan(suffixes: np.ndarray) -> None:
        order.append(suffixes)
        predecessors = suffixes[to_induce[suffixes - 1]] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        offsets = run_offsets(text[predecessors])
        for start, end in zip(offsets[:-1], offsets[1:]):
            queues[text[predecessors[start]]].append(predecessors[start:end])

    bounds = np.searchsorted(text[s_suffixes], np.arange(257))
    for byte in range(256):
        while queues[byte]:
            pending, queues[byte] = queues[byte], []
            scan(np.concatenate(pending))
        if bounds[byte] < bounds[byte + 1]:
            scan(s_suffixes[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(order)


def _compute_lcp(data_u64: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    lcp = np.full(len(order), depth)
    lcp[:1] = 0
    indices = np.arange(1, len(order))
    left = order[:-1]
    right = order[1:]
    for offset in range(0, depth, 8):
        difference = data_u64[offset:][left] ^ data_u64[offset:][right]
        mismatched = np.flatnonzero(difference != 0)
        matched = np.flatnonzero(difference == 0)
        equal_bits = np.bitwise_count(
            ~difference[mismatched] & (difference[mismatched] - 1)
        )
        lcp[indices[mismatched]] = np.minimum(
            offset + (equal_bits >> 3).astype(np.int64), depth
        )
        indices = indices[matched]
        left = left[matched]
        right = right[matched]
    return lcp
