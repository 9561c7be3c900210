"""Exact substring deduplication: remove fixed-length byte strings that occur earlier in the corpus.

A corpus-wide suffix array does not fit on one machine, so it is sharded such that equal strings are co-located:

1. The *anchor* (minimizer) of a window is its substring of a fixed, shorter length with the lowest hash.
   Equal windows have equal anchors, and consecutive windows with the same anchor form a *segment*.
2. A global count finds the anchors that occur more than once. Only their windows can be duplicates.
3. The segments of those anchors are partitioned by anchor. Skewed anchors are partitioned by a hash of
   nearly the whole window instead. Segments are deduplicated along the way, keeping the earliest.
4. Each shard sorts the suffixes at which its windows start. Adjacent suffixes with a long enough common
   prefix are equal windows, and all but the earliest are reported back to their documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from spinney.functions.arrow import arrow_schema
from spinney.llm.arrays import (
    Groups,
    run_start_mask,
    expand_ranges,
    hash_rows,
    merge_spans,
    mix,
    sizes_to_offsets,
    sliding_int_view,
    hashes_to_buckets,
    segment_sums,
)
from spinney.llm.blocks import Block, Blocks
from spinney.llm.exchange import (
    MESSAGE_SCHEMA,
    GlobalKeyCounter,
    Route,
    apply_by_address,
    iter_messages,
    read_messages,
)
from spinney.llm.suffix_array import sort_suffixes
from spinney.llm.texts import Texts

# Skew threshold: an anchor with more segments than this is split across multiple shards.
CROWDED_ANCHOR = 20_000

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_MAX_WINDOWS = 64
_CROWDED_WINDOWS = 4
_SHARDS_PER_BLOCK = 2
_SCAN_BYTES = 1 << 16
_FOLD_EVERY = 100_000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def remove_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Reads ``doc_id`` and ``text`` (as UTF-8 bytes). Earlier means in a document with a smaller id, or at a
    lower offset in the same one. Substrings may overlap, never cross documents, and are matched against
    the original input. Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal byte ranges, end exclusive)
    and ``kept`` (the remaining bytes) for each row. A removal may split a multi-byte character.

    Null text is treated as empty, null ids sort last, and one of two identical rows counts as the earlier.
    Texts are never truncated. Empty input produces empty output.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    blocks = Blocks(docs)
    job = _RepeatedSpanSearch(
        length,
        GlobalKeyCounter(blocks.route),
        Route(_SHARDS_PER_BLOCK * blocks.count),
        arrow_schema(_RESULT_SCHEMA),
    )
    anchor_counts = job.census.answers(blocks.visit(job.count_anchors, MESSAGE_SCHEMA))
    segments = job.shards.deliver(
        blocks.visit(job.send_segments, MESSAGE_SCHEMA, anchor_counts)
    )
    repeats = blocks.route.deliver(
        apply_by_address(job.find_repeats, MESSAGE_SCHEMA, segments)
    )
    return blocks.visit(job.cut, _RESULT_SCHEMA, repeats)


class _Segments(NamedTuple):
    """Runs of windows in a block, each with its anchor position and partition key."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray


class _ShardSegments(NamedTuple):
    """Segments in a shard; each row of ``data`` holds one segment's zero-padded bytes."""

    blocks: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    data: np.ndarray


def _take(columns, rows):
    return type(columns)(*(column[rows] for column in columns))


def _stack(parts):
    return type(parts[0])(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class _RepeatedSpanSearch:
    """Executor-side steps of the repeated span search."""

    length: int
    census: GlobalKeyCounter
    shards: Route
    schema: pa.Schema

    @property
    def _choices(self) -> int:
        """The number of candidate anchors in a window."""
        return min(_MAX_WINDOWS, self.length * 2 // 3)

    def count_anchors(self, block: Block) -> pa.Table:
        distinct, _ = self._fold_block(block.texts, self._segments(block.texts))
        keys, counts = np.unique(distinct.keys, return_counts=True)
        return self.census.ask(block.number, [keys], counts)

    def send_segments(self, block: Block, anchor_counts: pa.Table) -> pa.Table:
        texts = block.texts
        distinct, duplicates = self._fold_block(texts, self._segments(texts))
        keys, key_indices = np.unique(distinct.keys, return_inverse=True)
        counts = self.census.read([keys], anchor_counts)[0][key_indices]
        splits, split_duplicates = self._fold_block(
            texts, self._split(texts, _take(distinct, counts > CROWDED_ANCHOR))
        )
        candidates = _stack(
            [_take(distinct, (counts > 1) & (counts <= CROWDED_ANCHOR)), splits]
        )

        width = -(-(self.length + self._choices - 1) // 8) * 8
        data = sliding_window_view(
            np.append(texts.data, np.zeros(width, np.uint8)), width
        )[candidates.starts]
        data *= (
            np.arange(width, dtype=np.int32)
            < (candidates.n_windows + self.length - 1).astype(np.int32)[:, None]
        )
        doc_ids = block.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        doc_ids = doc_ids[
            np.searchsorted(texts.offsets, candidates.starts, "right") - 1
        ]
        shards = hashes_to_buckets(candidates.keys, self.shards.n_addresses)
        messages = self.shards.send(
            block.number, shards, doc_ids, candidates.starts, candidates.n_windows, data
        )

        # Known duplicate windows are sent without their bytes, flagged by a negative count.
        duplicates = _stack([duplicates, split_duplicates])
        starts, ends = merge_spans(
            duplicates.starts, duplicates.starts + duplicates.n_windows
        )
        empty_data = np.zeros((len(starts), width), np.uint8)
        block_shard = np.full(len(starts), block.number)
        duplicate_messages = self.shards.send(
            block.number,
            block_shard,
            np.zeros_like(starts),
            starts,
            starts - ends,
            empty_data,
        )
        return pa.concat_tables([messages, duplicate_messages])

    def find_repeats(self, shard: int, messages: pa.Table) -> pa.Table:
        repeats, buffered, n_pending = [], [], 0
        for columns in iter_messages(messages):
            buffered.append(_ShardSegments(*columns))
            n_pending += len(columns[0])
            if n_pending > _FOLD_EVERY:
                buffered = [_deduplicate_segments(_stack(buffered), repeats)]
                n_pending = 0
        segments = _deduplicate_segments(_stack(buffered), repeats)

        # Segments are in corpus order, so the lowest suffix offset in a group is its earliest window.
        width = segments.data.shape[1]
        windows = expand_ranges(
            np.arange(len(segments.starts)) * width, segments.n_windows
        )
        order, lcp = sort_suffixes(segments.data.ravel(), windows, self.length)
        is_repeat = np.zeros(segments.data.size, bool)
        is_repeat[windows] = True
        is_repeat[np.minimum.reduceat(order, np.flatnonzero(lcp < self.length))] = False
        edges = np.flatnonzero(np.diff(is_repeat, prepend=False))
        rows, row_offsets = np.divmod(edges[0::2], width)
        repeats.append(
            (
                segments.blocks[rows],
                segments.starts[rows] + row_offsets,
                edges[1::2] - edges[0::2],
            )
        )
        return self.census.route.send(shard, *map(np.concatenate, zip(*repeats)))

    def cut(self, block: Block, messages: pa.Table) -> pa.Table:
        texts = block.texts
        _, starts, n_windows = (
            read_messages(messages) if len(messages) else np.zeros((3, 0), np.int64)
        )
        starts, ends = merge_spans(starts, starts + n_windows + self.length - 1)
        span_offsets = np.searchsorted(starts, texts.offsets)
        doc_starts = np.repeat(texts.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )

        toggles = np.zeros(len(texts.data), bool)
        toggles[starts] = toggles[ends] = True
        keep_mask = ~np.logical_xor.accumulate(toggles)
        keep_mask[texts.offsets[1:] - 1] = False
        kept_offsets = sizes_to_offsets(
            texts.lengths - segment_sums(ends - starts, span_offsets)
        )
        buffers = [
            None,
            pa.py_buffer(kept_offsets),
            pa.py_buffer(texts.data[keep_mask]),
        ]
        kept_bytes = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)
        removed_spans = pa.ListArray.from_arrays(span_offsets, spans)
        return pa.table(
            [block.rows["doc_id"], texts.lengths, removed_spans, kept_bytes],
            self.schema,
        )

    def _segments(self, texts: Texts) -> _Segments:
        """Group all windows of the texts into segments, ordered by position."""
        anchor_bytes = self.length - self._choices + 1
        padded = np.append(texts.data, np.zeros(self.length, np.uint8))
        start_limits = np.maximum(texts.offsets[1:] - self.length, texts.offsets[:-1])
        is_boundary = np.zeros(len(texts.data), bool)
        is_boundary[texts.offsets[:-1]] = is_boundary[start_limits] = True
        anchors = np.empty(len(texts.data), np.uint32)
        for start in range(0, len(anchors), _SCAN_BYTES):
            stop = min(start + _SCAN_BYTES, len(anchors))
            anchors[start:stop] = _find_minimizer_positions(
                padded[start : stop + self.length - 1], anchor_bytes, self._choices
            )
            anchors[start:stop] += start
        starts = np.flatnonzero(is_boundary | run_start_mask(anchors))
        n_windows = np.diff(starts, append=len(anchors))
        in_bounds = starts < np.repeat(
            start_limits, np.diff(np.searchsorted(starts, texts.offsets))
        )
        positions = anchors[starts[in_bounds]].astype(np.int64)
        return _Segments(
            starts[in_bounds],
            n_windows[in_bounds],
            positions,
            texts.hashes(positions, positions + anchor_bytes),
        )

    def _fold_block(
        self, texts: Texts, segments: _Segments
    ) -> tuple[_Segments, _Segments]:
        """Deduplicate ordered segments by content, returning the first occurrences and the duplicates."""
        by_key = Groups.by(segments.keys)
        candidates = np.flatnonzero(by_key.spread(by_key.sizes > 1))
        starts, n_windows, _, keys = _take(segments, candidates)
        by_content = Groups.by(
            keys, texts.hashes(starts, starts + n_windows + self.length - 1)
        )
        is_duplicate = np.zeros(len(segments.keys), bool)
        is_duplicate[candidates] = True
        is_duplicate[by_content.reduce(np.minimum, candidates)] = False
        return _take(segments, ~is_duplicate), _take(segments, is_duplicate)

    def _split(self, texts: Texts, segments: _Segments) -> _Segments:
        """Split segments at fixed offsets from their anchors, keying each split by the bytes its windows share."""
        ends = segments.starts + segments.n_windows
        max_steps = (segments.anchors - segments.starts) // _CROWDED_WINDOWS
        counts = max_steps - (segments.anchors - ends + 1) // _CROWDED_WINDOWS + 1
        key_starts = (
            np.repeat(segments.anchors, counts)
            + expand_ranges(-max_steps, counts) * _CROWDED_WINDOWS
        )
        starts = np.maximum(
            key_starts - _CROWDED_WINDOWS + 1, np.repeat(segments.starts, counts)
        )
        ends = np.minimum(key_starts + 1, np.repeat(ends, counts))
        return _Segments(
            starts,
            ends - starts,
            key_starts,
            texts.hashes(key_starts, key_starts + self.length - _CROWDED_WINDOWS + 1),
        )


def _find_minimizer_positions(
    data: np.ndarray, n_bytes: int, choices: int
) -> np.ndarray:
    """Return the leftmost minimum-hash position among every ``choices`` consecutive substrings of ``n_bytes``."""
    hashes = sliding_int_view(data, "<u4") * _HASH_MULTIPLIER
    covered = 4
    while covered < n_bytes:
        step = min(covered, n_bytes - covered)
        hashes ^= hashes >> 15
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        covered = covered + step
    packed = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < choices:
        step = min(covered, choices - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered = covered + step
    return packed.astype(np.uint32)


def _deduplicate_segments(
    segments: _ShardSegments, repeats: list[tuple[np.ndarray, ...]]
) -> _ShardSegments:
    """Return each segment's first occurrence in corpus order, appending duplicate windows to ``repeats``."""
    segments = _take(
        segments, np.lexsort((segments.starts, segments.blocks, segments.doc_ids))
    )
    data_u64 = segments.data.view(np.uint64)
    content_hashes = mix(data_u64 + mix(np.arange(data_u64.shape[1]))).sum(axis=1)
    by_content = Groups.by(hash_rows(content_hashes, segments.n_windows))
    indices = np.arange(len(content_hashes))
    earliest = by_content.spread(by_content.reduce(np.minimum, indices))
    is_duplicate = (earliest < indices) & (data_u64 == data_u64[earliest]).all(
        axis=1
    ) | (segments.n_windows < 0)
    repeats.append(
        (
            segments.blocks[is_duplicate],
            segments.starts[is_duplicate],
            np.abs(segments.n_windows[is_duplicate]),
        )
    )
    return _take(segments, ~is_duplicate)
