"""Store a batch of texts in one byte array and hash its words and word n-grams.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words and n-grams are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spinney.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    expand_ranges,
    mix,
    sizes_to_offsets,
    sliding_int_view,
    offsets_to_segment_ids,
    stretches,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Process texts in chunks of about this size so that temporary arrays fit in the CPU cache.
TEXT_CHUNK_BYTES = 1 << 18

# Spans up to this length use vectorized hashing, eight bytes at a time; longer ones are hashed individually.
_SHORT_SPAN = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def iter_text_chunks(column: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Split a text column into slices of about ``n_bytes`` each to bound memory usage."""
    return stretches(pc.binary_length(column).fill_null(0).to_numpy() + 1, n_bytes)


def map_texts(func: Callable[[pa.Array], object], ddl: str) -> Column:
    """Apply ``func`` to `sanitized_text` in chunks, returning a column of type ``ddl``."""
    arrow_type = to_arrow_type(DataType.fromDDL(ddl))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = (
            pa.array(func(texts[rows]), arrow_type)
            for rows in iter_text_chunks(texts, TEXT_CHUNK_BYTES)
        )
        return pa.concat_arrays([pa.array([], arrow_type), *chunks])

    return arrow_udf(apply, ddl)(sanitized_text())


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a `Texts` batch; the spans of text i are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, each terminated by a line feed; text i starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty."""
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def lowered(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(
            self.data | (self.data - ord("A") < 26).view(np.uint8) * 32, self.offsets
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a word."""
        return (self.data != ord(" ")) & (self.data - ord("\t") > 4)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude line feeds."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        return self.runs(self.in_word())

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        data_u64 = sliding_int_view(np.append(self.data, np.zeros(8, np.uint8)), "<u8")
        lengths = ends - starts
        hashes = mix(
            (data_u64[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN))
        offset = 8
        while len(pending):
            remaining = lengths[pending] - offset
            chunk = (
                data_u64[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
            offset = offset + 8
        for span in np.flatnonzero(lengths > _SHORT_SPAN):
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : ends[span]]
            )
        return hashes

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all word hashes and the per-text offsets into them."""
        words = self.words()
        return self.hashes(words.starts, words.ends), words.offsets


def equals_previous(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the items that equal the previous item in the same text."""
    return ~run_start_mask(items, offsets_to_segment_ids(offsets))


def ngram_starts(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of the n-grams within each text and the per-text offsets into them."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return expand_ranges(offsets[:-1], counts), sizes_to_offsets(counts)


def ngram_hashes(
    item_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams within each text and the per-text offsets into them."""
    starts, ngram_offsets = ngram_starts(offsets, n)
    rolling_hashes = item_hashes
    for step in range(1, n):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + item_hashes[step:]
    return mix(rolling_hashes[starts]), ngram_offsets
