"""Encode and decode documents with a word-level byte-pair encoding (BPE) tokenizer.

The merges are compiled once into a `TokenAutomaton` and broadcast. Its size depends only on the
vocabulary, about 20 MB for 50,000 tokens. No shuffle is needed, and words are deduplicated within
each batch of text before encoding.
"""

from __future__ import annotations

import json
import pickle
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from spinney.functions.arrow import (
    Columns,
    get_ddl_fields,
    map_batches,
    prefetch_batches,
)
from spinney.llm.arrays import expand_ranges, sizes_to_offsets, stretches
from spinney.llm.texts import Texts, iter_text_chunks, sanitized_text
from spinney.llm.token_automaton import TokenAutomaton

_CHUNK_BYTES = 1 << 20
_SYMBOLS_PER_BATCH = 1 << 17

# The supported tokenizer configuration.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Outside these common, long-established ranges, Python's Unicode tables may differ from those of `tokenizers`.
_UNCOMMON_CHAR_PATTERN = "[^\x21-\u024f\u0384-\u04ff\u2010-\u2027\u3001-\u3096\u30a1-\u30fc\u4e00-\u9fa5\uac00-\ud7a3]"


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: printable non-space bytes map to themselves, the rest to code points 256+."""
    fallback_chars = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_chars)
        )
        for byte in range(256)
    ]


@dataclass(frozen=True)
class WordTokenizer:
    """A compiled BPE tokenizer. ``ids`` maps automaton tokens to vocabulary IDs; ``labels`` maps IDs to strings."""

    automaton: TokenAutomaton
    ids: np.ndarray
    labels: pa.Array
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> WordTokenizer:
        """Compile a ``tokenizers`` JSON file. It must lowercase, drop whitespace and use an end-of-word suffix."""
        spec = json.loads(Path(path).read_text("utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if (
            (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (spec["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or spec["decoder"]
            or not model.get("end_of_word_suffix")
            or any(map(model.get, _MODEL_OPTIONS))
            or any(token[option] for token in added_tokens for option in _TOKEN_OPTIONS)
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair tokenizer with word ends"
            )
        alphabet = [
            char + suffix
            for suffix in ("", model["end_of_word_suffix"])
            for char in _bytes_to_unicode()
        ]
        tokens = {label: token for token, label in enumerate(alphabet)}
        merges = []
        for left, right in (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ):
            if left not in tokens or right not in tokens or left + right in tokens:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must make a new token from earlier ones"
                )
            merges.append((tokens[left], tokens[right]))
            tokens[left + right] = len(tokens)
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        labels = {
            token_id: label
            for label, token_id in (model["vocab"] | special_tokens).items()
        }
        return cls(
            TokenAutomaton.compile(len(alphabet), merges),
            np.array([model["vocab"][label] for label in tokens], np.int32),
            pa.array(map(labels.get, range(max(labels) + 1)), pa.string()),
            special_tokens,
        )

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode texts to token IDs. Tokens never span ASCII whitespace, so each distinct chunk is encoded once."""
        texts = Texts.of(column)
        spans = texts.words()
        buffers = map(
            pa.py_buffer,
            (sizes_to_offsets(spans.ends - spans.starts), texts.data[texts.in_word()]),
        )
        chunks = pa.LargeStringArray.from_buffers(
            len(spans.starts), *buffers
        ).dictionary_encode()
        words, word_offsets, chunk_positions = self._split(chunks.dictionary)
        ids, offsets = _gather_segments(
            *self._encode_words(words.dictionary), words.indices.to_numpy()
        )
        ids, offsets = _gather_segments(
            ids, offsets[word_offsets], chunk_positions[chunks.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(offsets[spans.offsets], ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each ID sequence to space-separated token strings, skipping null and unknown IDs."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        labels = self.labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.labels)))
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if labels.null_count:
            offsets = sizes_to_offsets(np.asarray(labels.is_valid()))[offsets]
            labels = labels.drop_null()
        return pc.binary_join(pa.ListArray.from_arrays(offsets, labels), " ")

    def _split(
        self, chunks: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Pre-tokenize chunks. Return normalized words, chunk offsets and each chunk's position after reordering."""
        needs_fallback = np.asarray(
            pc.match_substring_regex(
                chunks,
                "|".join([_UNCOMMON_CHAR_PATTERN, *map(regex.escape, self.special)]),
            )
        )
        strings = chunks.to_numpy(zero_copy_only=False)
        # The tokenizer lowercases each character independently, without Python's final-sigma rule.
        lines = (
            unicodedata.normalize("NFC", "\n".join([*strings[~needs_fallback], ""]))
            .replace("Σ", "σ")
            .lower()
        )
        pre_tokens = regex.findall(f"{_WORD}|\n", lines, concurrent=False)
        pre_tokens += self._split_unusual(compress(strings, needs_fallback))
        words = pa.array(pre_tokens, pa.large_string())
        is_end = np.asarray(pc.equal(words, "\n"))
        offsets = np.append(0, np.flatnonzero(is_end) - np.arange(len(chunks)))
        return (
            words.filter(~is_end).dictionary_encode(),
            offsets,
            np.argsort(np.argsort(needs_fallback, kind="stable")),
        )

    def _split_unusual(self, chunks: Iterator[str]) -> Iterator[str]:
        """Yield special tokens and words using the `tokenizers` Unicode tables, with a newline after each chunk."""
        normalizer = tokenizers.normalizers.Sequence(
            [tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()]
        )
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(_WORD), "removed", invert=True
        )
        special_pattern = regex.compile(r"(\L<special>)", special=[*self.special, "\n"])
        for chunk in chunks:
            for part in special_pattern.split(chunk):
                if part in self.special:
                    yield part
                else:
                    yield from (
                        word
                        for word, _ in splitter.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                    )
            yield "\n"

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words to a flat array of token IDs and per-word offsets."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = sizes_to_offsets(lengths)
        symbols = np.frombuffer(
            words.buffers()[2] or b"", np.uint8, offsets[-1]
        ).astype(np.int32)
        symbols[offsets[1:] - 1] += 256
        ids, counts = [], []
        for batch in stretches(lengths, _SYMBOLS_PER_BATCH):
            bounds = offsets[batch.start : batch.stop + 1]
            tokens, token_offsets = self.automaton.encode(
                symbols[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            ids.append(self.ids[tokens])
            counts.append(np.diff(token_offsets))
        ids.append(np.array(list(self.special.values()), np.int32))
        counts.append(np.ones(len(self.special), np.int64))
        special_indices = (
            pc.index_in(words, pa.array(list(self.special), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        segment_ids = np.where(
            special_indices < 0, np.arange(len(words)), len(words) + special_indices
        )
        return _gather_segments(
            np.concatenate(ids), sizes_to_offsets(np.concatenate(counts)), segment_ids
        )


def _gather_segments(
    values: np.ndarray, offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the selected segments of ``values`` and return them with their new offsets."""
    sizes = np.diff(offsets)[segment_ids]
    return values[expand_ranges(offsets[segment_ids], sizes)], sizes_to_offsets(sizes)


@dataclass(frozen=True)
class _PickleByValue:
    """Unpickles as ``value`` and embeds its class definitions, which a plain broadcast would import on executors."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def encode_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    keep: Sequence[str] = ("doc_id",),
    decoded: bool = False,
) -> DataFrame:
    """Tokenize ``text``, returning the ``keep`` columns, the token ``ids`` and optionally the ``decoded`` text.

    IDs match the `tokenizers` library with no added special tokens, truncation or padding. Special tokens
    already in the text map to their IDs. Null or blank text produces no IDs, and texts and words of any
    length are encoded in full. All rows are preserved, including duplicates. Empty input gives empty output.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        _PickleByValue(tokenizer)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in prefetch_batches(batches):
            for rows in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                ids = broadcast_tokenizer.value.encode(batch["text"][rows])
                columns = {**{name: batch[name][rows] for name in keep}, "ids": ids}
                yield (
                    {**columns, "decoded": broadcast_tokenizer.value.decode(ids)}
                    if decoded
                    else columns
                )

    ddl = ", ".join(
        [*get_ddl_fields(docs, keep), "ids array<int>", *["decoded string"] * decoded]
    )
    return map_batches(docs.select(*keep, sanitized_text()), encode, ddl)


def decode_documents(encoded_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Decode each row's ``ids`` to space-separated token strings, returning ``doc_id`` and ``decoded``.

    Null and unknown IDs are skipped, and a null sequence decodes to an empty string.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(
        _PickleByValue(tokenizer)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in prefetch_batches(batches):
            yield {
                "doc_id": batch["doc_id"],
                "decoded": broadcast_tokenizer.value.decode(batch["ids"]),
            }

    return map_batches(
        encoded_df.selectExpr("bigint(doc_id)", "ids"),
        decode,
        "doc_id bigint, decoded string",
    )
