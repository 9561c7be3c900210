"""Quality rules: fixed thresholds on a text's statistics and on a calibrated probability of good quality."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from spinney.llm.arrays import (
    GOLDEN_GAMMA,
    Groups,
    merge_spans,
    mix,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from spinney.llm.linear import Ftrl, LinearModel, fit, sample_labelled_docs, sigmoid
from spinney.llm.texts import (
    Spans,
    Texts,
    equals_previous,
    ngram_hashes,
    ngram_starts,
    map_texts,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WORDS = 8
# One in this many labelled documents is held out for calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeated_percent: int = 30
    min_probability: float = 0.5


def word_and_character_ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed lowercase word 1- and 2-grams, adjacent-repeat flags, and case-sensitive character 1- and 3-grams."""
    word_hashes, offsets = texts.lowered().word_hashes()
    yield from (ngram_hashes(word_hashes, offsets, n) for n in (1, 2))
    yield mix(equals_previous(word_hashes, offsets) - 2), offsets
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = sizes_to_offsets(_counts(texts, _is_char_start(texts)))
    char_hashes = code_points.astype(np.uint64) * GOLDEN_GAMMA
    yield char_hashes, offsets
    yield ngram_hashes(char_hashes, offsets, 3)


def fit_rule_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    optimiser: Ftrl = Ftrl(),
) -> LinearModel:
    """Fit a model of ``labels.quality`` on a hash sample of up to ``max_training_rows`` labelled documents.

    The sample is split 80/20 into training and calibration sets. Labels that are null, are not 0 or 1,
    or match no document are ignored. Without labels every text has probability 0.5.
    """
    examples = sample_labelled_docs(docs, labels, max_training_rows)
    is_held_out = pmod(F.hash("doc_id"), lit(_CALIBRATION_STRIDE)) == 0
    return fit(
        examples.where(~is_held_out), word_and_character_ngrams, optimiser
    ).calibrated(examples.where(is_held_out))


def apply_rules(
    docs: DataFrame, model: LinearModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate the quality rules on each ``text`` in one pass without a shuffle.

    Returns ``doc_id``; ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (any of ``#*$%&|<>``);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one); ``n_repeat_words`` (words covered by 8-grams
    that occur more than once in the text); the model's ``probability``; ``base_failed`` (too few words or too many
    repeated ones); and ``kept``. Thresholds are inclusive.

    A null text is treated as empty and fails the minimum word count. Long texts are not truncated, and every
    row is returned, including duplicates. Empty input gives empty output.
    """

    def compute_metrics(column: pa.Array) -> pa.StructArray:
        texts = Texts.of(column)
        metrics = [*_compute_statistics(texts), sigmoid(model.margins(texts))]
        return pa.StructArray.from_arrays(metrics, [*STATISTICS, "probability"])

    schema = f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}, probability: double>"
    too_repetitive = 100 * col(
        "n_repeat_words"
    ) > thresholds.max_repeated_percent * col("n_words")
    return (
        docs.select("doc_id", map_texts(compute_metrics, schema).alias("measures"))
        .select("doc_id", "measures.*")
        .withColumn(
            "base_failed", (col("n_words") < thresholds.min_words) | too_repetitive
        )
        .withColumn(
            "kept",
            ~col("base_failed") & (col("probability") >= thresholds.min_probability),
        )
    )


def _is_char_start(texts: Texts) -> np.ndarray:
    return texts.data & 0xC0 != 0x80


def _counts(texts: Texts, mask: np.ndarray) -> np.ndarray:
    """Count the bytes selected by ``mask`` in each text."""
    return np.add.reduceat(mask, texts.offsets[:-1], dtype=np.int64)


def _compute_statistics(texts: Texts) -> list[np.ndarray]:
    words = texts.words()
    return [
        np.diff(words.offsets),
        _counts(texts, texts.in_word() & _is_char_start(texts)),
        _counts(texts, _IS_SYMBOL[texts.data]),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(texts, words),
    ]


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    row_ids = offsets_to_segment_ids(lines.offsets)[has_words]
    unique_indices = Groups.by(
        row_ids, texts.hashes(lines.starts[has_words], lines.ends[has_words])
    ).examples
    return np.bincount(row_ids, minlength=len(texts)) - np.bincount(
        row_ids[unique_indices], minlength=len(texts)
    )


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    hashes, offsets = ngram_hashes(
        texts.hashes(words.starts, words.ends), words.offsets, _REPEAT_WORDS
    )
    ngram_groups = Groups.by(hashes + offsets_to_segment_ids(offsets).view(np.uint64))
    repeat_starts = ngram_starts(words.offsets, _REPEAT_WORDS)[0][
        ngram_groups.spread(ngram_groups.sizes > 1)
    ]
    # Offset each text by its row index so that spans from adjacent texts are not merged.
    repeat_starts += np.searchsorted(words.offsets, repeat_starts, "right") - 1
    starts, ends = merge_spans(repeat_starts, repeat_starts + _REPEAT_WORDS)
    return segment_sums(
        ends - starts,
        np.searchsorted(starts, words.offsets + np.arange(len(words.offsets))),
    )
