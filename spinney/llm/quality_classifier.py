"""A quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from spinney.llm.arrays import Groups, mix, offsets_to_segment_ids, run_offsets
from spinney.llm.linear import Ftrl, LinearModel, fit, sample_labelled_docs
from spinney.llm.texts import Texts, equals_previous, ngram_hashes, ngram_starts

_SPACE, _SIGN, _DIGIT, _LOWER, _UPPER = range(5)
_MAX_SHAPE_LENGTH = 4
_PHRASE_WORDS = 3


def _byte_class(byte: bytes) -> int:
    if byte.isspace():
        return _SPACE
    if byte.isalnum() or not byte.isascii():
        return _DIGIT if byte.isdigit() else _UPPER if byte.isupper() else _LOWER
    return _SIGN


_BYTE_CLASSES = np.array([_byte_class(bytes([byte])) for byte in range(256)], np.uint8)


def word_ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Extract hashed unigrams and bigrams of lowercased words and word shapes. A punctuation run counts as a word.

    A shape encodes the class of the first and last character, the bucketed length, whether the word repeats the
    previous one and whether it starts a phrase repeated in the text. Shapes help the model generalise to words
    and languages missing from the labelled data.
    """
    classes = _BYTE_CLASSES[texts.data]
    boundaries = run_offsets(np.minimum(classes, _DIGIT))
    word_runs = np.flatnonzero(classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    offsets = np.searchsorted(starts, texts.offsets)
    word_hashes = texts.lowered().hashes(starts, ends)

    phrase_hashes, phrase_offsets = ngram_hashes(word_hashes, offsets, _PHRASE_WORDS)
    phrase_groups = Groups.by(
        phrase_hashes + offsets_to_segment_ids(phrase_offsets).view(np.uint64)
    )
    shapes = (
        np.minimum((ends - starts) // 2, _MAX_SHAPE_LENGTH) << 8
        | classes[starts] << 5
        | classes[ends - 1] << 2
    )
    shapes |= 2 * equals_previous(word_hashes, offsets)
    shapes[ngram_starts(offsets, _PHRASE_WORDS)[0]] |= phrase_groups.spread(
        phrase_groups.sizes > 1
    )
    return (
        ngram_hashes(hashes, offsets, n)
        for hashes in (word_hashes, mix(shapes))
        for n in (1, 2)
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    optimiser: Ftrl = Ftrl(),
) -> LinearModel:
    """Fit a text classifier for ``labels.quality`` on a hash sample of up to ``max_training_rows`` labelled documents.

    Labels that are null, are not 0 or 1, or match no document are ignored, and duplicate rows count once.
    Without labels every text scores 0.5.
    """
    return fit(
        sample_labelled_docs(docs, labels, max_training_rows), word_ngrams, optimiser
    )


def score_quality(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, from ``text`` alone and without a shuffle.

    A null or empty text is scored by the bias term only, long texts are not truncated, and every row is
    returned, including duplicates. Empty input gives empty output.
    """
    return docs.select("doc_id", model.probability().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: LinearModel, min_score: float
) -> DataFrame:
    """Filter ``docs`` to the rows that score at least ``min_score``, preserving all columns."""
    return docs.where(model.probability() >= min_score)
