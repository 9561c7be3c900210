"""Counts, smoothing and Elias-Fano trie storage for one shard of a trigram model.

The model interpolates each order with the next lower one. With C the count of a context h,

    P(w | h) = (count(h, w) + m(C) * P(w | shorter h)) / (C + m(C)),    m(C) = prior * C ** growth,

down to the add-one unigram estimate. As in Witten-Bell smoothing, m grows like the number of distinct
words seen after h, but it needs only counts, which can be summed across shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spinney.llm.arrays import Groups, run_start_mask, sizes_to_offsets
from spinney.llm.elias_fano import TrieLevel, copy_to_mmap

# A cost is a negative log10 probability, quantised to this many steps per unit.
COST_SCALE = 64
# Salt level of a trigram: unsalted, middle-word counts split across shards, or context counts split as well.
WHOLE, WORD_SPREAD, PAIR_SPREAD = range(3)

# Lookups are batched so that their working arrays fit in the CPU cache.
_QUERIES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: a context seen C times gives weight ``prior * C ** growth`` to the next lower order."""

    prior: float = 4.0
    growth: float = 0.8

    def __post_init__(self) -> None:
        if not (self.prior > 0 and 0 <= self.growth <= 1):
            raise ValueError("prior must be positive and growth between 0 and 1")

    def backoff(self, context_counts: np.ndarray) -> np.ndarray:
        """Return each context's backoff weight: the probability mass left to the lower order, or 1 if unseen."""
        weight = self.prior * np.maximum(context_counts, 1) ** self.growth
        return weight / (context_counts + weight)


def probabilities_to_costs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * -COST_SCALE).astype(np.int64)


@dataclass(frozen=True)
class _NgramLevel:
    """A shard's n-grams of one type, each with the index of a representative trigram and its training count."""

    examples: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, group_ids: np.ndarray, counts: np.ndarray) -> _NgramLevel:
        totals = np.bincount(group_ids, counts).astype(np.int64)
        trigram_indices = np.empty(len(totals), np.int64)
        trigram_indices[group_ids] = np.arange(len(group_ids))
        return cls(trigram_indices, totals)


class ShardCounts:
    """Counts of a shard's distinct trigrams, sorted by middle, first and last word, and of their lower-order n-grams.

    ``partial_keys`` identifies the words, bigrams and contexts whose counts are split across shards.
    """

    def __init__(
        self,
        middle: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        counts: np.ndarray,
        salt_levels: np.ndarray,
    ) -> None:
        self.records = Groups.by(middle, first, last)
        indices = self.records.examples
        self.middle = middle[indices]
        self.first = first[indices]
        self.last = last[indices]
        self._counts = self.records.reduce(np.add, counts)
        salt_levels = salt_levels[indices]
        self._word_of = np.cumsum(run_start_mask(self.middle)) - 1
        self._context_of = np.cumsum(run_start_mask(self.middle, self.first)) - 1
        self._bigram_of = Groups.by(self._word_of, self.last).numbers()

        level_specs = (
            (self._word_of, self.middle, WORD_SPREAD),
            (self._bigram_of, self.last, WORD_SPREAD),
            (self._context_of, self.first, PAIR_SPREAD),
        )
        self._levels, self._partial, keys = [], [], []
        for level_id, (group_ids, other_words, min_salt_level) in enumerate(
            level_specs
        ):
            self._levels.append(level := _NgramLevel.of(group_ids, self._counts))
            self._partial.append(
                partial_indices := np.flatnonzero(
                    salt_levels[level.examples] >= min_salt_level
                )
            )
            indices = level.examples[partial_indices]
            keys.append(
                (
                    np.full(len(indices), level_id, np.uint8),
                    self.middle[indices],
                    other_words[indices],
                )
            )
        self.partial_keys = [np.concatenate(column) for column in zip(*keys)]

    def partial_counts(self) -> np.ndarray:
        """Return the shard-local counts of ``partial_keys``."""
        return np.concatenate(
            [
                level.counts[indices]
                for level, indices in zip(self._levels, self._partial)
            ]
        )

    def encode(
        self, totals: np.ndarray, unigram_probs: np.ndarray, smoothing: Smoothing
    ) -> list[np.ndarray]:
        """Encode the shard as `Trie` arrays, given the global ``totals`` of its partial keys and P(last word)."""

        def interpolate(counts, context_counts, backoffs, lower_order_probs):
            return (1 - backoffs) * counts / np.maximum(
                context_counts, 1
            ) + backoffs * lower_order_probs

        def encode_level(parent_counts, parents, counts, ids, probabilities):
            seen = np.flatnonzero(counts)
            nodes = sizes_to_offsets(parent_counts > 0)
            return TrieLevel.encode(
                nodes[-1],
                nodes[parents[seen]],
                ids[seen],
                probabilities_to_costs(probabilities[seen]),
            )

        for level, indices in zip(self._levels, self._partial):
            level.counts[indices], totals = (
                totals[: len(indices)],
                totals[len(indices) :],
            )
        (words, bigrams, contexts), context_ids = self._levels, self._context_of
        word_backoffs = smoothing.backoff(words.counts)
        context_backoffs = smoothing.backoff(contexts.counts)
        parent_words = self._word_of[bigrams.examples]
        context_rows = contexts.examples
        bigram_probs = interpolate(
            bigrams.counts,
            words.counts[parent_words],
            word_backoffs[parent_words],
            unigram_probs[bigrams.examples],
        )
        lower_order_probs = bigram_probs[self._bigram_of]
        trigram_probs = interpolate(
            self._counts,
            contexts.counts[context_ids],
            context_backoffs[context_ids],
            lower_order_probs,
        )
        return (
            encode_level(
                np.ones(1),
                np.zeros_like(words.counts),
                words.counts,
                self.middle[words.examples],
                word_backoffs,
            )
            + encode_level(
                words.counts,
                parent_words,
                bigrams.counts,
                self.last[bigrams.examples],
                bigram_probs,
            )
            + encode_level(
                words.counts,
                self._word_of[context_rows],
                contexts.counts,
                self.first[context_rows],
                context_backoffs,
            )
            + encode_level(
                contexts.counts, context_ids, self._counts, self.last, trigram_probs
            )
        )


class Trie:
    """A memory-mapped trie holding one shard of the model.

    Each middle word has two sets of children: bigrams, keyed by last word, and contexts, keyed by first word.
    Trigrams are children of contexts. Bigrams and trigrams store costs; middle words and contexts store backoff costs.
    """

    def __init__(self, parts: Sequence[np.ndarray]) -> None:
        mapped = copy_to_mmap(parts)
        self._words, self._bigrams, self._contexts, self._trigrams = (
            TrieLevel(mapped) for _ in range(4)
        )

    def costs(
        self,
        first: np.ndarray,
        middle: np.ndarray,
        last: np.ndarray,
        unigram_probs: np.ndarray,
    ) -> np.ndarray:
        """Return the cost of each last word: that of the longest matching n-gram, plus any backoff costs."""
        costs = np.empty(len(middle), np.uint16)
        for batch in (
            slice(start, start + _QUERIES_PER_BATCH)
            for start in range(0, len(costs), _QUERIES_PER_BATCH)
        ):
            words, contexts, trigrams = self._path(
                first[batch], middle[batch], last[batch]
            )
            costs[batch], unseen = self._trigrams.values(trigrams), np.flatnonzero(
                trigrams < 0
            )
            bigrams = self._bigrams.children(words[unseen], last[batch][unseen])
            unigram_costs = self._words.values(words[unseen]) + probabilities_to_costs(
                unigram_probs[batch][unseen]
            )
            lower_order_costs = np.where(
                bigrams < 0, unigram_costs, self._bigrams.values(bigrams)
            )
            costs[batch][unseen] = (
                self._contexts.values(contexts[unseen]) + lower_order_costs
            )
        return costs

    def entries(
        self, first: np.ndarray, middle: np.ndarray, last: np.ndarray
    ) -> list[np.ndarray]:
        """Return the stored cost plus 1 for each trigram and its context, bigram and middle word, or 0 if missing."""
        words, contexts, trigrams = self._path(first, middle, last)
        levels = self._trigrams, self._contexts, self._bigrams, self._words
        nodes_by_level = trigrams, contexts, self._bigrams.children(words, last), words
        return [
            level.values(nodes) + (nodes >= 0)
            for level, nodes in zip(levels, nodes_by_level)
        ]

    def _path(
        self, first: np.ndarray, middle: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        words = self._words.children(np.zeros(len(middle), np.int64), middle)
        contexts = self._contexts.children(words, first)
        return words, contexts, self._trigrams.children(contexts, last)
