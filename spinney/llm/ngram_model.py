"""Train an unpruned trigram model on a corpus and score that corpus, using sharded Elias-Fano tries.

A global aggregation counts the words and assigns their ids. Trigrams are then partitioned by middle word,
which co-locates all the counts a probability depends on. Frequent middle words are salted across shards,
and a second global aggregation merges their partial counts. Each block sends each distinct trigram once,
with its count, and receives the probability in reply, so training and scoring share one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log10

from spinney.llm.arrays import (
    Groups,
    hash_rows,
    mix,
    sizes_to_offsets,
    offsets_to_segment_ids,
    hashes_to_buckets,
    segment_sums,
)
from spinney.llm.blocks import Block, Blocks
from spinney.llm.exchange import (
    MESSAGE_SCHEMA,
    GlobalKeyCounter,
    Route,
    apply_by_address,
    repartition_by_address,
    read_messages,
    align_replies,
)
from spinney.llm.ngram_trie import (
    PAIR_SPREAD,
    COST_SCALE,
    WHOLE,
    WORD_SPREAD,
    ShardCounts,
    Smoothing,
    Trie,
)

# Occurrences of a middle word per shard. More frequent words are salted across several shards to limit skew.
WORD_SHARE = 200_000

# Unigram counts are shuffled as log10 values, quantised to this many steps per unit.
_WORD_QUANTISATION_SCALE = 16
_START, _END = mix(np.array([-1, -2]))
_SCORE_SCHEMA = "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, log_counts double, score double"


def score_documents(
    docs: DataFrame, train: Column, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Train a trigram model on the rows where ``train`` is true, and score all rows with it.

    Reads ``doc_id`` and ``text``. Tokens are the ASCII-lowercased words plus one end token. To score
    texts against a separate corpus, union the two and use ``train`` to select the training rows.
    Returns for each row ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities: the add-one ``unigram_score`` and the model's ``score``.
    Scores do not depend on how the work is sharded.

    A null text is treated as empty and has only the end token; long texts are not truncated. Rows where
    ``train`` is null are excluded from training. Duplicate rows are each counted and returned. Without
    training rows every token maps to the unknown word, so both scores are 0. Empty input gives empty output.
    """
    blocks = Blocks(docs, coalesce(train, lit(False)).alias("trained"))
    tasks = NgramTasks(blocks.route, smoothing, WORD_SHARE)
    corpus_counts = CorpusCounts(blocks, tasks)
    costs = blocks.route.relay(
        corpus_counts.in_each_shard(tasks.look_up, MESSAGE_SCHEMA)
    )
    return aggregate_scores(
        blocks, tasks.add_up, corpus_counts.vocabulary, costs, corpus_counts.sizes
    )


class CorpusCounts:
    """Query plans for corpus counts. ``sizes`` holds the training ``n_tokens`` and the add-one denominator ``mass``."""

    def __init__(self, blocks: Blocks, tasks: NgramTasks) -> None:
        requests = blocks.visit(tasks.count_words, MESSAGE_SCHEMA)
        self.word_counts = blocks.route.deliver(requests)
        self.vocabulary = tasks.words.answers(requests, tasks.number_words)
        totals = "struct(coalesce(sum(n_tokens), 0) AS n_tokens, coalesce(sum(n_tokens + n_words), 0) + 1 AS mass)"
        bucket_sizes = apply_by_address(
            tasks.measure, "n_tokens bigint, n_words bigint", self.word_counts
        )
        self.sizes = bucket_sizes.selectExpr(totals).scalar()
        self._trigrams = blocks.route.deliver(
            blocks.visit(tasks.send_trigrams, MESSAGE_SCHEMA, self.vocabulary)
        )
        self._spread_counts = tasks.pairs.answers(
            apply_by_address(tasks.count_spread, MESSAGE_SCHEMA, self._trigrams)
        )

    def in_each_shard(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard, passing the shard id and the arguments of `NgramTasks.build`."""
        trigrams = self._trigrams.withColumn("mass", self.sizes["mass"])
        return apply_by_address(func, schema, trigrams, self._spread_counts)


def aggregate_scores(
    blocks: Blocks,
    score_block: Callable[..., pa.Table],
    vocabulary: DataFrame,
    costs: DataFrame,
    sizes: Column,
) -> DataFrame:
    """Compute per-document scores by applying ``score_block`` to each block and its vocabulary and cost replies."""

    def split_replies_and_score(block: Block, replies: pa.Table) -> pa.Table:
        is_cost = replies["is_cost"].to_numpy()
        return score_block(block, replies.filter(~is_cost), replies.filter(is_cost))

    replies = vocabulary.withColumn("is_cost", lit(False)).union(
        costs.withColumn("is_cost", lit(True))
    )
    return blocks.visit(
        split_replies_and_score,
        _SCORE_SCHEMA,
        repartition_by_address(replies, blocks.count),
    ).select(
        "doc_id",
        "trained",
        "n_tokens",
        "n_known",
        sizes["n_tokens"].alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log10(sizes["mass"])).alias(
            "unigram_score"
        ),
        "score",
    )


def quantise_word_counts(word_counts: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(word_counts + 1) * _WORD_QUANTISATION_SCALE).astype(
        np.uint16
    )


def unigram_probabilities(quantised_counts: np.ndarray, denominator: int) -> np.ndarray:
    return np.minimum(
        10 ** (quantised_counts / _WORD_QUANTISATION_SCALE) / denominator, 1
    )


class Tokens:
    """A block's tokens, dictionary-encoded as indices into ``words``, with two start tokens before each text."""

    def __init__(self, block: Block) -> None:
        hashes, offsets = block.texts.lowered().word_hashes()
        self.offsets = sizes_to_offsets(np.diff(offsets) + 1)
        self.rows = offsets_to_segment_ids(self.offsets)
        self.places = np.arange(len(self.rows)) + 2 * self.rows + 2
        padded = np.full(self.places[-1] + 1, _START)
        padded[self.places] = np.insert(hashes, offsets[1:], _END)
        groups = Groups.by(padded)
        self.words = padded[groups.examples]
        self.occurrences = groups.sizes
        self.numbers = groups.spread(np.arange(len(groups), dtype=np.int32))
        self.trained = block.rows["trained"].to_numpy()[self.rows]

    def trigrams(self) -> tuple[Groups, np.ndarray, np.ndarray, np.ndarray]:
        """Group tokens by the trigram they end; return the groups and each group's first, middle and last word."""
        starts = self.places - 2
        first, middle, last = (self.numbers[shift:].take(starts) for shift in range(3))
        groups = Groups.by(middle, first, last)
        unique_indices = groups.examples
        return (
            groups,
            first.take(unique_indices),
            middle.take(unique_indices),
            last.take(unique_indices),
        )

    def scores(
        self, block: Block, word_counts: np.ndarray, costs: np.ndarray
    ) -> pa.Table:
        """Compute per-document totals from the count of each distinct word and the cost of each token."""
        word_indices = self.numbers[self.places]
        totals = {
            "n_tokens": np.diff(self.offsets),
            "n_known": segment_sums((word_counts > 0)[word_indices], self.offsets),
            "log_counts": np.bincount(
                self.rows, np.log10(word_counts + 1)[word_indices]
            ),
            "score": -segment_sums(costs, self.offsets) / COST_SCALE,
        }
        return pa.table(
            {"doc_id": block.rows["doc_id"], "trained": block.rows["trained"], **totals}
        )


@dataclass(frozen=True)
class NgramTasks:
    """Executor-side steps of the job. ``route`` addresses both the vocabulary buckets and the trigram shards."""

    route: Route
    smoothing: Smoothing
    word_share: int

    @property
    def words(self) -> GlobalKeyCounter:
        return GlobalKeyCounter(self.route)

    @property
    def pairs(self) -> GlobalKeyCounter:
        return GlobalKeyCounter(self.route, n_keys=3)

    def count_words(self, block: Block) -> pa.Table:
        tokens = Tokens(block)
        train_counts = np.bincount(
            tokens.numbers[tokens.places[tokens.trained]], minlength=len(tokens.words)
        )
        return self.words.ask(
            block.number,
            [tokens.words],
            train_counts,
            tokens.occurrences - train_counts,
        )

    def number_words(
        self, bucket: int, train_counts: np.ndarray, other_counts: np.ndarray
    ) -> list[np.ndarray]:
        """Return each word's id, training count and shard count. Frequent words get small ids, which compress best."""
        occurrences = train_counts + other_counts
        ids = np.empty(len(occurrences), np.int64)
        ids[np.argsort(-occurrences, kind="stable")] = (
            np.arange(len(ids)) * self.route.n_addresses + bucket
        )
        return [ids, train_counts, -(-occurrences // self.word_share)]

    def measure(self, bucket: int, requests: pa.Table) -> pa.Table:
        _, _, (train_counts, _) = self.words.add_up(requests)
        return pa.table(
            {
                "n_tokens": [train_counts.sum()],
                "n_words": [np.count_nonzero(train_counts)],
            }
        )

    def shards(self, ids, shares, first, middle, last) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard id and salt level of each trigram.

        A frequent middle word is salted by the first word, and also by the last if the first is frequent too.
        """
        shard_ids = hashes_to_buckets(mix(ids), self.route.n_addresses)[middle]
        salt_levels = np.full(len(middle), WHOLE, np.uint8)
        skewed = np.flatnonzero(shares[middle] > 1)
        both_frequent = shares[first[skewed]] > 1
        salt_levels[skewed] = np.where(both_frequent, PAIR_SPREAD, WORD_SPREAD)
        salts = hashes_to_buckets(
            hash_rows(ids[first[skewed]], ids[last[skewed]] * both_frequent),
            shares[middle[skewed]],
        )
        shard_ids[skewed] = (shard_ids[skewed] + salts) % self.route.n_addresses
        return shard_ids, salt_levels

    def counted_trigrams(
        self, tokens: Tokens, shares: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first, middle and last word and the training count of each trigram that a block sends."""
        groups, *words = tokens.trigrams()
        return *words, groups.reduce(np.add, tokens.trained.astype(np.int32))

    def send_trigrams(self, block: Block, vocabulary: pa.Table) -> pa.Table:
        tokens = Tokens(block)
        ids, word_counts, shares = self.words.read([tokens.words], vocabulary, 3)
        ids = ids.astype(np.min_scalar_type(-ids.max() - 2))
        first, middle, last, counts = self.counted_trigrams(tokens, shares)
        shard_ids, salt_levels = self.shards(ids, shares, first, middle, last)
        records = ids[middle], ids[first], ids[last], counts, salt_levels
        return self.route.send(
            block.number, shard_ids, *records, quantise_word_counts(word_counts)[last]
        )

    def count_spread(self, shard_id: int, trigrams: pa.Table) -> pa.Table:
        _, *records, _ = read_messages(trigrams)
        salted_indices = np.flatnonzero(records[-1] != WHOLE)
        shard = ShardCounts(*(column[salted_indices] for column in records))
        return self.pairs.ask(shard_id, shard.partial_keys, shard.partial_counts())

    def build(
        self, trigrams: pa.Table, global_counts: pa.Table
    ) -> tuple[np.ndarray, ShardCounts, np.ndarray, list]:
        """Return each record's sender, the shard's counts, P(last word) per trigram, and the encoded trie arrays."""
        senders, *records, quantised_counts = read_messages(trigrams)
        shard = ShardCounts(*records)
        unigram_probs = unigram_probabilities(
            quantised_counts[shard.records.examples], trigrams["mass"][0].as_py()
        )
        (totals,) = self.pairs.read(shard.partial_keys, global_counts)
        return (
            senders,
            shard,
            unigram_probs,
            shard.encode(totals, unigram_probs, self.smoothing),
        )

    def look_up(
        self, shard_id: int, trigrams: pa.Table, global_counts: pa.Table
    ) -> pa.Table:
        senders, shard, unigram_probs, parts = self.build(trigrams, global_counts)
        costs = Trie(parts).costs(shard.first, shard.middle, shard.last, unigram_probs)
        return self.route.send(shard_id, senders, shard.records.spread(costs))

    def add_up(self, block: Block, vocabulary: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = Tokens(block)
        ids, word_counts, shares = self.words.read([tokens.words], vocabulary, 3)
        groups, *trigrams = tokens.trigrams()
        (costs,) = align_replies(self.shards(ids, shares, *trigrams)[0], replies, 1)
        return tokens.scores(block, word_counts, groups.spread(costs))
