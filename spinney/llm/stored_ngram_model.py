"""Save a corpus's trigram model as a table and use it to score other documents.

The n-grams of a frequent word are split across shards, so an unseen trigram may map to a different shard
than its lower-order n-grams. Each of those is therefore also stored in the shard of a *lookup key*: the
trigram formed by filling its missing positions with the middle word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from spinney.llm import ngram_model
from spinney.llm.arrays import Groups
from spinney.llm.blocks import Block, Blocks
from spinney.llm.exchange import (
    ADDRESS,
    MESSAGE_SCHEMA,
    Route,
    apply_by_address,
    repartition_by_address,
    read_messages,
    align_replies,
)
from spinney.llm.ngram_model import (
    CorpusCounts,
    NgramTasks,
    Tokens,
    aggregate_scores,
    unigram_probabilities,
    quantise_word_counts,
)
from spinney.llm.ngram_trie import Smoothing, Trie, probabilities_to_costs

_PARTS_SCHEMA = f"{ADDRESS} int, parts array<binary>"


def save_model(docs: DataFrame, path: str, smoothing: Smoothing = Smoothing()) -> None:
    """Train the `score_documents` model on all of ``docs`` and write its vocabulary and tries to a new directory."""
    blocks = Blocks(docs, lit(True).alias("trained"))
    tasks = _SaveTasks(blocks.route, smoothing, ngram_model.WORD_SHARE)
    counts = CorpusCounts(blocks, tasks)
    words = apply_by_address(
        tasks.list_words, _PARTS_SCHEMA, counts.word_counts
    ).withColumn("kind", lit("words"))
    tries = counts.in_each_shard(tasks.list_trie, _PARTS_SCHEMA).withColumn(
        "kind", lit("tries")
    )
    sizes = docs.sparkSession.range(1).select(
        lit("sizes").alias("kind"),
        counts.sizes.alias("sizes"),
        lit(blocks.count).alias("n_shards"),
    )
    words.union(tries).unionByName(sizes, allowMissingColumns=True).write.partitionBy(
        "kind"
    ).parquet(path)


def score_with_model(docs: DataFrame, path: str) -> DataFrame:
    """Score ``docs`` with a saved model. Edge cases and columns match `score_documents`, without ``trained``."""
    model = docs.sparkSession.read.parquet(path)
    (n_tokens, mass), n_shards = (
        model.where("kind = 'sizes'").select("sizes", "n_shards").first()
    )
    blocks = Blocks(docs, lit(False).alias("trained"))
    lookup = _LookupTasks(
        NgramTasks(Route(n_shards), Smoothing(), 0), blocks.route, mass
    )

    def query_model(kind: str, lookup_fn, requests: DataFrame) -> DataFrame:
        stored = repartition_by_address(
            model.where(col("kind") == kind).select(ADDRESS, "parts"), n_shards
        )
        return apply_by_address(
            lookup_fn, MESSAGE_SCHEMA, lookup.model.route.deliver(requests), stored
        )

    vocabulary = blocks.route.deliver(
        query_model(
            "words", lookup.find_words, blocks.visit(lookup.ask_words, MESSAGE_SCHEMA)
        )
    )
    entries = query_model(
        "tries",
        lookup.find_ngrams,
        blocks.visit(lookup.ask_ngrams, MESSAGE_SCHEMA, vocabulary),
    )
    sizes = expr(f"struct({n_tokens}L AS n_tokens, {mass}L AS mass)")
    return aggregate_scores(
        blocks, lookup.add_up, vocabulary, blocks.route.relay(entries), sizes
    ).drop("trained")


def _with_lookup_keys(
    first: np.ndarray, middle: np.ndarray, last: np.ndarray, shard_counts: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return the distinct trigrams and lookup keys, plus four indices into them per input trigram: its own and
    those of its context, bigram and middle word keys. All four are equal if the middle word has a single shard.
    """
    skewed = np.flatnonzero(shard_counts[middle] > 1)
    prev_word = first[skewed]
    word = middle[skewed]
    next_word = last[skewed]
    columns = [
        np.r_[first, prev_word, word, word],
        np.r_[middle, word, word, word],
        np.r_[last, word, next_word, word],
    ]
    distinct = Groups.by(columns[1], columns[0], columns[2])
    trigram_indices, key_indices = np.split(distinct.numbers(), [len(middle)])
    indices = np.tile(trigram_indices, (4, 1))
    indices[1:, skewed] = key_indices.reshape(3, -1)
    return [column[distinct.examples] for column in columns], indices


def _serialize_parts(address: int, parts: list[np.ndarray]) -> pa.Table:
    return pa.table(
        {
            ADDRESS: pa.array([address], pa.int32()),
            "parts": [[part.tobytes() for part in parts]],
        }
    )


def _deserialize_parts(stored: pa.Table, dtype: type) -> list[np.ndarray]:
    return [
        np.frombuffer(part, dtype)
        for parts in stored["parts"].to_pylist()
        for part in parts
    ]


class _SaveTasks(NgramTasks):
    """Training steps that also emit zero-count lookup keys and serialize the resulting model."""

    def counted_trigrams(
        self, tokens: Tokens, shard_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        *trigrams, trigram_counts = super().counted_trigrams(tokens, shard_counts)
        words, indices = _with_lookup_keys(*trigrams, shard_counts)
        counts = np.zeros(len(words[0]), np.int64)
        counts[indices[0]] = trigram_counts
        return *words, counts

    def list_words(self, bucket: int, requests: pa.Table) -> pa.Table:
        _, keys, totals = self.words.add_up(requests)
        return _serialize_parts(
            bucket,
            [
                read_messages(requests)[1][keys.examples],
                *self.number_words(bucket, *totals),
            ],
        )

    def list_trie(
        self, shard: int, trigrams: pa.Table, skewed_counts: pa.Table
    ) -> pa.Table:
        return _serialize_parts(shard, self.build(trigrams, skewed_counts)[-1])


@dataclass(frozen=True)
class _LookupTasks:
    """Executor-side scoring steps; ``back`` routes replies from the model shards to the blocks."""

    model: NgramTasks
    back: Route
    mass: int

    def ask_words(self, block: Block) -> pa.Table:
        return self.model.words.ask(block.number, [Tokens(block).words])

    def find_words(self, bucket: int, requests: pa.Table, stored: pa.Table) -> pa.Table:
        """Look up words in the stored vocabulary. Out-of-vocabulary words get an unused id."""
        if not len(requests):
            return requests
        senders, lookup_keys = read_messages(requests)
        hashes, *columns = _deserialize_parts(stored, np.int64) or np.zeros(
            (4, 0), np.int64
        )
        indices = np.searchsorted(hashes.view(np.uint64), lookup_keys)
        indices[np.append(hashes, 0)[indices] != lookup_keys.view(np.int64)] = len(
            hashes
        )
        oov_defaults = len(hashes) * self.model.route.n_addresses + bucket, 0, 1
        return self.back.send(
            bucket,
            senders,
            *(np.append(*pair)[indices] for pair in zip(columns, oov_defaults)),
        )

    def ask_ngrams(self, block: Block, vocabulary: pa.Table) -> pa.Table:
        tokens = Tokens(block)
        ids, _, shard_counts = self.model.words.read([tokens.words], vocabulary, 3)
        lookup_keys, _ = _with_lookup_keys(*tokens.trigrams()[1:], shard_counts)
        shards, _ = self.model.shards(ids, shard_counts, *lookup_keys)
        return self.model.route.send(
            block.number, shards, *(ids[words] for words in lookup_keys)
        )

    def find_ngrams(self, shard: int, requests: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(requests):
            return requests
        senders, *lookup_keys = read_messages(requests)
        entries = (
            Trie(_deserialize_parts(stored, np.uint8)).entries(*lookup_keys)
            if len(stored)
            else np.zeros((4, len(senders)), int)
        )
        return self.back.send(shard, senders, *entries)

    def add_up(self, block: Block, vocabulary: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = Tokens(block)
        ids, word_counts, shard_counts = self.model.words.read(
            [tokens.words], vocabulary, 3
        )
        groups, *trigrams = tokens.trigrams()
        lookup_keys, indices = _with_lookup_keys(*trigrams, shard_counts)
        entries = align_replies(
            self.model.shards(ids, shard_counts, *lookup_keys)[0], replies, 4
        )
        trigram, context, bigram, word = (
            column[key_indices] - 1 for column, key_indices in zip(entries, indices)
        )
        unigram = probabilities_to_costs(
            unigram_probabilities(quantise_word_counts(word_counts), self.mass)
        )[trigrams[2]]
        lower_order_costs = np.where(bigram < 0, np.maximum(word, 0) + unigram, bigram)
        costs = np.where(
            trigram < 0, np.maximum(context, 0) + lower_order_costs, trigram
        )
        return tokens.scores(block, word_counts, groups.spread(costs))
