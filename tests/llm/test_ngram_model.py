"""Test Elias-Fano sequences, trie levels and the trigram model against pure-Python reference implementations."""

import bisect
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from spinney.llm import ngram_model, queries
from spinney.llm.elias_fano import EliasFano, TrieLevel, copy_to_mmap
from spinney.llm.ngram_model import score_documents
from spinney.llm.ngram_trie import COST_SCALE
from spinney.llm.stored_ngram_model import save_model, score_with_model
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lowered,
    generate_text,
    read_column,
    split_words,
)

START, END = ("start",), ("end",)
NUMBERS = st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**50)


def trigrams(text):
    tokens = [START, START, *split_words(lowered(text)), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramModel:
    """Dictionary-based reference implementation of the trigram model, without quantization."""

    def __init__(self, texts):
        train_trigrams = [trigram for text in texts for trigram in trigrams(text)]
        self.counts = Counter(
            trigram[start:] for trigram in train_trigrams for start in range(3)
        )
        self.contexts = Counter(
            trigram[start:2] for trigram in train_trigrams for start in range(2)
        )
        self.words = {trigram[2] for trigram in train_trigrams}
        self.n_tokens = len(train_trigrams)

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.n_tokens + len(self.words) + 1)
        context_count = self.contexts[ngram[:-1]]
        weight = 4 * max(context_count, 1) ** 0.8
        return (self.counts[ngram] + weight * self.probability(ngram[1:])) / (
            context_count + weight
        )

    def score(self, text, order):
        return sum(
            math.log10(self.probability(trigram[-order:])) for trigram in trigrams(text)
        )


def assert_score_matches_reference(row, text, model):
    _, _, n_tokens, n_known, train_tokens, unigram_score, score = row
    assert (n_tokens, train_tokens) == (len(trigrams(text)), model.n_tokens)
    assert n_known == sum(trigram[2] in model.words for trigram in trigrams(text))
    assert unigram_score == pytest.approx(model.score(text, 1), rel=1e-11, abs=1e-11)
    assert score == pytest.approx(
        model.score(text, 3), abs=0.06 + 1.5 * n_tokens / COST_SCALE
    )


@settings(deadline=None)
@given(st.lists(NUMBERS, min_size=1, max_size=200).map(sorted), st.lists(NUMBERS))
def test_elias_fano_supports_random_access_and_successor_lookup(values, extra_targets):
    sequence = EliasFano(copy_to_mmap(EliasFano.encode(np.array(values))))
    targets = values + extra_targets
    assert sequence[np.arange(len(values))].tolist() == values
    indices, is_match = sequence.successors(np.array(targets))
    assert indices.tolist() == [
        bisect.bisect_left(values, target) for target in targets
    ]
    assert is_match.tolist() == [target in values for target in targets]


def test_elias_fano_space_overhead_is_bounded():
    values = np.random.default_rng(0).integers(0, 64, 100_000).cumsum()
    assert 8 * sum(part.nbytes for part in EliasFano.encode(values)) < (5 + 6) * len(
        values
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 5), st.integers(0, 9)), st.integers(0, 999)
    )
)
def test_trie_level_lookup_matches_stored_children(children):
    columns = (
        np.array([(*key, value) for key, value in sorted(children.items())], np.int64)
        .reshape(-1, 3)
        .T
    )
    level = TrieLevel(copy_to_mmap(TrieLevel.encode(6, *columns)))
    lookup_keys = [(parent, word) for parent in range(-1, 6) for word in range(25)]
    nodes = level.children(*np.array(lookup_keys).T)
    assert {
        key: value
        for key, node, value in zip(lookup_keys, nodes, level.values(nodes))
        if node >= 0
    } == children


def test_reference_probabilities_sum_to_one():
    model = ReferenceNgramModel([generate_text(seed, 80) for seed in range(5)])
    for context in [(START, START), ("ba", "ko"), ("unseen", "ba"), ("ba", "unseen")]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_scores_match_reference_regardless_of_sharding(spark, request, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *(generate_text(seed % 70, 120) for seed in range(90)),
        generate_text("long", 20_000),
        "start end",
    ]
    docs_df = documents(spark, enumerate(texts))
    is_train = expr("nullif(doc_id % 3, 0) > 0")
    rows = collect_by_id(score_documents(docs_df, is_train))
    model = ReferenceNgramModel(text for i, text in enumerate(texts) if i % 3)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].trained == bool(doc_id % 3)
        assert_score_matches_reference(rows[doc_id], text, model)

    request.getfixturevalue("many_blocks")
    monkeypatch.setattr(ngram_model, "WORD_SHARE", 40)
    assert collect_by_id(score_documents(docs_df, is_train)) == rows


@pytest.mark.parametrize("n_trained", [0, 1, 150])
def test_saved_model_scores_match_freshly_trained_model(
    spark, many_blocks, monkeypatch, tmp_path, n_trained
):
    monkeypatch.setattr(ngram_model, "WORD_SHARE", 40)
    docs_df = documents(
        spark,
        enumerate(
            [*(generate_text(seed % 160, 120) for seed in range(170)), *EDGE_CASE_TEXTS]
        ),
    )
    is_train = col("doc_id") < n_trained
    path = str(tmp_path / "model")
    save_model(docs_df.where(is_train), path)
    expected_df = (
        score_documents(docs_df, is_train).where("NOT trained").drop("trained")
    )
    assert collect_by_id(
        score_with_model(docs_df.where(~is_train), path)
    ) == collect_by_id(expected_df)
    assert (
        score_with_model(docs_df.where("doc_id = 170"), path).collect()
        == expected_df.where("doc_id = 170").collect()
    )


def test_duplicate_rows_count_twice_and_untrained_model_scores_zero(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (None, "b c")])
    rows = score_documents(docs_df, lit(True)).collect()
    model = ReferenceNgramModel(["a b", "a b", "b c"])
    assert len(rows) == 3
    for row in rows:
        assert_score_matches_reference(row, "a b" if row.doc_id else "b c", model)
    assert {row[2:] for row in score_documents(docs_df, lit(False)).collect()} == {
        (3, 0, 0, 0.0, 0.0)
    }


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, medium_tables):
    texts = read_column(medium_tables, "documents", "text")
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    rows = collect_by_id(queries.ngram_scores(spark, medium_tables))
    assert (
        rows.keys() == texts.keys()
        and {doc_id for doc_id in rows if rows[doc_id].held_out} == held_out
    )
    model = ReferenceNgramModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    for doc_id in held_out:
        assert_score_matches_reference(rows[doc_id], texts[doc_id], model)
    assert sum(
        rows[doc_id].score > rows[doc_id].base_score for doc_id in held_out
    ) > 0.7 * len(held_out)
