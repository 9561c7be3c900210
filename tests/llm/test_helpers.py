"""Test grouping, word splitting, column serialization, global key counts and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.llm.arrays import Groups, merge_spans
from spinney.llm.blocks import Blocks
from spinney.llm.components import connected_components
from spinney.llm.exchange import MESSAGE_SCHEMA, GlobalKeyCounter, pack, unpack
from spinney.llm.texts import Texts
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    lowered,
    generate_text,
    find_connected_components,
    split_words,
)

INTEGERS = st.sampled_from([0, 1, 2, -1, 2**40, 2**62, -(2**63)])


@settings(deadline=None)
@given(st.lists(st.tuples(INTEGERS, INTEGERS, INTEGERS)))
def test_groups_match_sorted_distinct_rows(rows):
    groups = Groups.by(*np.array(rows, np.int64).reshape(-1, 3).T)
    distinct = sorted(set(rows))
    assert [rows[i] for i in groups.examples] == distinct
    assert groups.numbers().tolist() == list(map(distinct.index, rows))


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(
        np.array([20, 0, 5, 1, 11]), np.array([21, 5, 10, 2, 12])
    )
    assert list(zip(starts, ends)) == [(0, 10), (11, 12), (20, 21)]


def test_word_hashes_are_equal_iff_words_are_equal():
    texts = [
        *EDGE_CASE_TEXTS,
        "a a\x00 a\x00\x00",
        " ".join("x" * size + suffix for size in range(300) for suffix in "ab"),
    ]
    hashes, offsets = (
        Texts.of(pa.array(["skipped", *texts])[1:]).lowered().word_hashes()
    )
    expected = [split_words(lowered(text)) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    words = sum(expected, [])
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_pack_unpack_round_trip_preserves_columns():
    columns = [
        np.array([-5, 2**62, 0]),
        np.zeros(3, np.int32),
        np.arange(3, dtype="u2"),
        np.eye(3, dtype="u1"),
    ]
    for actual, expected in zip(unpack(pack(columns)), columns, strict=True):
        assert actual.dtype == expected.dtype and np.array_equal(actual, expected)


def test_multi_hop_exchange_returns_global_counts_to_every_block(spark, many_blocks):
    texts = [generate_text(seed, 150) for seed in range(200)]
    blocks = Blocks(documents(spark, enumerate(texts)))
    key_counter = GlobalKeyCounter(blocks.route)
    assert blocks.count > blocks.route.fan_out

    def request_counts(block):
        keys, counts = np.unique(block.texts.word_hashes()[0], return_counts=True)
        return key_counter.ask(block.number, [keys], counts)

    def read_counts(block, responses):
        hashes, offsets = block.texts.word_hashes()
        keys, key_indices = np.unique(hashes, return_inverse=True)
        counts = pa.ListArray.from_arrays(
            offsets, key_counter.read([keys], responses)[0][key_indices]
        )
        return pa.table({"doc_id": block.rows["doc_id"], "counts": counts})

    counts_df = blocks.visit(
        read_counts,
        "doc_id bigint, counts array<bigint>",
        key_counter.answers(blocks.visit(request_counts, MESSAGE_SCHEMA)),
    )
    totals = Counter(" ".join(texts).split())
    assert dict(counts_df.collect()) == {
        doc_id: [totals[word] for word in text.split()]
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("route", ["spark", "large_graphs"])
def test_connected_components_of_chain_star_and_random_graphs(spark, request, route):
    request.getfixturevalue(route)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(-20, 80)] + [
        (500, node) for node in range(200, 300)
    ]
    edges += [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(60)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (7000, 7000), (7001, None)], "a bigint, b bigint"
    )
    assert dict(connected_components(edges_df).collect()) == find_connected_components(
        set(sum(edges, ())), edges
    )
