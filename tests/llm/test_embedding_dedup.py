"""Test HNSW search and embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from spinney.llm import queries
from spinney.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    schedule_ring_rounds,
)
from spinney.llm.hnsw import Graph
from tests.llm.made_up import documents, read_column, find_connected_components

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(ids, vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    components = find_connected_components(
        ids, ((ids[i], ids[j]) for i, j in zip(*np.nonzero(adjacency)))
    )
    return sorted(
        (vec_id, degree - 1, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(1))
    )


def results(df):
    return [row[:4] for row in df.orderBy("vec_id").collect()]


def test_wider_beam_achieves_high_recall():
    rng = np.random.default_rng(0)
    vectors, query_vectors = (
        l2_normalize(rng.standard_normal((count, 24))).astype(np.float32)
        for count in (4000, 300)
    )
    graph = Graph.build(vectors)
    nearest = (query_vectors @ vectors.T).argmax(axis=1)
    assert [len(layer) for layer in graph.layers] == [4000, 250, 15, 1]
    narrow_hits, wide_hits = (
        len(set(zip(*graph.search(query_vectors, beam, -1))) & set(enumerate(nearest)))
        for beam in (2, 64)
    )
    assert narrow_hits < wide_hits and wide_hits >= 0.95 * len(query_vectors)


@pytest.mark.parametrize("n_shards", [4, 5, 6, 9, 64])
def test_ring_rounds_bound_replication_and_have_symmetric_offsets(n_shards):
    rounds = schedule_ring_rounds(n_shards, 2)
    assert sorted(offset for offsets in rounds for offset in offsets) == list(
        range(n_shards)
    )
    assert all(
        len(offsets) <= 4 and {-offset % n_shards for offset in offsets} == set(offsets)
        for offsets in rounds
    )


@pytest.mark.parametrize("shard_values", [1 << 22, 50_000, 32_000])
def test_degrees_and_components_match_brute_force(spark, shard_values):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((2500, 48))
    near_threshold = base[:400] + rng.uniform(
        0.1, 0.45, (400, 1)
    ) * rng.standard_normal((400, 48))
    dense_cluster = base[500] + 0.21 * rng.standard_normal((900, 48))
    chain = [
        math.cos(step / 4) * base[600] + math.sin(step / 4) * base[601]
        for step in range(1, 6)
    ]
    vectors = np.vstack(
        [base, near_threshold, dense_cluster, chain, [base[1]] * 300, 3 * base[2:5]]
    )
    ids = (rng.permutation(len(vectors)) - 100).tolist()
    result_df = find_near_duplicate_vectors(
        documents(spark, zip(ids, vectors), EMBEDDINGS_SCHEMA),
        shard_values=shard_values,
    ).cache()
    assert results(result_df) == brute_force_dedup(ids, vectors)
    assert result_df.selectExpr("min(audited_recall)").first()[0] >= 0.99


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        *[(23, [2.0])] * 2,
        (24, [-2.0]),
    ]
    rows = results(
        find_near_duplicate_vectors(
            documents(
                spark,
                [*enumerate(invalid_vectors), *valid_rows, (None, [2.0])],
                EMBEDDINGS_SCHEMA,
            )
        )
    )
    assert rows[: len(invalid_vectors) + 1] == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
    ]
    assert rows[len(invalid_vectors) + 1 :] == [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (23, 1, 23, True),
        (24, 0, 24, True),
    ]


def test_query_matches_brute_force(spark, medium_tables):
    vectors = read_column(medium_tables, "embeddings", "embedding")
    expected = brute_force_dedup(list(vectors), np.array(list(vectors.values())))
    assert results(queries.embedding_near_duplicates(spark, medium_tables)) == expected
