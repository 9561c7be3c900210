"""Test MinHash near-duplicate detection against brute-force pairwise comparison."""

from itertools import combinations

import pytest

from spinney.llm import minhash, queries
from spinney.llm.minhash import (
    drop_near_duplicates,
    match_threshold,
    find_near_duplicates,
)
from spinney.llm.queries_sql import MINHASH_NEAR_DUPLICATES
from spinney.runtime import checkpoint
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    lowered,
    generate_text,
    run_sql,
    find_connected_components,
    split_words,
    write_tables,
)


def brute_force_dedup(texts, n_words):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(lowered(text))
        shingles[doc_id] = {
            tuple(words[i : i + n_words])
            for i in range(max(len(words) - n_words, 0) + bool(words))
        }
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    )


def corpus():
    """Build a corpus with duplicates, a cluster spanning the threshold, a chain, shared passages and threshold ties."""
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_near_duplicate(base, seed, seed % 7) for seed in range(140)),
        *(f"{passage} {generate_text(seed, 2 + seed)}" for seed in range(40)),
        *(" ".join(numbered_words[start : start + 100]) for start in range(0, 300, 9)),
        *(" ".join(f"t{i}" for i in range(size)) for size in (103, 83)),
        *(" ".join(f"u{i}" for i in range(size)) for size in (103, 82)),
        base.upper(),
        generate_text("long", 20_000),
        generate_text("long", 20_000) + " " + generate_text("tail", 3_000),
        generate_text("long", 20_000) + " " + generate_text("other tail", 9_000),
    ]
    return {(i * 7919) % 1009 - 500: text for i, text in enumerate(texts)}


@pytest.mark.parametrize("n_words", [4, 5])
def test_components_match_brute_force(spark, n_words):
    texts = corpus()
    assert sorted(
        find_near_duplicates(documents(spark, texts.items()), n_words).collect()
    ) == brute_force_dedup(texts, n_words)


def test_small_chunks_and_shuffle_joins_do_not_change_results(
    spark, monkeypatch, no_broadcasts
):
    for name in ("SEED_PIECE", "LIST_PIECE", "CELL_DOCUMENTS"):
        monkeypatch.setattr(minhash, name, 9)
    texts = corpus()
    assert sorted(
        find_near_duplicates(documents(spark, texts.items()), 4).collect()
    ) == brute_force_dedup(texts, 4)


def test_star_shaped_cluster_avoids_pairwise_expansion(spark, monkeypatch):
    checkpoints = []
    original = generate_text("original", 150)
    monkeypatch.setattr(
        minhash,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    near_duplicates = [
        (seed, make_near_duplicate(original, seed, 3)) for seed in range(3000)
    ]
    components_df = find_near_duplicates(
        documents(spark, [*near_duplicates, (5000, original)]), 4
    )
    assert components_df.groupBy("component_id").count().collect() == [(0, 3001)]
    assert max(df.count() for df in checkpoints) < 4 * len(near_duplicates)


def test_dedup_keeps_one_row_per_component_and_preserves_schema(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text),
        (3, text),
        (9, make_near_duplicate(text, 0, 1)),
        (None, text),
        (4, other_text),
        (5, None),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 3, 4, 5, 6]


def test_match_threshold_increases_with_similarity():
    assert [match_threshold(similarity, 1e-6) for similarity in (0.01, 0.8, 1.0)] == [
        1,
        79,
        128,
    ]


def test_query_matches_reference_sql(spark, medium_tables, tmp_path):
    for data_dir in (medium_tables, write_tables(tmp_path, documents=corpus().items())):
        expected = run_sql(MINHASH_NEAR_DUPLICATES, data_dir)
        assert_same_rows(
            queries.minhash_near_duplicates(spark, data_dir).toArrow(), expected
        )
        assert not all(expected["kept"].to_pylist())
