"""Test each corpus pipeline stage, and run every query on empty and edge-case tables."""

from collections import Counter

import pytest

import corpus_pipeline
from spinney.llm.__main__ import main
from spinney.llm.queries import QUERIES, ngram_scores, repeated_span_removal
from spinney.llm.tables import read_table
from spinney.runtime import checkpoint, session_settings
from tests.compare import get_shuffle_write_bytes
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    generate_corrupted_text,
    generate_text,
    write_tables,
)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_row_count_is_preserved_with_nulls(spark, tmp_path, query):
    null_rows = [(1,), (1,), (None,)]
    assert (
        len(
            query(
                spark,
                write_tables(
                    tmp_path,
                    documents=null_rows,
                    embeddings=null_rows,
                    labels=null_rows,
                ),
            ).collect()
        )
        == 3
    )


@pytest.mark.parametrize(
    "query", [ngram_scores, repeated_span_removal], ids=lambda query: query.__name__
)
def test_recomputation_after_partial_shuffle_loss_is_deterministic(
    spark, small_tables, query
):
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = jvm_context.env().mapOutputTracker()
    result_df = query(spark, small_tables)
    first_shuffle_id = jvm_context.newShuffleId()
    expected = sorted(result_df.collect())
    shuffle_ids = list(
        filter(
            tracker.containsShuffle, range(first_shuffle_id, jvm_context.newShuffleId())
        )
    )
    for retained_id in shuffle_ids[1:-1:2]:
        for lost_id in set(shuffle_ids) - {retained_id}:
            tracker.unregisterAllMapAndMergeOutput(lost_id)
        bytes_before = get_shuffle_write_bytes(spark)
        assert (
            sorted(result_df.collect()) == expected
            and get_shuffle_write_bytes(spark) > bytes_before
        )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {
        i: generate_text(i, 150) if i % 4 else generate_corrupted_text(i // 4, 150)
        for i in range(160)
    }
    labels = [(i, int(i % 4 > 0)) for i in range(100)]
    clean_ids = {i for i in texts if i % 4}
    # The credential is a dummy test value.
    texts |= {
        201: texts[1],
        202: make_near_duplicate(texts[2], 0, 1),
        3: texts[3] + " pwd: k8#Qz!v2Lw",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [
        (i, text, None, [None, "a", "b"][i % 3], text and len(text) or 0)
        for i, text in texts.items()
    ]
    data_dir = write_tables(tmp_path, documents=[*rows, rows[5]], labels=labels)

    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduped, redacted, mixed, encoded = (df.collect() for df in stage_dfs)

    assert {row.doc_id for row in filtered if row.doc_id < 300} == clean_ids | {
        201,
        202,
    }
    assert sorted(row.doc_id for row in deduped if row.doc_id < 300) == sorted(
        clean_ids
    )
    (changed_row,) = (row for row in set(redacted) - set(deduped) if row.doc_id < 300)
    assert changed_row.text.endswith("pwd: [SECRET]") and changed_row.n_chars == len(
        changed_row.text
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in stage_rows)
        for stage_rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert [row.doc_id for row in encoded] == [row.doc_id for row in mixed]
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        end_to_end_df = corpus_pipeline.run(spark, data_dir).orderBy("order_key")
    assert end_to_end_df.select("doc_id", "ids").collect() == [
        (row.doc_id, row.ids) for row in encoded
    ]


def test_cli_writes_query_output(spark, small_tables, tmp_path):
    main(["license_statements", small_tables, str(tmp_path / "licenses")])
    output_df = spark.read.parquet(str(tmp_path / "licenses"))
    assert output_df.count() == read_table(spark, small_tables, "documents").count()
