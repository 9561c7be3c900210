"""Test the quality classifier and quality rules using held-out accuracy and reference text statistics."""

import zlib
from collections import Counter

import numpy as np
import pytest

from spinney.llm import linear, queries
from spinney.llm.linear import Ftrl, LinearModel, sample_labelled_docs
from spinney.llm.quality_classifier import (
    drop_low_quality,
    fit_classifier,
    score_quality,
)
from spinney.llm.quality_rules import apply_rules, fit_rule_model
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_corrupted_text,
    generate_text,
    read_column,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_corpus(ids):
    """Return document rows and label rows, with corrupted text and label 0 for IDs divisible by three."""
    return [
        (i, generate_text(i, 60) if i % 3 else generate_corrupted_text(i, 60))
        for i in ids
    ], [(i, int(i % 3 > 0)) for i in ids]


def plain_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_ftrl_update_matches_published_formula_and_l1_zeroes_small_weights():
    learner = Ftrl(alpha=1, beta=1, l1=0.1, l2=1, epochs=1, min_updates=1)
    weights = learner.fit([(np.array([3, 4]), np.array([1.0, 0.1]), 1)])
    assert (
        weights[3] == pytest.approx((0.5 - 0.1) / ((1 + 0.5) / 1 + 1))
        and np.count_nonzero(weights) == 1
    )


def test_sample_is_bounded_and_excludes_invalid_labels(spark):
    docs_df = documents(spark, [(doc_id, None) for doc_id in range(50)])
    labels_df = documents(
        spark,
        [(0, None), (1, 2), (None, 1), (99, 1), (2, 0), (2, 1), (3, 1), (3, 1)],
        LABELS_SCHEMA,
    )
    assert sorted(sample_labelled_docs(docs_df, labels_df, 10).collect()) == [
        (2, "", 0),
        (3, "", 1),
    ]
    assert (
        sample_labelled_docs(
            docs_df, docs_df.selectExpr("doc_id", "1 AS quality"), 10
        ).count()
        == 10
    )


def test_averaged_model_is_partition_invariant_and_classifies_unseen_text(
    spark, monkeypatch
):
    monkeypatch.setattr(linear, "LEARNER_BYTES", 50_000)
    texts, labels = generate_corpus(range(300))
    docs_df = documents(spark, texts)
    labels = documents(spark, labels, LABELS_SCHEMA)
    model = fit_classifier(docs_df, labels)
    assert np.array_equal(
        fit_classifier(docs_df.repartition(3), labels).weights, model.weights
    )

    unseen = [
        *generate_corpus(range(1000, 1090))[0],
        (2, generate_text(0, 50_000)),
        (2, generate_text(0, 50_000)),
        (3, generate_corrupted_text(0, 50_000)),
    ]
    filtered_df = drop_low_quality(documents(spark, unseen), model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes and [
        row.doc_id for row in filtered_df.collect()
    ] == [doc_id for doc_id, _ in unseen if doc_id % 3]
    scores = [
        row.score
        for row in score_quality(
            documents(spark, [(None, text) for text in EDGE_CASE_TEXTS]), model
        ).collect()
    ]
    assert (
        len(scores) == len(EDGE_CASE_TEXTS)
        and all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1] == scores[2]
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    labels_df = documents(spark, [], LABELS_SCHEMA)
    assert {
        row.score
        for row in score_quality(docs_df, fit_classifier(docs_df, labels_df)).collect()
    } == {0.5}
    assert {
        row.probability
        for row in apply_rules(docs_df, fit_rule_model(docs_df, labels_df)).collect()
    } == {0.5}


def test_calibration_maps_overconfident_scores_to_observed_rates(spark):
    texts, labels = generate_corpus(range(120))
    model = fit_rule_model(
        documents(spark, texts), documents(spark, labels, LABELS_SCHEMA)
    )
    noisy_rows = [
        (i, texts[i % 2][1], int(i % 20 < (18 if i % 2 else 6))) for i in range(2000)
    ]
    calibration_df = documents(
        spark, noisy_rows, "doc_id bigint, text string, label int"
    )
    calibrated_model = LinearModel(model.features, 3 * model.weights).calibrated(
        calibration_df
    )
    scores = score_quality(documents(spark, texts[:2]), calibrated_model).collect()
    assert [row.score for row in scores] == pytest.approx([0.3, 0.9], abs=0.02)


def test_rule_statistics_and_flags_on_edge_cases_and_threshold_boundaries(spark):
    texts, labels = generate_corpus(range(300))
    model = fit_rule_model(
        documents(spark, texts), documents(spark, labels, LABELS_SCHEMA)
    )
    repeated_phrase = " ".join("abcdefghi")
    filler_words = [f"w{i}" for i in range(42)]
    boundary_texts = [
        " ".join([repeated_phrase, *filler_words[:count], repeated_phrase])
        for count in (41, 42)
    ] + [generate_text(0, 19), generate_text(0, 20)]
    cases = [
        generate_text(500, 80),
        generate_corrupted_text(500, 80),
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        "ab " * 9,
        "ab " * 9,
        "<é> #*$%&|",
        generate_text(1, 50_000),
    ]
    rows = apply_rules(
        documents(spark, [(i % 5 or None, text) for i, text in enumerate(cases)]), model
    ).collect()
    assert [(*row[1:6], row.base_failed) for row in rows] == list(
        map(plain_statistics, cases)
    )
    assert [row.base_failed for row in rows[:6]] == [
        False,
        False,
        True,
        False,
        True,
        False,
    ]
    assert [row.kept for row in rows[:2]] == [True, False] and not any(
        row.kept and row.base_failed for row in rows
    )


def test_classifier_query_predicts_held_out_labels(spark, medium_tables):
    rows = collect_by_id(queries.quality_scores(spark, medium_tables))
    labels = read_column(medium_tables, "labels", "quality")
    assert rows.keys() == read_column(medium_tables, "documents", "text").keys()
    for doc_id, held_out, score, predicted in rows.values():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and predicted == (score >= 0.3)
    for label in (0, 1):
        is_correct = [
            rows[i].predicted == label
            for i in labels
            if labels[i] == label and rows[i].held_out
        ]
        assert np.mean(is_correct) >= 0.9


def test_rules_query_matches_reference_statistics_and_keeps_clean_documents(
    spark, medium_tables
):
    rows = collect_by_id(queries.quality_verdicts(spark, medium_tables))
    texts = read_column(medium_tables, "documents", "text")
    labels = read_column(medium_tables, "labels", "quality")
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == {
        doc_id: plain_statistics(text) for doc_id, text in texts.items()
    }
    assert (
        np.mean(
            [
                rows[doc_id].kept == labels[doc_id]
                for doc_id in labels
                if not rows[doc_id].base_failed
            ]
        )
        >= 0.97
    )
