"""Test scheduled source mixing against hand-calculated targets and numerical integration."""

from collections import Counter

import numpy as np
import pytest

from spinney.llm import queries
from spinney.llm.curriculum import assign_round_robin_weights, mix_documents, plan_mix
from tests.llm.made_up import documents, read_column, split_words, write_tables

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double, schedule array<double>"


def compute_expected_targets(sizes, weights, total):
    """Allocate `total` by weight, capping each source at twice its size and recursively redistributing the excess."""
    shares = {
        source: total * weights[source] / sum(weights.values()) for source in weights
    }
    capped = {
        source: 2.0 * sizes[source]
        for source in weights
        if shares[source] > 2 * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | compute_expected_targets(
            sizes, uncapped_weights, total - sum(capped.values())
        )
        if capped
        else shares
    )


def test_targets_are_capped_and_excess_is_redistributed(spark, tmp_path):
    sources = ["B"] * 10 + ["a"] * 45 + ["é"] * 145 + [None] * 200
    rows = [(doc_id, "w " * 10, "en", source) for doc_id, source in enumerate(sources)]
    rows += [(1000, None, None, "a"), (1001, " ", "en", "B")]
    mixed = queries.curriculum_mix(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    expected = {
        "B": (100, 200.0),
        "a": (450, 900.0),
        "é": (1450, 900.0),
        None: (2000, 4000.0),
    }
    assert len(mixed) == len(rows) and all(
        row.taken in (0, row.size, 2 * row.size) for row in mixed
    )
    for source, (size, target) in expected.items():
        source_rows = [row for row in mixed if row.source == source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 5


def test_output_order_follows_source_schedules(spark, many_ranges, no_broadcasts):
    schedules = {
        "rising": [0.0, 1.0, 5.0],
        "level": [1.0, 1.0, 1.0],
        "early": [3.0, 0.0, 0.0],
    }
    rows = [
        (i, [*schedules, "unlisted"][i % 4], "w " * (1 + i % 7)) for i in range(2000)
    ]
    weights_df = spark.createDataFrame(
        [(source, 1.0, rates) for source, rates in schedules.items()], WEIGHTS_SCHEMA
    )
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    mixed_df = mix_documents(docs_df, weights_df, scale=1.2)
    mixed_rows = mixed_df.collect()
    assert mixed_df.dtypes == docs_df.dtypes and {
        row.source for row in mixed_rows
    } == set(schedules)
    assert set(Counter(row.doc_id for row in mixed_rows).values()) == {1, 2}

    sizes = np.array([len(row.text.split()) for row in mixed_rows])
    times = np.linspace(0, 2, 20_001)
    expected = {
        source: np.interp(times, [0, 1, 2], rates).cumsum()
        for source, rates in schedules.items()
    }
    expected = {
        source: curve / curve[-1] * 0.4 * sum(len(row[2].split()) for row in rows)
        for source, curve in expected.items()
    }
    for source, curve in expected.items():
        actual = (sizes * [row.source == source for row in mixed_rows]).cumsum()
        assert (
            np.abs(
                actual - np.interp(sizes.cumsum(), sum(expected.values()), curve)
            ).max()
            < 12
        )
    assert (
        mix_documents(docs_df.repartition(5), weights_df, scale=1.2).collect()
        == mixed_rows
    )


def test_plan_handles_duplicates_long_texts_and_nulls(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "w " * 200_000),
        (2, "empty", None),
    ]
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    weights_df = assign_round_robin_weights(docs_df, (1, [1, 1]))
    plan = (
        plan_mix(docs_df, weights_df, scale=10, max_passes=3)
        .select("doc_id", "size", "target", "taken")
        .collect()
    )
    assert Counter(map(tuple, plan)) == {
        (1, 2, 12, 6): 2,
        (None, 200_000, 600_000, 600_000): 1,
        (2, 0, 0, 0): 1,
    }
    assert Counter(
        row.doc_id for row in mix_documents(docs_df, weights_df, 10, 3).collect()
    ) == {1: 6, None: 3}


@pytest.mark.parametrize(
    "faulty", [[(-1.0, [1.0, 1.0])], [(1.0, [0.0, 0.0])], [(1.0, [1.0, 1.0])] * 2]
)
def test_rejects_invalid_weights(spark, faulty):
    weights_df = spark.createDataFrame([("a", *row) for row in faulty], WEIGHTS_SCHEMA)
    with pytest.raises(ValueError, match="schedule"):
        plan_mix(documents(spark, [(1, "a", "x")], DOCUMENTS_SCHEMA), weights_df)


def test_query_meets_targets_on_sample_data(spark, medium_tables):
    texts, sources = (
        read_column(medium_tables, "documents", name) for name in ("text", "source")
    )
    rows = queries.curriculum_mix(spark, medium_tables).collect()
    sizes = Counter()
    for doc_id, text in texts.items():
        sizes[sources[doc_id]] += len(split_words(text))
    targets = compute_expected_targets(
        sizes,
        {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))},
        1.5 * sizes.total(),
    )
    assert sorted(row[:4] for row in rows) == [
        (
            doc_id,
            len(split_words(text)),
            sizes[sources[doc_id]],
            pytest.approx(targets[sources[doc_id]]),
        )
        for doc_id, text in sorted(texts.items())
    ]
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
