"""Test suffix sorting and repeated span removal against brute-force implementations."""

import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.llm import queries, repeated_spans
from spinney.llm.repeated_spans import remove_repeated_spans
from spinney.llm.suffix_array import sort_suffixes
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_near_duplicate,
    generate_text,
    read_column,
)


def brute_force_span_dedup(texts, length):
    """Yield the byte count, removed spans and retained bytes of each text. Texts must be in corpus order."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\x01+", removed_mask)]
        yield len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def plain(row):
    return row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff", b"a" * 11, b"ba" * 6])),
    st.integers(1, 20),
    st.randoms(),
)
def test_sort_suffixes_returns_sorted_order_and_lcp_lengths(fragments, depth, rng):
    text = b"".join(fragments)
    starts = [start for start in range(len(text) - depth + 1) if rng.random() < 0.8]
    order, lcp_lengths = sort_suffixes(
        np.frombuffer(text, np.uint8), np.array(starts, np.int64), depth
    )
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == starts and prefixes == sorted(prefixes)
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


def corpus():
    passage = generate_text("passage", 40)
    base = generate_text("base", 300)
    digits = "".join(map(str, range(100, 150)))
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 20)} {passage} {generate_text(-seed, seed % 9)}"
            for seed in range(1, 60)
        ),
        *(make_near_duplicate(base, seed, seed % 4) for seed in range(12)),
        *(
            f"{delimiter}{digits[:size]}{delimiter}"
            for delimiter, size in zip("\x01\x02\x03\x04", (101, 99, 100, 101))
        ),
        digits[:60],
        digits[60:120],
        generate_text("long", 30_000) + generate_text("long", 50),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("length", [100, 17])
def test_span_removal_matches_brute_force(spark, length):
    texts = corpus()
    rows = collect_by_id(
        remove_repeated_spans(
            documents(spark, list(enumerate(texts, -30))[::-1]), length
        )
    )
    assert [plain(rows[doc_id]) for doc_id in sorted(rows)] == list(
        brute_force_span_dedup(texts, length)
    )


def test_skewed_anchors_multi_hop_exchange_and_compaction_do_not_change_results(
    spark, many_blocks, monkeypatch
):
    monkeypatch.setattr(repeated_spans, "CROWDED_ANCHOR", 3)
    monkeypatch.setattr(repeated_spans, "_FOLD_EVERY", 10)
    texts = corpus()
    rows = collect_by_id(remove_repeated_spans(documents(spark, enumerate(texts))))
    assert [plain(rows[doc_id]) for doc_id in sorted(rows)] == list(
        brute_force_span_dedup(texts, 100)
    )


def test_duplicate_rows_keep_one_copy_of_text_and_null_ids_sort_last(spark):
    text = generate_text(1, 50)
    rows = remove_repeated_spans(
        documents(spark, [(None, text), (5, text), (5, text)])
    ).collect()
    assert sorted((row.doc_id or 0, bytes(row.kept)) for row in rows) == [
        (0, b""),
        (5, b""),
        (5, text.encode()),
    ]


def test_query_hashes_retained_bytes(spark, small_tables):
    texts = dict(sorted(read_column(small_tables, "documents", "text").items()))
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in zip(
            texts, brute_force_span_dedup(texts.values(), 100)
        )
    ]
    assert (
        sorted(queries.repeated_span_removal(spark, small_tables).collect()) == expected
    )
