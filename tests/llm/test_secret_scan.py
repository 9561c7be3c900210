"""Tests for password guess costs and secret scanning. All credentials are synthetic."""

import hashlib
import math
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.llm import queries
from spinney.llm.guess_cost import (
    find_min_cost_segmentation,
    find_pattern_matches,
    build_word_ranks,
)
from spinney.llm.secret_scan import find_secrets, get_frequent_words, redact_secrets
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_column,
    write_tables,
)

RANKS = build_word_ranks(["summer", "dragon"])
PASSWORD_FRAGMENTS = [
    "pass",
    "w0rd",
    "Dragon",
    "1987",
    "12.05.",
    "qwer",
    "abc",
    "zz",
    "x",
    "7",
    "#",
]

SECRET_CASES = {
    "é🙂 TOKEN = 'deadbeef0123456789ab' and": [
        ("assign", "deadbeef0123456789ab"),
        ("hex", "deadbeef0123456789ab"),
    ],
    '{"Api_Key": "your_api_key_here"}': [("assign", "your_api_key_here")],
    "AKIAMADEUP00000000 AKIAMADEUP0000000": [("access", "AKIAMADEUP00000000")],
    "x0123456789abcdeg 00123456789abcde": [("hex", "00123456789abcde")],
    "pwd: k8#Qz!v2Lw, next": [("guess", "k8#Qz!v2Lw")],
    "passphrase => 'vq8 zr3 kw9 jx2'": [("guess", "vq8 zr3 kw9 jx2")],
    "db://user:Vq8zR3kw9j@host Authorization: Bearer x7Kq.9Zp2w": [
        ("guess", "Vq8zR3kw9j"),
        ("guess", "x7Kq.9Zp2w"),
    ],
    "run --db-password k8#Qz!v2Lw --token 'vq8 zr3 kw9'": [
        ("guess", "k8#Qz!v2Lw"),
        ("guess", "vq8 zr3 kw9"),
    ],
    "<dbPassword>k8#Qz!v2Lw</dbPassword><password>changeme</password>": [
        ("guess", "k8#Qz!v2Lw")
    ],
    "-----BEGIN PRIVATE KEY-----\nTWFkZVVw\nS2V5==\n-----END PRIVATE KEY-----": [
        ("guess", "TWFkZVVw\nS2V5==")
    ],
    "run --password $DB_PW_FILE --token --verbosity-x9 <password> is unclosed k8#Qz!v2Lw": [],
    "token=token = abcdefghijklmn": [],
    "password: changeme pwd=qwertyuiop123 pwd = xxxxxxxxxxxxxxxx secret: 2019-04-01": [],
    "paſſword=abcdefghijklmn the token is mentioned": [],
}


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("P@ssw0rd", ["word"]),
        ("Summer12.05.1987", ["word", "date"]),
        ("k7k7k7k7k7asdfghjk", ["repeat", "walk"]),
        ("mnopqrstx#9dragon", ["walk", "brute force", "word"]),
        ("", []),
    ],
)
def test_segments_value_into_expected_patterns(value, patterns):
    _, segments = find_min_cost_segmentation(value, RANKS)
    assert [segment.pattern for segment in segments] == patterns
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@settings(deadline=None)
@given(st.lists(st.sampled_from(PASSWORD_FRAGMENTS), max_size=8).map("".join))
def test_segmentation_has_minimum_cost(value):
    matches = list(find_pattern_matches(value, RANKS))

    @cache
    def min_cost_from(start):
        candidates = [(end, end - start) for end in range(start + 1, len(value) + 1)]
        candidates += [
            (match.end, match.cost) for match in matches if match.start == start
        ]
        return min(
            (cost + math.log10(2) + min_cost_from(end) for end, cost in candidates),
            default=0,
        )

    assert find_min_cost_segmentation(value, RANKS)[0] == pytest.approx(
        min_cost_from(0)
    )


def test_detects_known_formats_and_strong_passwords_but_not_weak_ones(spark):
    blob = generate_text(0, 4000).replace(" ", "!").replace(",", "!") + "x"
    cases = [
        *SECRET_CASES.items(),
        (f"{generate_text(1, 50_000)} pwd={blob}", [("guess", blob)]),
    ]
    cases += [
        (text, [("hex", text)] if text == "a" * 700 else []) for text in EDGE_CASE_TEXTS
    ]
    rows = [(i % 7 or None, text) for i, (text, _) in enumerate(cases * 2)]
    results = find_secrets(documents(spark, rows).coalesce(1)).collect()
    for (text, expected), row in zip(cases * 2, results, strict=True):
        assert [
            (kind, text[start:end]) for kind, start, end, _ in row.secrets
        ] == expected


def test_frequent_corpus_words_are_not_flagged_as_secrets(spark):
    docs = documents(
        spark,
        enumerate(
            ["Verlorenes und verlorenes und ab 12345", "token: verlorenes", None]
        ),
    )
    assert get_frequent_words(docs) == ["verlorenes", "und"]
    assert find_secrets(docs).where("size(secrets) > 0").count() == 1
    assert (
        find_secrets(docs, get_frequent_words(docs)).where("size(secrets) > 0").count()
        == 0
    )


def test_redaction_removes_only_secrets(spark):
    docs = documents(spark, enumerate([None, "", "plain", *SECRET_CASES]))
    redacted = redact_secrets(docs)
    assert redacted.drop("text").collect() == docs.drop("text").collect()
    assert [row.text for row in redacted.take(4)] == [
        None,
        "",
        "plain",
        "é🙂 TOKEN = '[SECRET]' and",
    ]
    assert find_secrets(redacted).where("size(secrets) > 0").isEmpty()


def test_secret_spans_counts_and_hashes_fixed_pattern_matches(
    spark, medium_tables, tmp_path
):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    texts = [
        *read_column(medium_tables, "documents", "text").values(),
        *SECRET_CASES,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_id(
        queries.secret_spans(spark, write_tables(tmp_path, documents=enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        spans = [span for *_, span in matches]
        counts = [sum(r == rank for _, r, _ in matches) for rank in range(3)]
        assert rows[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in rows[doc_id].spans.split(",")
            if span and not span.startswith("guess")
        ] == spans


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    folder = write_tables(
        tmp_path, documents=enumerate(["é🙂 TOKEN = 'deadbeef0123456789ab' and"])
    )
    (row,) = queries.secret_spans(spark, folder).collect()
    assert row.spans == "assign:3:32,hex:12:32"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
