"""Detect and redact secrets: known patterns, and hard-to-guess values in credential contexts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, desc

from spinney.functions.arrow import Columns, map_batches
from spinney.llm.guess_cost import find_min_cost_segmentation, build_word_ranks
from spinney.llm.texts import map_texts, iter_text_chunks, sanitized_text

REDACTED = "[SECRET]"

# Patterns that always count as secrets: (kind, regex whose last group is the secret, minimum length).
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]{14,})", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
_CREDENTIAL = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret)[_-]?key)"
# Contexts where any value counts as a credential unless it is easy to guess: assignments, command-line
# options, XML elements, request headers, URLs and private key bodies.
_CONTEXT_PATTERNS = (
    _CREDENTIAL
    + r"""["']?[ \t]*(?::=|=>|[:=])[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))""",
    rf"""--(?:[a-z]+-){{0,3}}{_CREDENTIAL} +(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'$<=:-][^\s"']*))""",
    rf"<[\w:.-]{{0,24}}{_CREDENTIAL}>([^<\n]+)</",
    r"(?i:authorization: *(?:bearer|basic)) +([A-Za-z0-9+/_.~=-]+)",
    r"://[^\s:/@]+:([^\s/@]+)@",
    r"PRIVATE KEY-----[ \t\r\n]+([A-Za-z0-9+/][A-Za-z0-9+/= \t\r\n]*[A-Za-z0-9+/=])[ \t\r\n]*-----END",
)
_COUNT_BYTES = 8 << 20


class Secret(NamedTuple):
    """A secret at code points ``[start, end)``; ``log10_guesses`` is null outside credential contexts."""

    kind: str
    start: int
    end: int
    log10_guesses: float | None


def get_frequent_words(docs: DataFrame, count: int = 30_000) -> list[str]:
    """Return the ``count`` most frequent words of 3 to 20 letters, used to score ordinary prose as easy to guess."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_text_chunks(batch["text"], _COUNT_BYTES)
        ):
            words, counts = pc.value_counts(
                pc.ascii_split_whitespace(pc.ascii_lower(texts)).flatten()
            ).flatten()
            is_alpha = pc.utf8_is_alpha(words)
            yield {"word": words.filter(is_alpha), "uses": counts.filter(is_alpha)}

    partial_counts = map_batches(
        docs.select(sanitized_text()), count_words, "word string, uses bigint"
    )
    totals = (
        partial_counts.where("length(word) BETWEEN 3 AND 20")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    # Aggregate into one array; collecting rows would merge each partition's top words on the driver.
    top_words = totals.orderBy(desc("uses"), "word").limit(count)
    return top_words.selectExpr(
        "sort_array(collect_list(struct(-uses, word))).word"
    ).first()[0]


def find_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    min_log10_guesses: float = 8.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the ``secrets`` in each ``text``, as `Secret` structs ordered by start offset.

    The kinds ``assign``, ``access`` and ``hex`` match fixed patterns, and ties are broken in that order.
    ``guess`` comes last and covers any other value in a credential context scoring at least ``min_log10_guesses``
    against the ranked dictionary ``words``. Null or empty text has no secrets, texts and values are never
    truncated, and every row is returned, including duplicates. Empty input produces empty output.

    An ``assign`` span covers only the value; with ``whole_matches`` it starts at the keyword, such as ``token``.
    """
    ddl = (
        "array<struct<kind: string, start: bigint, end: bigint, log10_guesses: double>>"
    )
    secrets = _scan(
        lambda text, findings: findings, ddl, words, min_log10_guesses, whole_matches
    )
    return docs.select("doc_id", coalesce(secrets, array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame, words: Sequence[str] = (), min_log10_guesses: float = 8.0
) -> DataFrame:
    """Replace the spans that `find_secrets` detects in ``text`` with `REDACTED`, leaving everything else unchanged."""
    return docs.withColumn(
        "text",
        coalesce(_scan(_redact_text, "string", words, min_log10_guesses), "text"),
    )


def _scan(
    result_fn: Callable[[str, list[Secret]], object],
    ddl: str,
    words: Sequence[str],
    min_log10_guesses: float,
    whole_matches: bool = False,
) -> Column:
    """Apply ``result_fn`` to texts with secrets and return null for the rest. A one-pass regex prefilter skips most texts."""
    ranks = build_word_ranks(words)
    prefilter = "|".join(
        [*(pattern for _, pattern, _ in _SECRET_PATTERNS), *_CONTEXT_PATTERNS]
    )

    def scan_chunk(texts: pa.Array) -> list:
        results = [None] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            text = texts[row].as_py()
            if findings := _find_secrets_in_text(
                text, ranks, min_log10_guesses, whole_matches
            ):
                results[row] = result_fn(text, findings)
        return results

    return map_texts(scan_chunk, ddl)


def _find_secrets_in_text(
    text: str, ranks: Mapping[str, int], min_log10_guesses: float, whole_matches: bool
) -> list[Secret]:
    def find_spans(pattern: str) -> Iterator[tuple[int, int]]:
        return (
            match.span(match.lastindex)
            for match in re.finditer(pattern, text, re.ASCII)
        )

    context_spans = sorted(
        {span for context in _CONTEXT_PATTERNS for span in find_spans(context)}
    )
    costs = {
        (start, end): find_min_cost_segmentation(text[start:end], ranks)[0]
        for start, end in context_spans
    }
    findings, matched_spans = [], set()
    for kind, pattern, min_length in _SECRET_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = value_span = match.span(match.lastindex)
            if end - start >= min_length:
                findings.append(
                    Secret(
                        kind,
                        match.start() if whole_matches else start,
                        end,
                        costs.get(value_span),
                    )
                )
                matched_spans.add(value_span)
    findings += [
        Secret("guess", *span, cost)
        for span, cost in costs.items()
        if cost >= min_log10_guesses and span not in matched_spans
    ]
    return sorted(findings, key=lambda secret: secret.start)


def _redact_text(text: str, secrets: list[Secret]) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += [text[cursor : secret.start], REDACTED]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
