"""Sentence-based licence detection (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the identifiers of known licence
sentences. Rules are then applied in order to the identifier sequence. Each rule consumes its matches, so a
longer statement takes precedence over one it contains. Uses only Spark expressions and requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
)

from spinney.llm.texts import sanitized_text

# Ordered from least to most restrictive.
CATEGORIES = (
    "public domain",
    "permissive",
    "copyleft",
    "unclassified",
    "restricted",
    "proprietary",
)

_GRANT_VERBS = "licensed|released|distributed|available|published|provided|modify it"
_PRECEDING_LICENSES = (
    r"(?:(?:mit|bsd|apache|mpl|[al]?gpl)[a-z\d. ]{0,24}? (?:and|or) (?:the )?){0,3}?"
)
_GRANT_PREFIX = rf"(?:(?:{_GRANT_VERBS}) under|code is governed by) (?:the terms of )?(?:either )?(?:the |an? )?{_PRECEDING_LICENSES}"
_VERSION = r"(?: as published by the free software foundation)?(?: either)?(?: ?(?:version |v ?)?(\d(?:\.\d)?))?\b"

# Patterns for known sentences, in normalised form. A group captures the identifier's argument, such as a version.
SENTENCE_PATTERNS = {
    "spdx": r"spdx license identifier (?!cc by)([a-z0-9]+(?: \d[.\d]*)?(?: clause| only| or later)?)",
    "agpl": rf"{_GRANT_PREFIX}(?:gnu affero general public license|(?:gnu )?agpl){_VERSION}",
    "lgpl": rf"{_GRANT_PREFIX}(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl){_VERSION}",
    "gpl": rf"{_GRANT_PREFIX}(?:gnu general public license|(?:gnu )?gpl){_VERSION}",
    "gfdl": rf"under the terms of the gnu free documentation license{_VERSION}",
    "or_later": r"or (?:at your option )?any later version|(?<=under .{0,60}\d )or later",
    "apache": rf"{_GRANT_PREFIX}apache(?: software)?(?: license)?{_VERSION}",
    "mpl": rf"(?:{_GRANT_PREFIX}|subject to the terms of the )(?:mozilla public license|mpl){_VERSION}",
    "epl": rf"{_GRANT_PREFIX}(?:eclipse public license|epl){_VERSION}",
    "boost": rf"{_GRANT_PREFIX}boost software license{_VERSION}",
    "zlib_name": rf"{_GRANT_PREFIX}zlib\b",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "mit_name": rf"{_GRANT_PREFIX}mit\b",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": r"this permission notice shall be included in all copies or substantial portions",
    "isc_name": rf"{_GRANT_PREFIX}isc\b",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    "bsd_name": rf"{_GRANT_PREFIX}bsd(?: (\d clause))?\b",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "cc_zero": rf"{_GRANT_PREFIX}(?:creative commons )?(?:cc0|zero)\b",
    "cc": rf"(?:{_GRANT_PREFIX}|spdx license identifier )cc (by(?: nc)?(?: sa| nd)?(?: \d\.\d)?)\b",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "public_domain": r"(?:this (?:work|file|code|text|document) is in|dedicated to|placed in(?:to)?) the public domain",
    "reserved": r"all rights reserved",
    "confidential": r"proprietary and confidential|unauthorized copying of this file",
}

# Rules in priority order: (identifier sequence, licence name with {} for the argument, category).
RULES = (
    (
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
        "BSD-4-Clause",
        "permissive",
    ),
    ("bsd_grant bsd_source bsd_binary bsd_endorsement", "BSD-3-Clause", "permissive"),
    ("bsd_grant bsd_source bsd_binary", "BSD-2-Clause", "permissive"),
    ("bsd_name", "BSD{}", "permissive"),
    ("mit_grant mit_notice", "MIT", "permissive"),
    ("mit_grant", "MIT-0", "permissive"),
    ("mit_name", "MIT", "permissive"),
    ("isc_grant", "ISC", "permissive"),
    ("isc_name", "ISC", "permissive"),
    ("zlib_grant", "Zlib", "permissive"),
    ("zlib_name", "Zlib", "permissive"),
    ("boost", "BSL{}", "permissive"),
    ("apache", "Apache{}", "permissive"),
    *(
        (f"{name} or_later", name.upper() + "{}-or-later", "copyleft")
        for name in ("agpl", "lgpl", "gpl", "gfdl")
    ),
    *(
        (name, name.upper() + "{}", "copyleft")
        for name in ("agpl", "lgpl", "gpl", "gfdl", "mpl", "epl")
    ),
    ("cc=by-n[cd]", "CC{}", "restricted"),
    ("cc=by-sa", "CC{}", "copyleft"),
    ("cc", "CC{}", "permissive"),
    ("cc_zero", "CC0-1.0", "public domain"),
    ("unlicense", "Unlicense", "public domain"),
    ("public_domain", "Public-Domain", "public domain"),
    ("spdx=cc0|unlicense", "{}", "public domain"),
    ("spdx=mit|apache|0?bsd|bsl|isc|zlib", "{}", "permissive"),
    ("spdx=[al]?gpl(?:v?\\d)?|gfdl|mpl|epl|eupl|cddl", "{}", "copyleft"),
    ("spdx", "{}", "unclassified"),
    ("confidential", "Proprietary", "proprietary"),
)
# Open licences often start by reserving all rights, so this rule applies only if no other rule matches.
_FALLBACK_RULE = ("reserved", "All-Rights-Reserved", "proprietary")

# Spelling variants mapped to their canonical form during normalisation.
_EQUIVALENTS = {
    "licenc": "licens",
    "unauthorised": "unauthorized",
    "creative commons attribution": "cc by",
    "non ?commercial": "nc",
    "share ?alike": "sa",
    "no ?deriv(?:ative)?s": "nd",
    r"(\d clause) bsd": "bsd $1",
}
# Prefilter: every known sentence contains one of these keywords, so other texts and sentences can be skipped.
_LEGAL_WORDS = "licen[sc]|right|permission|distribut|domain|endorse|advertising|proprietary|unauthori|under|later"
_SENTENCE_END = r"(?<![\s(][vV]|\s\d)[.?]\s|(?<=\d)\.[ \t]*\r?\n|\n[ \t\r]*\n"
_UNKNOWN = "unknown"

_LICENSE_FIELD = r"""(?m)^[^a-z0-9\r\n]*licen[sc]e["'_ \t]*[:=]"""
_SPDX_TAG = "spdx-license-identifier:"
# Matches one licence in an SPDX expression, its optional exception, and the operator that follows.
_SPDX_OPERAND = (
    rf"((?:{_SPDX_TAG}|\G(?!^))[ \t(]*[\w.+-]+(?: with [\w.-]+)?)[ )]+(?:and|or)[ (]"
)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licences declared in each row's ``text``.

    Returns ``doc_id``, the sorted ``licenses``, their most restrictive ``category`` (null if there are none)
    and ``sentences``: the matched identifiers in order, with ``unknown`` for an unrecognised sentence that
    mentions a licence. If a text offers a choice of licences, all are listed, so the category is
    conservative.

    Null or empty texts have no licences, and long texts are not truncated. The output has one row per input
    row, including duplicates. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    lower_text = lower(sanitized_text())
    sentences = F.filter(
        _split_sentences(lower_text), lambda sentence: sentence.rlike(_LEGAL_WORDS)
    )
    identifiers = flatten(
        transform(transform(sentences, _normalise_sentence), _extract_identifiers)
    )
    return (
        docs.select(
            "doc_id",
            when(lower_text.rlike(_LEGAL_WORDS), identifiers)
            .otherwise(array())
            .alias("sentences"),
        )
        .withColumn("matched", _apply_rules(col("sentences")))
        .select(
            "doc_id",
            array_sort(array_distinct("matched.license")).alias("licenses"),
            get(lit(list(CATEGORIES)), array_max("matched.strictness")).alias(
                "category"
            ),
            "sentences",
        )
    )


def _split_sentences(text: Column) -> Column:
    """Split lowercase text into sentences, starting a new one at each licence in an SPDX expression."""
    tagged = regexp_replace(text, _SPDX_OPERAND, f"$1 {_SPDX_TAG} ")
    delimited = replace(tagged, lit(_SPDX_TAG), lit(f"\n\n{_SPDX_TAG}"))
    return split(
        when(text.contains(_SPDX_TAG), delimited).otherwise(text), _SENTENCE_END
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise to space-separated words and version numbers, removing punctuation, comment markers and newlines."""
    sentence = regexp_replace(sentence, _LICENSE_FIELD, "licensed under ")
    sentence = regexp_replace(sentence, r"(?<=\d)\+", " or later ")
    sentence = regexp_replace(
        regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " "), "[^a-z0-9.]+", " "
    )
    for variant, canonical in _EQUIVALENTS.items():
        sentence = regexp_replace(sentence, variant, canonical)
    return sentence


def _extract_identifiers(sentence: Column) -> Column:
    """Return the identifiers of all matching patterns, ordered by position, as ``name`` or ``name=argument``.

    Lines often lack a full stop, so one input sentence can contain several known sentences.
    """
    matches = []
    for name, pattern in SENTENCE_PATTERNS.items():
        affirmative_pattern = rf"(?<!not )\b(?:{pattern})()"
        argument = nullif(
            translate(regexp_extract(sentence, affirmative_pattern, 1), " ", "-"),
            lit(""),
        )
        position = regexp_instr(sentence, lit(affirmative_pattern))
        matches.append(
            struct(
                position.alias("place"),
                concat_ws("=", lit(name), argument).alias("identifier"),
            )
        )
    identifiers = sort_array(
        F.filter(array(*matches), lambda match: match["place"] > 0)
    )["identifier"]
    fallback = when(sentence.contains("licens"), array(lit(_UNKNOWN))).otherwise(
        array()
    )
    return transform(
        array(identifiers), lambda ids: when(size(ids) > 0, ids).otherwise(fallback)
    )[0]


def _compile_rule(sequence: str, name: str, category: str) -> Column:
    """Compile a rule into a struct of ``pattern``, ``name`` and ``strictness``.

    The pattern matches identifiers in angle brackets and captures the first identifier's argument.
    """
    first, *others = sequence.split()
    identifier, _, argument_pattern = first.partition("=")
    pattern = rf"<{identifier}\b=?(?=(?:{argument_pattern})\b)([^>]*)>" + "".join(
        f"<{other}>" for other in others
    )
    fields = {
        "pattern": pattern,
        "name": name,
        "strictness": CATEGORIES.index(category),
    }
    return struct(*(lit(value).alias(field) for field, value in fields.items()))


def _apply_rules(identifiers: Column) -> Column:
    """Apply the rules in order and return a struct of ``license`` and ``strictness`` for each match."""

    def extract_matches(remaining: Column, rule: Column) -> Column:
        def build_license(argument: Column) -> Column:
            suffix = regexp_replace(
                regexp_replace(upper(argument), r"^\d$", "$0.0"), "^.", "-$0"
            )
            for word in ("Apache", "Clause", "Unlicense", "Zlib", "only", "or-later"):
                suffix = regexp_replace(suffix, rf"\b{word.upper()}\b", word)
            name = ltrim(replace(rule["name"], lit("{}"), suffix), lit("-"))
            return struct(name.alias("license"), rule["strictness"].alias("strictness"))

        return transform(
            regexp_extract_all(remaining, rule["pattern"], 1), build_license
        )

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(acc["rest"], rule["pattern"], lit("<>"))
        return struct(
            remaining.alias("rest"),
            concat(acc["found"], extract_matches(acc["rest"], rule)).alias("found"),
        )

    def apply_fallback(acc: Column) -> Column:
        return when(size(acc["found"]) > 0, acc["found"]).otherwise(
            extract_matches(acc["rest"], _compile_rule(*_FALLBACK_RULE))
        )

    empty_matches = array().cast("array<struct<license: string, strictness: int>>")
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    initial = struct(sequence.alias("rest"), empty_matches.alias("found"))
    matches = aggregate(
        array(*(_compile_rule(*rule) for rule in RULES)),
        initial,
        apply_rule,
        apply_fallback,
    )
    return when(size(identifiers) > 0, matches).otherwise(empty_matches)
