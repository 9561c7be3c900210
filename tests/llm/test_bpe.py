"""Test the token automaton against rank-ordered BPE merges and the tokenizer against the `tokenizers` library."""

import hashlib
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.llm import queries
from spinney.llm.arrays import sizes_to_offsets
from spinney.llm.bpe import WordTokenizer, decode_documents, encode_documents
from spinney.llm.token_automaton import TokenAutomaton
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, read_column

FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|",
    "'s",
    "'LL",
    "'",
    " ",
    "\n",
    "Σ",
    "é",
    "12",
    "aa",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def encode_with_reference(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def apply_bpe_merges(word, n_symbols, merges):
    word = list(word)
    for token, pair in enumerate(merges, n_symbols):
        i = 0
        while i < len(word) - 1:
            if (word[i], word[i + 1]) == pair:
                word[i : i + 2] = [token]
            i += 1
    return word


@settings(deadline=None, max_examples=200)
@given(st.randoms(use_true_random=True))
def test_automaton_matches_reference_bpe_for_random_merges(rng):
    merges = [
        (rng.randrange(token), rng.randrange(token))
        for token in range(2, rng.randrange(3, 16))
    ]
    words = [rng.choices([0, 1], [3, 1], k=rng.randrange(1, 30)) for _ in range(20)]
    tokens, offsets = TokenAutomaton.compile(2, merges).encode(
        np.concatenate(words), sizes_to_offsets(list(map(len, words)))
    )
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == [
        apply_bpe_merges(word, 2, merges) for word in words
    ]


def test_encoding_matches_reference_on_first_two_unicode_planes(tokenizer, library):
    words = [
        f"a{char}{char}1{char}"
        for char in map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    ]
    texts = [" ".join(words[i : i + 500]) for i in range(0, len(words), 500)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_on_mixed_fragments(
    tokenizer, library, texts
):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_reference(library, texts)
    assert tokenizer.decode(ids).to_pylist() == library.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_round_trip_handles_edge_cases_long_texts_and_duplicates(
    spark, tokenizer, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        generate_text(1, 3_000).replace(" ", "").replace(".", "").replace(",", ""),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = encode_documents(documents(spark, rows).coalesce(1), tokenizer)
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            encode_with_reference(library, (text for _, text in rows)),
        )
    )
    assert encoded_df.collect() == expected
    assert decode_documents(encoded_df, tokenizer).collect() == [
        (doc_id, library.decode(ids)) for doc_id, ids in expected
    ]


def test_decode_skips_unknown_and_null_ids(spark, tokenizer):
    encoded_df = spark.createDataFrame(
        [(1, [320, None, -4, 10**6, 49407]), (2, None)], "doc_id bigint, ids array<int>"
    )
    assert decode_documents(encoded_df, tokenizer).collect() == [
        (1, "a</w> <|endoftext|>"),
        (2, ""),
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_query_hashes_token_ids_and_decoded_text(spark, medium_tables, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_column(medium_tables, "documents", "text")
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(texts, encode_with_reference(library, texts.values()))
    ]
    assert sorted(queries.bpe_round_trip(spark, medium_tables).collect()) == sorted(
        expected
    )
