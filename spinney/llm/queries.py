"""Predefined queries, each applying one operator with production settings to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32

from spinney.llm.bpe import WordTokenizer, encode_documents
from spinney.llm.curriculum import assign_round_robin_weights, plan_mix
from spinney.llm.embedding_dedup import find_near_duplicate_vectors
from spinney.llm.licenses import find_licenses
from spinney.llm.linear import LinearModel
from spinney.llm.minhash import find_near_duplicates
from spinney.llm.ngram_model import score_documents
from spinney.llm.quality_classifier import fit_classifier, score_quality
from spinney.llm.quality_rules import STATISTICS, apply_rules, fit_rule_model
from spinney.llm.repeated_spans import remove_repeated_spans
from spinney.llm.secret_scan import find_secrets, get_frequent_words
from spinney.llm.tables import read_table

MIN_QUALITY_SCORE = 0.3
# Over the course of training, high-weight sources ramp up, medium-weight ones stay flat and low-weight ones ramp down.
MIX_WEIGHTS = ((5, [1, 2, 4]), (2, [1, 1, 1]), (1, [4, 2, 1]))
MIX_SCALE = 1.5
TOKENIZER_FILE = "word_bpe_49k.json"


def load_default_tokenizer(folder: str | None = None) -> WordTokenizer:
    """Load `TOKENIZER_FILE` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return WordTokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def fit_default_classifier(docs: DataFrame, folder: str) -> LinearModel:
    """Fit the quality classifier, holding out a fifth of the labels for evaluation."""
    return fit_classifier(
        docs, read_table(docs.sparkSession, folder, "labels").where(_fold_id(5) != 0)
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on six of seven folds."""
    scores = score_documents(read_table(spark, folder, "documents"), _fold_id(7) != 2)
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scores.selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        *count_cols,
        "unigram_score AS base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_documents(
        read_table(spark, folder, "documents"), load_default_tokenizer(), decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the fixed-pattern matches."""

    def format_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    docs = read_table(spark, folder, "documents")
    pattern_matches_expr = "filter(secrets, x -> x.kind <> 'guess')"
    return find_secrets(docs, get_frequent_words(docs), whole_matches=True).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, x -> x.kind = '{kind}'))) AS n_{kind}"
            for kind in ("assign", "access", "hex")
        ),
        f"sha2({format_spans(pattern_matches_expr)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings; return per-document counts and a digest of the remaining text."""
    return remove_repeated_spans(
        read_table(spark, folder, "documents"), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive category, and the matched sentences."""
    return find_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_licenses",
        "array_join(licenses, ',') AS licenses",
        "category",
        "array_join(sentences, ',') AS sentences",
    )


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a mix of 150% of the corpus; return each document's allocation and positions, ordered by first position."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, *MIX_WEIGHTS), MIX_SCALE, max_passes=2
    )
    position_exprs = (
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    )
    allocations = plan.selectExpr(
        "doc_id", "size", "source_size", "target", "taken", "source", *position_exprs
    )
    return allocations.orderBy(asc_nulls_last("first_position"), "doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether its label was held out."""
    docs = read_table(spark, folder, "documents")
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    scores = score_quality(docs, fit_default_classifier(docs, folder))
    return scores.select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, whether it passes the quality rules, and its calibrated probability."""
    docs = read_table(spark, folder, "documents")
    rule_results = apply_rules(
        docs, fit_rule_model(docs, read_table(spark, folder, "labels"))
    )
    return rule_results.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "probability"
    )


def minhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 0.8 on four-word shingles, and flag the one kept in each cluster."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4, percent=80
    )


QUERIES = (
    embedding_near_duplicates,
    ngram_scores,
    bpe_round_trip,
    secret_spans,
    repeated_span_removal,
    license_statements,
    curriculum_mix,
    quality_scores,
    quality_verdicts,
    minhash_near_duplicates,
)
