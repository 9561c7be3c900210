"""Convert raw documents to token ids in training order: filter, deduplicate, redact, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the table directory. Every stage
except the last preserves the ``documents`` schema.
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    size,
)

from spinney.llm.bpe import encode_documents
from spinney.llm.curriculum import assign_round_robin_weights, mix_documents
from spinney.llm.minhash import drop_near_duplicates
from spinney.llm.quality_classifier import drop_low_quality
from spinney.llm.queries import (
    MIN_QUALITY_SCORE,
    MIX_SCALE,
    MIX_WEIGHTS,
    fit_default_classifier,
    load_default_tokenizer,
)
from spinney.llm.secret_scan import get_frequent_words, redact_secrets
from spinney.llm.tables import read_table
from spinney.runtime import build_session, make_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(
        docs, fit_default_classifier(docs, sf_dir), MIN_QUALITY_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder without dropping any documents."""
    return redact_secrets(docs, get_frequent_words(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the per-source targets, in training order, using each at most twice."""
    return mix_documents(
        docs, assign_round_robin_weights(docs, *MIX_WEIGHTS), MIX_SCALE, max_passes=2
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` per input row; ``order_key`` gives the training order."""
    keyed_docs = docs.select("doc_id", "text", _row_order_key(docs).alias("order_key"))
    encoded = encode_documents(
        keyed_docs, load_default_tokenizer(), keep=["doc_id", "order_key"]
    )
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


def _row_order_key(docs: DataFrame) -> Column:
    """Build a sort key from the part file number and row index, since Spark may read files in any order."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    part_no = regexp_extract(file_metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "bigint"
    )
    return shiftleft(coalesce(part_no, lit(0)), 33) + file_metadata["row_index"]


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = make_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.folder).write.parquet(
        arguments.output_path
    )
