"""Labelled rows in the schema that all learners expect: ``row_id``, ``label`` and ``features``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from spinney.operators.joins import join_lookup
from spinney.operators.ordering import with_running_totals
from spinney.runtime import checkpoint
from spinney.sources.tables import N_FEATURES, feature_names, table_path

# The label truncated toward zero, or null if the result is not 0 or 1. The lambda also keeps the wide filter
# and projection out of whole-stage code generation. Fused, they would generate a huge new method for every
# query, which the JVM takes many seconds to optimise; compiled separately, they are small and reused.
_BINARY_LABEL_EXPR = (
    "get(filter(array(0, 1), class -> class = try_cast(label AS INT)), 0)"
)


def build_feature_vector(n_features: int = N_FEATURES) -> Column:
    """Assemble the columns f1, f2, ... into the array column ``features``."""
    return expr(
        f"CAST(array({', '.join(feature_names(n_features))}) AS ARRAY<DOUBLE>) AS features"
    )


def has_finite_features(n_features: int = N_FEATURES) -> Column:
    """Check that no feature is null, NaN or infinite, using the fact that ``x * 0`` is zero only for finite ``x``."""
    zero_sum_expr = " + ".join(f"{name} * 0D" for name in feature_names(n_features))
    return expr(f"({zero_sum_expr}) <=> 0D")


def is_usable(n_features: int = N_FEATURES) -> Column:
    """Check that a row has finite features and a label that, truncated toward zero, is 0 or 1."""
    return expr(f"{_BINARY_LABEL_EXPR} IS NOT NULL") & has_finite_features(n_features)


def read_rows(
    spark: SparkSession, path: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Read a Parquet table without filtering, requiring the ``label`` and feature columns by name.

    If ``row_id`` is missing, it is generated in order of file name and row index.
    """
    return with_row_ids(
        require_columns(
            spark.read.parquet(path), ["label", *feature_names(n_features)], path
        )
    )


def require_columns(
    df: DataFrame, required_columns: Sequence[str], table_name: str = "the table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if a required column is missing."""
    existing_columns = set(df.columns)
    if missing := [name for name in required_columns if name not in existing_columns]:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")
    return df


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add ``row_id``, ordered by file name and row index, to a DataFrame read from Parquet if it is missing."""
    return df if "row_id" in df.columns else _assign_row_ids_by_position(df)


def _assign_row_ids_by_position(df: DataFrame) -> DataFrame:
    """Compute ``row_id`` as a per-file offset plus the row index, which avoids shuffling the rows."""
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _position"
    )
    row_counts = checkpoint(
        indexed_df.groupBy("_file")
        .agg(expr("count(*) AS n"))
        .selectExpr("*", "0 AS whole")
    )
    offsets = with_running_totals(row_counts, ["whole"], ["_file"], ["n"]).selectExpr(
        "_file", "running_n - n AS _offset"
    )
    joined_df = join_lookup(
        indexed_df, checkpoint(offsets), "_file", salt_by="_position"
    )
    return joined_df.selectExpr(
        "_offset + _position AS row_id", "* EXCEPT (_file, _position, _offset)"
    )


def select_labelled_rows(
    df: DataFrame, *extra_columns: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Select the usable rows, with an integer label, a feature array and any ``extra_columns``."""
    label = expr(f"{_BINARY_LABEL_EXPR} AS label")
    return df.where(is_usable(n_features)).select(
        "row_id", label, build_feature_vector(n_features), *extra_columns
    )


def select_scorable_rows(df: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Select ``row_id`` and ``features`` for rows with finite features, regardless of label."""
    return df.where(has_finite_features(n_features)).select(
        "row_id", build_feature_vector(n_features)
    )


def read_labelled(
    spark: SparkSession, path: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Read the usable rows of a Parquet table."""
    return select_labelled_rows(
        read_rows(spark, path, n_features), n_features=n_features
    )


def read_train_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_labelled(spark, table_path(folder, "train_rows"))


def read_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_labelled(spark, table_path(folder, "test_rows"))
