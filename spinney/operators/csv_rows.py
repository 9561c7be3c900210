"""Parse raw CSV lines into typed rows: a label followed by the features, each a finite ASCII decimal."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spinney.functions.arrow import (
    Columns,
    as_list_array,
    map_batches,
    prefetch_batches,
    find_run_starts,
)
from spinney.functions.numbers import DECIMAL
from spinney.sources.tables import N_FEATURES, feature_names

_PARSED_SCHEMA = "file_name string, line_no bigint, n_fields int, bad_field int, line string, values array<double>"
_LINE_COLUMNS = ("file_name", "line_no", "line")
_LABEL_AND_FEATURES_EXPRS = (
    "values[0] AS label",
    "slice(values, 2, size(values) - 1) AS features",
)


def parse_lines(lines_df: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Parse and validate every line; split the result with `select_valid_rows` and `rejected_lines`.

    Every comma is a delimiter, and spaces around a field are ignored. Spark's built-in CSV reader
    would accept NaN, quotes and hexadecimal numbers, and cannot report why a line is invalid.
    Fields are cast with Arrow, which parses long decimals many times faster than the JVM.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _parse_batch(batch, n_features + 1) for batch in prefetch_batches(batches)
        )

    return _with_rejection_reason(
        map_batches(lines_df.select(*_LINE_COLUMNS), parse_partition, _PARSED_SCHEMA),
        n_features + 1,
    )


def count_lines_by_run(lines_df: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Return all rejected lines, plus a few valid ones whose ``n_valid`` sums to the valid line count per ``run``.

    A run is a sequence of consecutive lines from one file in one partition, identified by its first line number.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for run_start, parsed in _parse_runs(batches, n_features + 1):
            is_valid = np.asarray(parsed["values"].is_valid())
            output_indices = np.flatnonzero(~is_valid | (is_valid.cumsum() == 1))
            columns = {
                name: parsed[name].take(output_indices) for name in parsed.column_names
            }
            yield {
                **columns,
                "run": run_start,
                "n_valid": is_valid[output_indices] * is_valid.sum(),
            }

    schema = f"{_PARSED_SCHEMA}, run bigint, n_valid bigint"
    return _with_rejection_reason(
        map_batches(lines_df.select(*_LINE_COLUMNS), count_partition, schema),
        n_features + 1,
    )


def rank_valid_rows_by_run(
    lines_df: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Return the rows of `select_valid_rows` with their ``run`` and 0-based ``rank`` within it.

    Runs are defined as in `count_lines_by_run`.
    """

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for run_start, parsed in _parse_runs(prefetch_batches(batches), n_features + 1):
            if parsed["line_no"][0].as_py() == run_start:
                rank_offset = 0
            valid_batch = parsed.filter(parsed["values"].is_valid())
            columns = {
                name: valid_batch[name] for name in ("file_name", "line_no", "values")
            }
            yield {
                **columns,
                "run": run_start,
                "rank": rank_offset + np.arange(len(valid_batch)),
            }
            rank_offset += len(valid_batch)

    schema = "file_name string, line_no bigint, values array<double>, run bigint, rank bigint"
    return map_batches(
        lines_df.select(*_LINE_COLUMNS), rank_partition, schema
    ).selectExpr("* EXCEPT (values)", *_LABEL_AND_FEATURES_EXPRS)


def _parse_runs(
    batches: Iterator[pa.RecordBatch], n_expected_fields: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parse batches and split them at run boundaries, yielding each slice with its run's first line number."""
    expected_next_line = None
    for batch in batches:
        parsed = pa.record_batch(_parse_batch(batch, n_expected_fields))
        line_nos = batch["line_no"].to_numpy()
        starts = np.union1d(
            find_run_starts(batch, ["file_name"]),
            np.flatnonzero(np.diff(line_nos) != 1) + 1,
        )
        for start, stop in pairwise([*starts, len(batch)]):
            file_name = batch["file_name"][start].as_py()
            if (file_name, line_nos[start]) != expected_next_line:
                run_start = line_nos[start]
            expected_next_line = file_name, line_nos[stop - 1] + 1
            yield run_start, parsed[start:stop]


def _with_rejection_reason(parsed_df: DataFrame, n_expected_fields: int) -> DataFrame:
    return parsed_df.selectExpr(
        "*",
        f"""CASE WHEN n_fields = 0 THEN 'blank'
                 WHEN n_fields != {n_expected_fields} THEN 'field_count'
                 WHEN bad_field IS NOT NULL THEN 'not_a_number' END AS reason""",
    )


def _parse_batch(batch: pa.RecordBatch, n_expected_fields: int) -> Columns:
    trimmed_lines = pc.ascii_trim(batch["line"].fill_null(""), " ")
    split_lines = pc.split_pattern(trimmed_lines, ",")
    n_fields = pc.if_else(
        pc.equal(trimmed_lines, ""), 0, pc.list_value_length(split_lines)
    ).to_numpy()
    has_expected_fields = n_fields == n_expected_fields

    fields = pc.ascii_trim(split_lines.filter(has_expected_fields).flatten(), " ")
    decimals = pc.if_else(pc.match_substring_regex(fields, DECIMAL), fields, "NaN")
    values = decimals.cast(pa.float64()).to_numpy().reshape(-1, n_expected_fields)
    non_finite = ~np.isfinite(values)
    bad_field = np.zeros(len(batch), np.int32)
    bad_field[has_expected_fields] = non_finite.any(axis=1) * (
        non_finite.argmax(axis=1) + 1
    )

    is_valid = has_expected_fields & (bad_field == 0)
    return {
        "file_name": batch["file_name"],
        "line_no": batch["line_no"],
        "n_fields": n_fields,
        "bad_field": pa.array(bad_field, mask=bad_field == 0),
        "line": pc.if_else(is_valid, None, batch["line"]),
        "values": as_list_array(values).take(
            pa.array(has_expected_fields.cumsum() - 1, mask=~is_valid)
        ),
    }


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Select ``file_name``, ``line_no``, ``label`` and ``features`` from the valid lines."""
    return parsed_df.where("reason IS NULL").selectExpr(
        "file_name", "line_no", *_LABEL_AND_FEATURES_EXPRS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with the rejection ``reason`` and the position of the first ``bad_field``."""
    return parsed_df.where("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "n_fields", "bad_field", "line"
    )


def expand_feature_columns(df: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Convert indexed valid rows to the train/test table schema, with one column per feature."""
    feature_exprs = (
        f"features[{i}] AS {name}" for i, name in enumerate(feature_names(n_features))
    )
    return df.selectExpr(
        "row_idx AS row_id",
        "file_name AS source_file",
        "* EXCEPT (row_idx, file_name, features)",
        *feature_exprs,
    )
