"""Helpers for comparing query results with each other and with DuckDB."""

import math
from datetime import UTC, datetime

import duckdb

from spinney.sources.tables import SCHEMAS, table_path


def run_sql(sql, folder):
    """Run DuckDB SQL over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)",
                [table_path(folder, name)],
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def sorted_rows(table):
    """Return the rows of an Arrow table as sorted tuples, with float and array columns last in the sort key."""
    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]

    def sort_key(row):
        inexact_values = [value for value in row if isinstance(value, float | tuple)]
        return [
            (value is None, value)
            for value in row
            if not isinstance(value, float | tuple | None)
        ], inexact_values

    return sorted(rows, key=sort_key)


def _is_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-13)
    return left == right


def assert_same_rows(actual, expected):
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, folder):
    assert_same_rows(df.toArrow(), run_sql(sql, folder))


def is_near_expected_count(count, expected):
    """Check that a count of random events is within six standard deviations of its expected value."""
    return abs(count - expected) <= 6 * math.sqrt(expected) + 6


def assert_same_frames(actual, expected):
    assert_same_rows(actual.toArrow(), expected.toArrow())


def tokens(line):
    """Parse a log line into its record type and a dict of key-value pairs."""
    record_type, *pairs = line.split(" ")
    return record_type, dict(pair.split("=", 1) for pair in pairs)


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session's tasks so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary(sc.env().executorId()).totalShuffleWrite()
