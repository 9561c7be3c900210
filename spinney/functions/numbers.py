"""Numeric parsing, aggregation, division and formatting expressions that tolerate invalid input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, expr, get, regexp_extract

# ASCII decimals such as 1, 1., .5 and +2.5E-1. The pattern is unambiguous, so matching takes linear time.
DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# At most 18 digits, so the value always fits in a bigint.
_COUNT = r"\A[0-9]{1,18}\z"


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < math.inf


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, returning null on invalid input or overflow."""
    value = regexp_extract(text, DECIMAL, 0).try_cast("double")
    # array_remove on a single-element array filters out infinities without parsing the text twice.
    return get(array_remove(array_remove(array(value), math.inf), -math.inf), 0)


def parse_count(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return regexp_extract(text, _COUNT, 0).try_cast("bigint")


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def format_ratio(numerator: str, denominator: str) -> Column:
    """Format the exact ratio of two counts to six decimal places, rounding half up, or as NaN if undefined."""
    dividend, divisor = (
        f"CAST({count} AS DECIMAL(28, 0))" for count in (numerator, denominator)
    )
    millionths = f"({dividend} * 2000000 + {divisor}) DIV nullif({divisor} * 2, 0)"
    return expr(f"coalesce(CAST(({millionths}) * 0.000001BD AS STRING), 'NaN')")


def gini_gain() -> Column:
    """Compute a split's Gini impurity decrease from ``n_rows``, ``n_positive``, ``n_left`` and ``positive_left``.

    Using a single quotient gives exactly 0 for an uninformative split, with no floating-point noise.
    """
    imbalance = "double(positive_left) * n_rows - double(n_positive) * n_left"
    denominator = "double(n_rows) * n_left * (n_rows - n_left)"
    return expr(f"2 * pow({imbalance}, 2) / greatest({denominator}, 1)")
