"""Format and parse log records: a kind such as ``RESULT`` followed by space-separated ``key=value`` tokens."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Callback that receives a job's log lines.
Emit = Callable[[str], object]

# Lines with these prefixes are included in the summary.
SUMMARY_PREFIXES = ("RESULT", "SCALING")


def format_record(kind: str, **fields: object) -> str:
    """Format a log record, writing None values as NaN."""
    pairs = (
        f"{key}={'NaN' if value is None else value}" for key, value in fields.items()
    )
    return " ".join([kind, *pairs])


def starts_with_any(*prefixes: str) -> Column:
    """Check whether the ``line`` column starts with any of the prefixes."""
    return expr(" OR ".join(f"startswith(line, '{prefix}')" for prefix in prefixes))


def is_record(*kinds: str) -> Column:
    """Check whether the ``line`` column is a record of one of the given kinds."""
    return starts_with_any(*(f"{kind} " for kind in kinds))


def token(key: str) -> Column:
    """Extract the value of the last ``key=`` token in the ``line`` column, or null if there is none."""
    marker = f"' {key}='"
    value_expr = f"substring_index(substring_index(line, {marker}, -1), ' ', 1)"
    return expr(f"IF(contains(line, {marker}), {value_expr}, NULL)")
