"""Tests that every query expressible in SQL matches its reference SQL on sample, edge-case and empty tables."""

import importlib
import pkgutil

import pytest

from spinney import plans, streaming
from spinney.plans.ingest import csv_to_train_test
from tests.compare import assert_matches_sql


def _discover_query_sql_pairs():
    """Yield each query function paired with the constant of the same name in its sibling ``*_sql`` module."""
    for package in (plans, streaming):
        module_names = {
            module.name for module in pkgutil.iter_modules(package.__path__)
        }
        for name in sorted(
            name for name in module_names if f"{name}_sql" in module_names
        ):
            query_module = importlib.import_module(f"{package.__name__}.{name}")
            for constant, sql in vars(
                importlib.import_module(f"{query_module.__name__}_sql")
            ).items():
                query = getattr(query_module, constant.lower(), None)
                if (
                    constant[0].isupper()
                    and getattr(query, "__module__", None) == query_module.__name__
                ):
                    yield pytest.param(query, sql, id=query.__name__)


pytestmark = pytest.mark.parametrize(
    ("query", "sql"), list(_discover_query_sql_pairs())
)


def test_matches_sql_on_sample_tables(spark, medium_tables, query, sql):
    assert_matches_sql(query(spark, medium_tables), sql, medium_tables)


def test_matches_sql_on_edge_cases_via_large_data_code_paths(
    spark, odd_tables, tiny_blocks, no_broadcasts, query, sql
):
    assert_matches_sql(query(spark, odd_tables), sql, odd_tables)


def test_matches_sql_on_empty_tables(spark, empty_tables, query, sql):
    if query is csv_to_train_test:
        with pytest.raises(ValueError, match="no training row"):
            query(spark, empty_tables)
    else:
        assert_matches_sql(query(spark, empty_tables), sql, empty_tables)
