"""Tests that each query with a DuckDB reference statement returns the same rows as that statement."""

import importlib
import importlib.util

import pytest

from fareloom.plans import catalog
from tests.support import assert_same_rows, collect_dicts, run_sql


def get_queries_with_reference_sql() -> list:
    """Return a test case for each query that has a matching uppercase constant in its sibling ``_sql`` module."""
    cases = []
    for name, query in catalog.queries().items():
        module_name = f"{query.__module__}_sql"
        statements = (
            vars(importlib.import_module(module_name))
            if importlib.util.find_spec(module_name)
            else {}
        )
        if name.upper() in statements:
            cases.append(pytest.param(query, statements[name.upper()], id=name))
    return cases


pytestmark = pytest.mark.parametrize(
    ("query", "statement"), get_queries_with_reference_sql()
)


def test_query_matches_reference_sql_on_sample_data(
    spark, medium_data, query, statement
):
    assert_same_rows(
        collect_dicts(query(spark, medium_data)), run_sql(medium_data, statement)
    )
