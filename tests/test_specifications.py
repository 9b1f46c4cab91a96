"""Tests that every query with a reference SQL definition matches that SQL's result in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from kilnwatch.plans.catalog import discover_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()
SPECIFICATIONS = {
    name: sql
    for name, query in QUERIES.items()
    if find_spec(module := f"{query.__module__}_sql")
    and (sql := getattr(import_module(module), name.upper(), None))
}


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_matches_reference_sql_on_sample_data(spark, data_dirs, name):
    assert_same_rows(
        QUERIES[name](spark, data_dirs["small"]),
        run_sql(SPECIFICATIONS[name], data_dirs["small"]),
    )


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    expected = run_sql(SPECIFICATIONS[name], odd_dir)
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, odd_dir), expected)
