"""Queries must succeed on empty input tables, before any sensor has reported."""

import pytest

from kilnwatch.plans.catalog import discover_queries
from kilnwatch.sources.dataset import INPUT_SCHEMAS
from tests.builders import write_input

FIXED_ROW_COUNTS = {"flag_threshold_evaluation": 10, "result_table_write_modes": 4}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        write_input(input_dir, name, [])
    return str(input_dir)


@pytest.mark.parametrize("name", discover_queries())
def test_query_on_empty_tables(spark, empty_dir, name):
    assert len(
        discover_queries()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
