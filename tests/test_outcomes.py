"""Tests for classifying the upsert outcome of each per-second row."""

import pytest

from kilnwatch.operators.joins import LookupTable
from kilnwatch.plans import tables, tables_sql
from tests.builders import at, write_input
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "seconds", [range(30, 150, 2), []], ids=["some_readings", "no_readings"]
)
def test_upsert_limits_per_minute_lookup_to_rows_near_updates(
    spark, tmp_path, monkeypatch, seconds
):
    history = [
        (sensor_id, at(n), at(n + 1), 20.0)
        for sensor_id in (1, 1, 2, None)
        for n in range(-3_000, 100, 3)
    ]
    write_input(tmp_path, "downsampled_history", history)
    write_input(tmp_path, "readings", [(n, 1, at(n + 0.25), 21.5) for n in seconds])
    join_sizes = []
    original_join_to = LookupTable.join_to

    def spy_join_to(lookup, df, how):
        join_sizes.append((lookup.size, df.count()))
        return original_join_to(lookup, df, how)

    monkeypatch.setattr(LookupTable, "join_to", spy_join_to)
    merged_df = tables.upsert_downsampled(spark, str(tmp_path))
    assert_same_rows(merged_df, run_sql(tables_sql.UPSERT_DOWNSAMPLED, str(tmp_path)))
    assert join_sizes and all(
        n_minutes <= 3 and n_rows < len(history) / 10
        for n_minutes, n_rows in join_sizes
    )
