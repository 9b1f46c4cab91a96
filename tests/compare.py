"""Helpers for order-insensitive row comparison with a floating-point tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kilnwatch.sources.dataset import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in (*INPUT_SCHEMAS, "documents"):
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Null and NaN are treated as distinct."""
    actual = _normalize_to_utc(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected = _normalize_to_utc(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert left.to_pylist() == right.to_pylist()
            continue
        assert left.type == right.type, name
        is_equal = _compare_values(left, right, tolerance) & (
            left.is_null().to_numpy() == right.is_null().to_numpy()
        )
        mismatches = np.flatnonzero(~is_equal)
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows:\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _compare_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        return np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=tolerance,
            atol=tolerance,
            equal_nan=True,
        )
    return pc.equal(actual, expected).fill_null(True).to_numpy()


def _normalize_to_utc(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
