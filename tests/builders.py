"""Helpers for building small test tables from inline data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kilnwatch import schemas
from kilnwatch.sources.dataset import INPUT_SCHEMAS

MIDNIGHT = datetime(2024, 3, 10, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`MIDNIGHT`."""
    return MIDNIGHT + timedelta(seconds=seconds)


def table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(table(schema, rows))


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with timezone-aware timestamps."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = [
        tuple(row.values())
        for row in arrow_table.select(columns or arrow_table.column_names).to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_input(folder: Path, name: str, rows: Iterable[Sequence] | pa.Table) -> None:
    pq.write_table(
        rows if isinstance(rows, pa.Table) else table(INPUT_SCHEMAS[name], rows),
        folder / f"{name}.parquet",
    )


def make_readings_df(
    spark: SparkSession, sensors: Mapping[int, Sequence[float]], step: float = 0.001
) -> DataFrame:
    """Build a readings DataFrame with each sensor's values spaced ``step`` seconds apart."""
    rows = [
        (sensor, at(pos * step), value)
        for sensor, values in sensors.items()
        for pos, value in enumerate(values)
    ]
    return make_dataframe(
        spark, schemas.READING_SCHEMA, [(seq, *row) for seq, row in enumerate(rows)]
    )


def make_downsampled_df(
    spark: SparkSession, sensors: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Build a downsampled DataFrame of consecutive one-second windows per sensor, in reverse row order."""
    rows = [
        (sensor, at(pos), at(pos + 1), value)
        for sensor, values in sensors.items()
        for pos, value in enumerate(values)
    ]
    return make_dataframe(spark, schemas.DOWNSAMPLED_SCHEMA, rows[::-1])


def payload(sensor_id: int, event_ts: datetime, value: float) -> bytes:
    time_fields = {
        "ts": event_ts.strftime("%Y-%m-%dT%H:%M:%S"),
        "millis": f"{event_ts.microsecond // 1000:03}",
    }
    return json.dumps({"id": sensor_id, **time_fields, "val": value}).encode()
