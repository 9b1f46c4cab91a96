"""Apply NumPy functions to sorted groups, for recurrences and model fits that SQL cannot express.

Spark shuffles and sorts the groups. Unlike with ``applyInPandas``, each call then receives hundreds of complete
groups in one Arrow table, because a sensor-day has few rows and the overhead of a Python call per group would
exceed the computation itself. Callers must only pass groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructType

_TARGET_ROWS = 500_000
_COLUMN_TYPES = {
    "boolean": (BooleanType(), pa.bool_()),
    "int": (IntegerType(), pa.int32()),
    "bigint": (LongType(), pa.int64()),
    "double": (DoubleType(), pa.float64()),
}


class GroupBatch:
    """A batch of complete groups stored contiguously; ``starts`` and ``sizes`` have one entry per group."""

    def __init__(self, table: pa.Table, starts: np.ndarray) -> None:
        self.table = table
        self.starts = starts
        self.sizes = np.diff(starts, append=table.num_rows)

    def __getitem__(self, column: str) -> np.ndarray:
        return self.table[column].to_numpy()

    @cached_property
    def index(self) -> np.ndarray:
        """Each row's index in the batch."""
        return np.arange(self.table.num_rows)

    @cached_property
    def group(self) -> np.ndarray:
        """Each row's group index."""
        return self.per_row(np.arange(len(self.starts)))

    @cached_property
    def pos(self) -> np.ndarray:
        """Each row's position in its group."""
        return self.index - self.per_row(self.starts)

    def per_row(self, group_values: np.ndarray) -> np.ndarray:
        """Repeat each group's value for all of its rows."""
        return np.repeat(group_values, self.sizes)

    def total(self, row_values: np.ndarray) -> np.ndarray:
        """Sum over each group's rows."""
        return np.add.reduceat(row_values, self.starts, dtype=float)


StepResult = tuple[np.ndarray, Mapping[str, np.ndarray]]
"""The indices of the batch rows to output, and the values of the added columns for those rows."""


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    func: Callable[[GroupBatch], StepResult],
    keep_cols: Sequence[str],
    new_cols: Mapping[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of the groups in ``df``, with each group sorted by ``order_cols``.

    The result has the ``keep_cols`` of the rows that ``func`` selects, followed by ``new_cols`` (name: type).
    Spark chooses the number of partitions unless ``num_partitions`` is given.
    """
    keys, keep_cols = list(keys), list(keep_cols)
    schema = StructType([df.schema[name] for name in keep_cols])
    for name, type_name in new_cols.items():
        schema.add(name, _COLUMN_TYPES[type_name][0])

    def process_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(arrow_batches, keys):
            row_indices, columns = func(batch)
            result = batch.table.select(keep_cols).take(row_indices)
            for name, type_name in new_cols.items():
                result = result.append_column(
                    name, pa.array(columns[name], _COLUMN_TYPES[type_name][1])
                )
            yield from result.to_batches()

    partitioned = (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys, *order_cols).mapInArrow(
        process_partition, schema
    )


def _rebatch_by_group(
    arrow_batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[GroupBatch]:
    """Rebatch a sorted partition so that no group is split across batches."""
    buffer: list[pa.RecordBatch] = []
    rows_since_flush = 0
    for arrow_batch in arrow_batches:
        buffer.append(arrow_batch)
        rows_since_flush += arrow_batch.num_rows
        if rows_since_flush >= _TARGET_ROWS:
            table, starts = _concat_and_find_group_starts(buffer, keys)
            if len(starts) > 1:
                yield GroupBatch(table.slice(0, starts[-1]), starts[:-1])
            buffer, rows_since_flush = table.slice(starts[-1]).to_batches(), 0
    if any(arrow_batch.num_rows for arrow_batch in buffer):
        yield GroupBatch(*_concat_and_find_group_starts(buffer, keys))


def _concat_and_find_group_starts(
    arrow_batches: list[pa.RecordBatch], keys: list[str]
) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(arrow_batches).combine_chunks()
    is_group_start = np.arange(table.num_rows) == 0
    for key in keys:
        values = table[key].to_numpy()
        is_group_start[1:] |= values[1:] != values[:-1]
    return table, np.flatnonzero(is_group_start)
