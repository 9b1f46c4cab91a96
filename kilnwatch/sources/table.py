"""Storage-independent interface for result tables."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnwatch.functions.clock import (
    WINDOW_SECONDS,
    day_span,
    floor_to,
    timestamp_literal,
    add_seconds,
    to_micros,
)
from kilnwatch.schemas import BY_BATCH, TableSpec

WRITE_MODES = ("append", "overwrite", "ignore", "error")
SLOT_START_COLUMN = "slot_start"

_MAX_TIME_RANGES = 64


class TableExistsError(RuntimeError):
    """Raised when writing in ``error`` mode to a table that already exists."""


class Table(ABC):
    """A table with a fixed schema.

    All methods except :meth:`write` are idempotent and safe to retry after a partial failure. Errors are always
    propagated. A table supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def days(self) -> list[date]:
        """Return the sorted dates of the time column for which the table may contain rows."""

    def read(self) -> DataFrame:
        """Read all rows. Raises an error if the table does not exist."""
        return self._scan(None, None).select(*self.schema.names)

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist (e.g. its stream had no input)."""
        return self.read() if self.exists() else self._no_rows()

    def read_between(self, start: datetime, end: datetime | None = None) -> DataFrame:
        """Read the rows in the time range ``[start, end)``. Both bounds must be timezone-aware.

        Only the days in that range are scanned.
        """
        time_col = F.col(self.spec.time_column)
        df = self._scan(start, end).where(
            time_col >= timestamp_literal(to_micros(start))
        )
        return (
            df
            if end is None
            else df.where(time_col < timestamp_literal(to_micros(end)))
        ).select(*self.schema.names)

    def read_newest(self, count: int) -> DataFrame:
        """Read at least the latest ``count`` rows, scanning as few days as possible."""
        for day in reversed(self.days()):
            df = self.read_between(day_span(day)[0])
            if df.limit(count).count() == count:
                return df
        return self.read()

    def read_near(
        self, rows: DataFrame, except_batch: str | None = None
    ) -> DataFrame | None:
        """Read the stored rows in the time ranges that contain ``rows``, or return None if none can exist."""
        stored_df = self._scan_near(rows) if self.exists() else None
        if stored_df is None:
            return None
        if except_batch is not None:
            stored_df = stored_df.where(F.col(BY_BATCH) != except_batch)
        return stored_df.select(*self.schema.names)

    def write(self, rows: DataFrame, mode: str) -> None:
        """Write ``rows`` using a Spark save mode, which determines what happens if the table exists."""
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        try:
            self._save(self._conform(rows), mode)
        except AnalysisException as error:
            if mode == "error" and self.exists():
                raise TableExistsError(
                    f"Table {self.spec.name} already exists."
                ) from error
            raise

    @abstractmethod
    def append_batch(self, rows: DataFrame, batch_id: str) -> None:
        """Append ``rows`` under ``batch_id``, replacing any rows from a previous attempt at that batch."""

    @abstractmethod
    def replace_days(self, rows: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the given UTC days with ``rows``, leaving other days unchanged."""

    @abstractmethod
    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Insert or replace ``rows`` by merge key, and delete stored rows whose merge key is in ``removed``."""

    def revise(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Run an :meth:`upsert` with at most one row per merge key. Cheap enough to call in every micro-batch."""
        self.upsert(rows, removed)

    def settle(self, everything: bool = False) -> None:
        """Compact the changes written by :meth:`revise` to speed up reads. The table's contents are unchanged.

        One process may run this concurrently with the stream that writes the table, unless ``everything`` is set,
        which also compacts the latest revisions.
        """

    def recover(self) -> None:
        """Complete an interrupted upsert. The next upsert does this automatically. No-op for transactional stores."""

    @abstractmethod
    def _scan(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Return a superset of the rows in the time range, including the store's internal columns."""

    @abstractmethod
    def _scan_near(self, rows: DataFrame) -> DataFrame | None:
        """Implement :meth:`read_near` for an existing table, including the store's internal columns."""

    @abstractmethod
    def _save(self, rows: DataFrame, mode: str) -> None:
        """Save rows that already match the table schema using Spark's writer."""

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(self.schema)

    def _in_time_order(self, rows: DataFrame, *partition_cols: str) -> DataFrame:
        """Sort within partitions so that filters on time and key can skip most of each file."""
        return rows.sortWithinPartitions(
            *partition_cols, *filter(None, [self.spec.time_column]), *self.spec.key
        )

    def _no_rows(self) -> DataFrame:
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*null_cols).limit(0)

    def _spans(self, rows: DataFrame, *group_cols: Column) -> DataFrame:
        """Return the window-aligned time range of ``rows`` for each group, in epoch microseconds."""
        time_col = F.col(self.spec.time_column)
        start = floor_to(F.min(time_col), WINDOW_SECONDS)
        end = add_seconds(floor_to(F.max(time_col), WINDOW_SECONDS), WINDOW_SECONDS)
        grouped = rows.where(time_col.isNotNull()).groupBy(*group_cols)
        return grouped.agg(
            F.unix_micros(start).alias("start"), F.unix_micros(end).alias("end")
        )

    def _within(self, time_ranges: Sequence[Row]) -> Column:
        """Build a filter covering at least these :meth:`_spans` ranges, simple enough for predicate pushdown."""
        time_col, bounds = F.col(self.spec.time_column), sorted(
            (row.start, row.end) for row in time_ranges
        )
        if len(bounds) > _MAX_TIME_RANGES:
            bounds = [(bounds[0][0], bounds[-1][1])]
        return reduce(
            operator.or_,
            [
                (time_col >= timestamp_literal(start))
                & (time_col < timestamp_literal(end))
                for start, end in bounds
            ],
        )

    @property
    def _identity(self) -> list[str]:
        return (
            [*self.spec.key, SLOT_START_COLUMN]
            if self.spec.slot_seconds
            else list(self.spec.key)
        )

    def _with_slot(self, rows: DataFrame) -> DataFrame:
        seconds = self.spec.slot_seconds
        return (
            rows.withColumn(SLOT_START_COLUMN, floor_to(self.spec.time_column, seconds))
            if seconds
            else rows
        )

    def _scope(self, rows: DataFrame, removed: DataFrame | None) -> DataFrame:
        """Return the key and time columns of all rows that an upsert replaces or deletes."""
        columns = [name for name in (*self.spec.key, self.spec.time_column) if name]
        upsert_keys = rows.select(*columns)
        return (
            upsert_keys
            if removed is None
            else upsert_keys.unionByName(removed.select(*columns))
        )
