"""Result tables stored in a relational database, such as PostgreSQL or TimescaleDB."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, date, datetime
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwatch.functions.clock import (
    DAY,
    MINUTE,
    day_span,
    floor_to,
    from_micros,
    add_seconds,
)
from kilnwatch.schemas import BY_BATCH, TableSpec
from kilnwatch.sources.table import SLOT_START_COLUMN, Table
from kilnwatch.sources.workspace import materialize, scratch_scope

_SLOT_END_COLUMN = "slot_end"
_NEAR_SECONDS = 10 * MINUTE
_DEFAULT_CONNECTIONS = 8


class JdbcTable(Table):
    """A database table. ``options`` are Spark's JDBC options; ``numPartitions`` limits concurrent connections.

    Executors load new rows into staging tables in parallel. A single transaction then deletes the rows being replaced
    and inserts the staged ones, so each change is atomic for readers. Uses standard SQL with quoted column names.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, url: str, options: Mapping[str, str]
    ) -> None:
        super().__init__(spark, spec)
        self._url = url
        self._options = {"numPartitions": str(_DEFAULT_CONNECTIONS), **options}
        self._connections = int(self._options["numPartitions"])

    def exists(self) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            table_name = (
                self.spec.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.spec.name.lower()
            )
            pattern = table_name.replace("_", f"{metadata.getSearchStringEscape()}_")
            return metadata.getTables(
                None, connection.getSchema(), pattern, None
            ).next()

    def days(self) -> list[date]:
        """Return the distinct dates in the table. These use the database's time zone, which may differ from UTC."""
        day_expr = f'CAST("{self.spec.time_column}" AS DATE)'
        query = f"(SELECT DISTINCT {day_expr} AS stored_day FROM {self.spec.name}) stored_days"
        days_df = self.spark.read.jdbc(
            self._url, query, properties=self._options
        ).dropna()
        return sorted(day for (day,) in days_df.collect())

    def append_batch(self, rows: DataFrame, batch_id: str) -> None:
        batch_column = F.lit(batch_id).alias(BY_BATCH)
        with self._computed(rows) as rows:
            self._exchange(
                rows.select("*", batch_column), self.spark.range(1).select(batch_column)
            )

    def replace_days(self, rows: DataFrame, days: Sequence[date]) -> None:
        day_starts = F.array(*[F.lit(day_span(day)[0]) for day in days]).cast(
            "array<timestamp>"
        )
        days_df = self.spark.range(1).select(
            F.explode(day_starts).alias(SLOT_START_COLUMN)
        )
        with self._computed(rows) as rows:
            self._exchange(
                rows,
                days_df.withColumn(
                    _SLOT_END_COLUMN, add_seconds(SLOT_START_COLUMN, DAY)
                ),
            )

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        record_keys: DataFrame | None = None,
    ) -> None:
        with self._computed(rows) as rows:
            keys_df = self._with_slot(self._scope(rows, removed)).select(
                *self._identity
            )
            if self.spec.slot_seconds:
                keys_df = keys_df.withColumn(
                    _SLOT_END_COLUMN,
                    add_seconds(SLOT_START_COLUMN, self.spec.slot_seconds),
                )
            self._exchange(rows, keys_df)

    @contextmanager
    def _computed(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``rows`` once across the whole cluster, rather than in the few JDBC writer tasks."""
        with scratch_scope(self.spark):
            yield materialize(self._conform(rows))

    def _exchange(self, rows: DataFrame, keys_df: DataFrame) -> None:
        """Delete the existing rows that match ``keys_df`` and insert ``rows`` in a single transaction."""
        table = self.spec.name
        ts = f'{self.spec.name}."{self.spec.time_column}"'
        time_filters = {
            SLOT_START_COLUMN: f'{ts} >= s."{SLOT_START_COLUMN}"',
            _SLOT_END_COLUMN: f'{ts} < s."{_SLOT_END_COLUMN}"',
        }
        condition = " AND ".join(
            time_filters.get(name, f'{table}."{name}" = s."{name}"')
            for name in keys_df.columns
        )
        columns = _quote_columns(rows.columns)
        if not self.exists():
            self._create(rows)
        with self._staged(rows) as staging_table, self._staged(keys_df) as keys_table:
            self._check_count(staging_table, rows.count())
            self._execute(
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {keys_table} s WHERE {condition})",
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
            )

    def _create(self, rows: DataFrame) -> None:
        """Create the table with the schema of ``rows``, indexed to avoid full scans on updates and time range reads."""
        self._save(rows.limit(0), "ignore")
        time_key = [self.spec.time_column] if self.spec.time_column else []
        indexes = {
            "by_time": time_key,
            "by_key": (
                [BY_BATCH] if BY_BATCH in rows.columns else [*self.spec.key, *time_key]
            ),
        }
        for suffix, columns in indexes.items():
            if columns:
                self._execute(
                    f"CREATE INDEX {self.spec.name}_{suffix} ON {self.spec.name} ({_quote_columns(columns)})"
                )

    def _check_count(self, staging_table: str, expected: int) -> None:
        """Fail on a row count mismatch so the retry starts clean. A task lost after committing loads its rows twice."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {staging_table}"
            )
            result_set.next()
            if result_set.getLong(1) != expected:
                raise RuntimeError(
                    f"{result_set.getLong(1)} rows were staged for {self.spec.name}, not {expected}."
                )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        staging_table = f"kilnwatch_staging_{uuid.uuid4().hex}"
        self._save(rows.limit(0), "error", staging_table)
        try:
            self._save(rows, "append", staging_table)
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _scan(self, start: datetime | None, end: datetime | None) -> DataFrame:
        if not self.spec.time_column:
            return self._read(self._parts_by_sensor())
        if start and end:
            return self._read(self._parts_by_time([(start, end)]))
        day_spans = [
            span for span in map(day_span, self.days()) if not start or span[1] > start
        ]
        return self._read(self._parts_by_time(day_spans))

    def _scan_near(self, rows: DataFrame) -> DataFrame | None:
        time_bucket = floor_to(self.spec.time_column, _NEAR_SECONDS)
        spans = self._spans(rows, time_bucket).select("start", "end").collect()
        if not spans:
            return None
        time_ranges = [
            (from_micros(span.start), from_micros(span.end)) for span in spans
        ]
        return self._read(self._parts_by_time(time_ranges)).where(self._within(spans))

    def _read(self, predicates: list[str]) -> DataFrame:
        """Read the whole table with one query per predicate. Spark adds its pushed-down filters to each query."""
        df = self.spark.read.jdbc(
            self._url,
            self.spec.name,
            predicates=predicates or None,
            properties=self._options,
        )
        return df.coalesce(self._connections)

    def _parts_by_time(
        self, time_ranges: Sequence[tuple[datetime, datetime]]
    ) -> list[str]:
        """Build predicates that split each time range into one partition per connection.

        Range partitioning uses the time index and spreads the load even if the data is skewed toward one sensor. The
        first and last partitions are unbounded, so the boundaries only determine which connection reads a row.
        """
        fractions = [i / self._connections for i in range(self._connections)]
        timestamps = [
            (start + (end - start) * frac).astimezone(UTC)
            for start, end in time_ranges
            for frac in fractions
        ]
        boundaries = sorted(
            {ts.replace(tzinfo=None, microsecond=0) for ts in timestamps}
        )[1:]
        if not boundaries:
            return []
        time_column = _quote_columns([self.spec.time_column])
        return [
            f"{time_column} < '{boundaries[0]}' OR {time_column} IS NULL",
            *[
                f"{time_column} >= '{start}' AND {time_column} < '{end}'"
                for start, end in pairwise(boundaries)
            ],
            f"{time_column} >= '{boundaries[-1]}'",
        ]

    def _parts_by_sensor(self) -> list[str]:
        """Build sensor ID partition predicates for tables without a time column, which have few rows per sensor."""
        if "id" not in self.schema.names:
            return []
        return [
            f'ABS(MOD(COALESCE("id", 0), {self._connections})) = {bucket}'
            for bucket in range(self._connections)
        ]

    def _save(self, rows: DataFrame, mode: str, table_name: str | None = None) -> None:
        writer = rows.write
        if BY_BATCH in rows.columns:
            writer = writer.option("createTableColumnTypes", f"{BY_BATCH} VARCHAR(255)")
        writer.jdbc(self._url, table_name or self.spec.name, mode, self._options)

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connection(self) -> closing[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        if "driver" in self._options:
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self._options["driver"]
            )
        return closing(java.sql.DriverManager.getConnection(self._url, properties))


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)
