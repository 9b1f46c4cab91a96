"""Result tables stored as plain partitioned Parquet, readable by any engine."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kilnwatch.functions.clock import DAY, MINUTE, utc_day
from kilnwatch.schemas import BY_BATCH, BY_DAY, BY_SENSOR, TableSpec
from kilnwatch.sources.files import ManagedDirectory, SharedPath
from kilnwatch.sources.table import Table
from kilnwatch.sources.workspace import cached

SENSOR_BUCKETS = 8

# Batches used for lookups by later batches are sorted and written in small Parquet pages, so filters can skip most.
_LOOKUP_PAGE_ROWS = 2_000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MERGED_BATCH = "merged"
_MERGES = "_merges"
_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"


class PartitionedTable(Table):
    """A Parquet table at ``<root>/<name>``, updated with Spark's dynamic partition overwrite.

    An upsert rewrites every affected partition, so live tables subpartition each day into slices of
    ``slice_minutes``. Readers do not need to know the slice length.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        root: str,
        slice_minutes: int | None = None,
    ) -> None:
        super().__init__(spark, spec)
        self.path = SharedPath(spark, f"{root.rstrip('/')}/{spec.name}")
        self._levels = _build_partition_columns(spec, slice_minutes)

    def exists(self) -> bool:
        return self.path.exists()

    def days(self) -> list[date]:
        day_values = (
            name.removeprefix(f"{BY_DAY}=")
            for name in self.path.names()
            if name.startswith(f"{BY_DAY}=")
        )
        return sorted(
            date.fromisoformat(value)
            for value in day_values
            if value != _NULL_PARTITION
        )

    def append_batch(self, rows: DataFrame, batch_id: str) -> None:
        rows = self._conform(rows).withColumn(BY_BATCH, F.lit(batch_id))
        if not self.spec.bulk:
            rows = rows.withColumns(self._levels).hint("rebalance", *self._levels)
        self._replace_folders(rows)

    def replace_days(self, rows: DataFrame, days: Sequence[date]) -> None:
        existing = [f"{BY_DAY}={day}" for day in set(days) & set(self.days())]
        with cached(self._conform(rows)) as rows:
            stale = (
                self._folders_of(self._read_folders(existing)) - self._folders_of(rows)
                if existing
                else ()
            )
            self._replace_folders(rows)
        self._empty(stale)

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        rows = self._conform(rows)
        if not self.exists():
            self._replace_folders(rows)
            return
        self.recover()
        with cached(rows):
            keys_df = self._scope(rows, removed)
            affected_partitions = self._stored(self._folders_of(keys_df))
            if not affected_partitions:
                self._replace_folders(rows)
                return
            existing_df = self._with_slot(self._read_folders(affected_partitions))
            unchanged_df = existing_df.join(
                self._with_slot(keys_df), self._identity, "anti"
            )
            self._merge(
                rows.unionByName(self._conform(unchanged_df)),
                set() if removed is None else affected_partitions,
            )

    def merge_batches(self, except_batch: str) -> None:
        """Compact each partition's batches into one, a day at a time. Rows from ``except_batch`` may be dropped."""
        for day in self.days():
            day_df = self._read_folders([f"{BY_DAY}={day}"])
            counts_df = day_df.groupBy(*self._row_levels()).agg(
                F.count_distinct(BY_BATCH).alias("batches")
            )
            if fragmented := [
                row.folder
                for row in counts_df.where("batches > 1")
                .select(self._folder_name())
                .collect()
            ]:
                self._merge(
                    self._conform(
                        self._read_folders(fragmented).where(
                            F.col(BY_BATCH) != except_batch
                        )
                    ),
                    set(),
                )

    def _merge(self, merged_df: DataFrame, maybe_empty_partitions: set[str]) -> None:
        """Overwrite partitions with ``merged_df``, which was derived from those same partitions.

        Spark deletes an old partition just before moving the new one in, and a crash in between would lose the
        unchanged rows. A complete copy is therefore staged first, from which the next upsert can recover.
        """
        staging_dir = ManagedDirectory(
            self.spark, f"{self.path}/{_MERGES}/{uuid.uuid4().hex}"
        )
        merged_df.write.mode("append").parquet(str(staging_dir))
        (staging_dir / _STAGED).touch()
        published_df = self._publish(staging_dir)
        if maybe_empty_partitions:
            self._empty(maybe_empty_partitions - self._folders_of(published_df))
        staging_dir.discard(first=_STAGED)

    def recover(self) -> None:
        merges_dir = self.path / _MERGES
        for staging_dir in (merges_dir / name for name in merges_dir.names()):
            if staging_dir.holds(_STAGED) and not staging_dir.holds(_PUBLISHED):
                self._publish(staging_dir)

    def _publish(self, staging_dir: SharedPath) -> DataFrame:
        staged_df = self.spark.read.schema(self.schema).parquet(str(staging_dir))
        if BY_BATCH in self._levels:
            self._empty(self._folders_of(staged_df))
            self.append_batch(staged_df, _MERGED_BATCH)
        else:
            self._replace_folders(staged_df)
        (staging_dir / _PUBLISHED).touch()
        return staged_df

    def _scan(self, start: datetime | None, end: datetime | None) -> DataFrame:
        if start is None or self.spec.folders[0] != BY_DAY or not self.exists():
            return self._read_folders([""])
        first_day = start.astimezone(UTC).date()
        last_day = (
            (end.astimezone(UTC) - timedelta.resolution).date() if end else date.max
        )
        partitions = [
            f"{BY_DAY}={day}" for day in self.days() if first_day <= day <= last_day
        ]
        return self._read_folders(partitions) if partitions else self._no_rows()

    def spans_by_folder(self, rows: DataFrame) -> list[Row]:
        """Return the time range (``start``, ``end``) of the windows in ``rows`` for each partition (``folder``)."""
        return (
            self._spans(rows, *self._row_levels())
            .select(self._folder_name(), "start", "end")
            .collect()
        )

    def read_spans(self, spans: Sequence[Row]) -> DataFrame | None:
        """Read the rows in time ranges from :meth:`spans_by_folder`. Return None if none of their partitions exist."""
        partitions = self._stored({span.folder for span in spans})
        if not partitions:
            return None
        return self._read_folders(partitions).where(
            self._within([span for span in spans if span.folder in partitions])
        )

    def _scan_near(self, rows: DataFrame) -> DataFrame | None:
        return self.read_spans(self.spans_by_folder(rows))

    def _read_folders(self, partitions: Iterable[str]) -> DataFrame:
        schema = (
            f"{self.spec.schema}, {BY_BATCH} string"
            if BY_BATCH in self._levels
            else self.spec.schema
        )
        reader = self.spark.read.schema(schema).option("basePath", str(self.path))
        return reader.parquet(
            *[f"{self.path}/{partition}" for partition in sorted(partitions)]
        )

    def _row_levels(self) -> list[Column]:
        """Return the partition columns derived from row values, which excludes the batch column."""
        return [
            expr.alias(name) for name, expr in self._levels.items() if name != BY_BATCH
        ]

    def _folder_name(self) -> Column:
        """Build the relative partition path from the :meth:`_row_levels` columns."""
        segments = [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self._levels
            if name != BY_BATCH
        ]
        return F.concat_ws("/", *segments).alias("folder")

    def _folders_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition paths for ``rows``. Only one short string per partition is collected."""
        partitions_df = (
            rows.select(*self._row_levels()).distinct().select(self._folder_name())
        )
        return {row.folder for row in partitions_df.collect()}

    def _stored(self, partitions: set[str]) -> set[str]:
        """Return the subset of ``partitions`` that exist."""
        self._check_layout({partition.split("/")[0] for partition in partitions})
        return {partition for partition in partitions if self.path.holds(partition)}

    def _check_layout(self, top_level_partitions: set[str]) -> None:
        """Reject partitions written with a different slice length, since their rows would be silently missed."""
        expected_columns = list(self._levels)[1:2]
        for partition in top_level_partitions:
            for name in (self.path / partition).names():
                if (
                    not name.startswith(("_", "."))
                    and name.split("=")[:-1] != expected_columns
                ):
                    raise ValueError(
                        f"{self.path}/{partition} was written with a different slice length."
                    )

    def _save(self, rows: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        rows = rows.withColumns(self._levels)
        writer = (
            self._in_time_order(rows, *self._levels) if self.spec.live else rows
        ).write.partitionBy(*self._levels)
        if self.spec.live and BY_BATCH in self._levels:
            writer = writer.option("parquet.page.row.count.limit", _LOOKUP_PAGE_ROWS)
        writer.mode(mode).option("partitionOverwriteMode", overwrite_mode).parquet(
            str(self.path)
        )

    def _replace_folders(self, rows: DataFrame) -> None:
        self._save(rows, "overwrite", "dynamic")

    def _empty(self, partitions: Iterable[str]) -> None:
        """Truncate partitions one by one, since dynamic overwrite skips partitions that have no incoming rows."""
        for partition in partitions:
            subpartition_columns = [BY_BATCH] if BY_BATCH in self._levels else []
            empty_df = (
                self._no_rows()
                .drop(*self._levels)
                .withColumns(dict.fromkeys(subpartition_columns, F.lit("")))
            )
            empty_df.write.partitionBy(*subpartition_columns).mode("overwrite").parquet(
                f"{self.path}/{partition}"
            )


def _build_partition_columns(
    spec: TableSpec, slice_minutes: int | None
) -> dict[str, Column]:
    """Return an ordered mapping of partition column names to their expressions."""
    partition_columns = {}
    for name in spec.folders:
        if name == BY_DAY and spec.time_column:
            partition_columns[name] = utc_day(spec.time_column)
            if spec.live and slice_minutes:
                second_of_day = F.pmod(F.unix_seconds(spec.time_column), DAY)
                partition_columns[f"slice_{slice_minutes}m"] = F.floor(
                    second_of_day / (slice_minutes * MINUTE)
                )
        elif name == BY_SENSOR:
            partition_columns[name] = F.pmod(F.hash("id"), SENSOR_BUCKETS)
        else:
            partition_columns[name] = F.col(name)
    return partition_columns
