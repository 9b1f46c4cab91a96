"""Merge-on-read Parquet tables that a stream can update every few seconds by writing only the changed rows."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwatch.functions.clock import (
    floor_to,
    timestamp_literal,
    add_seconds,
    to_micros,
    utc_day,
)
from kilnwatch.schemas import TableSpec
from kilnwatch.sources.files import SharedPath
from kilnwatch.sources.folder_table import PartitionedTable
from kilnwatch.sources.table import Table
from kilnwatch.sources.workspace import materialize, scratch_scope

REVISIONS_PER_GENERATION = 32

_OPENED, _SETTLED = "_OPENED", "_SETTLED"


class MergeOnReadTable(Table):
    """A base :class:`PartitionedTable` plus a change log stored alongside it in ``<name>_revisions``.

    :meth:`revise` only appends, with an increasing revision number, and readers take the latest row for each key.
    Revisions are grouped into numbered directories called generations. Only the latest generation is written to, so a
    separate job can compact the others into the base table with :meth:`settle` while the stream runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        root: str,
        slice_minutes: int | None = None,
    ) -> None:
        super().__init__(spark, spec)
        self.settled = PartitionedTable(spark, spec, root, slice_minutes)
        self._log = SharedPath(spark, f"{self.settled.path}_revisions")
        self._next_revision = 0

    def exists(self) -> bool:
        return self.settled.exists()

    def days(self) -> list[date]:
        log_days_df = (
            self._revisions(self._unsettled())
            .select(utc_day(self.spec.time_column))
            .distinct()
            .dropna()
        )
        return sorted(
            {*self.settled.days(), *(day for (day,) in log_days_df.collect())}
        )

    def revise(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        if not self.exists():
            self.settled.upsert(rows)
            return
        generation, offset = divmod(self._next_revision, REVISIONS_PER_GENERATION)
        if not offset or not self._lacks(_SETTLED, generation):
            generation = self._open_generation()
            self._next_revision = generation * REVISIONS_PER_GENERATION
        # Tombstones get an even number and upserts the next odd one, so the upsert wins if a revision has both.
        changes_df = self._conform(rows).withColumn(
            "revision", F.lit(2 * self._next_revision + 1)
        )
        if removed is not None:
            tombstones_df = self._scope(removed, None).withColumn(
                "revision", F.lit(2 * self._next_revision)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._next_revision += 1
        self._in_time_order(changes_df).write.mode("append").parquet(
            self._folder(generation)
        )

    def settle(self, everything: bool = False) -> None:
        generations = self._unsettled() if everything else self._unsettled()[:-1]
        if not generations:
            return
        with scratch_scope(self.spark):
            latest_df = materialize(self._newest(self._revisions(generations)))
            self.settled.upsert(
                latest_df.where("present"), removed=latest_df.where(~F.col("present"))
            )
        for generation in generations:
            self._no_rows().write.mode("overwrite").parquet(self._folder(generation))
            (self._log / f"{generation:07}/{_SETTLED}").touch()

    def append_batch(self, rows: DataFrame, batch_id: str) -> None:
        raise TypeError(
            f"Table {self.spec.name} is revised by identity and has no batches."
        )

    def replace_days(self, rows: DataFrame, days: Sequence[date]) -> None:
        self.settle(everything=True)
        self.settled.replace_days(rows, days)

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        self.settle(everything=True)
        self.settled.upsert(rows, removed)

    def recover(self) -> None:
        self.settled.recover()

    def _save(self, rows: DataFrame, mode: str) -> None:
        self.settle(everything=True)
        self.settled.write(rows, mode)

    def _scan(self, start: datetime | None, end: datetime | None) -> DataFrame:
        if start is None:
            return self._overlaid(self.settled.read(), F.lit(True))
        # A revision can change a row's timestamp within its slot, so widen the filter to slot boundaries.
        ts = F.col(self.spec.time_column)
        slot_seconds = self.spec.slot_seconds
        slot_filter = ts >= floor_to(timestamp_literal(to_micros(start)), slot_seconds)
        if end is not None:
            slot_filter &= ts < add_seconds(
                floor_to(timestamp_literal(to_micros(end)), slot_seconds), slot_seconds
            )
        return self._overlaid(self.settled.read_between(start, end), slot_filter)

    def _scan_near(self, rows: DataFrame) -> DataFrame | None:
        spans = self.settled.spans_by_folder(rows)
        if not spans:
            return None
        base_df = self.settled.read_spans(spans)
        return self._overlaid(
            self._no_rows() if base_df is None else self._conform(base_df),
            self._within(spans),
        )

    def _overlaid(self, base_df: DataFrame, revision_filter: Column) -> DataFrame:
        generations = self._unsettled()
        if not generations:
            return base_df
        revisions_df = self._revisions(generations).where(revision_filter)
        unchanged_df = self._with_slot(base_df).join(
            self._with_slot(revisions_df), self._identity, "anti"
        )
        return self._conform(unchanged_df).union(
            self._conform(self._newest(revisions_df).where("present"))
        )

    def _newest(self, revisions_df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.max_by(name, "revision").alias(name)
            for name in self.schema.names
            if name not in self._identity
        ]
        is_present = (F.max("revision") % 2 == 1).alias("present")
        return (
            self._with_slot(revisions_df)
            .groupBy(*self._identity)
            .agg(*agg_exprs, is_present)
        )

    def _revisions(self, generations: range) -> DataFrame:
        if not generations:
            return self._no_rows()
        return self.spark.read.schema(f"{self.spec.schema}, revision int").parquet(
            *map(self._folder, generations)
        )

    def _folder(self, generation: int) -> str:
        """Return a generation's data path, one level below its marker files so that truncation preserves them."""
        return f"{self._log}/{generation:07}/rows"

    def _open_generation(self) -> int:
        generation = self._generations()
        SharedPath(self.spark, self._folder(generation)).make_folder()
        (self._log / f"{generation:07}/{_OPENED}").touch()
        return generation

    def _lacks(self, marker: str, generation: int) -> bool:
        return not self._log.holds(f"{generation:07}/{marker}")

    def _generations(self) -> int:
        """Count generations. They are opened and compacted in order, so binary search avoids a large listing."""
        upper_bound = next(
            2**exponent for exponent in count() if self._lacks(_OPENED, 2**exponent - 1)
        )
        return bisect_left(range(upper_bound), True, key=partial(self._lacks, _OPENED))

    def _unsettled(self) -> range:
        generations = range(self._generations())
        return generations[
            bisect_left(generations, True, key=partial(self._lacks, _SETTLED)) :
        ]
