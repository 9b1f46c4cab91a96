"""Start streaming queries with separate checkpoints and await their termination."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kilnwatch.operators import messages as wire
from kilnwatch.schemas import REJECTS, TableSpec
from kilnwatch.session import (
    GROUPS_ARE_SMALL,
    THROUGHPUT_SETTINGS,
    apply_default_settings,
    get_max_group_rows,
)
from kilnwatch.sources.background import in_background
from kilnwatch.sources.files import SharedPath
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.table import Table
from kilnwatch.sources.workspace import cached, create_scratch_dir, scratch_scope

_LOG = logging.getLogger(__name__)

LIVE_SLICE_MINUTES = 10
DEFAULT_TRIGGER_SECONDS = 5

BatchWriter = Callable[[DataFrame, str], None]
"""Callback that takes a non-empty, cached micro-batch and its label. A retry receives the same batch and label."""


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries against a shared table store and checkpoint root.

    Attributes:
        store: the destination of the result tables.
        checkpoints: a shared directory; each stream keeps its offsets and state in a subdirectory named after it.
        follow: keep waiting for new data instead of stopping once all available data has been processed.
        preview_rows: the number of result rows per micro-batch that the detector and the downsampler print.
        compact_journals: on startup, compact each journal's small batch partitions into one per time slice.
    """

    store: TableStore
    checkpoints: str
    follow: bool = False
    preview_rows: int = 0
    compact_journals: bool = False

    @staticmethod
    def scratch(
        spark: SparkSession, slice_minutes: int | None = LIVE_SLICE_MINUTES
    ) -> StreamRunner:
        """Create a runner for a one-off full replay into temporary tables that last until the application exits."""
        return StreamRunner(
            TableStore.scratch(spark, slice_minutes),
            create_scratch_dir(spark, "streams"),
        )

    def state_folder(self, stream_name: str) -> SharedPath:
        """Return the directory for stream state that is not part of Spark's own checkpoint."""
        return SharedPath(self.store.spark, f"{self.checkpoints}/{stream_name}/tables")

    def state_table(self, stream_name: str, spec: TableSpec) -> Table:
        """Return a stream's private state table, stored next to its checkpoint."""
        return replace(
            self.store, destination=str(self.state_folder(stream_name))
        ).table(spec)

    def rejects(self, stream_name: str) -> Table:
        """Return the dead-letter table for a stream's rejected messages."""
        return self.store.table(REJECTS.named(f"{stream_name}_rejects"))

    def previewed(self, df: DataFrame) -> DataFrame:
        """Print the first :attr:`preview_rows` rows of ``df`` and return it unchanged. Printing costs an extra job."""
        if self.preview_rows:
            df.show(self.preview_rows, truncate=False)
        return df

    def start(
        self,
        stream_name: str,
        rows: DataFrame,
        writer: BatchWriter,
        trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
        output_mode: str = "append",
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``writer`` on each non-empty micro-batch of ``rows`` and fails if it raises.

        ``prepare`` transforms each micro-batch before it is cached.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            start_time = time.monotonic()
            # Each stream runs in a cloned session, so the caller's settings are unaffected.
            apply_default_settings(spark, THROUGHPUT_SETTINGS)
            # Batch ids reset with a new checkpoint, so include the query id to keep labels unique.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(spark), cached(
                prepare(batch_df) if prepare else batch_df
            ) as prepared_df:
                if row_count := prepared_df.count():
                    spark.conf.set(
                        GROUPS_ARE_SMALL, 2 * row_count <= get_max_group_rows(spark)
                    )
                    writer(prepared_df, f"{query_id}-{batch_id}")
            elapsed = time.monotonic() - start_time
            level = (
                logging.WARNING
                if self.follow and elapsed > trigger_seconds
                else logging.INFO
            )
            _LOG.log(
                level,
                "%s: batch %d with %d rows took %.1f s",
                stream_name,
                batch_id,
                row_count,
                elapsed,
            )

        trigger = (
            {"processingTime": f"{trigger_seconds} seconds"}
            if self.follow
            else {"availableNow": True}
        )
        return (
            rows.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self.checkpoints}/{stream_name}")
            .trigger(**trigger)
            .start()
        )

    def start_on_topic(
        self,
        stream_name: str,
        messages: DataFrame,
        writer: BatchWriter,
        trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
    ) -> StreamingQuery:
        """Like :meth:`start`, but decode raw messages: readings go to ``writer``, invalid rows to :meth:`rejects`."""
        rejects = self.rejects(stream_name)
        decode = wire.build_decoder()

        def route(decoded: DataFrame, batch_label: str) -> None:
            with in_background(
                decoded.sparkSession,
                lambda: rejects.append_batch(wire.rejected(decoded), batch_label),
            ):
                writer(wire.select_accepted_readings(decoded), batch_label)

        return self.start(
            stream_name,
            messages,
            route,
            trigger_seconds,
            prepare=lambda df: decode(wire.spread(df)),
        )


def batch_number(batch_label: str) -> int:
    """Extract the micro-batch id from a batch label."""
    return int(batch_label.rpartition("-")[2])


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, then raise the first failure. A failed query does not stop the others."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise failures[0]


def run_with_restarts(
    *start_fns: Callable[[], StreamingQuery], max_attempts: int = 3
) -> None:
    """Start and await queries, restarting failed ones from their checkpoints while the others keep running.

    If a query fails ``max_attempts`` times without completing a batch in between, stop all queries and raise its error.
    """
    active_queries, failure_counts = {}, Counter()
    try:
        for start_fn in start_fns:
            active_queries[start_fn] = start_fn()
        while active_queries:
            for start_fn, query in list(active_queries.items()):
                try:
                    if query.awaitTermination(timeout=1):
                        del active_queries[start_fn]
                except StreamingQueryException:
                    failure_counts[start_fn] = (
                        1 if query.lastProgress else failure_counts[start_fn] + 1
                    )
                    if failure_counts[start_fn] >= max_attempts:
                        raise
                    _LOG.warning("Stream %s failed and is being resumed.", query.id)
                    active_queries[start_fn] = start_fn()
    finally:
        for query in active_queries.values():
            query.stop()
