"""Streaming downsamplers with different policies for late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilnwatch.functions.clock import (
    MICROS_PER_SECOND,
    floor_to,
    micros_between,
    add_seconds,
)
from kilnwatch.operators.downsample import merge_partial_sums, compute_partial_sums
from kilnwatch.schemas import BY_BATCH, BY_DAY, DECODED_SCHEMA, DOWNSAMPLED, TableSpec
from kilnwatch.sources.workspace import cached
from kilnwatch.streaming.journal import Journal
from kilnwatch.streaming.runner import StreamRunner

TRIGGER_SECONDS = 10

ON_TIME_SECONDS = TableSpec(
    "downsampled_on_time",
    "id bigint, start_ts timestamp, downsample_avg double, n_on_time bigint, n_late bigint",
    "start_ts",
    slot_seconds=1,
    live=True,
    revised=True,
)
LATE_MESSAGES = TableSpec(
    "late_messages", DECODED_SCHEMA, "broker_ts", (BY_DAY, BY_BATCH)
)
CLOSED_SECONDS = DOWNSAMPLED.named("downsampled_closed")
LATE_MESSAGES_TABLE = LATE_MESSAGES.named("untimely_messages")

_PARTIAL_SUMS_SCHEMA = "id bigint, start_ts timestamp, total decimal(38,18), oversized double, n_counted bigint, n_skipped bigint"


def start_downsampler(messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Maintain the downsampled table with one row per sensor and second, updating rows when late messages arrive."""
    return _start_downsampling_query("downsampler", messages, runner, DOWNSAMPLED)


def start_on_time_downsampler(
    messages: DataFrame, runner: StreamRunner, lateness_seconds: int = 10
) -> StreamingQuery:
    """Average only messages that reached the broker within ``lateness_seconds`` of the end of their event-time second.

    Late messages are counted and written to a separate table. Lateness is evaluated per message, so unlike a watermark
    it does not depend on batch boundaries, and one sensor's clock skew cannot make other sensors' messages late.
    """
    stream_name = "on_time_downsampler"
    journal = Journal(runner, stream_name, _PARTIAL_SUMS_SCHEMA, "start_ts")
    table = runner.store.table(ON_TIME_SECONDS)
    late_table = runner.store.table(LATE_MESSAGES)
    is_on_time = F.col("broker_ts") <= add_seconds(
        floor_to("event_ts", 1), 1 + lateness_seconds
    )

    def write_batch(readings: DataFrame, batch_id: str) -> None:
        late_table.append_batch(readings.where(~is_on_time), batch_id)
        with cached(
            compute_partial_sums(readings, counted=is_on_time)
        ) as sums, journal.recording(sums, batch_id) as all_sums:
            means = merge_partial_sums(all_sums).withColumnsRenamed(
                {"n_counted": "n_on_time", "n_skipped": "n_late"}
            )
            table.revise(means)

    return runner.start_on_topic(stream_name, messages, write_batch, TRIGGER_SECONDS)


def start_closing_downsampler(
    messages: DataFrame, runner: StreamRunner, tolerance_seconds: int = 10
) -> StreamingQuery:
    """Compute per-second means that become final ``tolerance_seconds`` after the second ends, in broker time.

    Only messages whose event time is within that tolerance of their broker timestamp are included. The rest are written
    to a separate table, so a sensor cannot change finalized rows or write far into the future.
    """
    is_on_time = (
        F.abs(micros_between("event_ts", "broker_ts"))
        <= tolerance_seconds * MICROS_PER_SECOND
    )
    return _start_downsampling_query(
        "closing_downsampler",
        messages,
        runner,
        CLOSED_SECONDS,
        F.coalesce(is_on_time, F.lit(False)),
    )


def _start_downsampling_query(
    stream_name: str,
    messages: DataFrame,
    runner: StreamRunner,
    spec: TableSpec,
    is_on_time: Column | None = None,
) -> StreamingQuery:
    journal = Journal(runner, stream_name, _PARTIAL_SUMS_SCHEMA, "start_ts")
    table = runner.store.table(spec)

    def write_batch(readings: DataFrame, batch_id: str) -> None:
        if is_on_time is not None:
            runner.store.table(LATE_MESSAGES_TABLE).append_batch(
                readings.where(~is_on_time), batch_id
            )
            readings = readings.where(is_on_time)
        with cached(compute_partial_sums(readings)) as sums, journal.recording(
            sums, batch_id
        ) as all_sums:
            table.revise(runner.previewed(merge_partial_sums(all_sums)))

    return runner.start_on_topic(stream_name, messages, write_batch, TRIGGER_SECONDS)
