"""Streaming band-based anomaly detector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilnwatch.functions.clock import WINDOW_SECONDS, floor_to
from kilnwatch.operators import band
from kilnwatch.schemas import DECODED_SCHEMA, WINDOWS, TableSpec
from kilnwatch.sources.workspace import materialize
from kilnwatch.streaming.journal import StreamHandoff, Journal
from kilnwatch.streaming.runner import StreamRunner, batch_number

ARRIVAL_WINDOWS = TableSpec(
    "arrival_windows",
    "id bigint, batch_ts timestamp, start_ts timestamp, end_ts timestamp, std_temp double,"
    " num_anomaly int, anomaly boolean",
    "batch_ts",
    slot_seconds=WINDOW_SECONDS,
    live=True,
    revised=True,
)

CHANGELOG_SCHEMA = "id bigint, start_ts timestamp, num_anomaly int, anomaly boolean, batch_number bigint, weight int"
"""Schema of the detector's changelog: new results have weight 1, and retractions of previous results have weight -1."""


def start_detector(messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Detect anomalies in event-time windows and upsert the results into the window table.

    A window is written as soon as it has a reading, and is recomputed whenever another one arrives.
    """
    return _start_detector_stream(
        "detector", messages, runner, band.TOPIC_ORDER, WINDOWS
    )


def start_feeding_detector(
    messages: DataFrame, runner: StreamRunner, *handoffs: StreamHandoff
) -> StreamingQuery:
    """Like :func:`start_detector`, but use a separate checkpoint and publish a changelog to each handoff.

    See :data:`CHANGELOG_SCHEMA` for the row format.
    """
    return _start_detector_stream(
        "feeding_detector", messages, runner, band.TOPIC_ORDER, WINDOWS, handoffs
    )


def start_arrival_detector(messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Detect anomalies in five-second windows of broker arrival time, regardless of event time.

    Windows are based on broker timestamps rather than micro-batch boundaries, so replays are deterministic.
    """
    return _start_detector_stream(
        "arrival_detector", messages, runner, band.ARRIVAL_ORDER, ARRIVAL_WINDOWS
    )


def _start_detector_stream(
    stream_name: str,
    messages: DataFrame,
    runner: StreamRunner,
    order_cols: Sequence[str],
    spec: TableSpec,
    handoffs: Sequence[StreamHandoff] = (),
) -> StreamingQuery:
    journal = Journal(
        runner, stream_name, f"{DECODED_SCHEMA}, window_ts timestamp", "window_ts"
    )
    table = runner.store.table(spec)

    def write_batch(readings: DataFrame, batch_id: str) -> None:
        windowed_readings = readings.withColumn(
            "window_ts", floor_to(order_cols[0], WINDOW_SECONDS)
        )
        with journal.recording(windowed_readings, batch_id) as all_window_readings:
            results = runner.previewed(
                band.detect_windows(all_window_readings, order_cols)
            )
            results = materialize(results) if handoffs else results
            table.revise(results.withColumnRenamed("window_ts", "batch_ts"))
            if handoffs:
                previous_results = band.detect_windows(
                    all_window_readings.where(~F.col("is_new")), order_cols
                )
                weighted_results = results.withColumn("weight", F.lit(1)).union(
                    previous_results.withColumn("weight", F.lit(-1))
                )
                changes = weighted_results.withColumn(
                    "batch_number", F.lit(batch_number(batch_id))
                ).repartition("id")
                for handoff in handoffs:
                    handoff.offer(changes, batch_id)

    return runner.start_on_topic(stream_name, messages, write_batch, WINDOW_SECONDS)
