"""Streams that maintain one row per sensor for the dashboard.

Their state is bounded by the number of sensors and never expires, which suits Spark's built-in state store.
Aggregations run in update mode, and each micro-batch upserts the sensors that changed.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilnwatch.functions.clock import WINDOW_SECONDS, floor_to
from kilnwatch.functions.display import status_color
from kilnwatch.operators.cleaning import filter_valid_windows
from kilnwatch.operators.locations import deduplicate_locations
from kilnwatch.schemas import BY_SENSOR, TableSpec
from kilnwatch.sources.table import Table
from kilnwatch.sources.workspace import materialize
from kilnwatch.streaming import alerts, detector
from kilnwatch.streaming.journal import StreamHandoff
from kilnwatch.streaming.runner import StreamRunner, run_with_restarts

TOTALS = TableSpec(
    "anomaly_totals",
    "id bigint, n_windows bigint, n_flagged bigint, tot_anom bigint, last_flagged_ts timestamp",
    folders=(BY_SENSOR,),
    revised=True,
)
STATUS = TableSpec(
    "sensor_status",
    "id bigint, start_ts timestamp, num_anomaly int, anomaly boolean, lat double, lon double, color string",
    folders=(BY_SENSOR,),
    revised=True,
)
LIVE_TOTALS = replace(
    TOTALS,
    name="live_totals",
    schema="id bigint, n_windows bigint, n_flagged bigint, tot_anom bigint",
)
LIVE_STATUS = STATUS.named("live_status")


def run_live_dashboard(
    messages: DataFrame,
    nodes: DataFrame,
    runner: StreamRunner,
    with_alerts: bool = False,
) -> None:
    """Run the detector together with a downstream query that maintains each sensor's totals and map marker.

    An updated window comes with a retraction of its previous result, so it is counted exactly once. ``with_alerts``
    adds a stream of alert transitions, which only receives results from runs that have this option enabled.
    Unless ``runner.follow`` is set, this returns when all streams have caught up.
    """
    consumers = {"live_dashboard": partial(_start_dashboard_stream, nodes=nodes)}
    if with_alerts:
        consumers["live_transitions"] = alerts.start_live_transitions
    handoffs = [
        StreamHandoff(runner, stream_name, detector.CHANGELOG_SCHEMA)
        for stream_name in consumers
    ]
    start_detector = partial(
        detector.start_feeding_detector, messages, runner, *handoffs
    )
    query_factories = [
        partial(start_consumer, handoff.stream(), runner=replace(runner, follow=True))
        for start_consumer, handoff in zip(consumers.values(), handoffs)
    ]
    if runner.follow:
        run_with_restarts(start_detector, *query_factories)
        return
    with ExitStack() as stack:
        queries = []
        for start_query in query_factories:
            queries.append(start_query())
            stack.callback(queries[-1].stop)
        run_with_restarts(start_detector)
        for query in queries:
            query.processAllAvailable()


def start_totals(windows: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Maintain per-sensor running totals of windows, flagged windows and anomalies, so charts avoid full scans."""
    totals = (
        windows.where(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.count("*").alias("n_windows"),
            F.count_if("anomaly").alias("n_flagged"),
            F.sum("num_anomaly").alias("tot_anom"),
            F.max(F.when(F.col("anomaly"), F.col("start_ts"))).alias("last_flagged_ts"),
        )
    )
    table = runner.store.table(TOTALS)
    return runner.start(
        "totals",
        totals,
        lambda updates, _: _update(table, updates),
        output_mode="update",
    )


def start_status(
    windows: DataFrame, nodes: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Update each sensor's map marker from its latest window, using a startup snapshot of ``nodes`` for locations."""
    latest_window = F.max(F.struct("start_ts", "num_anomaly", "anomaly")).alias(
        "newest"
    )
    # Unlike "newest.*", inline drops the aggregate's sort order, which would stop Spark 4.1 from caching a micro-batch.
    markers = (
        filter_valid_windows(windows)
        .groupBy("id")
        .agg(latest_window)
        .select("id", F.inline(F.array("newest")))
    )
    write_markers = _build_marker_writer(nodes, runner.store.table(STATUS))
    return runner.start(
        "status",
        markers,
        lambda updates, _: write_markers(updates),
        output_mode="update",
    )


def _start_dashboard_stream(
    changes: DataFrame, nodes: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    weight = F.col("weight")
    window_ts = floor_to("start_ts", WINDOW_SECONDS).alias("window_ts")
    sensor_stats = changes.groupBy("id").agg(
        F.sum(weight).alias("n_windows"),
        F.sum(weight * F.col("anomaly").cast("int")).alias("n_flagged"),
        F.sum(weight * F.col("num_anomaly")).alias("tot_anom"),
        F.max(
            F.struct(
                window_ts,
                "batch_number",
                "weight",
                "start_ts",
                "num_anomaly",
                "anomaly",
            )
        ).alias("newest"),
    )
    totals_table = runner.store.table(LIVE_TOTALS)
    write_markers = _build_marker_writer(nodes, runner.store.table(LIVE_STATUS))

    def write_batch(updates: DataFrame, _: str) -> None:
        _update(totals_table, updates)
        write_markers(updates)

    dashboard_df = sensor_stats.select(
        *totals_table.schema.names, F.inline(F.array("newest"))
    )
    return runner.start(
        "live_dashboard",
        dashboard_df,
        write_batch,
        trigger_seconds=1,
        output_mode="update",
    )


def _build_marker_writer(nodes: DataFrame, table: Table) -> Callable[[DataFrame], None]:
    locations = materialize(deduplicate_locations(nodes))
    return lambda updates: _update(
        table, updates.join(locations, "id", "left").withColumn("color", status_color())
    )


def _update(table: Table, updates: DataFrame) -> None:
    """Upsert ``updates`` and compact the table. With one row per sensor, it is small enough to compact every batch."""
    table.revise(updates)
    table.settle()
