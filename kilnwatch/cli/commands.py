"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kilnwatch import schemas
from kilnwatch.functions.clock import day_span
from kilnwatch.jobs import archive, global_anomalies, locations, repair, retention
from kilnwatch.models import alert_risk, behaviour, faults, forecast, unusual_windows
from kilnwatch.operators import band, baselines, reports
from kilnwatch.plans.catalog import discover_queries
from kilnwatch.settings import Settings
from kilnwatch.sources.dataset import read_input, stream_input
from kilnwatch.sources.location_file import read_location_csv, read_location_lines
from kilnwatch.streaming import (
    activity,
    alerts,
    dashboard,
    detector,
    downsampler,
    readings,
)
from kilnwatch.streaming.runner import StreamRunner, run_with_restarts

TOPIC_STREAMS = {
    "detector": detector.start_detector,
    "downsampler": downsampler.start_downsampler,
    "arrival-detector": detector.start_arrival_detector,
    "on-time-downsampler": downsampler.start_on_time_downsampler,
    "closing-downsampler": downsampler.start_closing_downsampler,
    "deduplicator": readings.start_deduplicator,
}

# Maps each stream name to its start function and its input tables in the data directory.
FOLDER_STREAMS = {
    "sliding-stats": (activity.start_sliding_stats, ["readings"]),
    "sessions": (activity.start_sessions, ["readings"]),
    "totals": (dashboard.start_totals, ["window_history"]),
    "status": (dashboard.start_status, ["window_history", "nodes"]),
    "transitions": (alerts.start_transitions, ["window_history"]),
    "flagged-seconds": (
        alerts.start_flagged_seconds,
        ["window_history", "downsampled_history"],
    ),
}
# Tables whose revisions are compacted by a separate job rather than by the streams that write them.
SEPARATELY_COMPACTED_TABLES = (
    schemas.WINDOWS,
    schemas.DOWNSAMPLED,
    detector.ARRIVAL_WINDOWS,
    downsampler.ON_TIME_SECONDS,
    downsampler.CLOSED_SECONDS,
    activity.SLIDING_STATS,
    alerts.TRANSITIONS,
    alerts.LIVE_TRANSITIONS,
)
MODELS = {
    "faults": (faults.classify_faults, ["readings", "inspections"]),
    "alert-risk": (alert_risk.predict_alert_risk, ["window_history"]),
    "behaviour": (behaviour.cluster_behaviour, ["window_history"]),
    "forecast": (forecast.backtest_forecasts, ["downsampled_history"]),
    "unusual-windows": (unusual_windows.score_windows, ["readings"]),
}


def run_streams(settings: Settings, options: Namespace) -> None:
    """Run streams on the topic; by default the detector and the downsampler."""
    runner = replace(_build_runner(settings, options), preview_rows=options.preview)
    messages = settings.topic().stream(settings.spark)
    names = options.names or ("detector", "downsampler")
    run_with_restarts(
        *[partial(TOPIC_STREAMS[name], messages, runner) for name in names]
    )


def run_dashboard(settings: Settings, options: Namespace) -> None:
    """Run the detector and continuously update each sensor's totals and map marker from its results."""
    locations_df = settings.store().table(schemas.LOCATIONS).read_or_empty()
    messages = settings.topic().stream(settings.spark)
    dashboard.run_live_dashboard(
        messages, locations_df, _build_runner(settings, options), options.alerts
    )


def score_topic(settings: Settings, options: Namespace) -> None:
    """Score each message against its sensor's baseline, computed from stored readings."""
    baselines_df = baselines.robust_baselines(_load_readings(settings, options))
    messages = settings.topic().stream(settings.spark)
    run_with_restarts(
        partial(
            readings.start_scorer,
            messages,
            baselines_df,
            _build_runner(settings, options),
        )
    )


def follow_folder(settings: Settings, options: Namespace) -> None:
    """Run a stream on the readings or windows added to a data directory."""
    start_stream, tables = FOLDER_STREAMS[options.name]

    def read_source(table: str) -> DataFrame:
        reader = read_input if table == "nodes" else stream_input
        return reader(settings.spark, options.data_dir, table)

    run_with_restarts(
        partial(
            start_stream, *map(read_source, tables), _build_runner(settings, options)
        )
    )


def count_daily_anomalies(settings: Settings, options: Namespace) -> None:
    """Count each sensor's seasonal outliers for the given UTC days; by default yesterday."""
    days = options.days or [datetime.now(UTC).date() - timedelta(days=1)]
    store = settings.store()
    downsampled = store.table(schemas.DOWNSAMPLED).read_between(
        day_span(min(days))[0], day_span(max(days))[1]
    )
    global_anomalies.run_for_days(downsampled, store, days, settings.outlier_test())


def count_global_anomalies(settings: Settings, options: Namespace) -> None:
    """Count each sensor's seasonal outliers over the whole downsampled table or a 24-hour range."""
    store = settings.store()
    if options.as_of:
        downsampled = global_anomalies.filter_last_24_hours(
            store.table(schemas.DOWNSAMPLED), options.as_of
        )
    else:
        downsampled = _read_downsampled(settings, options)
    global_anomalies.run_over_history(
        downsampled, store, options.label, settings.outlier_test()
    )


def compact(settings: Settings, options: Namespace) -> None:
    """Compact an append-only downsampled table to one row per sensor and second."""
    repair.compact_seconds(_read_downsampled(settings, options), settings.store())


def settle(settings: Settings, options: Namespace) -> None:
    """Compact the revisions appended by streams into their tables; the streams can keep running."""
    for spec in SEPARATELY_COMPACTED_TABLES:
        settings.store().table(spec).settle(options.everything)


def expire(settings: Settings, options: Namespace) -> None:
    """Replace expired days of the downsampled table with one aggregate per sensor and minute."""
    retention.expire_seconds(
        settings.store(),
        options.as_of or datetime.now(UTC),
        timedelta(hours=options.keep_hours),
    )


def archive_topic(settings: Settings, options: Namespace) -> None:
    """Decode the topic's messages and write them to the readings archive."""
    archive.archive_messages(
        settings.topic().read(settings.spark), settings.store(), options.label
    )


def publish(settings: Settings, options: Namespace) -> None:
    """Publish stored readings to the topic."""
    archive.replay_readings(_load_readings(settings, options), settings.topic())


def backfill(settings: Settings, options: Namespace) -> None:
    """Recompute windows and one-second means from stored readings, after an outage."""
    store = settings.store()
    if options.day:
        readings_df = store.table(schemas.ARCHIVE).read_between(*day_span(options.day))
        order = band.TOPIC_ORDER
    else:
        readings_df = _load_readings(settings, options)
        order = band.ARCHIVE_ORDER
    repair.backfill_windows(readings_df, store.table(schemas.WINDOWS), order)
    repair.backfill_seconds(readings_df, store.table(schemas.DOWNSAMPLED))


def roll_up(settings: Settings, options: Namespace) -> None:
    """Rebuild the second, minute and hour means from stored readings."""
    archive.roll_up(_load_readings(settings, options), settings.store())


def merge_locations(settings: Settings, options: Namespace) -> DataFrame:
    """Merge a CSV file of id,lat,lon into the location table."""
    lines = read_location_lines(settings.spark, options.file)
    return (
        locations.merge_locations(lines, settings.store(), options.label)
        .groupBy("outcome")
        .count()
    )


def report(settings: Settings, options: Namespace) -> DataFrame:
    """Show the data for the dashboard's map or bar chart."""
    store = settings.store()
    windows = store.table(schemas.WINDOWS)
    if options.locations:
        locations_df = read_location_csv(settings.spark, options.locations)
    else:
        locations_df = store.table(schemas.LOCATIONS).read_or_empty()
    if options.name == "map":
        return reports.build_live_map(
            windows.read_newest(reports.MAP_MARKERS), locations_df
        )
    return reports.build_top_sensors_chart(windows.read(), locations_df)


def run_sql(settings: Settings, options: Namespace) -> DataFrame:
    """Run Spark SQL over the window, downsampled, anomaly and location tables."""
    return settings.store().sql(options.statement)


def learn(settings: Settings, options: Namespace) -> DataFrame:
    """Train a model on a data directory, save it, and show its scores; no settings file is required."""
    train, tables = MODELS[options.name]
    return train(
        *[read_input(settings.spark, options.data_dir, table) for table in tables],
        options.model_dir,
    )


def run_query(settings: Settings, options: Namespace) -> DataFrame:
    """Run a predefined query on a data directory; no settings file is required."""
    return discover_queries()[options.name](settings.spark, options.data_dir)


def _build_runner(settings: Settings, options: Namespace) -> StreamRunner:
    return replace(
        settings.runner(follow=not options.once), compact_journals=options.compact
    )


def _read_downsampled(settings: Settings, options: Namespace) -> DataFrame:
    if options.source:
        return settings.spark.read.schema(schemas.DOWNSAMPLED_SCHEMA).parquet(
            options.source
        )
    return settings.store().table(schemas.DOWNSAMPLED).read()


def _load_readings(settings: Settings, options: Namespace) -> DataFrame:
    source_df = settings.spark.read.parquet(options.readings)
    readings_df = (
        source_df
        if "seq" in source_df.columns
        else archive.to_sequenced_readings(source_df)
    )
    return readings_df.to(StructType.fromDDL(schemas.READING_SCHEMA))
