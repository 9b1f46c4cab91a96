"""Query plans that replay a stored table through a streaming job to completion and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilnwatch.jobs import global_anomalies
from kilnwatch.operators import baselines, health, reports
from kilnwatch.schemas import DOWNSAMPLED, LOCATIONS, WINDOWS, TableSpec
from kilnwatch.sources.dataset import read_input, stream_input
from kilnwatch.streaming import (
    activity,
    alerts,
    dashboard,
    detector,
    downsampler,
    readings,
)
from kilnwatch.streaming.runner import StreamRunner, await_all_queries


def anomaly_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector on the topic and return the window table."""
    runner = StreamRunner.scratch(spark)
    await_all_queries(
        detector.start_detector(_read_topic_stream(spark, data_dir), runner)
    )
    return _read_output_table(runner, WINDOWS)


def arrival_batch_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector over five-second windows of broker arrival time."""
    runner = StreamRunner.scratch(spark)
    await_all_queries(
        detector.start_arrival_detector(_read_topic_stream(spark, data_dir), runner)
    )
    return _read_output_table(runner, detector.ARRIVAL_WINDOWS)


def downsample_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming downsampler on the topic and return the one-second means."""
    runner = StreamRunner.scratch(spark)
    await_all_queries(
        downsampler.start_downsampler(_read_topic_stream(spark, data_dir), runner)
    )
    return _read_output_table(runner, DOWNSAMPLED)


def stream_downsample_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-second means from messages that arrived at most ten seconds late."""
    runner = StreamRunner.scratch(spark)
    await_all_queries(
        downsampler.start_on_time_downsampler(
            _read_topic_stream(spark, data_dir), runner
        )
    )
    return _read_output_table(runner, downsampler.ON_TIME_SECONDS)


def stream_closed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-second means, quarantining messages whose event and broker times differ by over ten seconds."""
    runner = StreamRunner.scratch(spark)
    await_all_queries(
        downsampler.start_closing_downsampler(
            _read_topic_stream(spark, data_dir), runner
        )
    )
    return _read_output_table(runner, downsampler.CLOSED_SECONDS)


def both_streams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector and downsampler concurrently on one topic and reconcile their tables per sensor."""
    runner = StreamRunner.scratch(spark)
    messages = _read_topic_stream(spark, data_dir)
    await_all_queries(
        detector.start_detector(messages, runner),
        downsampler.start_downsampler(messages, runner),
    )
    return health.reconcile_tables(
        _read_output_table(runner, WINDOWS), _read_output_table(runner, DOWNSAMPLED)
    )


def topic_to_top_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline end to end and return the ten sensors with the most anomalies."""
    return reports.rank_top_sensors(anomaly_stream_job(spark, data_dir))


def topic_to_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard stream alongside the detector and return each sensor's totals and latest window."""
    runner = StreamRunner.scratch(spark)
    dashboard.run_live_dashboard(
        _read_topic_stream(spark, data_dir),
        _read_output_table(runner, LOCATIONS),
        runner,
    )
    status = _read_output_table(runner, dashboard.LIVE_STATUS).select(
        "id", "start_ts", "num_anomaly", "anomaly"
    )
    return _read_output_table(runner, dashboard.LIVE_TOTALS).join(status, "id")


def topic_to_global_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline end to end: downsample the topic, then count seasonal outliers per sensor."""
    runner = StreamRunner.scratch(spark)
    await_all_queries(
        downsampler.start_downsampler(_read_topic_stream(spark, data_dir), runner)
    )
    downsampled = _read_output_table(runner, DOWNSAMPLED)
    anomaly_counts = global_anomalies.run_over_history(
        downsampled, runner.store, "topic"
    ).read()
    point_counts = (
        downsampled.groupBy("id").count().withColumnRenamed("count", "n_points")
    )
    return point_counts.join(anomaly_counts.select("id", "num_anomaly"), "id")


def stream_dedupe_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's readings."""
    runner = StreamRunner.scratch(spark)
    await_all_queries(
        readings.start_deduplicator(_read_topic_stream(spark, data_dir), runner)
    )
    return _read_output_table(runner, readings.CLEAN_READINGS)


def stream_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's readings against each sensor's robust baseline from the archive."""
    runner = StreamRunner.scratch(spark)
    sensor_baselines = baselines.robust_baselines(
        read_input(spark, data_dir, "readings")
    )
    await_all_queries(
        readings.start_scorer(
            _read_topic_stream(spark, data_dir), sensor_baselines, runner
        )
    )
    return _read_output_table(runner, readings.SCORED_READINGS)


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor statistics over 30-second windows that slide every five seconds."""
    runner = StreamRunner.scratch(spark)
    await_all_queries(
        activity.start_sliding_stats(stream_input(spark, data_dir, "readings"), runner)
    )
    return _read_output_table(runner, activity.SLIDING_STATS)


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings, starting a new session after a gap of more than ten seconds."""
    runner = StreamRunner.scratch(spark)
    await_all_queries(
        activity.start_sessions(stream_input(spark, data_dir, "readings"), runner)
    )
    return _read_output_table(runner, activity.SESSIONS)


def stream_anomaly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's running anomaly totals for the dashboard bar chart."""
    runner, windows = _replay_window_history(spark, data_dir)
    await_all_queries(dashboard.start_totals(windows, runner))
    return _read_output_table(runner, dashboard.TOTALS)


def stream_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest status and location for the dashboard map."""
    runner, windows = _replay_window_history(spark, data_dir)
    await_all_queries(
        dashboard.start_status(windows, read_input(spark, data_dir, "nodes"), runner)
    )
    return _read_output_table(runner, dashboard.STATUS)


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's alert state transitions (raised or cleared)."""
    runner, windows = _replay_window_history(spark, data_dir)
    await_all_queries(alerts.start_transitions(windows, runner))
    return _read_output_table(runner, alerts.TRANSITIONS)


def stream_flagged_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flagged window to the one-second means in its time range."""
    runner, windows = _replay_window_history(spark, data_dir)
    await_all_queries(
        alerts.start_flagged_seconds(
            windows, stream_input(spark, data_dir, "downsampled_history"), runner
        )
    )
    return _read_output_table(runner, alerts.FLAGGED_SECONDS)


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "topic_messages")


def _replay_window_history(
    spark: SparkSession, data_dir: str
) -> tuple[StreamRunner, DataFrame]:
    """Return a runner and the window history stream. Micro-batches span days, so daily partitions are sufficient."""
    return StreamRunner.scratch(spark, slice_minutes=None), stream_input(
        spark, data_dir, "window_history"
    )


def _read_output_table(runner: StreamRunner, spec: TableSpec) -> DataFrame:
    return runner.store.table(spec).read_or_empty()
