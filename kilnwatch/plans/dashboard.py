"""Dashboard queries that build maps, charts and alert lists from the stored detector windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilnwatch.operators import alerts, reports
from kilnwatch.sources.dataset import read_input


def live_map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 90 latest windows with location, colour and hover label, for the live map."""
    return reports.build_live_map(
        _read_window_history(spark, data_dir), read_input(spark, data_dir, "nodes")
    )


def top_anomalous_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sensors by total hits with their ranks and locations, for the bar chart."""
    return reports.build_top_sensors_chart(
        _read_window_history(spark, data_dir), read_input(spark, data_dir, "nodes")
    )


def located_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full window history with location and colour, for replaying the map."""
    return reports.join_window_locations(
        _read_window_history(spark, data_dir), read_input(spark, data_dir, "nodes")
    )


def anomaly_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anomalies per map cell and day, for fleets with too many sensors to plot individually."""
    return reports.build_heat_map(
        _read_window_history(spark, data_dir), read_input(spark, data_dir, "nodes")
    )


def daily_top_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most anomalous sensors with their rank on the previous day."""
    return reports.daily_top_sensors(_read_window_history(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive flagged windows into alert episodes."""
    return alerts.find_alert_episodes(_read_window_history(spark, data_dir))


def sensor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean episode duration and mean time between episodes, for maintenance planning."""
    return alerts.compute_reliability(alert_episodes(spark, data_dir))


def flagged_window_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the temperature in the minute before and the minute after the start of each flagged window."""
    return alerts.get_alert_context(
        _read_window_history(spark, data_dir),
        read_input(spark, data_dir, "downsampled_history"),
    )


def flag_threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the window flag against inspection results, for thresholds 0 to 9."""
    return alerts.evaluate_thresholds(
        _read_window_history(spark, data_dir),
        read_input(spark, data_dir, "inspections"),
    )


def _read_window_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "window_history")
