"""Query plans for gaps, drift and level shifts in the stored one-second means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilnwatch.operators import changes, gaps, reports
from kilnwatch.operators.cleaning import build_daily_series
from kilnwatch.sources.dataset import read_input


def collect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the one-second means into one time-ordered array per sensor and day."""
    return reports.collect_series_arrays(_read_downsampled_history(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sensor's stored data that last at least one detector window."""
    return gaps.find_reporting_gaps(_read_downsampled_history(spark, data_dir))


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's series to one-second intervals, interpolating gaps of up to a minute."""
    return gaps.fill_gaps(_read_downsampled_history(spark, data_dir))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's drift in degrees per day."""
    return changes.estimate_drift(_read_downsampled_history(spark, data_dir))


def level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest level shift per sensor and day."""
    return changes.find_level_shifts(
        build_daily_series(_read_downsampled_history(spark, data_dir))
    )


def cusum_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CUSUM alarms for small, persistent shifts."""
    return changes.cusum_alarms(
        build_daily_series(_read_downsampled_history(spark, data_dir))
    )


def _read_downsampled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "downsampled_history")
