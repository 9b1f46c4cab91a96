"""Query plans for outlier tests and seasonal decomposition on each sensor's daily series of one-second means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilnwatch.jobs.global_anomalies import SEASONAL_HYBRID_ESD
from kilnwatch.operators import alerts, esd, lowess, seasonal, stl
from kilnwatch.operators.cleaning import (
    SENSOR_DAY_KEYS,
    build_daily_series,
    filter_valid_means,
)
from kilnwatch.operators.esd_settings import EsdConfig
from kilnwatch.operators.groups import OrderedGroups
from kilnwatch.operators.seasonal import Season
from kilnwatch.sources.dataset import read_input

MACHINE_CYCLE_POINTS = 20


def grubbs_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the most extreme point in each daily series against the Grubbs critical value."""
    return esd.grubbs_test(_read_daily_series(spark, data_dir))


def grubbs_critical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Grubbs critical values for each distinct daily series length at three significance levels."""
    daily_counts = (
        filter_valid_means(read_input(spark, data_dir, "downsampled_history"))
        .groupBy(*SENSOR_DAY_KEYS)
        .count()
    )
    return esd.build_critical_value_table(
        daily_counts.withColumnRenamed("count", "n_points")
    )


def esd_outliers_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ESD outliers in each daily series using the mean and standard deviation."""
    return esd.find_outliers(_read_daily_series(spark, data_dir), EsdConfig())


def esd_outliers_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ESD outliers in each daily series using the median and median absolute deviation."""
    return esd.find_outliers(
        _read_daily_series(spark, data_dir), EsdConfig(hybrid=True)
    )


def esd_proportional_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hybrid ESD outliers, capped at 10% of each daily series instead of ten points."""
    return _count_daily_outliers(
        spark, data_dir, EsdConfig(hybrid=True, max_outliers=None, max_fraction=0.1)
    )


def seasonal_esd_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seasonal hybrid ESD outliers with a constant trend, a cheap and deterministic variant of the daily job."""
    return _count_daily_outliers(
        spark, data_dir, EsdConfig(hybrid=True, season=Season())
    )


def seasonal_esd_known_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ESD outliers in each daily series after removing a machine cycle with a known period."""
    return esd.find_outliers(
        _read_daily_series(spark, data_dir),
        EsdConfig(season=Season(MACHINE_CYCLE_POINTS)),
    )


def seasonal_esd_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual outliers that the daily job counts, using seasonal hybrid ESD with a smoothed trend."""
    return esd.find_outliers(_read_daily_series(spark, data_dir), SEASONAL_HYBRID_ESD)


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the streaming detector and the daily hybrid ESD test agree, per sensor and day."""
    daily_counts = _count_daily_outliers(spark, data_dir, EsdConfig(hybrid=True))
    return alerts.compare_detectors(
        read_input(spark, data_dir, "window_history"), daily_counts
    )


def lowess_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust LOWESS trend to each daily series."""
    return lowess.with_trend(_read_daily_series(spark, data_dir))


def seasonal_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seasonal component of each daily series, assuming five cycles per series."""
    return seasonal.seasonal_pattern(_read_daily_series(spark, data_dir))


def seasonal_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the seasonal component and median from each daily series to get the residuals for the outlier test."""
    return seasonal.seasonal_residuals(_read_daily_series(spark, data_dir))


def season_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seasonal period of each daily series, in seconds, using autocorrelation."""
    return seasonal.estimate_season_lengths(
        read_input(spark, data_dir, "downsampled_history")
    )


def stl_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each daily series into trend, time-varying seasonal and remainder components using STL."""
    return stl.decompose(read_input(spark, data_dir, "downsampled_history"))


def _read_daily_series(spark: SparkSession, data_dir: str) -> OrderedGroups:
    return build_daily_series(read_input(spark, data_dir, "downsampled_history"))


def _count_daily_outliers(
    spark: SparkSession, data_dir: str, test: EsdConfig
) -> DataFrame:
    return esd.count_outliers(_read_daily_series(spark, data_dir), test).drop(
        "start_ts", "end_ts"
    )
