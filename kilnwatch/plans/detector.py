"""Queries that run the band detector and other per-reading analyses on the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilnwatch.operators import band, baselines, changes, downsample, filters
from kilnwatch.sources.dataset import read_input


def band_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the band detector on every five-second window of the archive."""
    return band.detect_windows(read_input(spark, data_dir, "readings")).drop(
        "window_ts"
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the centred three-point rolling means used by the detector."""
    return band.rolling_means(read_input(spark, data_dir, "readings"))


def band_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings outside the rolling band, with the band's lower and upper limits."""
    return band.find_band_hits(read_input(spark, data_dir, "readings"))


def band_whole_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the band detector on each sensor's full history as a single window."""
    return band.detect_whole_series(read_input(spark, data_dir, "readings"))


def band_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and flagged windows per sensor for band widths of one to five standard deviations."""
    return band.sweep_widths(read_input(spark, data_dir, "readings"))


def downsample_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the archive to one-second mean temperatures."""
    return downsample.downsample(read_input(spark, data_dir, "readings"))


def median_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact median and median absolute deviation."""
    return baselines.robust_baselines(read_input(spark, data_dir, "readings"))


def zscore_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's z-score from its sensor's mean and standard deviation."""
    return baselines.standard_scores(read_input(spark, data_dir, "readings"))


def zscore_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's robust z-score from its sensor's median and median absolute deviation."""
    return baselines.robust_scores(read_input(spark, data_dir, "readings"))


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline and spread after three-sigma clipping. Clipped readings stay excluded."""
    return baselines.sigma_clipped_baselines(read_input(spark, data_dir, "readings"))


def noise_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's readings as a Gaussian signal plus exponential noise, which indicates a failing asset."""
    return baselines.fit_noise_model(read_input(spark, data_dir, "readings"))


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of twenty or more identical readings, which the band detector cannot detect."""
    return changes.stuck_runs(read_input(spark, data_dir, "readings"))


def low_high_pass_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each reading into an exponentially smoothed low-pass component and a high-pass residual."""
    return filters.apply_low_high_pass(read_input(spark, data_dir, "readings"))
