"""Filter each table to its valid rows and build the time series used by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.clock import utc_day
from kilnwatch.functions.numbers import exact_mean, to_hundredths, is_finite
from kilnwatch.operators.groups import Groups, OrderedGroups, split_groups_by_size

SENSOR_DAY_KEYS = ["id", "utc_day"]


def is_valid_reading() -> Column:
    """Check that a reading has a sensor ID, a timestamp and a finite temperature."""
    return F.col("id").isNotNull() & F.col("event_ts").isNotNull() & is_finite("val")


def is_valid_mean() -> Column:
    """Check that a downsampled row has a sensor ID and a finite mean."""
    return F.col("id").isNotNull() & is_finite("downsample_avg")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings, without deduplicating resent ones."""
    return readings.where(is_valid_reading())


def filter_valid_means(downsampled: DataFrame) -> DataFrame:
    """Return the valid downsampled rows with ``utc_day`` added. Duplicates are kept."""
    return downsampled.where(is_valid_mean()).withColumn("utc_day", utc_day("start_ts"))


def filter_valid_windows(windows: DataFrame) -> DataFrame:
    """Return detector windows that have a sensor ID and a start time, with ``utc_day`` added. Duplicates are kept."""
    valid_windows = windows.where(
        F.col("id").isNotNull() & F.col("start_ts").isNotNull()
    )
    return valid_windows.withColumn("utc_day", utc_day("start_ts"))


def average_per_second(downsampled: DataFrame) -> DataFrame:
    """Average the stored values into one ``temperature`` per sensor and ``start_ts``.

    The result has at most 86,400 rows per sensor and day, regardless of duplicates in the input.
    """
    return (
        filter_valid_means(downsampled)
        .groupBy("id", "start_ts")
        .agg(exact_mean("downsample_avg").alias("temperature"))
    )


def group_seconds_by_day(downsampled: DataFrame) -> Groups:
    """Return the :func:`average_per_second` values grouped by sensor and ``utc_day``, for per-day processing."""
    daily_groups = split_groups_by_size(
        filter_valid_means(downsampled), SENSOR_DAY_KEYS
    )
    return daily_groups.aggregate("start_ts", temperature=exact_mean("downsample_avg"))


def build_daily_series(downsampled: DataFrame) -> OrderedGroups:
    """Build one series of stored means per sensor and UTC day, ordered by time and then by value."""
    return split_groups_by_size(
        filter_valid_means(downsampled), SENSOR_DAY_KEYS
    ).ordered_by("start_ts", "downsample_avg")


def build_full_series(downsampled: DataFrame) -> OrderedGroups:
    """Build one series of stored means per sensor across all days, ordered by time and then by value."""
    means = filter_valid_means(downsampled).drop("utc_day")
    return split_groups_by_size(means, ["id"]).ordered_by("start_ts", "downsample_avg")


def with_moments(series: OrderedGroups, **aggs: Column) -> OrderedGroups:
    """Add each series' ``mean`` and sample ``std`` to its rows, computing any extra ``aggs`` in the same pass."""
    with_stats = series.with_totals(
        mean=F.avg(to_hundredths("downsample_avg")),
        std=F.stddev_samp("downsample_avg"),
        **aggs,
    )
    return with_stats.with_columns(mean=F.col("mean") / 100)
