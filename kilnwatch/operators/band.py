"""Rolling-band anomaly detector.

Within a sensor's window, each reading is compared with the centred three-point rolling mean of the previous
reading; the first reading is compared with that of the last. A reading is a *hit* if it lies strictly more than
``width`` standard deviations of the window from that mean. A window with more than one hit is *flagged*.

The standard deviation is rounded to three decimals before use. Decimal ties, both in that rounding and at the band
limits, are resolved as in exact arithmetic rather than by floating-point error. The error tolerance is at most
4e-9, regardless of the magnitude of the values.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.clock import WINDOW_SECONDS, floor_to
from kilnwatch.functions.numbers import (
    LARGE_VALUE_THRESHOLD,
    float_error_bound,
    precise_difference,
    wrap_large_value,
    round_half_away,
    rounded_midpoint,
)
from kilnwatch.operators.cleaning import filter_valid_readings
from kilnwatch.operators.groups import OrderedGroups, split_groups_by_size

BAND_WIDTH = 3
MAX_ALLOWED_HITS = 1

ARCHIVE_ORDER = ("event_ts", "seq")
TOPIC_ORDER = ("event_ts", "topic_partition", "topic_offset")
ARRIVAL_ORDER = ("broker_ts", "topic_partition", "topic_offset")


def detect_windows(
    readings: DataFrame,
    order_cols: Sequence[str] = ARCHIVE_ORDER,
    seconds: int = WINDOW_SECONDS,
    width: float = BAND_WIDTH,
) -> DataFrame:
    """Return one detection result per sensor and window, windowing on the first column of ``order_cols``.

    ``window_ts`` is the window's start; ``start_ts`` and ``end_ts`` are its earliest and latest event times,
    truncated to the second, and ``rol_avg_read`` is its last rolling mean.
    """
    window_stats = _banded_windows(readings, order_cols, seconds).aggregate(
        start_ts=floor_to(F.min("event_ts"), 1),
        end_ts=floor_to(F.max("event_ts"), 1),
        std_temp=F.max("std_temp"),
        rol_avg_read=rounded_midpoint(*_last_two_values(), 3),
        num_anomaly=_count_hits(width).cast("int"),
    )
    return window_stats.rows().withColumn("anomaly", _is_flagged("num_anomaly"))


def detect_whole_series(readings: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Return one detection result per sensor, treating all of its readings as a single window."""
    series = split_groups_by_size(filter_valid_readings(readings), ["id"]).ordered_by(
        *ARCHIVE_ORDER
    )
    series_stats = _with_band(series).aggregate(
        start_ts=F.min("event_ts"),
        end_ts=F.max("event_ts"),
        n_readings=F.count("*"),
        std_temp=F.max("std_temp"),
        num_anomaly=_count_hits(width),
    )
    return series_stats.rows().withColumn("anomaly", _is_flagged("num_anomaly"))


def rolling_means(readings: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Return each reading with its own ``rolling_mean`` and the ``reference_mean`` that it is compared with."""
    with_means = _with_reference_means(readings, seconds)
    return with_means.select(
        "seq", "id", "event_ts", "val", "rolling_mean", "reference_mean"
    )


def find_band_hits(
    readings: DataFrame, seconds: int = WINDOW_SECONDS, width: float = BAND_WIDTH
) -> DataFrame:
    """Return the readings outside the band, with the band limits and the ``side`` that was breached."""
    centre = F.col("reference_mean")
    half_width = F.col("std_temp") * width
    hits = _with_reference_means(readings, seconds).where(_is_hit(width))
    return hits.select(
        "seq",
        "id",
        "event_ts",
        "val",
        (centre - half_width).alias("lower_limit"),
        (centre + half_width).alias("upper_limit"),
        F.when(F.col("val") > centre, "high").otherwise("low").alias("side"),
    )


def sweep_widths(
    readings: DataFrame,
    widths: Sequence[float] = (1, 2, 3, 4, 5),
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count hits and flagged windows per sensor for each band width, in a single pass over the readings."""
    width_by_col = {f"hits_{index}": width for index, width in enumerate(widths)}
    per_window = _banded_windows(readings, ARCHIVE_ORDER, seconds).aggregate(
        **{hits_col: _count_hits(width) for hits_col, width in width_by_col.items()}
    )
    per_width = [
        F.struct(
            F.lit(width).alias("width"),
            F.count("*").alias("n_windows"),
            F.sum(hits_col).alias("n_hits"),
            F.count_if(_is_flagged(hits_col)).alias("n_flagged"),
        )
        for hits_col, width in width_by_col.items()
    ]
    return (
        per_window.rows()
        .groupBy("id")
        .agg(F.array(*per_width).alias("sweep"))
        .select("id", F.inline("sweep"))
    )


def _banded_windows(
    readings: DataFrame, order_cols: Sequence[str], seconds: int
) -> OrderedGroups:
    windowed = filter_valid_readings(readings).withColumn(
        "window_ts", floor_to(order_cols[0], seconds)
    )
    return _with_band(
        split_groups_by_size(windowed, ["id", "window_ts"]).ordered_by(*order_cols)
    )


def _with_band(windows: OrderedGroups) -> OrderedGroups:
    """Add the rolling means and the rounded standard deviation, in a single pass over each window.

    The last rolling mean is not available during that pass, so the first reading's ``reference_mean`` is null.
    """
    value = F.col("val")
    min_val = F.col("lowest")
    max_val = F.col("highest")
    std_inputs = {
        "std": value,
        "std_folded": wrap_large_value(value, 0),
        "std_refolded": wrap_large_value(value, 0.5),
    }
    # Wrap large, closely spaced values to preserve precision. They cross a wrap boundary in at most one of the two
    # variants, which can only inflate the standard deviation, so take the smaller result.
    use_wrapped = (F.greatest(min_val, -max_val) >= LARGE_VALUE_THRESHOLD) & (
        max_val - min_val < LARGE_VALUE_THRESHOLD
    )
    std = F.coalesce(F.when(use_wrapped, F.least("std_folded", "std_refolded")), "std")
    lag_diffs = [
        precise_difference(value, F.col(lag_col))
        for lag_col in ("previous", "second_previous")
    ]
    return (
        windows.with_totals(
            lowest=F.min(value),
            highest=F.max(value),
            **{name: F.stddev_samp(col) for name, col in std_inputs.items()},
        )
        .with_neighbours("val", second_previous=-2, previous=-1, following=1)
        .with_columns(
            std=std,
            noise=float_error_bound(min_val, max_val),
            deviation=F.coalesce((lag_diffs[0] + lag_diffs[1]) / 3, lag_diffs[0] / 2),
            rolling_mean=_mean_of_present("previous", "val", "following"),
            reference_mean=_mean_of_present("second_previous", "previous", "val"),
        )
        .with_columns(std_temp=round_half_away(F.col("std"), 3, F.col("noise")))
    )


def _with_reference_means(readings: DataFrame, seconds: int) -> DataFrame:
    """Return every reading with its ``reference_mean``, including the first reading of each window."""
    tail = dict(zip(("second_last", "last"), _last_two_values()))
    windows = _banded_windows(readings, ARCHIVE_ORDER, seconds).with_totals(
        last_mean=_last_rolling_mean(), **tail
    )
    term1, term2 = (precise_difference(F.col("val"), F.col(name)) / 2 for name in tail)
    return windows.rows().withColumns(
        {
            "reference_mean": F.coalesce("reference_mean", "last_mean"),
            "deviation": F.coalesce("deviation", term1 + term2),
        }
    )


def _mean_of_present(left: str, middle: str, right: str) -> Column:
    """Return the mean of three consecutive values, ignoring nulls in the outer two."""
    a, b, c = F.col(left), F.col(middle), F.col(right)
    return F.coalesce((a + b + c) / 3, (a + b) / 2, (b + c) / 2, b)


def _last_rolling_mean() -> Column:
    """Return an aggregate expression for the rolling mean of a window's last reading."""
    return F.max(F.when(F.isnull("following"), F.col("rolling_mean")))


def _last_two_values() -> list[Column]:
    """Return aggregate expressions for the two inputs to a window's last rolling mean; a single reading is repeated."""
    return [
        F.max(F.when(F.isnull("following"), value))
        for value in (F.coalesce("previous", "val"), F.col("val"))
    ]


def _count_hits(width: float) -> Column:
    """Return an aggregate expression that counts a window's hits, including any on its first reading."""
    first_value = F.max(F.when(F.isnull("previous"), F.col("val")))
    term1, term2 = (
        precise_difference(first_value, value) / 2 for value in _last_two_values()
    )
    first_is_hit = _is_outside_band(
        term1 + term2, F.max("std_temp") * width, F.max("noise")
    )
    return F.count_if(_is_hit(width)) + F.when(first_is_hit, 1).otherwise(0)


def _is_hit(width: float) -> Column:
    return _is_outside_band(
        F.col("deviation"), F.col("std_temp") * width, F.col("noise")
    )


def _is_outside_band(
    deviation: Column, half_width: Column, tolerance: Column
) -> Column:
    return F.abs(deviation) > half_width * (1 + 2 * sys.float_info.epsilon) + tolerance


def _is_flagged(hits_col: str) -> Column:
    return F.col(hits_col) > MAX_ALLOWED_HITS
