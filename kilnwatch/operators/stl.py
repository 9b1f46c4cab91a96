"""Seasonal-trend decomposition by loess (STL; Cleveland, Cleveland, McRae and Terpenning, 1990).

Each cycle-subseries is smoothed across neighbouring cycles only, so the seasonal component can vary during the
day. Samples are positioned by timestamp, and missing seconds have zero weight. Outliers are downweighted, which
leaves them in the remainder.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.operators.batches import GroupBatch, StepResult, map_groups
from kilnwatch.operators.cleaning import SENSOR_DAY_KEYS
from kilnwatch.operators.cycles import find_dominant_periods
from kilnwatch.operators.joins import join_lookup
from kilnwatch.operators.seasonal import group_epoch_seconds_by_day
from kilnwatch.sources.workspace import materialize

_INNER_PASSES = 2
_ROBUSTNESS_PASSES = 2
_MIN_WEIGHT = 1e-6
_MIN_SCALE = 0.005


def decompose(
    downsampled_df: DataFrame, period: int | None = None, cycles: int = 9
) -> DataFrame:
    """Decompose each sensor-day's per-second readings into ``temperature = trend + seasonal + remainder``.

    Args:
        period: seasonal period in seconds; defaults to each sensor's dominant period.
        cycles: seasonal smoothing window, as an odd number of cycles; smaller windows adapt faster.
    """
    sensor_days = group_epoch_seconds_by_day(downsampled_df)
    readings_df = sensor_days.rows()
    if period:
        with_period_df = readings_df.withColumn("period", F.lit(period))
    else:
        readings_df = materialize(readings_df)
        with_period_df = join_lookup(
            readings_df, find_dominant_periods(readings_df), ["id"]
        )
    batch_fn = partial(_decompose_batch, cycles=cycles)
    added_schema = {"trend": "double", "seasonal": "double"}
    components_df = map_groups(
        with_period_df,
        SENSOR_DAY_KEYS,
        ["second"],
        batch_fn,
        with_period_df.columns,
        added_schema,
        sensor_days.tasks,
    )
    return components_df.select(
        *SENSOR_DAY_KEYS,
        F.timestamp_seconds("second").alias("start_ts"),
        F.col("period").alias("season_seconds"),
        "temperature",
        "trend",
        "seasonal",
        (F.col("temperature") - F.col("trend") - F.col("seasonal")).alias("remainder"),
    )


def _decompose_batch(batch: GroupBatch, cycles: int) -> StepResult:
    """Run STL on one grid per period, padded so that smoothing does not leak between sensor-days."""
    trend, seasonal = np.empty((2, len(batch.index)))
    for period in np.unique(batch["period"]).tolist():
        rows = np.flatnonzero(batch["period"] == period)
        padding = period * (cycles // 2 + 2)
        gaps = np.diff(batch["second"][rows], prepend=0)
        is_run_start = (batch.pos[rows] == 0) | (gaps >= padding)
        cells = np.cumsum(np.where(is_run_start, padding, gaps))
        grid = _Grid(cells, cells[-1] + padding)
        trend[rows], seasonal[rows] = _stl(
            grid,
            batch["temperature"][rows],
            np.cumsum(is_run_start) - 1,
            period,
            cycles,
        )
    return batch.index, {"trend": trend, "seasonal": seasonal}


def _stl(
    grid: _Grid, values: np.ndarray, run_ids: np.ndarray, period: int, cycles: int
) -> tuple[np.ndarray, np.ndarray]:
    seasonal_kernel = np.zeros((cycles // 2) * 2 * period + 1)
    seasonal_kernel[::period] = _tricube(cycles // 2)
    low_pass_kernel = np.convolve(
        np.convolve(np.ones(period), np.ones(period)), np.ones(3)
    )
    trend_kernel = _tricube(math.ceil(0.75 * period / (1 - 1.5 / cycles)))

    trend = _median_by_run(run_ids, values)
    seasonal = np.zeros_like(values)
    for _ in range(_ROBUSTNESS_PASSES + 1):
        residual = np.abs(values - trend - seasonal)
        scale = 6 * np.maximum(_median_by_run(run_ids, residual), _MIN_SCALE)
        weights = np.maximum(
            (1 - np.minimum(residual / scale, 1) ** 2) ** 2, _MIN_WEIGHT
        )
        for _ in range(_INNER_PASSES):
            smoothed = grid.local_mean(values - trend, weights, seasonal_kernel)
            seasonal = (
                smoothed
                - np.convolve(smoothed, low_pass_kernel / low_pass_kernel.sum(), "same")
            )[grid.cells]
            trend = grid.local_line(values - seasonal, weights, trend_kernel)
    return trend, seasonal


class _Grid:
    """Kernel smoothers for a regular grid with observations at the indices in ``cells``."""

    def __init__(self, cells: np.ndarray, length: int) -> None:
        self.cells, self._length = cells, length

    def local_mean(
        self, values: np.ndarray, weights: np.ndarray, kernel: np.ndarray
    ) -> np.ndarray:
        """Return the local weighted mean at every cell, including empty ones, or 0 if the window has no data."""
        weight_sum = self._around(weights, kernel)
        return self._around(weights * values, kernel) / np.where(
            weight_sum > 0, weight_sum, 1
        )

    def local_line(
        self, values: np.ndarray, weights: np.ndarray, kernel: np.ndarray
    ) -> np.ndarray:
        """Return the fitted value of a locally weighted linear regression at each observation."""
        x = np.arange(len(kernel)) - len(kernel) // 2
        terms = (
            (weights, 1),
            (weights, x),
            (weights, x * x),
            (weights * values, 1),
            (weights * values, x),
        )
        weight_sum, *sums = (
            self._around(term, kernel * factor)[self.cells] for term, factor in terms
        )
        mean_x, mean_xx, mean_y, mean_xy = np.array(sums) / weight_sum
        return mean_y - mean_x * (mean_xy - mean_x * mean_y) / np.maximum(
            mean_xx - mean_x**2, 1
        )

    def _around(self, values: np.ndarray, kernel: np.ndarray) -> np.ndarray:
        return np.correlate(
            np.bincount(self.cells, values, self._length), kernel, "same"
        )


def _tricube(radius: int) -> np.ndarray:
    return (1 - (np.abs(np.arange(-radius, radius + 1)) / (radius + 1)) ** 3) ** 3


def _median_by_run(run_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the median of each value's run. Run IDs must be consecutive and start at 0."""
    sorted_values = values[np.lexsort((values, run_ids))]
    sizes = np.bincount(run_ids)
    starts = np.cumsum(sizes) - sizes
    return (
        (sorted_values[starts + (sizes - 1) // 2] + sorted_values[starts + sizes // 2])
        / 2
    )[run_ids]
