"""Seasonality analysis: seasonal components, period estimation and residuals."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.clock import utc_day
from kilnwatch.functions.numbers import TOLERANCE, exact_mean
from kilnwatch.operators.batches import GroupBatch, StepResult, map_groups
from kilnwatch.operators.cleaning import SENSOR_DAY_KEYS, group_seconds_by_day
from kilnwatch.operators.groups import Groups, OrderedGroups, split_groups_by_size
from kilnwatch.operators.lowess import Lowess

DEFAULT_CYCLES = 5


@dataclass(frozen=True)
class Season:
    """A seasonal model with a period of ``points`` observations, by default one fifth of the series length.

    A point's *phase* is its position modulo the period. The seasonal component is the mean detrended value of
    each phase. The trend is assumed constant unless ``trend`` is set.
    """

    points: int | None = None
    trend: Lowess | None = None

    def with_phase(self, series: OrderedGroups) -> OrderedGroups:
        """Add ``season_points`` and ``phase``. A series too short for a cycle has a single phase."""
        default_period = F.greatest(F.floor(F.col("n") / DEFAULT_CYCLES), F.lit(1))
        period = (F.lit(self.points) if self.points else default_period).cast("bigint")
        return series.with_columns(season_points=period, phase=F.col("pos") % period)

    def remove_from_batch(self, batch: GroupBatch, values: np.ndarray) -> np.ndarray:
        """Subtract the seasonal component from a batch of short series, up to a constant offset per series."""
        period = self.points or batch.per_row(
            np.maximum(batch.sizes // DEFAULT_CYCLES, 1)
        )
        detrended = (
            values - self.trend.fit_batch(batch, values) if self.trend else values
        )
        phase = batch.per_row(batch.starts) + batch.pos % period
        return values - np.bincount(phase, detrended)[phase] / np.bincount(phase)[phase]

    def remove_from_large(self, series: OrderedGroups) -> DataFrame:
        """Add the seasonally adjusted ``value`` to long series; the distributed form of :meth:`remove_from_batch`."""
        points = self.with_phase(series).large
        detrended = F.col("downsample_avg")
        if self.trend:
            points = self.trend.fit_large(points, series.keys)
            detrended = detrended - F.col("trend")
        phases = split_groups_by_size(points, [*series.keys, "phase"]).with_totals(
            phase_mean=F.avg(detrended)
        )
        return (
            phases.rows()
            .drop("trend")
            .withColumn("value", F.col("downsample_avg") - F.col("phase_mean"))
        )


def seasonal_pattern(series: OrderedGroups, points: int | None = None) -> DataFrame:
    """Return the ``seasonal`` component per series and phase, centred to sum to zero. Assumes a constant trend."""
    phases = (
        Season(points)
        .with_phase(series.where(F.col("n") >= (points or DEFAULT_CYCLES)))
        .map(
            lambda df: df,
            lambda df: split_groups_by_size(df, [*series.keys, "phase"]).rows(),
        )
        .aggregate(
            "phase",
            "season_points",
            n_points=F.count("*"),
            phase_mean=exact_mean("downsample_avg"),
        )
        .with_totals(level=F.avg("phase_mean"))
    )
    seasonal = F.col("phase_mean") - F.col("level")
    return phases.rows().select(
        *series.keys, "phase", "season_points", "n_points", seasonal.alias("seasonal")
    )


def seasonal_residuals(series: OrderedGroups, points: int | None = None) -> DataFrame:
    """Return each point's ``seasonal`` component and the ``residual`` after subtracting it and the series median."""
    phase_size = F.ceil((F.col("n") - F.col("phase")) / F.col("season_points"))
    n_phases = F.least("season_points", "n")
    with_stats = (
        Season(points)
        .with_phase(series)
        .with_median("median", "downsample_avg")
        .with_totals(level=F.sum(F.col("downsample_avg") / phase_size / n_phases))
        .with_totals("phase", phase_mean=F.avg("downsample_avg"))
    )
    seasonal = F.col("phase_mean") - F.col("level")
    return with_stats.rows().select(
        *series.keys,
        "pos",
        *series.order,
        seasonal.alias("seasonal"),
        (F.col("downsample_avg") - seasonal - F.col("median")).alias("residual"),
    )


def estimate_season_lengths(
    downsampled: DataFrame, min_lag: int = 5, max_lag: int = 60
) -> DataFrame:
    """Estimate the seasonal period per sensor and day as the lag in seconds with the highest autocorrelation.

    Lags are time-based rather than row-based, so missing seconds contribute no pairs. Days with fewer than
    ``2 * max_lag`` observed seconds or with constant values are skipped.
    """
    lags = np.arange(min_lag, max_lag + 1)

    def find_best_lag(batch: GroupBatch) -> StepResult:
        values = batch["temperature"]
        centred = values - batch.per_row(batch.total(values) / batch.sizes)
        grid_indices = compute_grid_indices(batch, max_lag + 1)
        grid = np.zeros(grid_indices[-1] + max_lag + 1)
        grid[grid_indices] = centred
        value_range = np.maximum.reduceat(values, batch.starts) - np.minimum.reduceat(
            values, batch.starts
        )
        valid_days = np.flatnonzero(
            (batch.sizes >= 2 * max_lag) & (value_range > TOLERANCE)
        )
        lagged_products = np.stack(
            [
                batch.total(centred * grid[grid_indices + lag])[valid_days]
                for lag in lags
            ]
        )
        correlation = lagged_products / batch.total(centred**2)[valid_days]
        best_idx = np.argmax(correlation >= correlation.max(axis=0) - TOLERANCE, axis=0)
        return batch.starts[valid_days], {
            "n_seconds": batch.sizes[valid_days],
            "season_seconds": lags[best_idx],
            "autocorrelation": correlation[best_idx, np.arange(len(valid_days))],
        }

    new_fields = {
        "n_seconds": "bigint",
        "season_seconds": "int",
        "autocorrelation": "double",
    }
    groups = group_epoch_seconds_by_day(downsampled)
    return groups.map(
        lambda df: map_groups(
            df,
            SENSOR_DAY_KEYS,
            ["second"],
            find_best_lag,
            SENSOR_DAY_KEYS,
            new_fields,
            groups.tasks,
        ),
        lambda df: map_groups(
            df, SENSOR_DAY_KEYS, ["second"], find_best_lag, SENSOR_DAY_KEYS, new_fields
        ),
    ).rows()


def group_epoch_seconds_by_day(downsampled: DataFrame) -> Groups:
    """Return one ``temperature`` per sensor and epoch ``second``, grouped by sensor and ``utc_day``."""
    second = F.unix_seconds("start_ts").alias("second")
    return group_seconds_by_day(downsampled).map(
        lambda df: df.select(*SENSOR_DAY_KEYS, second, "temperature")
    )


def compute_grid_indices(batch: GroupBatch, max_gap: int) -> np.ndarray:
    """Map rows to indices on a shared one-second grid, capping gaps at ``max_gap`` and separating groups by it."""
    steps = np.minimum(np.diff(batch["second"], prepend=0), max_gap)
    steps[batch.starts] = max_gap
    return np.cumsum(steps)
