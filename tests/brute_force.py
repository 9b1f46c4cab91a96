"""Unoptimised textbook reference implementations of the statistical methods, applied to one series at a time."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow.parquet as pq


def load_sensor_series(data_dir: str, by_day: bool = True) -> dict[tuple, np.ndarray]:
    """Load time-ordered values grouped by sensor, or by sensor and day."""
    points = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/downsampled_history.parquet").to_pylist():
        value = row["downsample_avg"]
        if row["id"] is not None and value is not None and math.isfinite(value):
            points[
                (row["id"], row["start_ts"].date()) if by_day else (row["id"],)
            ].append((row["start_ts"], value))
    return {
        key: np.array([value for _, value in sorted(series)])
        for key, series in points.items()
    }


def compute_band_stats(values: Sequence[float]) -> tuple[float | None, int]:
    """Return a window's rounded standard deviation and out-of-band count, using rational arithmetic."""
    exact = [Fraction(str(value)) for value in values]
    n = len(values)
    if n == 1:
        return None, 0
    mean = sum(exact) / n
    variance = sum((value - mean) ** 2 for value in exact) / (n - 1)
    std = Fraction((math.isqrt(math.floor(variance * 4_000_000)) + 1) // 2, 1000)
    rolling_means = [
        sum(window) / len(window)
        for window in (exact[max(pos - 1, 0) : pos + 2] for pos in range(n))
    ]
    return float(std), sum(
        abs(value - rolling_means[pos - 1]) > 3 * std for pos, value in enumerate(exact)
    )


def last_rolling_mean(values: Sequence[float]) -> float:
    """Average the last two values in rational arithmetic, rounding half away from zero to three decimals."""
    mean = sum(Fraction(str(value)) for value in values[-2:]) / len(values[-2:])
    return math.copysign(
        Fraction(math.floor(abs(mean) * 1000 + Fraction(1, 2)), 1000), mean
    )


@cache
def critical_value(sample_size: int, alpha: float = 0.05) -> float:
    """Compute the ESD critical value by bisecting the Student's t series (Abramowitz and Stegun, 26.7.3 and 26.7.4)."""
    dof, low, high = sample_size - 2, 0.0, math.pi / 2
    powers = np.arange(dof % 2, dof - 1, 2)
    coefficients = np.cumprod(
        np.where(powers > 1, (powers - 1) / np.maximum(powers, 1), 1)
    )
    for _ in range(55):
        angle = (low + high) / 2
        central_prob = (
            math.sin(angle) * (coefficients * math.cos(angle) ** powers).sum()
        )
        if dof % 2:
            central_prob = (angle + central_prob) * 2 / math.pi
        low, high = (
            (angle, high) if 1 - central_prob > alpha / sample_size else (low, angle)
        )
    t = math.sqrt(dof) * math.tan(low)
    return (sample_size - 1) * t / math.sqrt(sample_size * (dof + t * t))


def find_esd_outliers(
    values: Sequence[float], hybrid: bool, limit: int = 10
) -> list[tuple[int, int, float, float]]:
    """Return the rank, position, score and critical value of each outlier found by the generalised ESD test."""
    remaining = np.array(values, dtype=float)
    positions = list(range(len(values)))
    candidates = []
    for rank in range(1, min(limit, len(values) - 2) + 1):
        deviations = np.abs(
            remaining - (np.median(remaining) if hybrid else remaining.mean())
        )
        scale = np.median(deviations) if hybrid else remaining.std(ddof=1)
        if scale < 1e-9:
            break
        max_index = np.flatnonzero(deviations >= deviations.max() - 1e-9)[0]
        candidates.append(
            (
                rank,
                positions.pop(max_index),
                deviations.max() / scale,
                critical_value(len(remaining)),
            )
        )
        remaining = np.delete(remaining, max_index)
    while candidates and candidates[-1][2] <= candidates[-1][3]:
        candidates.pop()
    return candidates


def lowess(values: Sequence[float]) -> np.ndarray:
    y = np.asarray(values, dtype=float)
    offsets = np.arange(len(y))[None, :] - np.arange(len(y))[:, None]
    bandwidth = np.sort(np.abs(offsets), axis=1)[:, 6 * len(y) // 10 - 1, None]
    tricube = (1 - np.minimum(np.abs(offsets) / bandwidth, 1) ** 3) ** 3
    robustness = np.ones(len(y))
    for _ in range(4):
        trend = y.copy()
        can_fit = (tricube * robustness > 0).sum(axis=1) >= 2
        weights = tricube[can_fit] * robustness
        weights /= weights.sum(axis=1, keepdims=True)
        mean_x = (weights * offsets[can_fit]).sum(axis=1)
        x = offsets[can_fit] - mean_x[:, None]
        mean_y = weights @ y
        slope = (weights * x * (y - mean_y[:, None])).sum(axis=1) / (
            weights * x * x
        ).sum(axis=1)
        trend[can_fit] = mean_y - slope * mean_x
        scale = np.median(np.abs(y - trend))
        if scale < 1e-9:
            break
        robustness = (1 - np.minimum(np.abs(y - trend) / (6 * scale), 1) ** 2) ** 2
    return trend


def without_season(
    values: Sequence[float], points: int | None = None, with_trend: bool = False
) -> np.ndarray:
    y = np.array(values, dtype=float)
    if points is None and len(y) < 10:
        return y
    points = points or len(y) // 5
    detrended = y - lowess(y) if with_trend else y.copy()
    for phase in range(min(points, len(y))):
        y[phase::points] -= detrended[phase::points].mean()
    return y


def without_detrended_season(values: Sequence[float]) -> np.ndarray:
    return without_season(values, with_trend=True)


def cusum(values: Sequence[float]) -> list[tuple[int, str, float]]:
    y = np.asarray(values, dtype=float)
    if y.min() == y.max():
        return []
    sums, alarms = {"up": 0.0, "down": 0.0}, []
    for pos, z in enumerate((y - y.mean()) / y.std(ddof=1)):
        sums = {
            "up": max(0, sums["up"] + z - 0.5),
            "down": max(0, sums["down"] - z - 0.5),
        }
        direction = max(sums, key=sums.get)
        if sums[direction] > 5:
            alarms.append((pos, direction, sums[direction]))
            sums = dict.fromkeys(sums, 0.0)
    return alarms


def sigma_clip(values: Sequence[float]) -> tuple[int, int, int, float, float | None]:
    inliers = np.asarray(values, dtype=float)
    iterations = 0
    while (
        len(inliers) > 1
        and (
            is_outlier := np.abs(inliers - inliers.mean())
            > 3 * inliers.std(ddof=1) + 1e-9
        ).any()
    ):
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        len(values),
        len(inliers),
        iterations,
        inliers.mean(),
        inliers.std(ddof=1) if len(inliers) > 1 else None,
    )
