"""Detect machine cycles using Fourier sums, which allow irregular sampling and are additive across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnwatch.functions.clock import MINUTE

CANDIDATE_PERIODS = range(10, 31)
"""Default machine cycle periods to search, in seconds."""

_LEVEL_WINDOW_SECONDS = 2 * MINUTE
_SEGMENT_SECONDS = 10 * MINUTE
_CLIP_MADS = 4


def detrend(samples: DataFrame) -> DataFrame:
    """Decompose ``temperature`` (one per sensor and ``second``) into a baseline ``level`` and a residual ``swing``.

    The baseline is the median of a two-minute tumbling window, so drift and level shifts are not mistaken for
    cycles. Spikes in the residual are clipped.
    """
    level_window = Window.partitionBy("id", "stretch")
    residual = F.col("temperature") - F.col("level")
    return (
        samples.withColumn("stretch", F.floor(F.col("second") / _LEVEL_WINDOW_SECONDS))
        .withColumn("level", F.median("temperature").over(level_window))
        .withColumn("limit", F.median(F.abs(residual)).over(level_window) * _CLIP_MADS)
        .withColumn("swing", F.signum(residual) * F.least(F.abs(residual), "limit"))
        .drop("stretch", "limit")
    )


def phase_angle() -> Column:
    """Return the phase of ``second`` within a cycle of ``period`` seconds, in radians."""
    cycles = F.col("second") / F.col("period")
    return (cycles - F.floor(cycles)) * math.tau


def fourier_sums(periods: Sequence[int]) -> Column:
    """Build an aggregate of the ``cosine`` and ``sine`` Fourier sums of ``swing`` for each whole-second ``period``.

    All periods share one aggregation to avoid exploding rows. Each sinusoid takes only a few distinct values, so
    these are precomputed in a lookup array.
    """

    def build_sum_sql(trig_fn: Callable[[float], float], period: int) -> str:
        values = ", ".join(
            f"{trig_fn(math.tau * phase / period)!r}d" for phase in range(period)
        )
        return f"sum(swing * array({values})[pmod(second, {period})])"

    sums = [
        f"struct({p} AS period, {build_sum_sql(math.cos, p)} AS cosine, {build_sum_sql(math.sin, p)} AS sine)"
        for p in periods
    ]
    return F.expr(f"array({', '.join(sums)})")


def find_dominant_periods(
    samples: DataFrame, periods: Sequence[int] = CANDIDATE_PERIODS
) -> DataFrame:
    """Find each sensor's highest-power ``period``, summing power over ten-minute segments to tolerate phase drift."""
    power = F.try_divide(F.col("cosine") ** 2 + F.col("sine") ** 2, "squares")
    # Repartition once so that the medians and the Fourier sums share a shuffle.
    segmented = samples.withColumn(
        "steady", F.floor(F.col("second") / _SEGMENT_SECONDS)
    ).repartition("id", "steady")
    return (
        detrend(segmented)
        .groupBy("id", "steady")
        .agg(
            fourier_sums(periods).alias("waves"),
            F.sum(F.col("swing") ** 2).alias("squares"),
        )
        .select("id", "squares", F.inline("waves"))
        .groupBy("id", "period")
        .agg(F.round(F.sum(power), 6).alias("power"))
        .groupBy("id")
        .agg(F.max(F.struct("power", "period"))["period"].alias("period"))
    )
