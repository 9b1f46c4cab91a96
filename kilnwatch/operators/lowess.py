"""Robust locally weighted regression (LOWESS) over a series' positions (Cleveland, 1979).

The tricube weight changes little between adjacent positions, so it is treated as constant within bins (the ``stretch``
column) that are a small, fixed fraction of the neighbourhood. Each fit then needs five weighted sums per bin, and every
point contributes to them. Local regressions are evaluated at the bin edges and linearly interpolated in between. This
keeps the cost linear and lets Spark aggregate the sums for a series that is too long for one task. When each bin holds
a single point, the fit is exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.numbers import TOLERANCE
from kilnwatch.operators.batches import GroupBatch, StepResult, map_groups
from kilnwatch.operators.groups import OrderedGroups, split_groups_by_size
from kilnwatch.operators.joins import join_lookup

MIN_POINTS = 10
_WEIGHTED_SUM_COLUMNS = ("w", "wx", "wxx", "wy", "wxy")


@dataclass(frozen=True)
class Lowess:
    """Local linear regression over the nearest ``span`` fraction of a series.

    The fit is repeated ``passes`` more times to downweight outliers. The bin width is the fraction ``resolution``
    of the span, rounded up to whole points.
    """

    span: float = 0.6
    passes: int = 3
    resolution: float = 0.003

    def fit_batch(self, batch: GroupBatch, values: np.ndarray) -> np.ndarray:
        """Return the trend at every row, or 0 for series that are too short. Equal-length series are fitted together."""
        trend = np.zeros(len(values))
        for n in np.unique(batch.sizes[batch.sizes >= MIN_POINTS]):
            row_indices = batch.starts[batch.sizes == n, None] + np.arange(n)
            trend[row_indices] = self._fit_equally_long(values[row_indices])
        return trend

    def _fit_equally_long(self, values: np.ndarray) -> np.ndarray:
        """Fit a trend to each series in a matrix with one series per row."""
        n = values.shape[1]
        smoother = _Smoother(n, self)
        pos = np.arange(n)
        medians = _row_medians(values)
        x, y = pos / n - 0.5, values - medians
        factors = np.stack(np.broadcast_arrays(1.0, x, x * x, y, x * y))
        weight, trend, converged = 1.0, 0.0, False
        for _ in range(self.passes + 1):
            fit = smoother.fit_points(weight * factors)
            trend = np.where(converged, trend, np.where(np.isnan(fit), y, fit))
            residual = np.abs(y - trend)
            scale = _row_medians(residual)
            converged = converged | (scale < TOLERANCE)
            weight = (
                1 - np.minimum(residual / (6 * np.maximum(scale, TOLERANCE)), 1) ** 2
            ) ** 2
        return trend + medians

    def fit_large(self, points: DataFrame, keys: list[str]) -> DataFrame:
        """Add ``trend`` to the numbered points of long series; the distributed equivalent of :meth:`fit_batch`."""
        bin_width = F.ceil(F.col("n") * (self.span * self.resolution))
        x = F.col("pos") / F.col("n") - 0.5
        y = F.col("downsample_avg")
        weight = F.col("weight")
        terms = {
            name: weight * factor
            for name, factor in zip(_WEIGHTED_SUM_COLUMNS, (1.0, x, x * x, y, x * y))
        }
        interpolated = F.col("level") + F.nanvl("slope", F.lit(0.0)) * (
            F.col("pos") % bin_width
        )
        residual = F.abs(y - F.col("trend"))
        bisquare = (
            1
            - F.least(
                residual / (6 * F.greatest("scale", F.lit(TOLERANCE))), F.lit(1.0)
            )
            ** 2
        ) ** 2

        def refit(batch: GroupBatch) -> StepResult:
            level = batch["level"].copy()
            slope = batch["slope"].copy()
            sums = np.stack([batch[name] for name in _WEIGHTED_SUM_COLUMNS])
            for start, end in zip(batch.starts, batch.starts + batch.sizes):
                if batch["scale"][start] >= TOLERANCE:
                    smoother = _Smoother(batch["n"][start], self)
                    level[start:end], slope[start:end] = smoother.fit_stretches(
                        sums[:, start:end]
                    )
            return batch.index, {"level": level, "slope": slope}

        points = points.withColumn("stretch", F.floor(F.col("pos") / bin_width))
        weighted = points.withColumns(
            {name: F.lit(1.0) for name in ("weight", "scale", "level", "slope")}
        )
        for passes_left in range(self.passes, -1, -1):
            bin_sums = weighted.groupBy(
                *keys, "n", "stretch", "scale", "level", "slope"
            ).agg(*[F.sum(term).alias(name) for name, term in terms.items()])
            coefficients = map_groups(
                bin_sums,
                keys,
                ["stretch"],
                refit,
                [*keys, "stretch"],
                {"level": "double", "slope": "double"},
            )
            fitted = join_lookup(points, coefficients, [*keys, "stretch"]).withColumn(
                "trend", F.nanvl(interpolated, y)
            )
            if passes_left:
                with_scale = split_groups_by_size(
                    fitted.withColumn("residual", residual), keys
                ).with_median("scale", "residual")
                weighted = with_scale.rows().withColumn("weight", bisquare)
        return fitted.drop("stretch", "level", "slope")


def with_trend(series: OrderedGroups, lowess: Lowess = Lowess()) -> DataFrame:
    """Return each point with its ``pos`` and ``trend``, dropping series with fewer than ``MIN_POINTS`` points."""
    keys, order = series.keys, series.order

    def fit(batch: GroupBatch) -> StepResult:
        row_indices = np.flatnonzero(batch.per_row(batch.sizes >= MIN_POINTS))
        return row_indices, {
            "pos": batch.pos[row_indices],
            "trend": lowess.fit_batch(batch, batch["downsample_avg"])[row_indices],
        }

    def fit_small(points: DataFrame) -> DataFrame:
        columns = [*keys, *order]
        added_columns = {"pos": "bigint", "trend": "double"}
        return map_groups(
            points.select(*columns),
            keys,
            order,
            fit,
            columns,
            added_columns,
            series.tasks,
        )

    fitted = series.map(
        fit_small,
        lambda points: lowess.fit_large(points.where(F.col("n") >= MIN_POINTS), keys),
    )
    return fitted.map(
        lambda points: points.select(*keys, "pos", *order, "trend")
    ).rows()


def _row_medians(values: np.ndarray) -> np.ndarray:
    """Return row medians as a column vector. Several times faster than ``np.median`` on small matrices."""
    sorted_values = np.sort(values)
    n = values.shape[1]
    return (sorted_values[:, (n - 1) // 2, None] + sorted_values[:, n // 2, None]) / 2


class _Smoother:
    """Local linear smoother with precomputed tricube weights between bin edges and bin centres."""

    def __init__(self, n: int, lowess: Lowess) -> None:
        self.width = math.ceil(n * (lowess.span * lowess.resolution))
        starts = np.arange(0, n, self.width)
        centres = (starts + np.minimum(starts + self.width, n) - 1) / 2
        edges = np.append(starts, n - 1)
        num_neighbours = max(2, int(lowess.span * n + TOLERANCE))
        bandwidth = np.maximum(
            num_neighbours // 2,
            np.maximum(num_neighbours - 1 - edges, edges - (n - num_neighbours)),
        )
        self._weights = _tricube(np.abs(centres[:, None] - edges) / bandwidth)
        self._x = edges / n - 0.5
        self._steps = np.maximum(np.diff(edges), 1)

    def fit_points(self, terms: np.ndarray) -> np.ndarray:
        """Return the fitted value at every point from the five per-point terms; NaN where the fit is undefined."""
        if self.width == 1:
            return self._levels(terms)[..., :-1]
        pos = np.arange(terms.shape[-1])
        level, slope = self.fit_stretches(
            np.add.reduceat(terms, pos[:: self.width], axis=-1)
        )
        bin_index, offset = np.divmod(pos, self.width)
        return level[..., bin_index] + np.nan_to_num(slope)[..., bin_index] * offset

    def fit_stretches(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each bin's starting level and slope, given weighted sums of shape (5, ..., bins)."""
        levels = self._levels(sums)
        return levels[..., :-1], np.diff(levels) / self._steps

    def _levels(self, sums: np.ndarray) -> np.ndarray:
        """Return the fitted value at every bin edge; NaN where fewer than two positions have nonzero weight."""
        local_sums = sums.reshape(-1, sums.shape[-1]) @ self._weights
        w, wx, wxx, wy, wxy = local_sums.reshape(*sums.shape[:-1], -1)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_x, mean_y = wx / w, wy / w
            variance = wxx / w - mean_x**2
            slope = np.where(
                variance > 1e-15, (wxy / w - mean_x * mean_y) / variance, np.nan
            )
        return mean_y + slope * (self._x - mean_x)


def _tricube(distance: np.ndarray) -> np.ndarray:
    base = np.maximum(1 - distance * distance * distance, 0)
    return base * base * base
