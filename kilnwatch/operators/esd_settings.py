"""Configuration for the ESD outlier test."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kilnwatch.functions.numbers import TOLERANCE
from kilnwatch.operators.seasonal import Season


@dataclass(frozen=True)
class EsdConfig:
    """Parameters of the ESD test.

    Attributes:
        hybrid: score by median and unscaled MAD instead of mean and sample standard deviation.
        season: the seasonal component to subtract first, if any.
        max_outliers: maximum removals per series; None for no fixed limit. At least two points always remain.
        max_fraction: maximum removals as a fraction of the series length.
        alpha: two-sided significance level.
        min_outliers: series with fewer outliers than this report none; use 2 to ignore single outliers.
    """

    hybrid: bool = False
    season: Season | None = None
    max_outliers: int | None = 10
    max_fraction: float = 1.0
    alpha: float = 0.05
    min_outliers: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(f"alpha must lie between 0 and 1, not {self.alpha}")

    def limits(self, n: np.ndarray) -> np.ndarray:
        """Return the maximum number of removals for each series length in ``n``."""
        size_limits = np.minimum(
            n - 2, (n * self.max_fraction + TOLERANCE).astype(np.int64)
        )
        return np.clip(size_limits, 0, self.max_outliers)
