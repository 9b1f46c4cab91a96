"""The sequential removal steps of the ESD test, applied to a batch of series.

The point farthest from the centre is always the minimum or maximum of the remaining values. Once a series is
sorted, the remaining points therefore form a range of ranks, each removal moves one bound of that range, and the
median and median absolute deviation (MAD) are lookups by rank. Each series is sorted only once, and a long series
need not be loaded in full: only the ranks that are looked up are required.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kilnwatch.functions.numbers import TOLERANCE
from kilnwatch.operators.batches import GroupBatch

REMOVAL_COLUMNS = {
    "test_round": "int",
    "pos": "bigint",
    "score": "double",
    "critical_value": "double",
}


@dataclass(frozen=True)
class SortedSeries:
    """A batch of series, each sorted by ascending ``value``, with ranks increasing across the whole batch.

    ``rank`` may have gaps; a missing rank resolves to the nearest available rank below it. Ties are removed
    earliest first from either end, so ``from_below`` and ``from_above`` hold the position of the point removed when
    the lower or upper bound reaches a row.
    """

    batch: GroupBatch
    rank: np.ndarray
    value: np.ndarray
    from_below: np.ndarray
    from_above: np.ndarray

    @staticmethod
    def of_whole_series(batch: GroupBatch, values: np.ndarray) -> SortedSeries:
        sort_idx = np.argsort(values)
        sort_idx = sort_idx[np.argsort(batch.group[sort_idx], kind="stable")]
        is_tie_start = np.diff(values[sort_idx], prepend=0) > TOLERANCE
        is_tie_start[batch.starts] = True
        tie_group = np.cumsum(is_tie_start) - 1
        tie_bounds = np.append(np.flatnonzero(is_tie_start), len(values))
        earliest_first = np.sort(tie_group * len(values) + batch.pos[sort_idx]) % len(
            values
        )
        reversed_tie_idx = (
            tie_bounds[tie_group] + tie_bounds[tie_group + 1] - 1 - batch.index
        )
        return SortedSeries(
            batch,
            batch.index,
            values[sort_idx],
            earliest_first,
            earliest_first[reversed_tie_idx],
        )

    def row_of(self, rank: np.ndarray) -> np.ndarray:
        is_complete = self.rank[-1] == len(self.rank) - 1
        return (
            rank if is_complete else np.searchsorted(self.rank, rank, side="right") - 1
        )

    def value_at(self, rank: np.ndarray) -> np.ndarray:
        return self.value[self.row_of(rank)]


class Removals(NamedTuple):
    """Parallel arrays with one entry per removal, ordered by series and then by 0-based ``step``."""

    series: np.ndarray
    step: np.ndarray
    low: np.ndarray
    """Row index of the minimum remaining value before the removal."""
    high: np.ndarray
    """Row index of the maximum remaining value before the removal."""
    took_low: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    inner_half: np.ndarray
    """For median-based removals, the starting rank of the half of the values closest to the median."""

    def where(self, mask: np.ndarray) -> Removals:
        return Removals(*(field[mask] for field in self))

    def have_spread(self) -> np.ndarray:
        """Return a mask of valid removals. A series' test stops at the first removal with no spread to score by."""
        no_spread = ~(self.spread >= TOLERANCE)
        running_count = np.cumsum(no_spread)
        return (
            running_count
            == (running_count - no_spread)[np.arange(len(no_spread)) - self.step]
        )

    def points(self, series: SortedSeries) -> np.ndarray:
        return np.where(
            self.took_low, series.from_below[self.low], series.from_above[self.high]
        )

    def scores(self, series: SortedSeries) -> np.ndarray:
        deviation = np.maximum(
            self.centre - series.value[self.low], series.value[self.high] - self.centre
        )
        return deviation / np.maximum(self.spread, TOLERANCE)

    def sizes(self, series: SortedSeries) -> np.ndarray:
        return series.rank[self.high] - series.rank[self.low] + 1


def remove_by_median(series: SortedSeries, limits: np.ndarray) -> Removals:
    """Remove up to ``limits`` points per series, each the farthest from the median of the remaining values."""
    first = series.batch.starts
    last = first + series.batch.sizes - 1
    rank_sums = series.rank[first] + series.rank[last]
    mid_sums = series.row_of(rank_sums // 2) + series.row_of((rank_sums + 1) // 2)
    value, from_below, from_above = map(
        memoryview, (series.value, series.from_below, series.from_above)
    )
    records, centres = [], []
    for series_idx, (low, high, mid_sum, limit) in enumerate(
        np.column_stack([first, last, mid_sums, limits]).tolist()
    ):
        for step in range(limit):
            centre = (value[mid_sum // 2] + value[(mid_sum + 1) // 2]) / 2
            dev_diff = (centre - value[low]) - (value[high] - centre)
            took_low = (
                dev_diff > 0
                if abs(dev_diff) > TOLERANCE
                else from_below[low] < from_above[high]
            )
            records.append((series_idx, step, low, high, took_low))
            centres.append(centre)
            low, high, mid_sum = (
                (low + 1, high, mid_sum + 1)
                if took_low
                else (low, high - 1, mid_sum - 1)
            )
    series_idx, step, low, high, took_low = (
        np.array(records, dtype=np.int64).reshape(-1, 5).T
    )
    centre = np.array(centres)
    spread, inner_half = _compute_range_mads(
        series, series.rank[low], series.rank[high], centre
    )
    return Removals(
        series_idx, step, low, high, took_low > 0, centre, spread, inner_half
    )


def remove_by_mean(
    series: SortedSeries, limits: np.ndarray, omitted_moments: tuple = (0.0, 0.0, 0.0)
) -> Removals:
    """Remove up to ``limits`` points per series, each the farthest from the mean of the remaining values.

    ``omitted_moments`` holds, per series, the count, mean and sum of squared deviations of the points not loaded.
    """
    batch, value = series.batch, series.value
    omitted_count, omitted_mean, omitted_sum_squares = omitted_moments
    low = batch.starts
    high = batch.starts + batch.sizes - 1
    series_idx, steps = np.arange(len(low)), []
    for step in range(max(limits.max(), 1)):
        in_range = (batch.index >= batch.per_row(low)) & (
            batch.index <= batch.per_row(high)
        )
        count = high - low + 1 + omitted_count
        pivot = value[(low + high) // 2]
        shifted = np.where(in_range, value - batch.per_row(pivot), 0)
        centre = (
            pivot
            + (batch.total(shifted) + omitted_count * (omitted_mean - pivot)) / count
        )
        sum_squares = batch.total(
            np.where(in_range, value - batch.per_row(centre), 0) ** 2
        )
        sum_squares += (
            omitted_sum_squares + omitted_count * (omitted_mean - centre) ** 2
        )
        dev_diff = (centre - value[low]) - (value[high] - centre)
        took_low = np.where(
            np.abs(dev_diff) > TOLERANCE,
            dev_diff > 0,
            series.from_below[low] < series.from_above[high],
        )
        spread = np.sqrt(sum_squares / np.maximum(count - 1, 1))
        steps.append(
            Removals(
                series_idx,
                np.full_like(series_idx, step),
                low,
                high,
                took_low,
                centre,
                spread,
                low,
            )
        )
        low = low + (took_low & (step < limits))
        high = high - (~took_low & (step < limits))
    removals = Removals(*(np.column_stack(field).ravel() for field in zip(*steps)))
    return removals.where(removals.step < limits[removals.series])


def _compute_range_mads(
    series: SortedSeries, low: np.ndarray, high: np.ndarray, centre: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the MAD of each rank range by binary search for the half of its values closest to the centre."""
    count = high - low + 1
    half = (count + 1) // 2
    start, max_start = low, high - half + 1
    while (active := start < max_start).any():
        mid = np.where(active, (start + max_start) // 2, low)
        too_low = centre - series.value_at(mid) > series.value_at(mid + half) - centre
        start = np.where(active & too_low, mid + 1, start)
        max_start = np.where(active & ~too_low, mid, max_start)

    def get_deviation(rank: np.ndarray) -> np.ndarray:
        clipped_rank = np.clip(rank, low, high)
        return np.where(
            clipped_rank == rank, np.abs(series.value_at(clipped_rank) - centre), np.inf
        )

    max_inner_dev = np.maximum(get_deviation(start), get_deviation(start + half - 1))
    min_outer_dev = np.minimum(get_deviation(start - 1), get_deviation(start + half))
    return (
        np.where(count % 2 == 1, max_inner_dev, (max_inner_dev + min_outer_dev) / 2),
        start,
    )
