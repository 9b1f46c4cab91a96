"""Distributed ESD test for series too long for one task.

A distributed sort ranks each series by value, so a task receives only the ranks that the test needs. Each
iteration removes at most ``wave`` points; a small fixed limit such as ten takes a single iteration. An iteration
needs the ranks in both tails of the remaining range. For the standard test, Spark aggregates the other ranks into
moments. The hybrid test also needs the ranks near the median and those one MAD to either side, which it finds by
sampling evenly spaced ranks and refining the stride. The result is exact.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.grubbs import critical_values
from kilnwatch.functions.numbers import TOLERANCE
from kilnwatch.operators.batches import GroupBatch, StepResult, map_groups
from kilnwatch.operators.esd_settings import EsdConfig
from kilnwatch.operators.esd_steps import (
    REMOVAL_COLUMNS,
    SortedSeries,
    remove_by_mean,
    remove_by_median,
)
from kilnwatch.operators.groups import OrderedGroups
from kilnwatch.operators.joins import LookupTable, join_lookup
from kilnwatch.session import get_block_rows, get_max_group_rows
from kilnwatch.sources.workspace import materialize

_ITERATION_COLUMNS = {
    **REMOVAL_COLUMNS,
    "has_spread": "boolean",
    "inner_start": "bigint",
    "inner_end": "bigint",
    "low": "bigint",
    "high": "bigint",
    "continues": "boolean",
}


class DistributedEsdTest:
    """Compute the ESD removals for the large groups of ``series``."""

    def __init__(self, series: OrderedGroups, test: EsdConfig) -> None:
        self._keys, self._test = series.keys, test
        self._budget = get_max_group_rows(series.large.sparkSession)
        self._wave = max(1, min(test.max_outliers or self._budget, self._budget // 2))
        if test.season:
            points = test.season.remove_from_large(series)
        else:
            points = series.large.withColumn("value", F.col("downsample_avg"))
        points = points.select(
            *self._keys,
            "value",
            F.rint(F.col("value") / TOLERANCE).alias("level"),
            F.col("pos").alias("from_below"),
        )
        self._ranked = series.number_by_sorting(
            points, ["level", "from_below"]
        ).withColumnRenamed("pos", "rank")
        self._top = self._rank_from_above(series)

    def removals(self) -> DataFrame:
        """Return the series keys, ``test_round``, ``pos``, ``score`` and ``critical_value`` of every removal."""
        full_ranges = self._ranked.groupBy(*self._keys).agg(
            F.min("rank").alias("low"), F.max("rank").alias("high")
        )
        results = [self._run_wave(LookupTable(full_ranges, self._keys))]
        while not (unfinished := results[-1].where("continues")).isEmpty():
            results.append(
                self._run_wave(
                    LookupTable(
                        unfinished.select(*self._keys, "low", "high"), self._keys
                    )
                )
            )
        return (
            reduce(DataFrame.unionByName, results)
            .where("has_spread")
            .select(*self._keys, *REMOVAL_COLUMNS)
        )

    def _rank_from_above(self, series: OrderedGroups) -> DataFrame:
        """Map each removable rank in the upper tail to the position of the point removed at that rank."""
        max_removals = F.least(
            F.lit(self._test.max_outliers), F.ceil(F.col("n") * self._test.max_fraction)
        )
        tail_groups = self._ranked.where(
            F.col("rank") >= F.col("n") - max_removals
        ).groupBy(*self._keys)
        upper_tail = (
            join_lookup(
                self._ranked, tail_groups.agg(F.min("level").alias("floor")), self._keys
            )
            .where(F.col("level") >= F.col("floor"))
            .select(
                *self._keys,
                (-F.col("level")).alias("depth"),
                "from_below",
                (F.col("n") - 1).alias("top_rank"),
            )
        )
        return series.number_by_sorting(upper_tail, ["depth", "from_below"]).select(
            *self._keys,
            (F.col("top_rank") - F.col("pos")).alias("rank"),
            F.col("from_below").alias("from_above"),
        )

    def _run_wave(self, ranges: LookupTable) -> DataFrame:
        rank = F.col("rank")
        low = F.col("low")
        high = F.col("high")
        remaining = ranges.join_to(self._ranked).where(rank.between(low, high))
        upper_tail = (
            ranges.join_to(self._top)
            .where(rank.between(high - self._wave, high))
            .drop("low", "high")
        )
        in_tail = (rank <= low + self._wave) | (rank >= high - self._wave)
        if not self._test.hybrid:
            return self._remove(self._with_rest_summed(remaining, in_tail), upper_tail)

        max_length = ranges.table.agg(F.max(high - low + 1)).first()[0]
        stride = math.ceil(max_length / get_block_rows(remaining.sparkSession))
        near_median = F.abs(2 * rank - low - high) <= self._wave + 2
        sampled = remaining.where(in_tail | near_median | (rank % stride == 0))
        removals = self._remove(sampled, upper_tail)
        while stride > 1:
            buckets = self._cells_around_mad(removals, stride)
            max_buckets = (
                buckets.table.groupBy(*self._keys)
                .count()
                .agg(F.max("count"))
                .first()[0]
                or 1
            )
            next_stride = min(
                math.ceil(max_buckets * stride / self._budget), stride // 2
            )
            candidates = buckets.join_to(
                remaining.withColumn("cell", F.floor(rank / stride)), "semi"
            ).drop("cell")
            sampled = sampled.unionByName(
                candidates.where(rank % next_stride == 0)
            ).distinct()
            removals = self._remove(sampled, upper_tail)
            stride = next_stride
        return removals

    def _with_rest_summed(self, remaining: DataFrame, in_tail: Column) -> DataFrame:
        interior = remaining.where(~in_tail).groupBy(*self._keys)
        moments = interior.agg(
            F.count("*").alias("rest_count"),
            F.avg("value").alias("rest_mean"),
            (F.var_pop("value") * F.count("*")).alias("rest_squares"),
        )
        tails = remaining.where(in_tail).join(moments, self._keys, "left")
        return tails.fillna(0, ["rest_count", "rest_mean", "rest_squares"])

    def _cells_around_mad(self, removals: DataFrame, stride: int) -> LookupTable:
        """Return the buckets of ``stride`` ranks that must contain the exact bounds of each removal's inner half."""
        bound = F.col("edge")
        bounds = removals.select(
            *self._keys, F.explode(F.array("inner_start", "inner_end")).alias("edge")
        )
        buckets = F.sequence(
            F.floor((bound - stride - 2) / stride), F.floor((bound + 2) / stride)
        )
        return LookupTable(
            bounds.select(*self._keys, F.explode(buckets).alias("cell")).distinct(),
            [*self._keys, "cell"],
        )

    def _remove(self, points: DataFrame, upper_tail: DataFrame) -> DataFrame:
        points = points.join(upper_tail, [*self._keys, "rank"], "left").fillna(
            {"from_above": -1}
        )
        removal_fn = partial(_run_removal_iteration, test=self._test, wave=self._wave)
        return materialize(
            map_groups(
                points, self._keys, ["rank"], removal_fn, self._keys, _ITERATION_COLUMNS
            )
        )


def _run_removal_iteration(batch: GroupBatch, test: EsdConfig, wave: int) -> StepResult:
    n, low, high = (batch[name][batch.starts] for name in ("n", "low", "high"))
    offsets = np.cumsum(n) - n
    rank = batch["rank"]
    global_rank = rank + batch.per_row(offsets)
    sorted_series = SortedSeries(
        batch, global_rank, batch["value"], batch["from_below"], batch["from_above"]
    )
    n_removed = n - (high - low + 1)
    removals_left = test.limits(n) - n_removed
    if test.hybrid:
        removals = remove_by_median(sorted_series, np.minimum(removals_left, wave))
    else:
        interior_moments = tuple(
            batch[name][batch.starts]
            for name in ("rest_count", "rest_mean", "rest_squares")
        )
        removals = remove_by_mean(
            sorted_series, np.minimum(removals_left, wave), interior_moments
        )
    series_idx = removals.series
    sizes = removals.sizes(sorted_series)
    has_spread = removals.have_spread()
    return batch.starts[series_idx], {
        "test_round": n_removed[series_idx] + removals.step + 1,
        "pos": removals.points(sorted_series),
        "score": removals.scores(sorted_series),
        "critical_value": critical_values(sizes, test.alpha),
        "has_spread": has_spread,
        "inner_start": removals.inner_half - offsets[series_idx],
        "inner_end": removals.inner_half - offsets[series_idx] + (sizes + 1) // 2,
        "low": rank[removals.low] + removals.took_low,
        "high": rank[removals.high] - ~removals.took_low,
        "continues": has_spread
        & (removals.step == wave - 1)
        & (removals_left[series_idx] > wave),
    }
