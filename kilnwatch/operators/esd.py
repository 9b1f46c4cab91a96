"""The generalized extreme Studentized deviate (ESD) test, in standard, hybrid and seasonal variants.

The test iteratively removes a series' most extreme point and compares its score with the Grubbs critical value
for the current sample size. All removals up to the last one that exceeds its critical value are outliers (Rosner,
1983). The hybrid variant scores by median and MAD instead of mean and standard deviation, and the seasonal variant
first subtracts the series' seasonal component (Hochenbaum, Vallis and Kejariwal, 2017).

Short series are detrended, seasonally adjusted and tested after a single shuffle. Series too long for one task are
handled by :mod:`kilnwatch.operators.esd_long`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.grubbs import critical_value, critical_values
from kilnwatch.functions.numbers import TOLERANCE
from kilnwatch.operators.batches import GroupBatch, StepResult, map_groups
from kilnwatch.operators.cleaning import with_moments
from kilnwatch.operators.esd_long import DistributedEsdTest
from kilnwatch.operators.esd_settings import EsdConfig
from kilnwatch.operators.esd_steps import (
    REMOVAL_COLUMNS,
    SortedSeries,
    remove_by_mean,
    remove_by_median,
)
from kilnwatch.operators.groups import OrderedGroups
from kilnwatch.operators.joins import join_lookup


def find_outliers(series: OrderedGroups, test: EsdConfig) -> DataFrame:
    """Return one row per outlier point, with its 1-based ``test_round``, ``score`` and ``critical_value``."""
    keys, order = series.keys, series.order

    def find_batch_outliers(batch: GroupBatch) -> StepResult:
        counts, series_idx, removals = _run_esd_on_batch(batch, test)
        is_outlier = removals["test_round"] <= counts[series_idx]
        return (batch.starts[series_idx] + removals["pos"])[is_outlier], {
            name: removals[name][is_outlier] for name in removals
        }

    def process_small_groups(points: DataFrame) -> DataFrame:
        columns = [*keys, *order]
        return map_groups(
            points.select(*columns),
            keys,
            order,
            find_batch_outliers,
            columns,
            REMOVAL_COLUMNS,
            series.tasks,
        )

    def process_large_groups(points: DataFrame) -> DataFrame:
        removals = DistributedEsdTest(series, test).removals()
        candidates = join_lookup(
            removals, _count_significant_outliers(removals, keys, test), keys
        )
        return join_lookup(
            points,
            candidates.where(F.col("test_round") <= F.col("num_anomaly")),
            [*keys, "pos"],
        )

    columns = [*keys, "test_round", "pos", *order, "score", "critical_value"]
    return (
        series.map(process_small_groups, process_large_groups)
        .map(lambda outliers: outliers.select(*columns))
        .rows()
    )


def count_outliers(series: OrderedGroups, test: EsdConfig) -> DataFrame:
    """Return one row per series with its ``start_ts``, ``end_ts``, ``n_points`` and outlier count (``num_anomaly``)."""
    keys, order = series.keys, series.order

    def summarise_batch(batch: GroupBatch) -> StepResult:
        return batch.starts, {
            "end_micros": np.maximum.reduceat(batch["end_micros"], batch.starts),
            "n_points": batch.sizes,
            "num_anomaly": _run_esd_on_batch(batch, test)[0],
        }

    def process_small_groups(points: DataFrame) -> DataFrame:
        summary_schema = {
            "end_micros": "bigint",
            "n_points": "bigint",
            "num_anomaly": "int",
        }
        projected = points.select(*keys, *order, "end_micros")
        return map_groups(
            projected,
            keys,
            order,
            summarise_batch,
            [*keys, "start_ts"],
            summary_schema,
            series.tasks,
        )

    def process_large_groups(points: DataFrame) -> DataFrame:
        summaries = points.groupBy(*keys).agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_micros").alias("end_micros"),
            F.count("*").alias("n_points"),
        )
        counts = _count_significant_outliers(
            DistributedEsdTest(series, test).removals(), keys, test
        )
        return summaries.join(counts, keys, "left").fillna({"num_anomaly": 0})

    result = (
        series.with_columns(end_micros=F.unix_micros("end_ts"))
        .map(process_small_groups, process_large_groups)
        .rows()
    )
    end_ts = F.timestamp_micros("end_micros").alias("end_ts")
    return result.select(*keys, "start_ts", end_ts, "n_points", "num_anomaly")


def grubbs_test(series: OrderedGroups, alpha: float = 0.05) -> DataFrame:
    """Run Grubbs' test on the point farthest from each series' mean, taking the earliest on ties.

    Constant series and series with fewer than three points are omitted.
    """
    value = F.col("downsample_avg")
    deviation = F.abs(F.col("downsample_avg") - F.col("mean"))
    max_deviation = F.greatest(
        F.col("highest") - F.col("mean"), F.col("mean") - F.col("lowest")
    )
    extremes = (
        with_moments(series, lowest=F.min(value), highest=F.max(value))
        .where(
            (F.col("n") >= 3)
            & (F.col("lowest") < F.col("highest"))
            & (deviation >= max_deviation - TOLERANCE)
        )
        .aggregate(
            n_points=F.max("n"),
            point=F.min(
                F.struct(
                    "pos", *series.order, F.try_divide(deviation, "std").alias("score")
                )
            ),
        )
    )
    return (
        extremes.rows()
        .select(
            *series.keys,
            "n_points",
            "point.*",
            critical_value("n_points", alpha).alias("critical_value"),
        )
        .withColumn("is_outlier", F.col("score") > F.col("critical_value"))
    )


def build_critical_value_table(
    sizes: DataFrame, alphas: Sequence[float] = (0.1, 0.05, 0.01)
) -> DataFrame:
    """Compute the Grubbs critical value for each ``n_points`` in ``sizes`` and each significance level.

    ``sizes`` has one row per series. Series too short to test are omitted.
    """
    size_counts = (
        sizes.where(F.col("n_points") >= 3)
        .groupBy("n_points")
        .agg(F.count("*").alias("n_series"))
    )
    alpha_structs = [
        F.struct(
            F.lit(alpha).alias("alpha"),
            critical_value("n_points", alpha).alias("critical_value"),
        )
        for alpha in alphas
    ]
    return size_counts.select("n_points", "n_series", F.inline(F.array(*alpha_structs)))


def _run_esd_on_batch(
    batch: GroupBatch, test: EsdConfig
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the outlier count per series, the series index of each removal, and the removal columns."""
    values = batch["downsample_avg"]
    if test.season:
        values = test.season.remove_from_batch(batch, values)
    sorted_series = SortedSeries.of_whole_series(batch, values)
    removals = (remove_by_median if test.hybrid else remove_by_mean)(
        sorted_series, test.limits(batch.sizes)
    )
    removals = removals.where(removals.have_spread())
    scores = removals.scores(sorted_series)
    thresholds = critical_values(removals.sizes(sorted_series), test.alpha)
    counts = np.zeros(len(batch.starts), np.int64)
    np.maximum.at(
        counts, removals.series, np.where(scores > thresholds, removals.step + 1, 0)
    )
    columns = dict(
        zip(
            REMOVAL_COLUMNS,
            (removals.step + 1, removals.points(sorted_series), scores, thresholds),
        )
    )
    return np.where(counts >= test.min_outliers, counts, 0), removals.series, columns


def _count_significant_outliers(
    removals: DataFrame, keys: list[str], test: EsdConfig
) -> DataFrame:
    significant = removals.where(
        (F.col("score") > F.col("critical_value"))
        & (F.col("test_round") >= test.min_outliers)
    )
    return significant.groupBy(*keys).agg(F.max("test_round").alias("num_anomaly"))
