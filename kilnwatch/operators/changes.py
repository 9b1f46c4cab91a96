"""Detect sustained changes that point outlier tests miss: drift, level shifts, gradual shifts and stuck values."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnwatch.functions.clock import DAY
from kilnwatch.functions.numbers import TOLERANCE, exact_mean, to_hundredths
from kilnwatch.operators.batches import GroupBatch, StepResult, map_groups
from kilnwatch.operators.cleaning import (
    SENSOR_DAY_KEYS,
    filter_valid_means,
    filter_valid_readings,
    with_moments,
)
from kilnwatch.operators.groups import (
    BLOCK_COLUMN,
    OrderedGroups,
    block_index,
    split_groups_by_size,
)
from kilnwatch.operators.joins import LookupTable
from kilnwatch.session import get_block_rows
from kilnwatch.sources.workspace import materialize

_SEGMENT_ROWS = 128
_CUSUM_COLUMNS = {"pos": "bigint", "up": "double", "down": "double"}


def estimate_drift(downsampled: DataFrame) -> DataFrame:
    """Fit a least-squares line to each sensor's history and return its ``slope_per_day`` and ``r_squared``.

    Moments are computed per day and then combined, because epoch times are too large to square accurately.
    """
    x = F.pmod(F.unix_seconds("start_ts"), DAY) / DAY
    y = F.col("downsample_avg")
    count = F.count("*")
    daily_moments = (
        filter_valid_means(downsampled)
        .groupBy(*SENSOR_DAY_KEYS)
        .agg(
            count.alias("n"),
            F.avg(x).alias("x"),
            exact_mean("downsample_avg").alias("y"),
            (F.var_pop(x) * count).alias("xx"),
            (F.covar_pop(x, y) * count).alias("xy"),
            (F.var_pop(y) * count).alias("yy"),
            F.min(y).alias("lowest"),
            F.max(y).alias("highest"),
            F.min("start_ts").alias("first_ts"),
            F.max("start_ts").alias("last_ts"),
        )
    )
    window, n = Window.partitionBy("id"), F.col("n")
    centred = daily_moments.withColumn(
        "x", F.col("x") + F.datediff("utc_day", F.min("utc_day").over(window))
    ).withColumns(
        {
            f"d{axis}": F.col(axis)
            - F.sum(n * F.col(axis)).over(window) / F.sum(n).over(window)
            for axis in "xy"
        }
    )
    xx, xy, yy = (
        F.sum(F.col(a + b) + n * F.col(f"d{a}") * F.col(f"d{b}"))
        for a, b in ("xx", "xy", "yy")
    )
    slope = F.when(F.min("first_ts") < F.max("last_ts"), F.try_divide(xy, xx))
    return centred.groupBy("id").agg(
        F.sum(n).alias("n_points"),
        (F.sum(n * F.col("y")) / F.sum(n)).alias("mean_temp"),
        slope.alias("slope_per_day"),
        F.when(F.min("lowest") < F.max("highest"), F.try_divide(slope * xy, yy)).alias(
            "r_squared"
        ),
    )


def find_level_shifts(series: OrderedGroups, min_segment_size: int = 10) -> DataFrame:
    """Find the change point in each series' mean that explains the most variance, taking the earliest on ties."""
    n_before = F.col("pos")
    n_after = F.col("n") - F.col("pos")
    value = to_hundredths("downsample_avg")
    total_before = F.col("total_so_far") - value
    best_splits = (
        series.with_totals(total=F.sum(value))
        .with_running_sum("total_so_far", value)
        .where((n_before >= min_segment_size) & (n_after >= min_segment_size))
        .with_columns(
            mean_before=F.try_divide(total_before, n_before) / 100,
            mean_after=F.try_divide(F.col("total") - total_before, n_after) / 100,
        )
        .with_columns(
            gain=n_before
            / F.col("n")
            * n_after
            * (F.col("mean_before") - F.col("mean_after")) ** 2
        )
        .with_totals(best_gain=F.max("gain"))
        .where(F.col("gain") >= F.col("best_gain") - TOLERANCE)
    )
    split = F.struct(
        "pos", F.col("start_ts").alias("shift_ts"), "mean_before", "mean_after", "gain"
    )
    return (
        best_splits.aggregate(split=F.min(split)).rows().select(*series.keys, "split.*")
    )


def stuck_runs(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Find each sensor's maximal runs of at least ``min_readings`` (2 or more) consecutive equal readings."""
    if min_readings < 2:
        raise ValueError("A run has at least two readings.")
    value, is_run_start = F.col("val"), F.col("opens")
    runs = (
        split_groups_by_size(filter_valid_readings(readings), ["id"])
        .ordered_by("event_ts", "seq")
        .with_neighbours("val", previous=-1, following=1)
        .with_columns(
            opens=~value.eqNullSafe(F.col("previous")),
            closes=~value.eqNullSafe(F.col("following")),
        )
        .where(is_run_start != F.col("closes"))
        .with_running_max("run", F.when(is_run_start, F.col("pos")))
        .aggregate(
            "run",
            first_seq=F.max(F.when(is_run_start, F.col("seq"))),
            start_ts=F.min("event_ts"),
            end_ts=F.max("event_ts"),
            n_readings=F.max("pos") - F.min("pos") + 1,
            val=F.max("val"),
        )
        .where(F.col("n_readings") >= min_readings)
    )
    return runs.rows().select(
        "first_seq", "id", "start_ts", "end_ts", "n_readings", "val"
    )


def cusum_alarms(
    series: OrderedGroups, allowance: float = 0.5, threshold: float = 5.0
) -> DataFrame:
    """Return the alarms from a two-sided cumulative sum (CUSUM) chart (Page, 1954) of each series' z-scores.

    ``up`` and ``down`` accumulate deviations in excess of ``allowance``. When either exceeds ``threshold``, the
    point is flagged as an alarm and both sums reset to 0.
    """
    keys, value = series.keys, F.col("downsample_avg")
    cusum_fn = partial(_compute_cusum, allowance=allowance, threshold=threshold)
    scored = (
        with_moments(series)
        .where(F.col("std") > 0)
        .with_columns(z=F.try_divide(value - F.col("mean"), "std"))
        .map(lambda points: points.select(*keys, "pos", "start_ts", "z"))
    )

    def process_small_groups(points: DataFrame) -> DataFrame:
        initialised = points.withColumns({"up": F.lit(0.0), "down": F.lit(0.0)})
        return map_groups(
            initialised,
            keys,
            ["pos"],
            cusum_fn,
            [*keys, "start_ts"],
            _CUSUM_COLUMNS,
            series.tasks,
        )

    sums = scored.map(
        process_small_groups,
        lambda df: _compute_cusum_in_blocks(df, keys, cusum_fn, threshold),
    ).rows()
    return sums.where(F.greatest("up", "down") > threshold).select(
        *keys,
        "pos",
        "start_ts",
        F.when(F.col("up") > threshold, "up").otherwise("down").alias("direction"),
        F.greatest("up", "down").alias("cusum"),
    )


def _compute_cusum(batch: GroupBatch, allowance: float, threshold: float) -> StepResult:
    """Return both sums at every alarm and at each group's last row, using its first row's sums as the initial state.

    Groups are split into segments, and each step is vectorised across them. As in :func:`_compute_cusum_in_blocks`,
    later segments start from zero and are recomputed if the previous segment ends in a different state.
    """
    starts = np.flatnonzero(batch.pos % _SEGMENT_ROWS == 0)
    has_previous = batch.pos[starts] > 0
    grid_index = (
        batch.pos % _SEGMENT_ROWS,
        np.searchsorted(starts, batch.index, "right") - 1,
    )
    scores = np.zeros((grid_index[0].max() + 1, len(starts), 2))
    scores[grid_index] = np.column_stack([batch["z"], -batch["z"]])
    start_states = (
        np.column_stack([batch["up"][starts], batch["down"][starts]])
        * ~has_previous[:, None]
    )
    sums = np.zeros_like(scores)
    end_states = np.zeros_like(start_states)
    stale = np.arange(len(starts))
    while len(stale):
        state = start_states[stale]
        for step, step_scores in enumerate(scores):
            state = sums[step, stale] = np.maximum(
                state + step_scores[stale] - allowance, 0
            )
            state[(state > threshold).any(axis=1)] = 0
        end_states[stale] = state
        previous_end_states = np.roll(end_states, 1, axis=0)
        stale = np.flatnonzero(
            has_previous & (np.abs(previous_end_states - start_states) > 0).any(axis=1)
        )
        start_states[stale] = previous_end_states[stale]
    up, down = sums[grid_index].T
    rows = np.flatnonzero(
        (np.maximum(up, down) > threshold)
        | (batch.pos == batch.per_row(batch.sizes) - 1)
    )
    return rows, {"pos": batch["pos"][rows], "up": up[rows], "down": down[rows]}


def _compute_cusum_in_blocks(
    points: DataFrame, keys: list[str], cusum_fn: partial, threshold: float
) -> DataFrame:
    """Compute CUSUM over all blocks in parallel, iterating until the states at the block boundaries agree.

    Each block starts from zero and is recomputed if the previous block ends in a different state. Once the sums
    return to zero they no longer depend on the initial state, so two passes are nearly always enough.
    """
    block_keys = [*keys, BLOCK_COLUMN]
    points = points.withColumn(
        BLOCK_COLUMN, block_index(get_block_rows(points.sparkSession))
    )
    zero_state = F.struct(F.lit(0.0).alias("up"), F.lit(0.0).alias("down"))
    end_state = F.when(F.greatest("up", "down") > threshold, zero_state).otherwise(
        F.struct("up", "down")
    )

    def process_blocks(blocks: DataFrame) -> DataFrame:
        passthrough = [*block_keys, "start_ts", "entry"]
        return map_groups(
            blocks.select("*", "entry.*"),
            block_keys,
            ["pos"],
            cusum_fn,
            passthrough,
            _CUSUM_COLUMNS,
        )

    sums = materialize(process_blocks(points.withColumn("entry", zero_state)))
    while True:
        states = (
            sums.groupBy(*block_keys, F.col("entry").alias("assumed"))
            .agg(F.max_by(end_state, "pos").alias("leaving"))
            .withColumn(
                "entry",
                F.lag("leaving").over(Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)),
            )
        )
        stale = LookupTable(
            states.where(F.col("entry") != F.col("assumed")).select(
                *block_keys, "entry"
            ),
            block_keys,
        )
        if not stale.size:
            return sums.drop(BLOCK_COLUMN, "entry")
        sums = materialize(
            stale.join_to(sums, "anti").unionByName(
                process_blocks(stale.join_to(points))
            )
        )
