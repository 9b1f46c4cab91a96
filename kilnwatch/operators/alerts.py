"""Derive alert episodes, alert context and detector quality metrics from flagged windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.clock import (
    DAY,
    WINDOW_SECONDS,
    ceil_to_second,
    floor_to,
    add_seconds,
    utc_day,
)
from kilnwatch.functions.numbers import to_hundredths
from kilnwatch.operators.cleaning import (
    SENSOR_DAY_KEYS,
    filter_valid_windows,
    filter_valid_means,
)
from kilnwatch.operators.groups import split_groups_by_size
from kilnwatch.operators.joins import join_lookup


def aggregate_slots(windows: DataFrame) -> DataFrame:
    """Aggregate each sensor's windows into 5-second *slots* by start time; a slot is ``flagged`` if any window is."""
    return (
        filter_valid_windows(windows)
        .groupBy("id", floor_to("start_ts", WINDOW_SECONDS).alias("slot_ts"))
        .agg(
            F.bool_or("anomaly").alias("flagged"),
            F.sum("num_anomaly").alias("tot_anom"),
            F.max("num_anomaly").alias("peak_anom"),
        )
    )


def find_alert_episodes(windows: DataFrame) -> DataFrame:
    """Merge each sensor's consecutive flagged slots into episodes, with hit counts from their flagged windows."""
    flagged = split_groups_by_size(
        aggregate_slots(windows.where("anomaly")), ["id"]
    ).ordered_by("slot_ts")
    runs = flagged.with_columns(
        run=F.unix_seconds("slot_ts") - F.col("pos") * WINDOW_SECONDS
    ).aggregate(
        "run",
        episode_start=F.min("slot_ts"),
        episode_end=add_seconds(F.max("slot_ts"), WINDOW_SECONDS),
        n_slots=F.count("*"),
        tot_anom=F.sum("tot_anom"),
        peak_anom=F.max("peak_anom"),
    )
    return runs.rows().drop("run")


def compute_reliability(episodes: DataFrame) -> DataFrame:
    """Summarise :func:`find_alert_episodes` output per sensor: count, durations and mean time between episodes."""
    start = F.unix_seconds("episode_start")
    end = F.unix_seconds("episode_end")
    count = F.count("*")
    gap_seconds = F.max(end) - F.min(start) - F.sum(end - start)
    return episodes.groupBy("id").agg(
        count.alias("n_episodes"),
        F.avg(end - start).alias("mean_episode_seconds"),
        F.max(end - start).alias("longest_episode_seconds"),
        F.try_divide(gap_seconds, count - 1).alias("mean_calm_seconds"),
        F.max("episode_end").alias("last_episode_end"),
    )


def get_alert_context(
    windows: DataFrame, downsampled: DataFrame, seconds: int = 60
) -> DataFrame:
    """Summarise the downsampled temperatures in the ``seconds`` before and from each flagged window's start.

    Rows are pre-aggregated to one per second and joined on a time bucket, so each window matches at most three
    buckets of rows, regardless of the sensor's data volume.
    """
    per_second = (
        filter_valid_means(downsampled)
        .groupBy("id", F.unix_seconds("start_ts").alias("second"))
        .agg(
            F.count("*").alias("n"),
            F.sum(to_hundredths("downsample_avg")).alias("total"),
            F.max("downsample_avg").alias("highest"),
        )
        .withColumn("stretch", F.floor(F.col("second") / seconds))
    )
    first_second_after = F.unix_seconds(ceil_to_second("start_ts"))
    alert_bucket = F.floor(first_second_after / seconds)
    flagged = (
        filter_valid_windows(windows)
        .where("anomaly")
        .select("id", "start_ts")
        .distinct()
    )
    probes = flagged.withColumn(
        "stretch", F.explode(F.sequence(alert_bucket - 1, alert_bucket + 1))
    )

    offset = F.col("second") - first_second_after
    sides = {
        "before": offset.between(-seconds, -1),
        "after": offset.between(0, seconds - 1),
    }
    agg_exprs = []
    for side, in_range in sides.items():
        count = F.sum(F.when(in_range, F.col("n")))
        agg_exprs.append(F.coalesce(count, F.lit(0)).alias(f"n_{side}"))
        agg_exprs.append(
            (F.sum(F.when(in_range, F.col("total"))) / count / 100).alias(
                f"mean_{side}"
            )
        )
    return (
        probes.join(per_second, ["id", "stretch"], "left")
        .groupBy("id", "start_ts")
        .agg(
            *agg_exprs,
            F.max(F.when(sides["after"], F.col("highest"))).alias("max_after"),
        )
    )


def evaluate_thresholds(
    windows: DataFrame, inspections: DataFrame, thresholds: Sequence[int] = range(10)
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each hit threshold against inspection verdicts.

    A fault is predicted if any window in the 24 hours before the inspection exceeds the threshold. That lookback
    covers the end of one day and the start of the next, so the first and last timestamps per sensor, day and hit
    count are sufficient. This avoids joining inspections to individual windows.
    """
    capped_hits = F.least("num_anomaly", F.lit(max(thresholds) + 1)).alias("level")
    occurrences = (
        filter_valid_windows(windows)
        .where(F.col("num_anomaly") > min(thresholds))
        .groupBy(*SENSOR_DAY_KEYS, capped_hits)
        .agg(F.min("start_ts").alias("first_ts"), F.max("start_ts").alias("last_ts"))
    )
    lookback_end = F.col("inspected_ts")
    lookback_start = add_seconds("inspected_ts", -DAY)
    inspection_days = inspections.where(F.isnotnull("faulty")).withColumn(
        "utc_day", F.explode(F.array(utc_day(lookback_start), utc_day(lookback_end)))
    )
    in_lookback = (F.col("first_ts") < lookback_end) & (
        F.col("last_ts") >= lookback_start
    )
    inspection_peaks = (
        join_lookup(inspection_days, occurrences, SENSOR_DAY_KEYS, "left")
        .groupBy("inspection_id", "faulty")
        .agg(F.max(F.when(in_lookback, F.col("level")).otherwise(0)).alias("peak"))
    )

    def confusion_matrix(threshold: int) -> Column:
        predicted = F.col("peak") > threshold
        faulty = F.col("faulty")
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(predicted & faulty).alias("tp"),
            F.count_if(predicted & ~faulty).alias("fp"),
            F.count_if(~predicted & faulty).alias("fn"),
            F.count_if(~predicted & ~faulty).alias("tn"),
        )

    return (
        inspection_peaks.agg(
            F.array(*map(confusion_matrix, thresholds)).alias("counts")
        )
        .select(F.inline("counts"))
        .withColumn("precision_rate", F.try_divide("tp", F.col("tp") + F.col("fp")))
        .withColumn("recall_rate", F.try_divide("tp", F.col("tp") + F.col("fn")))
    )


def compare_detectors(windows: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Report per sensor and day whether the live detector, the daily outlier test, both or neither found anomalies."""
    live = (
        filter_valid_windows(windows)
        .groupBy(*SENSOR_DAY_KEYS)
        .agg(F.count_if("anomaly").alias("n_flagged"))
    )
    daily = daily_counts.select(
        *SENSOR_DAY_KEYS, F.col("num_anomaly").alias("n_outliers")
    )
    live_flag = F.col("n_flagged") > 0
    daily_flag = F.col("n_outliers") > 0
    verdict = (
        F.when(live_flag & daily_flag, "both")
        .when(live_flag, "live_only")
        .when(daily_flag, "daily_only")
    )
    return live.join(daily, SENSOR_DAY_KEYS, "full").withColumn(
        "verdict", verdict.otherwise("neither")
    )
