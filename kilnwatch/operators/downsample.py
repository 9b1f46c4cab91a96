"""Downsample readings to mean temperatures per sensor over fixed intervals."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.clock import (
    HOUR,
    MINUTE,
    floor_to,
    timestamp_literal,
    add_seconds,
)
from kilnwatch.functions.minutes import has_bit, minute_key, second_bit
from kilnwatch.functions.numbers import (
    decimal_sums,
    to_hundredths,
    rounded_decimal_mean,
    rounded_mean,
)
from kilnwatch.operators.cleaning import filter_valid_means, filter_valid_readings
from kilnwatch.operators.joins import join_lookup

GRAINS = {"second": 1, "minute": MINUTE, "hour": HOUR}


def downsample(readings: DataFrame, seconds: int = 1) -> DataFrame:
    """Average archived readings into downsampled rows, rounding to two decimals (half away from zero)."""
    return (
        filter_valid_readings(readings)
        .groupBy("id", floor_to("event_ts", seconds).alias("start_ts"))
        .agg(
            rounded_mean(F.sum(to_hundredths("val")), F.count("*")).alias(
                "downsample_avg"
            )
        )
        .select(
            "id",
            "start_ts",
            add_seconds("start_ts", seconds).alias("end_ts"),
            "downsample_avg",
        )
    )


def with_upsert_outcomes(
    merged: DataFrame, existing_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Add each row's ``outcome`` after ``new_rows`` were upserted into ``existing_rows``: inserted, updated or kept.

    Only rows within the time range of ``new_rows`` are joined to the lookup table, which has one row per sensor
    and minute.
    """
    start, end = new_rows.agg(
        F.unix_micros(F.min("start_ts")), F.unix_micros(F.max("start_ts"))
    ).first()
    in_range = (
        F.lit(False)
        if start is None
        else F.col("start_ts").between(timestamp_literal(start), timestamp_literal(end))
    )
    keys = ["id", "minute"]
    bit = second_bit("start_ts")

    def filter_and_add_minute(df: DataFrame) -> DataFrame:
        return df.where(in_range).withColumn("minute", minute_key("start_ts"))

    new_masks = (
        filter_and_add_minute(new_rows)
        .groupBy(*keys)
        .agg(F.bit_or(bit).alias("written"))
    )
    existing_masks = (
        filter_and_add_minute(existing_rows)
        .groupBy(*keys)
        .agg(F.bit_or(bit).alias("stored"))
    )
    change_type = F.when(has_bit("stored", bit), "updated").otherwise("inserted")
    outcome = F.when(has_bit("written", bit), change_type).otherwise("kept")
    in_range_rows = join_lookup(
        filter_and_add_minute(merged),
        new_masks.join(existing_masks, keys, "left"),
        keys,
        "left",
    )
    out_of_range_rows = merged.where(~in_range | F.isnull("start_ts")).withColumn(
        "outcome", F.lit("kept")
    )
    return in_range_rows.select(*merged.columns, outcome.alias("outcome")).unionByName(
        out_of_range_rows
    )


def compute_partial_sums(
    readings: DataFrame, seconds: int = 1, counted: Column | None = None
) -> DataFrame:
    """Compute exact sums per sensor and interval, to be merged across micro-batches by :func:`merge_partial_sums`.

    Readings for which ``counted`` is false are excluded from the sums and appear only in ``n_skipped``.
    """
    counted = F.lit(True) if counted is None else counted
    return readings.groupBy("id", floor_to("event_ts", seconds).alias("start_ts")).agg(
        *decimal_sums(F.when(counted, F.col("val"))),
        F.count_if(counted).alias("n_counted"),
        F.count_if(~counted).alias("n_skipped"),
    )


def merge_partial_sums(partial_sums: DataFrame, seconds: int = 1) -> DataFrame:
    """Merge partial sums into one row per sensor and interval, with the rounded mean and both reading counts."""
    return partial_sums.groupBy("id", "start_ts").agg(
        add_seconds("start_ts", seconds).alias("end_ts"),
        rounded_decimal_mean(
            F.sum("total"), F.sum("oversized"), F.sum("n_counted")
        ).alias("downsample_avg"),
        F.sum("n_counted").alias("n_counted"),
        F.sum("n_skipped").alias("n_skipped"),
    )


def rollups(readings: DataFrame, grains: Mapping[str, int] = GRAINS) -> DataFrame:
    """Compute count, mean, min and max at several grains (name: seconds), each a multiple of the previous one.

    Only the finest grain aggregates the raw readings. Coarser grains roll up its exact sums, so all readings are
    weighted equally.
    """
    sums = filter_valid_readings(readings).select(
        "id",
        F.col("event_ts").alias("start_ts"),
        F.lit(1).alias("n_readings"),
        to_hundredths("val").alias("total"),
        F.col("val").alias("min_val"),
        F.col("val").alias("max_val"),
    )
    rollup_dfs = []
    for grain, seconds in grains.items():
        sums = sums.groupBy("id", floor_to("start_ts", seconds).alias("start_ts")).agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("total").alias("total"),
            F.min("min_val").alias("min_val"),
            F.max("max_val").alias("max_val"),
        )
        rollup_dfs.append(sums.withColumn("grain", F.lit(grain)))
    mean = rounded_mean(F.col("total"), F.col("n_readings"))
    return reduce(DataFrame.unionByName, rollup_dfs).select(
        "grain",
        "id",
        "start_ts",
        "n_readings",
        mean.alias("downsample_avg"),
        "min_val",
        "max_val",
    )


def compact(downsampled: DataFrame) -> DataFrame:
    """Compact an append-only table to one row per sensor and second.

    Equal values within a second are replays and are deduplicated; distinct values are partial means and are averaged.
    """
    return (
        filter_valid_means(downsampled)
        .groupBy("id", "start_ts", to_hundredths("downsample_avg").alias("value"))
        .agg(F.max("end_ts").alias("end_ts"), F.count("*").alias("copies"))
        .groupBy("id", "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            rounded_mean(F.sum("value"), F.count("*")).alias("downsample_avg"),
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_values"),
        )
    )
