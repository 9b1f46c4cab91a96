"""Feed health metrics: throughput, delivery latency, out-of-order arrivals and sensor coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.clock import (
    MICROS_PER_SECOND,
    WINDOW_SECONDS,
    floor_to,
    micros_between,
)
from kilnwatch.operators.cleaning import is_valid_reading
from kilnwatch.operators.groups import split_groups_by_size
from kilnwatch.operators.messages import decode, spread
from kilnwatch.sources.workspace import materialize


def compute_throughput(
    messages: DataFrame, interval_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute message, byte, reject and active sensor counts and exact delivery delays per arrival interval."""
    is_valid = F.isnull("reason")
    message_metrics = materialize(
        decode(spread(messages)).select(
            floor_to("broker_ts", interval_seconds).alias("batch_ts"),
            "n_bytes",
            F.when(is_valid, F.col("id")).alias("id"),
            F.when(is_valid, micros_between("event_ts", "broker_ts") / 1000).alias(
                "delay"
            ),
        )
    )
    volume_stats = message_metrics.groupBy("batch_ts").agg(
        F.count("*").alias("n_messages"),
        F.sum("n_bytes").alias("n_bytes"),
        F.count_if(F.isnull("delay")).alias("n_invalid"),
        F.count_distinct("id").alias("n_sensors"),
    )
    delay_counts = (
        message_metrics.where(F.isnotnull("delay")).groupBy("batch_ts", "delay").count()
    )
    delay_stats = (
        split_groups_by_size(delay_counts, ["batch_ts"])
        .with_median("median", "delay", "count")
        .aggregate(median_delay_ms=F.max("median"), max_delay_ms=F.max("delay"))
    )
    return volume_stats.join(delay_stats.rows(), "batch_ts", "left")


def profile_out_of_order_readings(readings: DataFrame) -> DataFrame:
    """Count each sensor's out-of-order readings and measure their lateness, including those with invalid values."""
    timestamped = readings.where(F.isnotnull("id") & F.isnotnull("event_ts")).select(
        "id", "seq", "event_ts"
    )
    lateness = micros_between("event_ts", "newest_ts")
    return (
        split_groups_by_size(timestamped, ["id"])
        .ordered_by("seq")
        .with_running_max("newest_ts", F.col("event_ts"))
        .aggregate(
            n_readings=F.count("*"),
            n_out_of_order=F.count_if(lateness > 0),
            n_over_10s=F.count_if(lateness > 10 * MICROS_PER_SECOND),
            max_late_ms=F.call_function("div", F.max(lateness), F.lit(1000)),
        )
        .rows()
    )


def compute_sensor_coverage(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return counts and a ``status`` (unlisted, silent or ok) for every sensor in ``readings`` or ``nodes``."""
    is_valid = is_valid_reading()
    n_usable = F.sum(F.when(F.isnotnull("event_ts"), F.col("count")).otherwise(0))
    reading_stats = (
        readings.where(F.isnotnull("id"))
        .groupBy(
            "id",
            *[
                F.when(is_valid, F.col(name)).alias(name)
                for name in ("event_ts", "val")
            ],
        )
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("n_rows"),
            n_usable.alias("n_usable"),
            (n_usable - F.count("event_ts")).alias("n_resent"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    node_counts = (
        nodes.where(F.isnotnull("id")).groupBy("id").agg(F.count("*").alias("n_listed"))
    )
    status = (
        F.when(F.col("n_listed") == 0, "unlisted")
        .when(F.col("n_usable") == 0, "silent")
        .otherwise("ok")
    )
    return (
        reading_stats.join(node_counts, "id", "full")
        .fillna(0, ["n_rows", "n_usable", "n_resent", "n_listed"])
        .withColumn("status", status)
    )


def reconcile_tables(windows: DataFrame, downsampled: DataFrame) -> DataFrame:
    """Full outer join per-sensor summaries of the detector and downsampler tables; a missing side is null."""
    downsample_stats = downsampled.groupBy("id").agg(
        F.count("*").alias("n_seconds"), F.max("downsample_avg").alias("max_avg")
    )
    detector_stats = windows.groupBy("id").agg(
        F.count("*").alias("n_windows"), F.sum("num_anomaly").alias("tot_anom")
    )
    return downsample_stats.join(detector_stats, "id", "full")
