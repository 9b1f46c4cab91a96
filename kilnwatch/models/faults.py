"""Classify faulty sensors from their readings, using technicians' inspection verdicts as labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.clock import MINUTE, floor_to
from kilnwatch.models.classifier import (
    report_roc_auc,
    score_with_saved_model,
    train_and_save,
)
from kilnwatch.operators.baselines import robust_baselines
from kilnwatch.operators.cleaning import filter_valid_readings
from kilnwatch.operators.joins import join_lookup
from kilnwatch.sources.workspace import materialize

FEATURES = ("spread", "scatter", "wander", "spike_share", "frozen_share")
HOLD_OUT_EVERY = 4

_RESOLUTION = 0.01
_SPIKE_MADS = 8
_CLIP_DEGREES = 3.0


def classify_faults(
    readings: DataFrame, inspections: DataFrame, model_dir: str
) -> DataFrame:
    """Train on inspected sensors outside the holdout set, then compute a ``fault_score`` for the whole fleet."""
    sensors = materialize(
        fault_features(readings)
        .join(latest_verdicts(inspections), "id", "left")
        .withColumn("held_out", F.col("id") % HOLD_OUT_EVERY == 0)
    )
    train_and_save(sensors.where(~F.col("held_out")), FEATURES, "verdict", model_dir)
    scored = score_with_saved_model(sensors, model_dir, "fault_score")
    report_roc_auc(scored.where("held_out"), "fault_score", "verdict", model_dir)
    return scored.select("id", "verdict", "held_out", "fault_score")


def latest_verdicts(inspections: DataFrame) -> DataFrame:
    """Return each sensor's latest non-null ``verdict``, breaking timestamp ties by the highest ``inspection_id``."""
    latest = F.max_by("faulty", F.struct("inspected_ts", "inspection_id"))
    return (
        inspections.where(F.isnotnull("faulty"))
        .groupBy("id")
        .agg(latest.alias("verdict"))
    )


def fault_features(readings: DataFrame) -> DataFrame:
    """Compute per-sensor features for each failure mode, independent of the baseline temperature.

    ``spread`` (the MAD) captures noise, ``scatter`` and ``spike_share`` capture spikes, ``wander`` (the dispersion of
    per-minute means) captures drift and level shifts, and ``frozen_share`` captures stuck values. Deviations are
    clipped so that an occasional error code does not cause a healthy sensor to be classified as faulty.
    """
    deviation = F.col("val") - F.col("median_val")
    clipped = F.signum(deviation) * F.least(F.abs(deviation), F.lit(_CLIP_DEGREES))
    minute_stats = (
        join_lookup(filter_valid_readings(readings), robust_baselines(readings), ["id"])
        .groupBy("id", "mad", floor_to("event_ts", MINUTE))
        .agg(
            F.count("*").alias("n"),
            F.avg(clipped).alias("offset"),
            F.avg(clipped**2).alias("power"),
            F.avg(
                (F.abs(deviation) > _SPIKE_MADS * (F.col("mad") + _RESOLUTION)).cast(
                    "int"
                )
            ).alias("spikes"),
            F.avg((deviation == 0).cast("int")).alias("frozen"),
        )
    )

    def weighted_mean(per_minute: Column) -> Column:
        return F.sum(F.col("n") * per_minute) / F.sum("n")

    def log_transform(degrees: Column) -> Column:
        return F.log(degrees + 10 * _RESOLUTION)

    return minute_stats.groupBy("id").agg(
        log_transform(F.max("mad")).alias("spread"),
        log_transform(F.sqrt(weighted_mean(F.col("power")))).alias("scatter"),
        log_transform(F.sqrt(weighted_mean(F.col("offset") ** 2))).alias("wander"),
        F.sqrt(weighted_mean(F.col("spikes"))).alias("spike_share"),
        weighted_mean(F.col("frozen")).alias("frozen_share"),
    )
