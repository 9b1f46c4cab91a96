"""Predict from a sensor's window history whether it will be flagged on the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnwatch.functions.numbers import is_finite
from kilnwatch.models.classifier import (
    report_roc_auc,
    score_with_saved_model,
    train_and_save,
)
from kilnwatch.operators.cleaning import SENSOR_DAY_KEYS, filter_valid_windows
from kilnwatch.sources.workspace import materialize

_DAILY_FEATURES = ("flag_share", "hit_rate", "log_std", "log_windows")
FEATURES = (
    *_DAILY_FEATURES,
    *(f"usual_{name}" for name in _DAILY_FEATURES),
    "flagged_day_share",
)


def predict_alert_risk(windows: DataFrame, model_dir: str) -> DataFrame:
    """Return each sensor's alert ``risk`` and actual outcome for the latest day, training only on earlier days."""
    sensor_days = materialize(_aggregate_sensor_days(windows))
    target_day = F.lit(sensor_days.agg(F.max("utc_day")).first()[0]).cast("date")
    history = materialize(
        _with_history_features(sensor_days.where(F.col("utc_day") < target_day))
    )
    train_and_save(history, FEATURES, "flagged_next", model_dir)

    latest_features = history.where(F.isnull("flagged_next")).select("id", *FEATURES)
    labels = sensor_days.where(F.col("utc_day") == target_day).select("id", "flagged")
    scored = score_with_saved_model(latest_features, model_dir, "risk").join(
        labels, "id", "left"
    )
    report_roc_auc(scored, "risk", "flagged", model_dir)
    return scored.select("id", target_day.alias("target_day"), "risk", "flagged")


def _aggregate_sensor_days(windows: DataFrame) -> DataFrame:
    log_std = F.when(is_finite("std_temp"), F.log1p(F.col("std_temp") * 10))
    return (
        filter_valid_windows(windows)
        .groupBy(*SENSOR_DAY_KEYS)
        .agg(
            F.bool_or("anomaly").alias("flagged"),
            F.sqrt(F.count_if("anomaly") / F.count("*")).alias("flag_share"),
            F.sqrt(F.avg("num_anomaly")).alias("hit_rate"),
            F.coalesce(F.avg(log_std), F.lit(0.0)).alias("log_std"),
            F.log(F.count("*")).alias("log_windows"),
        )
    )


def _with_history_features(sensor_days: DataFrame) -> DataFrame:
    """Add cumulative averages as of each day, and a label for whether the sensor's next active day was flagged."""
    history_window = Window.partitionBy("id").orderBy("utc_day")
    return sensor_days.withColumns(
        {
            **{
                f"usual_{name}": F.avg(name).over(history_window)
                for name in _DAILY_FEATURES
            },
            "flagged_day_share": F.avg(F.col("flagged").cast("int")).over(
                history_window
            ),
            "flagged_next": F.lead("flagged").over(history_window),
        }
    )
