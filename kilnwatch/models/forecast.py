"""Forecast a sensor's short-term temperature as its recent level plus one sinusoid.

Two types of candidate are fitted per sensor. A clock-driven machine has a whole-second period and a stable phase,
so those sinusoids are fitted to the entire history. A free-running machine does not, so sinusoids on a fine
frequency grid are fitted to the last few minutes. The candidate with the most power above the noise floor is
selected, and its coefficients are shrunk by the fraction of its power that noise could explain.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnwatch.models.classifier import report_metrics
from kilnwatch.operators.cycles import (
    CANDIDATE_PERIODS,
    fourier_sums,
    phase_angle,
    detrend,
)
from kilnwatch.operators.joins import LookupTable, join_lookup
from kilnwatch.operators.seasonal import group_epoch_seconds_by_day
from kilnwatch.sources.workspace import materialize

FREE_MEMORY_SECONDS = 120

_LEVEL_HALF_LIFE_SECONDS = 20
_NOISE_ALLOWANCE = 24


def backtest_forecasts(
    downsampled: DataFrame,
    model_dir: str,
    horizon: int = 20,
    min_seconds: int = 100,
    lookback_seconds: int = FREE_MEMORY_SECONDS,
) -> DataFrame:
    """Hold out each sensor's last ``horizon`` seconds, forecast them from the earlier ones, and report the error.

    The fitted models are saved to ``<model_dir>/model``. The report compares them with a naive last-value baseline.
    """
    series = materialize(group_epoch_seconds_by_day(downsampled).rows().drop("utc_day"))
    recency_rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("second"))
    )
    latest_rows = materialize(
        series.withColumn("recency", recency_rank).where(
            F.col("recency") <= min_seconds
        )
    )
    cutoffs = (
        latest_rows.where(F.col("recency") == horizon + 1)
        .join(latest_rows.where(F.col("recency") == min_seconds), "id", "semi")
        .select(
            "id",
            F.col("second").alias("last_second"),
            F.col("temperature").alias("last_value"),
        )
    )
    fit_models(series, cutoffs.drop("last_value"), lookback_seconds).write.parquet(
        f"{model_dir}/model"
    )
    models = downsampled.sparkSession.read.parquet(f"{model_dir}/model")

    held_out = latest_rows.where(F.col("recency") <= horizon).withColumnRenamed(
        "temperature", "actual"
    )
    forecasts = (
        held_out.join(cutoffs, "id")
        .join(models, "id")
        .withColumn("forecast", expected_temperature())
    )
    report_metrics(_median_errors(forecasts), model_dir)
    return forecasts.select(
        "id", F.timestamp_seconds("second").alias("start_ts"), "actual", "forecast"
    )


def fit_models(
    series: DataFrame, cutoffs: DataFrame, lookback_seconds: int = FREE_MEMORY_SECONDS
) -> DataFrame:
    """Fit ``level``, ``period``, ``cosine`` and ``sine`` for each sensor, using data up to its ``last_second``.

    Free-running sinusoids are fitted to the last ``lookback_seconds``, over which their phase is assumed stable.
    """
    joined = (
        LookupTable(cutoffs, ["id"])
        .join_to(series)
        .withColumn("age", F.col("last_second") - F.col("second"))
    )
    history = materialize(
        detrend(joined.where(F.col("age") >= 0)).select(
            "id", "second", "age", "level", "swing"
        )
    )
    decay_weight = F.exp(F.col("age") * (-math.log(2) / _LEVEL_HALF_LIFE_SECONDS))
    deseasonalised = F.col("level") + F.col("swing") - _wave()
    return (
        join_lookup(history, _fit_dominant_sinusoids(history, lookback_seconds), ["id"])
        .groupBy("id", "period", "cosine", "sine")
        .agg(
            (F.sum(decay_weight * deseasonalised) / F.sum(decay_weight)).alias("level")
        )
    )


def expected_temperature() -> Column:
    """Return the temperature that a fitted model predicts at ``second``."""
    return F.col("level") + _wave()


def _wave() -> Column:
    return F.col("cosine") * F.cos(phase_angle()) + F.col("sine") * F.sin(phase_angle())


def _fit_dominant_sinusoids(history: DataFrame, lookback_seconds: int) -> DataFrame:
    millihertz = range(1000 // CANDIDATE_PERIODS[-1], 1000 // CANDIDATE_PERIODS[0] + 1)
    resid, count = F.col("swing"), F.col("count")
    totals = [F.count("*").alias("count"), F.sum(resid * resid).alias("squares")]
    clock_driven = history.groupBy("id").agg(
        *totals, fourier_sums(CANDIDATE_PERIODS).alias("waves")
    )
    free_sums = [
        F.sum(resid * F.cos(phase_angle())).alias("cosine"),
        F.sum(resid * F.sin(phase_angle())).alias("sine"),
    ]
    free_running = (
        history.where(F.col("age") < lookback_seconds)
        .withColumn(
            "period", F.explode(F.lit([1000 / frequency for frequency in millihertz]))
        )
        .groupBy("id", "period")
        .agg(*totals, *free_sums)
    )
    candidates = free_running.unionByName(
        clock_driven.select("id", "count", "squares", F.inline("waves"))
    ).withColumns(
        {
            **{name: 2 * F.col(name) / count for name in ("cosine", "sine")},
            "chance": _NOISE_ALLOWANCE * F.col("squares") / count / count,
        }
    )
    power = F.col("cosine") ** 2 + F.col("sine") ** 2
    excess_power = F.greatest(power - F.col("chance"), F.lit(0.0))
    shrinkage_factor = F.coalesce(F.try_divide(excess_power, power), F.lit(0.0))
    coefficients = [
        (F.col(name) * shrinkage_factor).alias(name) for name in ("cosine", "sine")
    ]
    best = F.max(F.struct(excess_power.alias("strength"), "period", *coefficients))
    return (
        candidates.groupBy("id")
        .agg(best.alias("best"))
        .select("id", "best.period", "best.cosine", "best.sine")
    )


def _median_errors(forecasts: DataFrame) -> DataFrame:
    prediction_cols = {"forecast_error": "forecast", "repeat_last_error": "last_value"}
    per_sensor = forecasts.groupBy("id").agg(
        *[
            F.avg(F.abs(F.col(column) - F.col("actual"))).alias(name)
            for name, column in prediction_cols.items()
        ]
    )
    medians = [
        F.percentile_approx(name, 0.5).alias(f"median_{name}")
        for name in prediction_cols
    ]
    return per_sensor.agg(F.count("*").alias("n_sensors"), *medians)
