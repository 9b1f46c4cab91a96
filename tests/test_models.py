"""Tests for model accuracy on held-out data and for data leakage."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kilnwatch import schemas
from kilnwatch.functions.clock import utc_day
from kilnwatch.models import alert_risk, behaviour, faults, forecast
from kilnwatch.operators.cleaning import filter_valid_means
from kilnwatch.sources.dataset import read_input
from tests.builders import at, make_dataframe, make_downsampled_df, collect_sorted_rows
from tests.compare import assert_same_rows


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    has_label = labels.notna()
    scores = scores[has_label].to_numpy()
    labels = labels[has_label].to_numpy(bool)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def read_saved_json(directory: Path) -> dict:
    return json.loads("".join(part.read_text() for part in directory.glob("*.json")))


def test_fault_classifier_is_accurate_on_held_out_sensors(spark, data_dirs, tmp_path):
    readings, inspections = (
        read_input(spark, data_dirs["large"], name)
        for name in ("readings", "inspections")
    )
    scored = faults.classify_faults(readings, inspections, str(tmp_path)).toArrow()
    held_out = scored.to_pandas().query("held_out")
    auc = area_under_roc(held_out["fault_score"], held_out["verdict"])
    assert auc > 0.85
    assert read_saved_json(tmp_path / "quality")["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )

    flipped_labels_df = inspections.withColumn(
        "faulty", F.col("faulty") != (F.col("id") % 4 == 0)
    )
    rescored_df = faults.classify_faults(
        readings, flipped_labels_df, str(tmp_path / "again")
    )
    assert_same_rows(rescored_df.drop("verdict"), scored.drop("verdict"))


@pytest.mark.parametrize(
    "verdicts", [[], [True, True]], ids=["no_verdicts", "one_class"]
)
def test_fault_scores_are_constant_without_both_classes(
    spark, odd_dir, tmp_path, verdicts
):
    rows = [
        (sensor_id, sensor_id, at(0), verdict)
        for sensor_id, verdict in enumerate(verdicts, 1)
    ]
    inspections_df = make_dataframe(spark, schemas.INSPECTION_SCHEMA, rows)
    scored_df = faults.classify_faults(
        read_input(spark, odd_dir, "readings"), inspections_df, str(tmp_path)
    )
    assert set(collect_sorted_rows(scored_df, "fault_score")) == {(0.5,)}


def test_latest_verdicts_uses_latest_non_null_inspection(spark):
    rows = [
        (1, 7, at(0), True),
        (3, 7, at(5), False),
        (2, 7, at(5), True),
        (4, 7, at(9), None),
        (5, 8, at(0), None),
    ]
    assert collect_sorted_rows(
        faults.latest_verdicts(make_dataframe(spark, schemas.INSPECTION_SCHEMA, rows))
    ) == [(7, False)]


def test_alert_risk_predicts_last_day_without_leakage(spark, data_dirs, tmp_path):
    windows_df = read_input(spark, data_dirs["large"], "window_history")
    predictions = alert_risk.predict_alert_risk(windows_df, str(tmp_path)).toArrow()
    risks = predictions.to_pandas()
    auc = area_under_roc(risks["risk"], risks["flagged"])
    assert auc > 0.8
    assert risks["risk"].between(0, 1).all()
    assert read_saved_json(tmp_path / "quality")["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )

    is_target_day = utc_day("start_ts") == F.lit(risks["target_day"][0])
    perturbed_df = windows_df.withColumns(
        {
            "anomaly": F.col("anomaly") != is_target_day,
            "num_anomaly": F.col("num_anomaly") + is_target_day.cast("int"),
        }
    )
    rescored_df = alert_risk.predict_alert_risk(perturbed_df, str(tmp_path / "again"))
    assert_same_rows(rescored_df.drop("flagged"), predictions.drop("flagged"))


@pytest.mark.parametrize("fleet", ["small", "medium", "large"])
def test_behaviour_clusters_are_compact_and_converged(
    spark, data_dirs, tmp_path, fleet
):
    windows_df = read_input(spark, data_dirs[fleet], "window_history")
    sensors = (
        behaviour.cluster_behaviour(windows_df, str(tmp_path)).toArrow().to_pandas()
    )
    features = np.column_stack(
        [sensors["hit_rate"], np.log(0.01 + sensors["mean_std"])]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[sensors["cluster_no"] == cluster_no].mean(axis=0)
            for cluster_no in range(4)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert sensors.groupby("cluster_no")["id"].min().is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == sensors["cluster_no"]).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.25 * (features**2).sum()
    assert np.array(read_saved_json(tmp_path / "model")["centres"]) == pytest.approx(
        centroids, abs=0.01
    )


def test_fewer_distinct_behaviours_than_clusters(spark, tmp_path):
    rows = [
        (sensor_id, None, None, 0.1, None, sensor_id % 2, False)
        for sensor_id in range(1, 6)
    ]
    windows_df = make_dataframe(spark, schemas.WINDOW, rows)
    clusters_df = behaviour.cluster_behaviour(windows_df, str(tmp_path))
    assert collect_sorted_rows(clusters_df, "id", "cluster_no") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 1),
        (5, 0),
    ]


@pytest.mark.parametrize("fleet", ["medium", "large"])
def test_forecasts_outperform_last_value_baseline(spark, data_dirs, tmp_path, fleet):
    history_df = read_input(spark, data_dirs[fleet], "downsampled_history")
    forecasts = (
        forecast.backtest_forecasts(history_df, str(tmp_path)).toArrow().to_pandas()
    )
    errors = (
        (forecasts["forecast"] - forecasts["actual"]).abs().groupby(forecasts["id"])
    )
    metrics = read_saved_json(tmp_path / "quality")
    assert set(errors.count()) == {20}
    assert metrics["median_forecast_error"] == pytest.approx(
        errors.mean().median(), rel=0.05
    )
    assert metrics["median_forecast_error"] < 0.7 * metrics["median_repeat_last_error"]


def test_forecasts_do_not_depend_on_held_out_values(spark, odd_dir, tmp_path):
    history_df = filter_valid_means(read_input(spark, odd_dir, "downsampled_history"))
    is_held_out = (
        F.dense_rank().over(Window.partitionBy("id").orderBy(F.desc("start_ts"))) <= 20
    )
    perturbed_df = history_df.withColumn(
        "downsample_avg", F.col("downsample_avg") + 50 * is_held_out.cast("int")
    )
    expected = (
        forecast.backtest_forecasts(history_df, str(tmp_path / "first"))
        .drop("actual")
        .toArrow()
    )
    assert expected.num_rows == 60
    assert np.isfinite(expected["forecast"]).all()
    assert_same_rows(
        forecast.backtest_forecasts(perturbed_df, str(tmp_path / "second")).drop(
            "actual"
        ),
        expected,
    )


def test_forecasts_handle_non_integer_period(spark, tmp_path):
    values = (30 + np.sin(np.arange(900) * 2 * np.pi / 13.4)).round(2)
    forecasts = forecast.backtest_forecasts(
        make_downsampled_df(spark, {1: values}), str(tmp_path)
    )
    assert (
        max(
            abs(actual - predicted)
            for actual, predicted in collect_sorted_rows(
                forecasts, "actual", "forecast"
            )
        )
        < 0.3
    )
