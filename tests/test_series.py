"""Tests for trends, decomposition, filters and change detection against reference results."""

import numpy as np
import pandas as pd
import pytest

from kilnwatch import schemas
from kilnwatch.operators import changes, filters, lowess, stl
from kilnwatch.operators.cleaning import build_daily_series
from kilnwatch.plans import detector, history, outliers, outliers_sql
from kilnwatch.plans.common_sql import PER_SECOND_MEANS, VALID_READINGS
from kilnwatch.session import MAX_GROUP_ROWS
from tests import brute_force
from tests.builders import (
    at,
    make_dataframe,
    make_readings_df,
    make_downsampled_df,
    table,
    collect_sorted_rows,
    write_input,
)
from tests.compare import assert_same_rows, run_sql

ALARM_SCHEMA = "pos bigint, direction string, cusum double"
SIGMA_CLIP_SCHEMA = "id bigint, n_readings bigint, n_kept bigint, n_passes int, mean_val double, std_val double"


def load_sensor_values(data_dir):
    sql = (
        f"SELECT id, list(val ORDER BY event_ts, seq) FROM {VALID_READINGS} GROUP BY id"
    )
    return dict(collect_sorted_rows(run_sql(sql, data_dir)))


def smoothed(values):
    return pd.Series(values).ewm(alpha=0.1, adjust=False).mean().to_numpy()


def test_lowess_trend(spark, data_dir):
    series = {
        key: values
        for key, values in brute_force.load_sensor_series(data_dir).items()
        if len(values) >= 10
    }
    fitted = (
        outliers.lowess_trend(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("pos")
        .groupby(["id", "utc_day"])
    )
    assert fitted.ngroups == len(series)
    for key, points in fitted:
        values = series[key]
        tolerance = 1e-9 + np.ptp(values) * (1e-9 if len(values) <= 512 else 1e-3)
        assert points["downsample_avg"].tolist() == values.tolist()
        assert np.abs(points["trend"] - brute_force.lowess(values)).max() < tolerance


@pytest.mark.parametrize(
    "group_rows", [100_000, 500], ids=["in_one_task", "across_tasks"]
)
def test_lowess_approximates_exact_fit_on_long_series(spark, configure, group_rows):
    configure(MAX_GROUP_ROWS, group_rows)
    pos = np.arange(2_046)
    rng = np.random.default_rng(0)
    series = {
        1: (165 + np.sin(pos / 300) + rng.standard_t(2, len(pos)) / 10).round(2),
        2: (5 * (pos > 700) + rng.normal(0, 0.1, len(pos))).round(2),
        3: np.where(pos == 3, 40.0, 31.0),
    }
    fitted = (
        lowess.with_trend(build_daily_series(make_downsampled_df(spark, series)))
        .toArrow()
        .to_pandas()
        .sort_values("pos")
    )
    for sensor_id, values in series.items():
        error = fitted[fitted["id"] == sensor_id]["trend"] - brute_force.lowess(values)
        assert np.abs(error).max() < 1e-3 * np.ptp(values)


def test_distributed_lowess_matches_single_task_result(spark, configure):
    pos = np.arange(30_000)
    noisy_values = (
        31 + np.sin(pos / 4_000) + np.random.default_rng(3).standard_t(2, len(pos)) / 10
    )
    downsampled_df = make_downsampled_df(spark, {1: noisy_values.round(2)})
    single_task_result = lowess.with_trend(build_daily_series(downsampled_df)).toArrow()
    configure(MAX_GROUP_ROWS, 10_000)
    series = build_daily_series(downsampled_df)
    assert series.large is not None
    assert_same_rows(lowess.with_trend(series), single_task_result, 1e-11)


def test_lowess_on_short_series_with_spikes(spark):
    rng = np.random.default_rng(1)
    series = {
        sensor_id: (31 + rng.standard_t(1, 10 + sensor_id % 12) / 10).round(2)
        for sensor_id in range(600)
    }
    expected = [
        (sensor_id, *point)
        for sensor_id in series
        for point in enumerate(brute_force.lowess(series[sensor_id]))
    ]
    fitted = lowess.with_trend(
        build_daily_series(make_downsampled_df(spark, series))
    ).select("id", "pos", "trend")
    assert_same_rows(
        fitted, table("id bigint, pos bigint, trend double", expected), 1e-6
    )


def test_cusum_alarms(spark, data_dir):
    series = brute_force.load_sensor_series(data_dir)
    expected = [
        (*key, *alarm)
        for key, values in series.items()
        for alarm in brute_force.cusum(values)
    ]
    alarms_df = history.cusum_alarms(spark, data_dir).drop("start_ts")
    assert_same_rows(
        alarms_df, table(f"id bigint, utc_day date, {ALARM_SCHEMA}", expected)
    )


def test_cusum_carries_state_across_blocks_when_sums_do_not_converge(spark, configure):
    configure(MAX_GROUP_ROWS, 100)
    series = {
        1: [0.0] * 290 + [1.0] * 290,
        2: np.random.default_rng(2).normal(0, 1, 700).cumsum().round(2),
    }
    expected = [
        (sensor_id, *alarm)
        for sensor_id, values in series.items()
        for alarm in brute_force.cusum(values)
    ]
    alarms_df = changes.cusum_alarms(
        build_daily_series(make_downsampled_df(spark, series))
    ).drop("utc_day", "start_ts")
    assert_same_rows(alarms_df, table(f"id bigint, {ALARM_SCHEMA}", expected))


def test_sigma_clipping(spark, data_dir):
    expected = [
        (sensor_id, *brute_force.sigma_clip(values))
        for sensor_id, values in load_sensor_values(data_dir).items()
    ]
    assert_same_rows(
        detector.sigma_clipped_baseline(spark, data_dir),
        table(SIGMA_CLIP_SCHEMA, expected),
    )


def test_low_and_high_pass(spark, data_dir):
    readings = run_sql(
        f"SELECT seq, id, val FROM {VALID_READINGS} ORDER BY event_ts, seq", data_dir
    )
    low_pass = readings.to_pandas().groupby("id")["val"].transform(smoothed).to_numpy()
    high_pass = readings["val"].to_numpy() - low_pass
    expected = readings.append_column("low_pass", [low_pass]).append_column(
        "high_pass", [high_pass]
    )
    assert_same_rows(detector.low_high_pass_filter(spark, data_dir), expected)


def test_low_pass_propagates_extreme_value_across_blocks(spark, configure):
    configure(MAX_GROUP_ROWS, 3_000)
    values = np.random.default_rng(4).normal(31, 1, 20_000).round(2)
    values[5_000] = 1e200
    filtered = (
        filters.apply_low_high_pass(make_readings_df(spark, {1: values}))
        .toArrow()
        .sort_by("seq")
    )
    assert filtered["low_pass"].to_numpy() == pytest.approx(smoothed(values), rel=1e-11)


def test_season_length_with_missing_seconds(spark, tmp_path):
    """A 17-second period is detected despite random gaps. A gap every seventh second favours lags divisible by 7."""
    is_present = {
        1: np.random.default_rng(9).random(400) > 1 / 7,
        2: np.arange(400) % 7 > 0,
    }
    rows = [
        (
            sensor_id,
            at(second),
            at(second + 1),
            round(np.sin(second * 2 * np.pi / 17), 2),
        )
        for sensor_id in is_present
        for second in np.flatnonzero(is_present[sensor_id]).tolist()
    ]
    write_input(tmp_path, "downsampled_history", rows)
    season_lengths = outliers.season_length(spark, str(tmp_path)).toArrow()
    assert_same_rows(season_lengths, run_sql(outliers_sql.SEASON_LENGTH, tmp_path))
    assert collect_sorted_rows(season_lengths, "id", "season_seconds") == [
        (1, 17),
        (2, 35),
    ]


def test_stl_tracks_growing_seasonality_and_leaves_spikes_in_remainder(spark):
    rng = np.random.default_rng(5)
    seconds = np.flatnonzero(rng.random(1_500) > 0.05)
    trend = 30 + seconds / 500 + np.sin(seconds / 150)
    seasonal = (0.2 + seconds / 1_000) * np.sin(seconds * 2 * np.pi / 18)
    spikes = np.where(np.arange(len(seconds)) % 200 == 100, 25.0, 0)
    values = (trend + seasonal + spikes + rng.normal(0, 0.03, len(seconds))).round(2)
    rows = [
        (1, at(int(second)), at(int(second) + 1), value)
        for second, value in zip(seconds, values)
    ]
    components = (
        stl.decompose(make_dataframe(spark, schemas.DOWNSAMPLED_SCHEMA, rows))
        .toArrow()
        .sort_by("start_ts")
        .to_pandas()
    )
    assert set(components["season_seconds"]) == {18}
    for name, expected in {
        "trend": trend,
        "seasonal": seasonal,
        "remainder": spikes,
    }.items():
        assert np.sqrt(np.mean((components[name] - expected) ** 2)) < 0.05, name


def test_stl_decomposes_each_sensor_independently(spark):
    series = {
        sensor_id: np.random.default_rng(sensor_id)
        .normal(100 * sensor_id, 1, 90)
        .round(2)
        for sensor_id in range(12)
    }
    result_df = stl.decompose(make_downsampled_df(spark, series), period=10).where(
        "id = 5"
    )
    assert_same_rows(
        result_df,
        stl.decompose(make_downsampled_df(spark, {5: series[5]}), period=10).toArrow(),
    )


def test_stl_components_sum_to_original_values(spark, data_dir):
    components_df = outliers.stl_decomposition(spark, data_dir)
    summed_df = components_df.selectExpr(
        "id", "utc_day", "start_ts", "trend + seasonal + remainder AS temperature"
    )
    assert_same_rows(summed_df, run_sql(f"FROM {PER_SECOND_MEANS}", data_dir))
