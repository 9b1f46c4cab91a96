import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilnwatch.operators import band, reports
from tests import brute_force
from tests.builders import make_readings_df, table, collect_sorted_rows
from tests.compare import assert_same_rows


def make_spike_series(length: int, spike_pos: int) -> list[float]:
    return [100.0 if pos == spike_pos else 32.0 for pos in range(length)]


MANUAL_CASES = [
    (make_spike_series(20, 10), 15.205, 0, False),
    (make_spike_series(21, 10), 14.839, 1, False),
    (make_spike_series(82, 41), 7.509, 3, True),
    (make_spike_series(9, 0), 22.667, 0, False),
    (make_spike_series(10, 0), 21.503, 1, False),
    (make_spike_series(40, 0), 10.752, 2, True),
    ([32.1] * 5, 0.0, 0, False),
    ([32.0], None, 0, False),
]


def assert_matches_brute_force(spark, windows):
    result_df = band.detect_windows(make_readings_df(spark, dict(enumerate(windows))))
    expected = [
        (
            sensor,
            *brute_force.compute_band_stats(values),
            brute_force.last_rolling_mean(values),
        )
        for sensor, values in enumerate(windows)
    ]
    assert (
        collect_sorted_rows(result_df, "id", "std_temp", "num_anomaly", "rol_avg_read")
        == expected
    )


@pytest.mark.parametrize("step", [0.001, 0], ids=["ordered_by_time", "ordered_by_seq"])
def test_detect_windows_matches_manual_cases_regardless_of_row_order(spark, step):
    readings_df = make_readings_df(
        spark, {sensor: case[0] for sensor, case in enumerate(MANUAL_CASES)}, step
    )
    result_df = band.detect_windows(readings_df.orderBy(F.hash("seq")))
    expected = [(sensor, *case[1:]) for sensor, case in enumerate(MANUAL_CASES)]
    assert (
        collect_sorted_rows(result_df, "id", "std_temp", "num_anomaly", "anomaly")
        == expected
    )


def test_decimal_ties_are_resolved_exactly(spark):
    """One differing value in 4, 16 or 64 makes the stddev a rounding tie; one in 9 lies on the band boundary."""
    windows = [
        [
            round(baseline + (delta * unit if pos == spike_pos else 0), 5)
            for pos in range(length)
        ]
        for baseline in (0.0, -19.07, 31.01, 165.33, 6553.5)
        for unit in (0.01, -0.001, 0.00025)
        for delta in range(1, 13)
        for length in (4, 9, 16, 64)
        for spike_pos in (0, 2)
    ]
    assert_matches_brute_force(spark, windows)


def test_low_cardinality_windows_match_brute_force(spark):
    rng = random.Random(1)
    choices = [31.0] * 12 + [31.01, 31.03, 30.94]
    assert_matches_brute_force(
        spark, [rng.choices(choices, k=rng.randrange(1, 60)) for _ in range(1_000)]
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-99_900, 655_350), min_size=1, max_size=40),
        min_size=5,
        max_size=20,
    )
)
def test_any_window_matches_rational_arithmetic(spark, windows):
    assert_matches_brute_force(
        spark, [[value / 100 for value in window] for window in windows]
    )


def test_large_values_with_low_variance_are_numerically_stable(spark):
    baselines = (99_999.95, 2e5, 399_999.97, -8e5, 1e9 + 0.01, -1e12, 1e12 + 0.37)
    windows = [
        [
            round(baseline + (delta / 100 if pos == spike_pos else 0), 2)
            for pos in range(length)
        ]
        for baseline in baselines
        for delta in range(-6, 13)
        for length in (2, 4, 9, 16, 64)
        for spike_pos in (0, 2)
    ]
    assert_matches_brute_force(spark, [[1e12, 1e12 + 0.25] * 3, *windows])


def test_extreme_value_does_not_cause_precision_loss_in_window(spark):
    rng = random.Random(2)
    windows = [
        [31, extreme_value, 31, 31.02, 31, 31.02] for extreme_value in (1e12, 3.4e38)
    ]
    choices = [31.0] * 20 + [31.01, -19.005, 1e6, -1e9, 1e12, 3.4e38]
    windows += [rng.choices(choices, k=rng.randrange(1, 60)) for _ in range(300)]
    rows = [
        (
            sensor,
            *brute_force.compute_band_stats(values),
            brute_force.last_rolling_mean(values),
        )
        for sensor, values in enumerate(windows)
    ]
    expected = table(
        "id bigint, std_temp double, num_anomaly int, rol_avg_read double", rows
    )
    result_df = band.detect_windows(make_readings_df(spark, dict(enumerate(windows))))
    assert_same_rows(result_df.select(*expected.column_names), expected, 1e-14)


def test_detect_windows_handles_values_near_float_limits(spark):
    result_df = band.detect_windows(
        make_readings_df(
            spark, {1: [1e308, -1e308, 1e-300], 2: make_spike_series(82, 41)}
        )
    )
    assert collect_sorted_rows(result_df, "id", "anomaly") == [(1, False), (2, True)]


def test_sensors_with_exponential_noise_rank_highest(spark):
    rng = np.random.default_rng(0)
    faulty_sensors = {3, 14, 15, 65}
    series = {
        sensor: (
            rng.normal(32, 0.1, 1_500)
            + (sensor in faulty_sensors) * rng.exponential(33, 1_500)
        ).round(2)
        for sensor in range(1, 90)
    }
    top_sensors_df = reports.rank_top_sensors(
        band.detect_windows(make_readings_df(spark, series, step=0.003)), count=4
    )
    assert {
        sensor for (sensor,) in collect_sorted_rows(top_sensors_df, "id")
    } == faulty_sensors


def test_window_duration_and_band_width_are_configurable(spark):
    readings_df = make_readings_df(spark, {1: make_spike_series(82, 41)}, step=1)
    assert collect_sorted_rows(
        band.detect_windows(readings_df, seconds=7 * 86_400, width=4), "num_anomaly"
    ) == [(1,)]


def test_find_band_hits_includes_first_reading_of_window(spark):
    assert collect_sorted_rows(
        band.find_band_hits(make_readings_df(spark, {1: make_spike_series(10, 0)})),
        "seq",
        "val",
        "side",
    ) == [(0, 100.0, "high")]
