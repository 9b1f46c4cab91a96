"""Boundary-condition tests for queries, with manually computed expected results."""

from datetime import date

import pytest

from kilnwatch.plans import dashboard, feed, history, tables
from tests.builders import NAN, at, collect_sorted_rows, write_input

DAY = 86_400


def write_window_history(input_dir, *rows):
    windows = [
        (sensor, at(t), None, None, None, hits, hits > 1) for sensor, t, hits in rows
    ]
    write_input(input_dir, "window_history", windows)


def write_downsampled_history(input_dir, *rows):
    write_input(
        input_dir,
        "downsampled_history",
        [(sensor, at(t), at(t + 1), value) for sensor, t, value in rows],
    )


def test_inspection_lookback_is_exactly_one_day(spark, tmp_path):
    write_window_history(tmp_path, (1, -1, 9), (1, 0, 2), (1, DAY, 9), (2, DAY - 1, 1))
    labels = [(1, True), (2, False), (3, True), (1, None)]
    write_input(
        tmp_path,
        "inspections",
        [(n, sensor, at(DAY), faulty) for n, (sensor, faulty) in enumerate(labels)],
    )
    assert collect_sorted_rows(
        dashboard.flag_threshold_evaluation(spark, str(tmp_path))
    )[:3] == [
        (0, 1, 1, 1, 0, 0.5, 0.5),
        (1, 1, 0, 1, 1, 1.0, 0.5),
        (2, 0, 0, 2, 1, None, 0.0),
    ]


def test_flagged_window_context_includes_start_and_excludes_end(spark, tmp_path):
    write_window_history(tmp_path, (1, 100, 2), (1, 100, 3), (2, 100, 2))
    write_downsampled_history(
        tmp_path,
        (1, 39, 99.0),
        (1, 40, 1.0),
        (1, 99, 2.0),
        (1, 100, 4.0),
        (1, 159, 8.0),
        (1, 160, 99.0),
    )
    assert collect_sorted_rows(
        dashboard.flagged_window_context(spark, str(tmp_path))
    ) == [
        (1, at(100), 2, 1.5, 2, 6.0, 8.0),
        (2, at(100), 0, None, 0, None, None),
    ]


def test_previous_rank_can_exceed_ten_but_only_uses_previous_day(spark, tmp_path):
    write_window_history(
        tmp_path,
        *[(sensor, DAY - 1, 1) for sensor in range(1, 13)],
        (12, DAY, 5),
        (12, 3 * DAY, 4),
    )
    rows = collect_sorted_rows(dashboard.daily_top_sensors(spark, str(tmp_path)))
    assert rows[9:] == [
        (date(2024, 3, 10), 10, 10, 1, None, None),
        (date(2024, 3, 11), 1, 12, 5, 12, 1),
        (date(2024, 3, 13), 1, 12, 4, None, None),
    ]


def test_level_shift_requires_ten_points_per_side_and_picks_earliest_tie(
    spark, tmp_path
):
    series = {
        1: [0.0] * 9 + [1.0] * 10,
        2: [0.0] * 5 + [2.0] * 15,
        3: [0.0] * 10 + [3.0] * 10 + [0.0] * 10,
    }
    write_downsampled_history(
        tmp_path,
        *[(sensor, *point) for sensor in series for point in enumerate(series[sensor])],
    )
    shifts = collect_sorted_rows(
        history.level_shift(spark, str(tmp_path)),
        "id",
        "pos",
        "mean_before",
        "mean_after",
        "gain",
    )
    assert shifts == [
        pytest.approx(row) for row in [(2, 10, 1.0, 2.0, 5.0), (3, 10, 0.0, 1.5, 15.0)]
    ]


def test_drift_requires_distinct_timestamps_and_r_squared_requires_distinct_values(
    spark, tmp_path
):
    write_downsampled_history(
        tmp_path,
        (1, 0, 0),
        (1, DAY, 2),
        (1, 2 * DAY, 1),
        (2, 5, 1),
        (2, 5, 3),
        (3, 0, 7),
        (3, 1, 7),
    )
    expected = [(1, 3, 1.0, 0.5, 0.25), (2, 2, 2.0, None, None), (3, 2, 7.0, 0.0, None)]
    assert collect_sorted_rows(history.sensor_drift(spark, str(tmp_path))) == [
        pytest.approx(row) for row in expected
    ]


def test_offset_gaps_are_reported_only_between_observed_offsets(spark, tmp_path):
    positions = [(5, 0), (6, 0), (8, 0), (1_000_000, 0), (7, 1)]
    write_input(
        tmp_path,
        "topic_messages",
        [(*position, at(n), None) for n, position in enumerate(positions)],
    )
    assert collect_sorted_rows(feed.offset_gaps(spark, str(tmp_path))) == [
        (0, 7, 7, 1, at(1), at(2)),
        (0, 9, 999_999, 999_991, at(2), at(3)),
    ]


def test_one_non_anomalous_window_separates_incidents(spark, tmp_path):
    write_window_history(
        tmp_path, (1, 0, 2), (1, 9, 2), (1, 10, 1), (1, 15, 2), (2, 4, 2)
    )
    assert collect_sorted_rows(dashboard.sensor_reliability(spark, str(tmp_path))) == [
        (1, 2, 7.5, 10, 5.0, at(20)),
        (2, 1, 5.0, 5, None, at(5)),
    ]


def test_report_parameter_is_safe_from_sql_injection(spark, tmp_path):
    write_window_history(tmp_path, (1, 0, 3), (1, 5, 2))
    write_downsampled_history(
        tmp_path, (1, 0, 30.0), (1, 1, 32.0), (1, 2, 31.0), (2, 0, NAN)
    )
    assert collect_sorted_rows(
        tables.sql_sensor_report(spark, str(tmp_path), min_hits=3)
    ) == [
        (1, 2, 5, 1, at(0), 3, 30.0, 32.0),
        (2, 0, 0, 0, None, 0, None, None),
    ]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        tables.sql_sensor_report(spark, str(tmp_path), min_hits="0 OR true").collect()
