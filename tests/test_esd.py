from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest

from kilnwatch.functions.grubbs import critical_values
from kilnwatch.operators.cleaning import build_daily_series
from kilnwatch.operators.esd import count_outliers, find_outliers
from kilnwatch.operators.esd_settings import EsdConfig
from kilnwatch.operators.lowess import Lowess
from kilnwatch.operators.seasonal import Season
from kilnwatch.plans import outliers, tables, tables_sql
from kilnwatch.plans.common_sql import VALID_WINDOWS
from kilnwatch.session import MAX_GROUP_ROWS
from tests import brute_force
from tests.builders import make_downsampled_df, table, collect_sorted_rows, write_input
from tests.compare import assert_same_rows, run_sql

OUTLIER_SCHEMA = "test_round int, pos bigint, score double, critical_value double"
BASELINE_SERIES = [
    31.9,
    32.0,
    32.1,
    31.8,
    32.2,
    31.9,
    32.1,
    32.0,
    31.8,
    32.2,
    32.0,
    31.9,
    32.1,
    32.0,
]
MANUAL_CASES = {
    1: BASELINE_SERIES,
    2: [*BASELINE_SERIES[:5], 40.0, *BASELINE_SERIES[5:]],
    3: [*BASELINE_SERIES[:3], 45.0, *BASELINE_SERIES[3:9], 20.0, *BASELINE_SERIES[9:]],
    4: [32.0] * 12,
    5: [*BASELINE_SERIES[:8], 40.0],
    6: [1.0, 2.0],
}


def generate_edge_case_series(length: int, count: int = 1) -> dict[int, np.ndarray]:
    """Generate series that stress rank calculations: many ties, bimodal data, heavy tails and stuck values."""
    rng = np.random.default_rng(length)
    generators = [
        lambda n: rng.integers(-3, 4, n) / 100
        + np.where(rng.random(n) < 0.03, rng.choice([-5, 5], n), 0),
        lambda n: np.arange(n) % 2 * 2 + rng.standard_t(1, n) / 10,
        lambda n: 31 + rng.exponential(30, n),
        lambda n: np.where(rng.random(n) < 0.49, 20, rng.normal(20, 3, n)),
        lambda n: 165
        + np.sin(np.arange(n) / 3)
        + np.arange(n) / 50
        + rng.standard_t(2, n) / 10,
    ]
    return {
        sensor: generate(length + sensor % 17).round(2)
        for sensor, generate in enumerate(generators * count)
    }


def assert_outliers(actual_df, series, reference_fn):
    expected = [
        (sensor, *outlier)
        for sensor, values in series.items()
        for outlier in reference_fn(values)
    ]
    assert expected
    columns = ["id", "test_round", "pos", "score", "critical_value"]
    assert_same_rows(
        actual_df.select(*columns),
        table(f"id bigint, {OUTLIER_SCHEMA}", expected),
        1e-7,
    )


@pytest.mark.parametrize("alpha", [0.5, 0.05, 0.001])
def test_critical_values_match_student_t_series_expansion(alpha):
    sizes = [*range(3, 60), 100, 1_001, 86_400]
    expected = [brute_force.critical_value(size, alpha) for size in sizes]
    assert critical_values(np.array(sizes[:-1]), alpha) == pytest.approx(
        expected[:-1], rel=1e-8
    )
    assert critical_values(np.array(sizes[-1:]), alpha) == pytest.approx(
        expected[-1:], rel=1e-4
    )


def test_critical_values_match_published_values_and_normal_limit():
    published = [1.154305, 1.715037, 2.289954, 2.708246, 3.384083]
    assert critical_values(np.array([3, 5, 10, 20, 100]), 0.05) == pytest.approx(
        published, abs=1e-6
    )
    assert critical_values(np.array([10**12]), 0.05)[0] == pytest.approx(
        -NormalDist().inv_cdf(0.025e-12), rel=1e-9
    )


@pytest.mark.parametrize(
    ("test", "expected"),
    [
        (EsdConfig(hybrid=True), [0, 1, 2, 0, 6, 0]),
        (EsdConfig(), [10, 1, 2, 0, 7, 0]),
        (EsdConfig(hybrid=True, min_outliers=2), [0, 0, 2, 0, 6, 0]),
        (EsdConfig(max_fraction=0.49), [0, 1, 2, 0, 1, 0]),
    ],
)
def test_count_outliers_matches_manual_cases(spark, test, expected):
    counts_df = count_outliers(
        build_daily_series(make_downsampled_df(spark, MANUAL_CASES)), test
    )
    assert collect_sorted_rows(counts_df, "id", "num_anomaly") == list(
        zip(MANUAL_CASES, expected)
    )


@pytest.mark.parametrize("hybrid", [False, True])
def test_many_short_series_with_ties(spark, hybrid):
    series = generate_edge_case_series(1, count=120)
    outliers_df = find_outliers(
        build_daily_series(make_downsampled_df(spark, series)), EsdConfig(hybrid)
    )
    assert_outliers(
        outliers_df,
        series,
        lambda values: brute_force.find_esd_outliers(values, hybrid),
    )


@pytest.mark.parametrize(
    ("test", "find"),
    [
        (
            EsdConfig(hybrid=True),
            lambda values: brute_force.find_esd_outliers(values, True),
        ),
        (
            EsdConfig(season=Season(20)),
            lambda values: brute_force.find_esd_outliers(
                brute_force.without_season(values, 20), False
            ),
        ),
        (
            EsdConfig(True, None, None, 0.1),
            lambda values: brute_force.find_esd_outliers(
                values, True, len(values) // 10
            ),
        ),
        (
            EsdConfig(True, Season(trend=Lowess())),
            lambda values: brute_force.find_esd_outliers(
                brute_force.without_detrended_season(values), True
            ),
        ),
    ],
    ids=["hybrid", "plain_seasonal", "several_waves", "with_trend"],
)
def test_find_outliers_matches_brute_force_for_large_groups(
    spark, configure, test, find
):
    configure(MAX_GROUP_ROWS, 60)
    series = {**generate_edge_case_series(400), 9: MANUAL_CASES[3]}
    assert_outliers(
        find_outliers(build_daily_series(make_downsampled_df(spark, series)), test),
        series,
        find,
    )


def test_count_outliers_is_independent_of_group_size_limit(spark, configure):
    downsampled_df = make_downsampled_df(
        spark, {**generate_edge_case_series(300), 8: [1.0] * 300}
    )
    config = EsdConfig(True, Season())
    expected = count_outliers(build_daily_series(downsampled_df), config).toArrow()
    configure(MAX_GROUP_ROWS, 150)
    assert_same_rows(
        count_outliers(build_daily_series(downsampled_df), config), expected
    )


@pytest.mark.parametrize(
    ("query", "find"),
    [
        (
            outliers.esd_outliers_plain,
            lambda values: brute_force.find_esd_outliers(values, False),
        ),
        (
            outliers.esd_outliers_hybrid,
            lambda values: brute_force.find_esd_outliers(values, True),
        ),
        (
            outliers.seasonal_esd_known_period,
            lambda values: brute_force.find_esd_outliers(
                brute_force.without_season(values, 20), False
            ),
        ),
    ],
)
def test_outlier_queries_match_brute_force(spark, data_dir, query, find):
    expected = [
        (*key, test_round, pos, score, critical, values[pos])
        for key, values in brute_force.load_sensor_series(data_dir).items()
        for test_round, pos, score, critical in find(values)
    ]
    expected_table = table(
        f"id bigint, utc_day date, {OUTLIER_SCHEMA}, downsample_avg double", expected
    )
    assert_same_rows(
        query(spark, data_dir).select(*expected_table.column_names),
        expected_table,
        1e-8,
    )


@pytest.mark.parametrize(
    ("query", "keys", "prepare", "limit"),
    [
        (
            outliers.esd_proportional_limit,
            ["id", "utc_day"],
            np.array,
            lambda n: n // 10,
        ),
        (
            outliers.seasonal_esd_counts,
            ["id", "utc_day"],
            brute_force.without_season,
            lambda n: 10,
        ),
        (
            tables.daily_global_anomalies_job,
            ["id", "utc_day"],
            brute_force.without_detrended_season,
            lambda n: 10,
        ),
        (
            tables.global_anomalies_job,
            ["id"],
            brute_force.without_detrended_season,
            lambda n: 10,
        ),
    ],
)
def test_outlier_count_queries_match_brute_force(
    spark, data_dir, query, keys, prepare, limit
):
    series = brute_force.load_sensor_series(data_dir, by_day="utc_day" in keys)
    expected = [
        (
            *key,
            len(
                brute_force.find_esd_outliers(prepare(values), True, limit(len(values)))
            ),
        )
        for key, values in series.items()
    ]
    assert collect_sorted_rows(query(spark, data_dir), *keys, "num_anomaly") == sorted(
        expected
    )


def test_seasonal_esd_outliers_match_brute_force(spark, data_dir):
    expected = [
        (*key, test_round, pos)
        for key, values in brute_force.load_sensor_series(data_dir).items()
        for test_round, pos, _, _ in brute_force.find_esd_outliers(
            brute_force.without_detrended_season(values), True
        )
    ]
    outliers_df = outliers.seasonal_esd_outliers(spark, data_dir)
    assert collect_sorted_rows(
        outliers_df, "id", "utc_day", "test_round", "pos"
    ) == sorted(expected)


def test_last_day_anomalies_job_counts_outliers_in_last_24_hours(
    spark, data_dir, tmp_path
):
    write_input(
        tmp_path,
        "downsampled_history",
        run_sql(tables_sql.SCAN_DOWNSAMPLED_DAY, data_dir),
    )
    expected = [
        (
            *key,
            len(
                brute_force.find_esd_outliers(
                    brute_force.without_detrended_season(values), True
                )
            ),
        )
        for key, values in brute_force.load_sensor_series(
            tmp_path, by_day=False
        ).items()
    ]
    assert collect_sorted_rows(
        tables.last_day_anomalies_job(spark, data_dir), "id", "num_anomaly"
    ) == sorted(expected)


def test_grubbs_critical_values_match_brute_force(spark, odd_dir):
    length_counts = Counter(map(len, brute_force.load_sensor_series(odd_dir).values()))
    expected = [
        (n, count, alpha, brute_force.critical_value(n, alpha))
        for n, count in length_counts.items()
        for alpha in (0.1, 0.05, 0.01)
        if n >= 3
    ]
    schema = "n_points bigint, n_series bigint, alpha double, critical_value double"
    assert_same_rows(
        outliers.grubbs_critical_values(spark, odd_dir), table(schema, expected), 1e-8
    )


def test_grubbs_test(spark, data_dir):
    expected = []
    for key, values in brute_force.load_sensor_series(data_dir).items():
        if len(values) >= 3 and np.ptp(values):
            deviations = np.abs(values - values.mean())
            pos = np.flatnonzero(deviations >= deviations.max() - 1e-9)[0]
            score = deviations[pos] / values.std(ddof=1)
            critical = brute_force.critical_value(len(values))
            expected.append(
                (*key, len(values), pos, values[pos], score, critical, score > critical)
            )
    schema = (
        "id bigint, utc_day date, n_points bigint, pos bigint, downsample_avg double, score double,"
        " critical_value double, is_outlier boolean"
    )
    assert_same_rows(
        outliers.grubbs_test(spark, data_dir).drop("start_ts"),
        table(schema, expected),
        1e-8,
    )


def test_detector_agreement(spark, odd_dir):
    daily_counts = {
        key: len(brute_force.find_esd_outliers(values, True))
        for key, values in brute_force.load_sensor_series(odd_dir).items()
    }
    flag_counts = run_sql(
        f"SELECT id, utc_day, count(*) FILTER (anomaly) FROM {VALID_WINDOWS} GROUP BY ALL",
        odd_dir,
    )
    live_counts = {
        (sensor, day): count for sensor, day, count in collect_sorted_rows(flag_counts)
    }
    labels = [["neither", "daily_only"], ["live_only", "both"]]
    expected = [
        (
            *key,
            live_counts.get(key),
            daily_counts.get(key),
            labels[bool(live_counts.get(key))][bool(daily_counts.get(key))],
        )
        for key in sorted({*live_counts, *daily_counts})
    ]
    assert collect_sorted_rows(outliers.detector_agreement(spark, odd_dir)) == expected
    assert len({row[-1] for row in expected}) == 4


def test_esd_config_rejects_invalid_alpha():
    with pytest.raises(ValueError, match="alpha"):
        EsdConfig(alpha=5)
