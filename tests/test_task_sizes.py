"""Larger inputs must increase task count rather than task size, with a single shuffle and identical results."""

import pytest
from pyspark.sql import functions as F

from kilnwatch.operators.cleaning import build_daily_series
from kilnwatch.operators.seasonal import Season, seasonal_pattern, seasonal_residuals
from kilnwatch.plans.catalog import discover_queries
from kilnwatch.session import MAX_GROUP_ROWS, TASK_ROWS
from kilnwatch.sources.dataset import read_input
from tests.builders import at, write_input
from tests.compare import assert_same_rows

POINTS = 150


@pytest.mark.parametrize(
    "name",
    [
        "level_shift",
        "seasonal_residual",
        "cusum_alarms",
        "seasonal_esd_counts",
        "lowess_trend",
        "collect_series",
        "season_length",
    ],
)
def test_task_count_scales_with_row_count(spark, tmp_path, configure, capsys, name):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    query = discover_queries()[name]
    rows = [
        (
            sensor,
            at(pos),
            at(pos + 1),
            (pos * pos + sensor) % 13 / 4 + 9 * (pos > 40 + sensor % 50),
        )
        for sensor in range(2 * num_tasks)
        for pos in range(POINTS)
    ]
    write_input(tmp_path, "downsampled_history", rows)
    expected = query(spark, str(tmp_path)).toArrow()
    assert expected.num_rows

    configure(MAX_GROUP_ROWS, POINTS)
    configure(TASK_ROWS, 2 * POINTS)
    result_df = query(spark, str(tmp_path))
    result_df.explain()
    assert capsys.readouterr().out.count("- Exchange ") == 1
    assert result_df.rdd.getNumPartitions() == num_tasks
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "step", [seasonal_residuals, seasonal_pattern, Season().remove_from_large]
)
def test_seasonal_phase_task_count_scales_with_single_series_length(
    spark, tmp_path, configure, step
):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    rows = [
        (1, at(pos), at(pos + 1), pos * pos % 13 / 4)
        for pos in range(num_tasks * POINTS)
    ]
    write_input(tmp_path, "downsampled_history", rows)
    configure(MAX_GROUP_ROWS, POINTS)
    configure(TASK_ROWS, POINTS)
    result_df = step(
        build_daily_series(read_input(spark, str(tmp_path), "downsampled_history"))
    )
    assert (
        len(
            result_df.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .unique()
        )
        == num_tasks
    )
