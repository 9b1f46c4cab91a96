"""Tests for the physical plan properties that keep the main queries efficient on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from kilnwatch.operators import messages
from kilnwatch.operators.joins import LookupTable
from kilnwatch.plans import dashboard, detector, outliers
from kilnwatch.session import MAX_BROADCAST_ROWS
from kilnwatch.sources.dataset import read_input

SHUFFLE = "- Exchange "


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        detector.band_windows,
        detector.band_hits,
        detector.downsample_seconds,
        detector.stuck_runs,
        outliers.seasonal_esd_outliers,
        outliers.seasonal_residual,
    ],
)
def test_unskewed_input_uses_one_scan_and_one_shuffle(spark, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert (plan.count("FileScan"), plan.count(SHUFFLE)) == (1, 1)
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(id\)", plan)


def test_detector_sorts_once_and_uses_no_python_udfs(spark, odd_dir, plan_of):
    plan = plan_of(detector.band_windows(spark, odd_dir))
    assert (plan.count("- Sort "), plan.count("- Window ")) == (1, 1)
    assert not re.search("Python|Arrow|Pandas", plan)


def test_top_anomalous_report_uses_column_pruning_and_partial_aggregation(
    spark, odd_dir, plan_of
):
    plan = plan_of(dashboard.top_anomalous_report(spark, odd_dir))
    assert "ReadSchema: struct<id:bigint,num_anomaly:int>" in plan
    assert "partial_sum" in plan
    assert "TakeOrderedAndProject(limit=10" in plan


def test_live_map_report_avoids_global_sort(spark, odd_dir, plan_of):
    plan = plan_of(dashboard.live_map_report(spark, odd_dir))
    assert "TakeOrderedAndProject(limit=90" in plan
    assert "rangepartitioning" not in plan


def test_downstream_filters_do_not_duplicate_json_parsing(spark, odd_dir, plan_of):
    readings_df = messages.select_accepted_readings(
        messages.decode(read_input(spark, odd_dir, "topic_messages"))
    )
    assert plan_of(readings_df.where("id = 1 AND val > 0")).count("from_json(") == 1


@pytest.mark.parametrize(("limit", "is_broadcast"), [(100, True), (99, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, plan_of, configure, limit, is_broadcast
):
    configure(MAX_BROADCAST_ROWS, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(100).withColumn("name", F.hex("id"))
    assert (
        SHUFFLE
        not in plan_of(LookupTable(lookup_df, ["id"]).join_to(spark.range(1_000)))
    ) == is_broadcast


def test_messages_are_repartitioned_only_when_parallelism_is_low(spark, odd_dir):
    parallelism = spark.sparkContext.defaultParallelism
    messages_df = read_input(spark, odd_dir, "topic_messages")
    assert 2 * messages.spread(messages_df).rdd.getNumPartitions() >= parallelism
    repartitioned_df = messages_df.repartition(parallelism)
    assert messages.spread(repartitioned_df) is repartitioned_df
