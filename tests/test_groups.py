"""Data skew tests: the code paths for large groups and large lookup tables must not change results."""

import pytest
from pyspark.sql import functions as F

from kilnwatch.operators.batches import map_groups
from kilnwatch.operators.groups import split_groups_by_size
from kilnwatch.operators.joins import LookupTable, repeat_rows
from kilnwatch.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from tests.builders import collect_sorted_rows
from tests.compare import assert_same_rows, run_sql
from tests.test_specifications import QUERIES, SPECIFICATIONS


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 holds a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 200 + 1)
    return spark.range(30_000, numPartitions=8).select(
        key.alias("key"), "id", (F.hash("id") % 5_000).alias("value")
    )


def add_window_columns(df):
    return (
        split_groups_by_size(df, ["key"])
        .ordered_by("id")
        .with_neighbours("value", second_previous=-2, following=1)
        .with_running_sum("so_far", F.col("value"))
        .with_running_max("record", F.col("value"))
        .with_totals(total=F.sum("value"))
        .with_median("median", "value")
    )


def test_window_functions_match_across_small_and_large_group_paths(skewed, configure):
    unsplit_groups = add_window_columns(skewed)
    assert unsplit_groups.large is None
    expected = unsplit_groups.rows().toArrow()
    configure(MAX_GROUP_ROWS, 1_500)
    split_groups = add_window_columns(skewed)
    assert collect_sorted_rows(split_groups.large.select("key").distinct()) == [(0,)]
    assert_same_rows(split_groups.rows().select(*expected.column_names), expected)


def test_window_functions_match_with_hundreds_of_large_groups(spark, configure):
    df = spark.range(9_000).select(
        F.floor(F.sqrt("id") * 10).alias("key"),
        "id",
        (F.hash("id") % 50).alias("value"),
    )
    expected = add_window_columns(df).rows().toArrow()
    configure(MAX_GROUP_ROWS, 12)
    split_groups = add_window_columns(df)
    assert split_groups.large.select("key").distinct().count() > 300
    assert_same_rows(split_groups.rows().select(*expected.column_names), expected)


def test_row_numbering_distributes_duplicates_across_partitions(spark, configure):
    configure(MAX_GROUP_ROWS, 1_000)
    duplicates_df = spark.range(8_000, numPartitions=8).select(
        F.lit(1).alias("key"), F.lit(2).alias("value")
    )
    numbered_df = split_groups_by_size(duplicates_df, ["key"]).ordered_by("value").large
    assert collect_sorted_rows(numbered_df, "pos") == [(pos,) for pos in range(8_000)]
    assert max(
        collect_sorted_rows(
            numbered_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ) <= (2_000,)


@pytest.mark.parametrize(
    "name",
    [
        "band_windows",
        "rolling_mean",
        "band_whole_series",
        "median_mad",
        "stuck_runs",
        "out_of_order_profile",
        "level_shift",
        "seasonal_component",
        "seasonal_residual",
        "ingest_throughput",
    ],
)
def test_queries_match_sql_above_group_size_limit(spark, odd_dir, configure, name):
    configure(MAX_GROUP_ROWS, 30)
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_sql(SPECIFICATIONS[name], odd_dir)
    )


@pytest.mark.parametrize(
    "name", ["alert_episodes", "peer_deviation", "located_windows", "daily_top_sensors"]
)
def test_queries_match_sql_above_group_size_and_broadcast_limits(
    spark, odd_dir, configure, name
):
    configure(MAX_GROUP_ROWS, 3)
    configure(MAX_BROADCAST_ROWS, 5)
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_sql(SPECIFICATIONS[name], odd_dir)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_above_broadcast_limit_matches_regular_join(
    spark, skewed, configure, how
):
    configure(MAX_GROUP_ROWS, 1_000)
    configure(MAX_BROADCAST_ROWS, 10)
    df = skewed.withColumn("key", F.nullif("key", F.lit(5)))
    lookup_df = spark.range(150).select(
        (F.col("id") % 100).alias("key"), F.col("id").alias("name")
    )
    assert_same_rows(
        LookupTable(lookup_df, ["key"]).join_to(df, how),
        df.join(lookup_df, "key", how).toArrow(),
    )


def test_shuffle_join_distributes_hot_key_across_partitions(spark, skewed, configure):
    configure(MAX_GROUP_ROWS, 1_000)
    configure(MAX_BROADCAST_ROWS, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = (
        LookupTable(spark.range(201).toDF("key"), ["key"])
        .join_to(skewed)
        .withColumn("task", F.spark_partition_id())
    )
    assert joined_df.where("key = 0").select("task").distinct().count() >= 4


def test_repeat_rows_produces_requested_counts(spark, configure):
    configure(MAX_GROUP_ROWS, 4)
    repeated_df = repeat_rows(spark.range(1, 11), F.col("id"))
    assert collect_sorted_rows(repeated_df.groupBy("id").count()) == [
        (count, count) for count in range(1, 11)
    ]


def test_map_groups_preserves_groups_across_arrow_batch_boundaries(spark):
    df = spark.range(3_000_000).select(F.floor(F.sqrt("id") / 100).alias("key"), "id")

    def count_ordered_rows(batch):
        in_order = batch["id"] - batch.per_row(batch["id"][batch.starts]) == batch.pos
        return batch.starts, {"count": batch.total(in_order)}

    counts_df = map_groups(
        df, ["key"], ["id"], count_ordered_rows, ["key"], {"count": "bigint"}
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        df.groupBy("key").count()
    )
