"""Report tables for the dashboard's maps and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnwatch.functions.display import hover_label, status_color
from kilnwatch.operators.cleaning import (
    SENSOR_DAY_KEYS,
    filter_valid_windows,
    filter_valid_means,
)
from kilnwatch.operators.groups import split_groups_by_size
from kilnwatch.operators.joins import LookupTable, join_lookup
from kilnwatch.operators.locations import deduplicate_locations

MAP_MARKERS = 90
CHART_BARS = 10


def get_latest_windows(windows: DataFrame, count: int = MAP_MARKERS) -> DataFrame:
    """Return the latest ``count`` windows, breaking ties by most hits, then by the other columns for determinism."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in ("id", "std_temp", "rol_avg_read", "anomaly")
    ]
    return (
        windows.where(F.isnotnull("start_ts"))
        .select("id", "start_ts", "std_temp", "rol_avg_read", "num_anomaly", "anomaly")
        .orderBy(F.desc("start_ts"), F.desc("num_anomaly"), *tiebreakers)
        .limit(count)
    )


def build_live_map(
    windows: DataFrame, nodes: DataFrame, count: int = MAP_MARKERS
) -> DataFrame:
    """Build map markers for the latest windows, one per listed sensor location, with a colour and label."""
    located = get_latest_windows(windows, count).join(
        nodes.select("id", "lat", "lon"), "id", "left"
    )
    rounded = located.withColumns(
        {name: F.bround(name, 3) for name in ("std_temp", "rol_avg_read", "lat", "lon")}
    )
    return rounded.withColumns({"color": status_color(), "label": hover_label()})


def rank_top_sensors(windows: DataFrame, count: int = CHART_BARS) -> DataFrame:
    """Return the top ``count`` sensors by total hits, with their rank in ``place``. Ties are broken by lowest id."""
    totals = (
        windows.where(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.sum("num_anomaly").alias("tot_anom"))
    )
    top_sensors = totals.orderBy(F.desc("tot_anom"), "id").limit(count)
    sorted_sensors = F.sort_array(
        F.collect_list(F.struct(-F.col("tot_anom"), "id", "tot_anom"))
    )
    return (
        top_sensors.agg(sorted_sensors.alias("podium"))
        .select(F.posexplode("podium").alias("ahead", "sensor"))
        .select((F.col("ahead") + 1).alias("place"), "sensor.id", "sensor.tot_anom")
    )


def build_top_sensors_chart(
    windows: DataFrame, nodes: DataFrame, count: int = CHART_BARS
) -> DataFrame:
    """Left join the result of :func:`rank_top_sensors` to ``nodes``, giving one row per listed sensor location."""
    located = rank_top_sensors(windows, count).join(nodes, "id", "left")
    return located.select(
        "place",
        "id",
        "tot_anom",
        *[F.bround(name, 2).alias(name) for name in ("lat", "lon")],
    )


def daily_top_sensors(windows: DataFrame, count: int = CHART_BARS) -> DataFrame:
    """Return each day's top sensors, with their rank and total hits on the previous day.

    To avoid ranking every sensor, the previous rank is computed as one plus the number of sensors that ranked higher.
    """
    totals = (
        filter_valid_windows(windows)
        .groupBy(*SENSOR_DAY_KEYS)
        .agg(F.sum("num_anomaly").alias("tot_anom"))
    )
    rank = F.row_number().over(
        Window.partitionBy("utc_day").orderBy(F.desc("tot_anom"), "id")
    )
    prev_totals = totals.withColumn(
        "utc_day", F.date_add("utc_day", 1)
    ).withColumnRenamed("tot_anom", "previous_anom")
    top_sensors = (
        totals.withColumn("place", rank)
        .where(F.col("place") <= count)
        .join(prev_totals, SENSOR_DAY_KEYS, "left")
    )
    top_sensors_lookup = LookupTable(top_sensors, ["utc_day"])
    peer_totals = prev_totals.withColumnsRenamed(
        {"id": "rival", "previous_anom": "rival_anom"}
    )
    hit_diff = F.col("rival_anom") - F.col("previous_anom")
    prev_ranks = (
        top_sensors_lookup.join_to(peer_totals)
        .where((hit_diff > 0) | ((hit_diff == 0) & (F.col("rival") <= F.col("id"))))
        .groupBy(*SENSOR_DAY_KEYS)
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return top_sensors_lookup.table.join(prev_ranks, SENSOR_DAY_KEYS, "left").select(
        "utc_day", "place", "id", "tot_anom", "previous_place", "previous_anom"
    )


def join_window_locations(windows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Left join windows to sensor locations, keeping duplicate location rows, and add the marker colour."""
    locations = (
        nodes.where(F.isnotnull("id"))
        .groupBy("id", "lat", "lon")
        .agg(F.count("*").alias("listings"))
    )
    return (
        join_lookup(windows, locations, ["id"], "left")
        .withColumn("listing", F.explode_outer(F.sequence(F.lit(1), "listings")))
        .select(
            "id",
            "start_ts",
            "num_anomaly",
            "anomaly",
            "lat",
            "lon",
            F.isnotnull("listing").alias("listed"),
            status_color().alias("color"),
        )
    )


def build_heat_map(
    windows: DataFrame, nodes: DataFrame, cells_per_degree: int = 8
) -> DataFrame:
    """Count windows, flagged windows and hits per map cell and day, excluding sensors with no known location."""
    sensor_days = (
        filter_valid_windows(windows)
        .groupBy(*SENSOR_DAY_KEYS)
        .agg(
            F.count("*").alias("n_windows"),
            F.count_if("anomaly").alias("n_flagged"),
            F.sum("num_anomaly").alias("tot_anom"),
        )
    )
    cell_cols = [
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_windows", "n_flagged", "tot_anom")
    ]
    return (
        sensor_days.join(deduplicate_locations(nodes), "id")
        .groupBy(*cell_cols, "utc_day")
        .agg(F.count("*").alias("n_sensors"), *sum_exprs)
        .withColumn("flagged_share", F.col("n_flagged") / F.col("n_windows"))
    )


def collect_series_arrays(downsampled: DataFrame) -> DataFrame:
    """Collect the downsampled means into one ordered array per sensor and day, for charts and export.

    A whole day must fit in one row, so no analysis depends on this output. Duplicates are stored as counts until
    the final array is built.
    """
    points = split_groups_by_size(
        filter_valid_means(downsampled), SENSOR_DAY_KEYS
    ).aggregate(
        "start_ts",
        "downsample_avg",
        copies=F.count("*").cast("int"),
        end_ts=F.max("end_ts"),
    )
    ordered = F.sort_array(
        F.collect_list(F.struct("start_ts", "downsample_avg", "copies"))
    )
    values = F.flatten(
        F.transform(
            ordered,
            lambda point: F.array_repeat(point["downsample_avg"], point["copies"]),
        )
    )
    sensor_days = points.aggregate(
        start_ts=F.min("start_ts"),
        end_ts=F.max("end_ts"),
        n_points=F.sum("copies"),
        downsampled_ts=values,
    )
    return sensor_days.rows()
