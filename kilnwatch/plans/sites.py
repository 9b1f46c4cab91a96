"""Query plans for comparing and clustering neighbouring sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilnwatch.operators import areas, neighbours
from kilnwatch.sources.dataset import read_input


def co_flagged_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of nearby sensors flagged in the same time slots, which suggests a common cause."""
    return neighbours.find_co_flagged_pairs(
        read_input(spark, data_dir, "window_history"), _read_nodes(spark, data_dir)
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature correlation between nearby sensors."""
    return neighbours.correlate_neighbours(
        read_input(spark, data_dir, "downsampled_history"), _read_nodes(spark, data_dir)
    )


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's per-minute deviation from the median of co-located sensors."""
    return neighbours.compute_peer_deviations(
        read_input(spark, data_dir, "downsampled_history"), _read_nodes(spark, data_dir)
    )


def fault_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently flagged sensors into areas that one maintenance visit can cover."""
    anomalous_sensors = areas.find_anomalous_sensors(
        read_input(spark, data_dir, "window_history")
    )
    return areas.maintenance_areas(anomalous_sensors, _read_nodes(spark, data_dir))


def _read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "nodes")
