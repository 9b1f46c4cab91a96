"""Group anomalous sensors into maintenance areas using single-linkage spatial clustering.

Sensors are assigned to 3D grid cells small enough that all sensors in a cell are within the clustering radius of
each other, so a dense site becomes a single graph node. Two nearby cells are linked if a sensor in one is within
the radius of a sensor in the other. Bounding boxes resolve nearly all pairs; for the rest, the cells are subdivided
and checked again.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions import geo
from kilnwatch.operators.components import connected_components
from kilnwatch.operators.locations import deduplicate_locations
from kilnwatch.operators.neighbours import NEIGHBOUR_METRES
from kilnwatch.sources.workspace import materialize

_PARTS_PER_EDGE = 8


def find_anomalous_sensors(windows: DataFrame, min_percent: float = 5) -> DataFrame:
    """Return the ids of sensors with at least ``min_percent`` of their windows flagged."""
    is_anomalous = F.count_if("anomaly") * 100 >= F.count("*") * min_percent
    return (
        windows.groupBy("id")
        .agg(is_anomalous.alias("troubled"))
        .where("troubled")
        .select("id")
    )


def maintenance_areas(
    sensors: DataFrame, nodes: DataFrame, radius_metres: float = NEIGHBOUR_METRES
) -> DataFrame:
    """Return the cluster id (its minimum sensor id) and cluster size for each sensor with a known location."""
    radius = geo.arc_to_chord(radius_metres)
    cell_size = radius / math.sqrt(3)
    points = materialize(
        deduplicate_locations(nodes)
        .join(sensors, "id", "semi")
        .select("id", geo.point().alias("point"))
    )
    cells = _bounding_boxes(points, cell_size)
    roots = connected_components(
        _find_linked_cells(points, cells, cell_size, radius)
    ).withColumnRenamed("node", "leader")
    cluster_id = F.coalesce("root", "leader").alias("cluster_id")
    clustered = cells.join(roots, "leader", "left").select("cube", "size", cluster_id)
    sizes = clustered.groupBy("cluster_id").agg(F.sum("size").alias("cluster_size"))
    members = points.withColumn("cube", geo.grid_cell(F.col("point"), cell_size))
    return members.join(clustered.join(sizes, "cluster_id"), "cube").select(
        "id", "cluster_id", "cluster_size"
    )


def _bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return the minimum sensor id (``leader``), sensor count (``size``) and bounding box of each non-empty cell."""
    corners = [
        F.struct(
            *[agg_func(F.col("point")[axis]).alias(axis) for axis in geo.AXES]
        ).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    by_cell = points.groupBy(geo.grid_cell(F.col("point"), cell_size).alias("cube"))
    return by_cell.agg(
        F.min("id").alias("leader"), F.count("*").alias("size"), *corners
    )


def _find_linked_cells(
    points: DataFrame, cells: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Return the ``leader`` ids ``a`` and ``b`` of cell pairs that have sensors within ``radius`` of each other."""
    pairs, edges = _find_adjacent_cells(cells), []
    while True:
        candidates = materialize(
            pairs.where(_min_box_distance() <= radius).withColumn(
                "certain", _max_box_distance() <= radius
            )
        )
        edges.append(candidates.where("certain").select("a", "b"))
        pairs = candidates.join(edges[-1], ["a", "b"], "anti").select(
            "a", "b", "cube_a", "cube_b"
        )
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, edges)
        cell_size /= _PARTS_PER_EDGE
        subcells = _bounding_boxes(points, cell_size).withColumn(
            "whole", geo.grid_cell(F.col("cube"), _PARTS_PER_EDGE)
        )
        for side in "ab":
            pairs = pairs.withColumnRenamed(f"cube_{side}", "whole").join(
                _with_side_suffix(subcells, side, "whole"), "whole"
            )
            pairs = pairs.drop("whole")


def _find_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return candidate pairs covering all non-empty cells at most two steps apart on each axis.

    Cells farther apart cannot be within the radius. Each cell is joined to the eight surrounding blocks of
    4 x 4 x 4 cells rather than to its 124 neighbours individually.
    """
    probes = cells
    for axis in geo.AXES:
        block_indices = [
            F.floor((F.col("cube")[axis] + offset) / 4) for offset in (-2, 2)
        ]
        probes = probes.withColumn(axis, F.explode(F.array(*block_indices)))
    probes = probes.withColumns({"block": F.struct(*geo.AXES), "a": F.col("leader")})
    targets = cells.withColumns(
        {"block": geo.grid_cell(F.col("cube"), 4), "b": F.col("leader")}
    )
    pairs = _with_side_suffix(probes, "a", "block", "a").join(
        _with_side_suffix(targets, "b", "block", "b"), "block"
    )
    return pairs.where(F.col("a") < F.col("b")).drop("block")


def _with_side_suffix(boxes: DataFrame, side: str, *keep_cols: str) -> DataFrame:
    return boxes.select(
        *keep_cols,
        *[F.col(name).alias(f"{name}_{side}") for name in ("cube", "low", "high")],
    )


def _min_box_distance() -> Column:
    """Return a lower bound on the distance between sensors in the two bounding boxes."""
    return _box_distance("low", "high")


def _max_box_distance() -> Column:
    """Return an upper bound on the distance between sensors in the two bounding boxes."""
    return _box_distance("high", "low")


def _box_distance(corner: str, opposite: str) -> Column:
    def axis_distance(axis: str) -> Column:
        spans = [
            F.col(f"{corner}_{left}.{axis}") - F.col(f"{opposite}_{right}.{axis}")
            for left, right in ("ab", "ba")
        ]
        return F.greatest(*spans, F.lit(0.0))

    return geo.vector_norm(*map(axis_distance, geo.AXES))
