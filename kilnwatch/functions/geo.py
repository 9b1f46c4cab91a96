"""Positions and distances on a spherical Earth.

Locations are converted to Earth-centred Cartesian coordinates in metres. A 3D grid over these coordinates
has no discontinuity at the antimeridian and no distortion at the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return true where ``lat`` and ``lon`` are within their valid ranges."""
    return F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)


def point() -> Column:
    """Convert ``lat`` and ``lon`` to a struct of ``x``, ``y`` and ``z`` in metres."""
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(
        *[
            (component * EARTH_RADIUS_M).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        ]
    )


def grid_cell(position: Column, cell_size_m: float) -> Column:
    """Return the indices of the cubic grid cell containing a point."""
    return F.struct(
        *[F.floor(position[axis] / cell_size_m).alias(axis) for axis in AXES]
    )


def vector_norm(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(x**2 + y**2 + z**2)


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return vector_norm(*[a[axis] - b[axis] for axis in AXES])


def great_circle_distance(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two points."""
    diameter = 2 * EARTH_RADIUS_M
    return F.asin(F.least(chord_distance(a, b) / diameter, F.lit(1.0))) * diameter


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))
