"""Compare nearby sensors to distinguish a faulty device from a real event at its site.

Sensors are joined on a 3D grid cell (cube) *and* a time key. This only produces pairs with overlapping data,
avoids a cross join per site, and misses no pairs at cube boundaries, the date line or the poles. The distance
filter is part of that join, and dense cubes are salted into blocks of sensors to spread them across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions import geo
from kilnwatch.functions.clock import MINUTE, floor_to
from kilnwatch.functions.minutes import has_bit, minute_key, second_bit
from kilnwatch.functions.numbers import TOLERANCE, exact_mean
from kilnwatch.operators.alerts import aggregate_slots
from kilnwatch.operators.cleaning import group_seconds_by_day, filter_valid_means
from kilnwatch.operators.groups import split_groups_by_size
from kilnwatch.operators.joins import LookupTable
from kilnwatch.operators.locations import deduplicate_locations
from kilnwatch.sources.workspace import materialize

NEIGHBOUR_METRES = 200.0

_BLOCK_SENSORS = 128
_BITS_PER_AXIS = 21
_SMALLEST_CUBE_M = 2 * geo.EARTH_RADIUS_M / (2**_BITS_PER_AXIS - 8)


def find_co_flagged_pairs(
    windows: DataFrame, nodes: DataFrame, radius_m: float = NEIGHBOUR_METRES
) -> DataFrame:
    """Find sensor pairs within ``radius_m`` that were flagged in the same slot, and count their shared slots."""
    flagged = aggregate_slots(windows.where("anomaly")).select("id", "slot_ts")
    pairs = (
        coincidences(flagged, "slot_ts", nodes, radius_m)
        .groupBy("id_a", "id_b", "distance_m")
        .count()
    )
    slot_counts = flagged.groupBy("id").count()
    for side in "ab":
        pairs = pairs.join(
            slot_counts.toDF(f"id_{side}", f"slots_{side}"), f"id_{side}"
        )
    shared_slots = F.col("count")
    return pairs.select(
        "id_a",
        "id_b",
        "distance_m",
        shared_slots.alias("shared_slots"),
        (shared_slots / (F.col("slots_a") + F.col("slots_b") - shared_slots)).alias(
            "shared_share"
        ),
    )


def correlate_neighbours(
    downsampled: DataFrame,
    nodes: DataFrame,
    radius_m: float = NEIGHBOUR_METRES,
    min_seconds: int = 30,
) -> DataFrame:
    """Compute the Pearson correlation of sensor pairs within ``radius_m``, over seconds where both have a value.

    The join runs at minute granularity. Seconds are exploded after the join and aggregated immediately.
    """
    minutes = materialize(_pack_by_minute(downsampled))
    eligible = (
        minutes.groupBy("id")
        .agg(F.sum(F.bit_count("seconds")).alias("n"))
        .where(F.col("n") >= min_seconds)
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("second"))

    def unpack_value(side: str) -> Column:
        return F.get(
            f"values_{side}", F.bit_count(F.col(f"seconds_{side}").bitwiseAND(bit - 1))
        )

    a = F.col("temperature_a")
    b = F.col("temperature_b")
    both_vary = F.least(F.max(a) - F.min(a), F.max(b) - F.min(b)) >= TOLERANCE
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        coincidences(minutes, "minute", nodes.join(eligible, "id", "semi"), radius_m)
        .withColumn("second", F.explode(F.sequence(F.lit(0), F.lit(MINUTE - 1))))
        .where(has_bit("seconds_a", bit) & has_bit("seconds_b", bit))
        .withColumns({f"temperature_{side}": unpack_value(side) for side in "ab"})
        .groupBy("id_a", "id_b")
        .agg(
            F.count("*").alias("n_seconds"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .where(F.col("n_seconds") >= min_seconds)
    )


def _pack_by_minute(downsampled: DataFrame) -> DataFrame:
    """Return one row per sensor and ``minute``, with a bitmask of observed ``seconds`` and their ordered ``values``."""
    minutes = (
        group_seconds_by_day(downsampled)
        .with_columns(minute=minute_key("start_ts"), bit=second_bit("start_ts"))
        .aggregate(
            "minute",
            seconds=F.bit_or("bit"),
            points=F.collect_list(F.struct("bit", "temperature")),
        )
    )
    return minutes.rows().select(
        "id", "minute", "seconds", F.sort_array("points")["temperature"].alias("values")
    )


def compute_peer_deviations(
    downsampled: DataFrame,
    nodes: DataFrame,
    cells_per_degree: int = 64,
    min_sensors: int = 3,
) -> DataFrame:
    """Compare each sensor's per-minute mean with the median of all sensors in its map cell, including itself."""
    cell_cols = {
        f"cell_{axis}": F.floor(F.col(axis) * cells_per_degree)
        for axis in ("lat", "lon")
    }
    minute_means = (
        filter_valid_means(downsampled)
        .groupBy("id", floor_to("start_ts", MINUTE).alias("minute_ts"))
        .agg(exact_mean("downsample_avg").alias("minute_mean"))
        .join(
            deduplicate_locations(nodes).withColumns(cell_cols).drop("lat", "lon"), "id"
        )
    )
    deviations = (
        split_groups_by_size(materialize(minute_means), [*cell_cols, "minute_ts"])
        .with_totals(n_sensors=F.count("*"))
        .where(F.col("n_sensors") >= min_sensors)
        .with_median("peer_median", "minute_mean")
        .with_columns(deviation=F.col("minute_mean") - F.col("peer_median"))
    )
    return deviations.rows().select(
        "id", "minute_ts", "n_sensors", "minute_mean", "peer_median", "deviation"
    )


def coincidences(
    facts: DataFrame, time_col: str, nodes: DataFrame, radius_m: float
) -> DataFrame:
    """Self-join ``facts`` on ``time_col`` for sensors within ``radius_m``, returning each match once.

    ``facts`` must have one row per sensor and time key. The result has ``distance_m`` and the non-time columns
    suffixed with ``_a`` and ``_b``. ``id_a`` is the smaller id; the other suffixed columns have a consistent
    order per pair, which may differ from the id order.
    """
    locations = materialize(
        deduplicate_locations(nodes).select("id", geo.point().alias("point"))
    )
    located = LookupTable(
        _replicate_to_nearby_cubes(locations, radius_m), ["id"]
    ).join_to(facts)
    join_keys = ["cube", "block", time_col]
    value_cols = ["point", *(name for name in facts.columns if name != time_col)]
    left = located.select(
        *join_keys, "at_home", *[F.col(name).alias(f"{name}_a") for name in value_cols]
    )
    right = located.where("hosts").select(
        *join_keys, *[F.col(name).alias(f"{name}_b") for name in value_cols]
    )
    return (
        left.join(right, join_keys)
        .withColumn(
            "distance_m", geo.great_circle_distance(F.col("point_a"), F.col("point_b"))
        )
        .where(
            (~F.col("at_home") | (F.col("id_a") < F.col("id_b")))
            & (F.col("distance_m") <= radius_m)
        )
        .withColumns(
            {"id_a": F.least("id_a", "id_b"), "id_b": F.greatest("id_a", "id_b")}
        )
        .drop("cube", "block", "at_home", "point_a", "point_b")
    )


def _replicate_to_nearby_cubes(locations: DataFrame, radius_m: float) -> DataFrame:
    """Replicate each sensor to every block of its own cube and of higher-numbered cubes within ``radius_m``.

    ``hosts`` is true for exactly one block of the sensor's own cube, chosen by hashing its id.
    """
    cube_size = max(radius_m, _SMALLEST_CUBE_M)
    indexed = locations.withColumn("home", geo.grid_cell(F.col("point"), cube_size))
    candidates = indexed
    for axis in geo.AXES:
        candidates = candidates.withColumn(
            axis,
            F.explode(F.sequence(F.col("home")[axis] - 1, F.col("home")[axis] + 1)),
        )
    centre_offsets = [
        F.abs(F.col("point")[axis] - (F.col(axis) + 0.5) * cube_size)
        for axis in geo.AXES
    ]
    distance = geo.vector_norm(
        *[F.greatest(offset - cube_size / 2, F.lit(0.0)) for offset in centre_offsets]
    )
    cube = _cube_id(F.struct(*geo.AXES))
    own_cube = _cube_id(F.col("home"))
    block_counts = indexed.groupBy(own_cube.alias("cube")).agg(
        F.ceil(F.count("*") / _BLOCK_SENSORS).alias("blocks")
    )
    return (
        candidates.where((distance <= radius_m) & (cube >= own_cube))
        .select("id", "point", cube.alias("cube"), (cube == own_cube).alias("at_home"))
        .join(block_counts, "cube")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn(
            "hosts",
            F.col("at_home") & (F.col("block") == F.pmod(F.xxhash64("id"), "blocks")),
        )
        .drop("blocks")
    )


def _cube_id(cube: Column) -> Column:
    return (cube["x"] * 2**_BITS_PER_AXIS + cube["y"]) * 2**_BITS_PER_AXIS + cube["z"]
