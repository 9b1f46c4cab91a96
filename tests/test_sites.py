"""Tests for neighbour search and clustering against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilnwatch import schemas
from kilnwatch.operators import neighbours
from kilnwatch.operators.components import connected_components
from kilnwatch.operators.neighbours import coincidences
from kilnwatch.plans import sites, sites_sql
from tests.builders import at, make_dataframe, collect_sorted_rows, write_input
from tests.compare import assert_same_rows, run_sql

METRES_PER_DEGREE = 111_195


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    """Write sensors about one search radius apart at the equator, the date line and a pole, plus two dense sites."""
    rng = np.random.default_rng(6)
    data_dir = tmp_path_factory.mktemp("scattered")
    locations = [
        (89.98 + 0.02 * rng.random(), rng.uniform(-180, 180)) for _ in range(200)
    ]
    for lat, lon in ((0, 0), (-45, 180), (63, 97)):
        offsets = rng.uniform(-1_200, 1_200, (200, 2)) / METRES_PER_DEGREE
        locations += [
            (lat + north, (lon + east + 180) % 360 - 180) for north, east in offsets
        ]
    for lon, gap in ((20, 199.5), (21, 200.5)):
        for north in (0, gap / METRES_PER_DEGREE):
            locations += [
                (10 + north, lon + east / METRES_PER_DEGREE)
                for east in rng.uniform(0, 60, 60)
            ]
    shuffled_indices = rng.permutation(len(locations))
    write_input(
        data_dir,
        "nodes",
        [
            (sensor_id, *locations[index])
            for sensor_id, index in enumerate(shuffled_indices)
        ],
    )
    windows = [
        (sensor_id, at(5 * (sensor_id % 2)), None, None, None, 2, True)
        for sensor_id in range(len(locations))
    ]
    write_input(data_dir, "window_history", windows)
    return str(data_dir)


def test_neighbour_search_finds_all_pairs_within_radius(spark, scattered_dir):
    expected = run_sql(sites_sql.CO_FLAGGED_NEIGHBOURS, scattered_dir)
    assert_same_rows(sites.co_flagged_neighbours(spark, scattered_dir), expected)


def test_dense_site_join_avoids_skew_and_emits_only_nearby_pairs(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    n_sensors, spacing = 2_000, 0.3
    nodes_df = make_dataframe(
        spark,
        schemas.LOCATION_SCHEMA,
        [(n, n * spacing / METRES_PER_DEGREE, 0.0) for n in range(n_sensors)],
    )
    pairs_df = coincidences(
        nodes_df.select("id", F.lit(0).alias("moment")), "moment", nodes_df, 200.0
    )
    partition_sizes = [
        count
        for (count,) in collect_sorted_rows(
            pairs_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == sum(
        n_sensors - offset for offset in range(1, int(200 / spacing) + 1)
    )
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_correlation_joins_by_minute_and_matches_per_second_reference(
    spark, tmp_path, monkeypatch
):
    rng, join_inputs = np.random.default_rng(8), []
    offsets = [*range(-60, 120), 0.5, 1.5]
    rows = [
        (sensor_id, at(offset), at(offset + 1), int(rng.integers(-999, 999)) / 100)
        for sensor_id in range(4)
        for offset in offsets
        for _ in range(rng.integers(3))
    ]
    write_input(tmp_path, "downsampled_history", rows)
    write_input(
        tmp_path,
        "nodes",
        [
            (sensor_id, 90 * sensor_id / METRES_PER_DEGREE, 0.0)
            for sensor_id in range(4)
        ],
    )
    monkeypatch.setattr(
        neighbours,
        "coincidences",
        lambda *args: join_inputs.append(args[0]) or coincidences(*args),
    )
    expected = run_sql(sites_sql.NEIGHBOUR_CORRELATION, str(tmp_path))
    assert expected.num_rows == 5
    assert_same_rows(sites.neighbour_correlation(spark, str(tmp_path)), expected)
    assert join_inputs[0].count() <= 4 * 4


def test_fault_clusters_match_all_pairs_reference(spark, scattered_dir):
    assert_same_rows(
        sites.fault_clusters(spark, scattered_dir),
        run_sql(sites_sql.FAULT_CLUSTERS, scattered_dir),
    )


def test_connected_components_converges_on_long_shuffled_chains(spark):
    chains = np.random.default_rng(7).permutation(600).reshape(2, -1).tolist()
    edges_df = make_dataframe(
        spark,
        "a bigint, b bigint",
        [edge for chain in chains for edge in zip(chain, chain[1:])],
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(expected)
