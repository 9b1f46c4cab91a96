"""DuckDB reference queries for :mod:`kilnwatch.plans.sites`."""

from kilnwatch.plans.common_sql import (
    DEDUPLICATED_LOCATIONS,
    PER_SECOND_MEANS,
    VALID_WINDOWS,
    VALID_MEANS,
    floor_timestamp_sql,
    haversine_sql,
)

_NEIGHBOURS = f"""(
    SELECT a.id AS id_a, b.id AS id_b, {haversine_sql("a", "b")} AS distance_m
    FROM {DEDUPLICATED_LOCATIONS} a JOIN {DEDUPLICATED_LOCATIONS} b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE distance_m <= 200)"""

CO_FLAGGED_NEIGHBOURS = f"""
WITH flagged AS (
    SELECT id, slot_ts, count(*) OVER (PARTITION BY id) AS slots
    FROM (SELECT DISTINCT id, slot_ts FROM {VALID_WINDOWS} WHERE anomaly)
)
SELECT id_a, id_b, distance_m, count(*) AS shared_slots, count(*) / (a.slots + b.slots - count(*)) AS shared_share
FROM {_NEIGHBOURS} JOIN flagged a ON a.id = id_a JOIN flagged b ON b.id = id_b AND b.slot_ts = a.slot_ts
WHERE id_a < id_b GROUP BY id_a, id_b, distance_m, a.slots, b.slots"""

NEIGHBOUR_CORRELATION = f"""
SELECT id_a, id_b, count(*) AS n_seconds,
    CASE WHEN max(a.temperature) - min(a.temperature) >= 1e-9 AND max(b.temperature) - min(b.temperature) >= 1e-9
        THEN corr(a.temperature, b.temperature) END AS correlation
FROM {_NEIGHBOURS} JOIN {PER_SECOND_MEANS} a ON a.id = id_a
JOIN {PER_SECOND_MEANS} b ON b.id = id_b AND b.start_ts = a.start_ts
WHERE id_a < id_b GROUP BY id_a, id_b HAVING count(*) >= 30"""

PEER_DEVIATION = f"""
WITH minutes AS (
    SELECT id, {floor_timestamp_sql("start_ts", 60)} AS minute_ts, avg(downsample_avg) AS minute_mean
    FROM {VALID_MEANS} GROUP BY 1, 2
)
SELECT id, minute_ts, count(*) OVER peers AS n_sensors, minute_mean, median(minute_mean) OVER peers AS peer_median,
    minute_mean - peer_median AS deviation
FROM minutes JOIN {DEDUPLICATED_LOCATIONS} USING (id)
WINDOW peers AS (PARTITION BY floor(lat * 64), floor(lon * 64), minute_ts) QUALIFY n_sensors >= 3"""

FAULT_CLUSTERS = f"""
WITH RECURSIVE troubled AS (
    SELECT id FROM window_history GROUP BY id HAVING 20 * count(*) FILTER (anomaly) >= count(*)
),
links AS MATERIALIZED (SELECT * FROM {_NEIGHBOURS} WHERE id_a IN (FROM troubled) AND id_b IN (FROM troubled)),
reached(id, other) AS (
    SELECT id_a, id_b FROM links UNION SELECT id, id_b FROM reached JOIN links ON id_a = other
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id"""
