"""DuckDB reference queries for :mod:`kilnwatch.plans.dashboard`."""

from kilnwatch.plans.common_sql import (
    STATUS_COLOR,
    DEDUPLICATED_LOCATIONS,
    NEWEST_WINDOWS,
    VALID_WINDOWS,
    VALID_MEANS,
    round_half_even_sql,
)

LIVE_MAP_REPORT = f"""
WITH rounded AS (
    SELECT id, start_ts, {round_half_even_sql("w.std_temp", 3)} AS std_temp, {round_half_even_sql("w.rol_avg_read", 3)} AS rol_avg_read,
        num_anomaly, anomaly, {round_half_even_sql("nodes.lat", 3)} AS lat, {round_half_even_sql("nodes.lon", 3)} AS lon
    FROM {NEWEST_WINDOWS} w LEFT JOIN nodes USING (id)
)
SELECT *, {STATUS_COLOR} AS color,
    'sensor_id: ' || coalesce(CAST(id AS VARCHAR), 'nan')
    || '  <br>stdDev: ' || coalesce(CAST(std_temp AS VARCHAR), 'nan')
    || ' <br>rolAvg: ' || coalesce(CAST(rol_avg_read AS VARCHAR), 'nan')
    || ' <br>num_anomaly: ' || num_anomaly
    || ' <br>anomaly: ' || CASE WHEN anomaly THEN 'True' ELSE 'False' END AS label
FROM rounded"""

TOP_ANOMALOUS_REPORT = f"""
WITH ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY sum(num_anomaly) DESC, id) AS INT) AS place, id,
        CAST(sum(num_anomaly) AS BIGINT) AS tot_anom
    FROM window_history WHERE id IS NOT NULL GROUP BY id
)
SELECT place, id, tot_anom, {round_half_even_sql("nodes.lat", 2)} AS lat, {round_half_even_sql("nodes.lon", 2)} AS lon
FROM ranked LEFT JOIN nodes USING (id) WHERE place <= 10"""

LOCATED_WINDOWS = f"""
SELECT w.id, start_ts, num_anomaly, anomaly, lat, lon, nodes.id IS NOT NULL AS listed, {STATUS_COLOR} AS color
FROM window_history w LEFT JOIN nodes ON nodes.id = w.id"""

ANOMALY_HEAT_MAP = f"""
SELECT CAST(floor(lat * 8) AS INT) AS cell_lat, CAST(floor(lon * 8) AS INT) AS cell_lon, utc_day,
    count(DISTINCT id) AS n_sensors, count(*) AS n_windows, count(*) FILTER (anomaly) AS n_flagged,
    CAST(sum(num_anomaly) AS BIGINT) AS tot_anom, n_flagged / n_windows AS flagged_share
FROM {VALID_WINDOWS} JOIN {DEDUPLICATED_LOCATIONS} USING (id) GROUP BY 1, 2, 3"""

DAILY_TOP_SENSORS = f"""
WITH ranked AS (
    SELECT utc_day, CAST(row_number() OVER (PARTITION BY utc_day ORDER BY sum(num_anomaly) DESC, id) AS INT) AS place,
        id, CAST(sum(num_anomaly) AS BIGINT) AS tot_anom
    FROM {VALID_WINDOWS} GROUP BY utc_day, id
)
SELECT today.*, earlier.place AS previous_place, earlier.tot_anom AS previous_anom
FROM ranked today LEFT JOIN ranked earlier ON earlier.id = today.id AND earlier.utc_day = today.utc_day - 1
WHERE today.place <= 10"""

ALERT_EPISODES = f"""
SELECT id, min(slot_ts) AS episode_start, max(slot_ts) + INTERVAL 5 SECOND AS episode_end,
    count(DISTINCT slot_ts) AS n_slots, CAST(sum(num_anomaly) AS BIGINT) AS tot_anom, max(num_anomaly) AS peak_anom
FROM (
    SELECT *, epoch(slot_ts) - 5 * dense_rank() OVER (PARTITION BY id ORDER BY slot_ts) AS run
    FROM {VALID_WINDOWS} WHERE anomaly
)
GROUP BY id, run"""

SENSOR_RELIABILITY = f"""
SELECT id, count(*) AS n_episodes, avg(length) AS mean_episode_seconds,
    CAST(max(length) AS BIGINT) AS longest_episode_seconds, avg(calm) AS mean_calm_seconds,
    max(episode_end) AS last_episode_end
FROM (
    SELECT *, epoch(episode_end) - epoch(episode_start) AS length,
        epoch(episode_start) - epoch(lag(episode_end) OVER (PARTITION BY id ORDER BY episode_start)) AS calm
    FROM ({ALERT_EPISODES})
)
GROUP BY id"""

FLAGGED_WINDOW_CONTEXT = f"""
SELECT w.id, w.start_ts,
    count(*) FILTER (m.start_ts < w.start_ts) AS n_before,
    avg(downsample_avg) FILTER (m.start_ts < w.start_ts) AS mean_before,
    count(*) FILTER (m.start_ts >= w.start_ts) AS n_after,
    avg(downsample_avg) FILTER (m.start_ts >= w.start_ts) AS mean_after,
    max(downsample_avg) FILTER (m.start_ts >= w.start_ts) AS max_after
FROM (SELECT DISTINCT id, start_ts FROM {VALID_WINDOWS} WHERE anomaly) w
LEFT JOIN {VALID_MEANS} m ON m.id = w.id
    AND m.start_ts >= w.start_ts - INTERVAL 60 SECOND AND m.start_ts < w.start_ts + INTERVAL 60 SECOND
GROUP BY w.id, w.start_ts"""

FLAG_THRESHOLD_EVALUATION = """
WITH cases AS (
    SELECT faulty, coalesce(max(num_anomaly), 0) AS peak
    FROM inspections i LEFT JOIN window_history w ON w.id = i.id
        AND start_ts >= inspected_ts - INTERVAL 24 HOUR AND start_ts < inspected_ts
    WHERE faulty IS NOT NULL GROUP BY inspection_id, faulty
)
SELECT CAST(t AS INT) AS threshold,
    count(*) FILTER (peak > t AND faulty) AS tp, count(*) FILTER (peak > t AND NOT faulty) AS fp,
    count(*) FILTER (peak <= t AND faulty) AS fn, count(*) FILTER (peak <= t AND NOT faulty) AS tn,
    tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
FROM range(10) thresholds(t) LEFT JOIN cases ON true GROUP BY t"""
