"""DuckDB reference queries for the plans in :mod:`kilnwatch.plans.tables` that can be expressed in SQL."""

from kilnwatch.plans.common_sql import (
    DEDUPLICATED_LOCATIONS,
    NEWEST_WINDOWS,
    VALID_MEANS,
    VALID_READINGS,
    utc_day_sql,
    floor_timestamp_sql,
    rounded_mean_sql,
)
from kilnwatch.plans.detector_sql import BAND_WINDOWS, DOWNSAMPLE_SECONDS

SCAN_DOWNSAMPLED_DAY = """
SELECT * FROM downsampled_history
QUALIFY start_ts >= max(end_ts) OVER () - INTERVAL 24 HOUR AND start_ts < max(end_ts) OVER ()"""

LATEST_WINDOWS = f"SELECT * FROM {NEWEST_WINDOWS}"

SQL_SENSOR_REPORT = """
SELECT id, count(num_anomaly) AS n_windows, CAST(coalesce(sum(num_anomaly), 0) AS BIGINT) AS tot_anom,
    count(*) FILTER (num_anomaly >= 2) AS n_alerts, max(start_ts) FILTER (num_anomaly >= 2) AS last_alert_ts,
    count(finite) AS n_points, min(finite) AS min_temp, max(finite) AS max_temp
FROM (
    FROM window_history
    UNION ALL BY NAME SELECT id, CASE WHEN isfinite(downsample_avg) THEN downsample_avg END AS finite
    FROM downsampled_history
)
WHERE id IS NOT NULL GROUP BY id"""

DOWNSAMPLED_RETENTION_JOB = f"""
WITH dated AS (
    SELECT *, epoch({floor_timestamp_sql("start_ts", 86400)}) + 86400 <= epoch(max(end_ts) OVER ()) - 86400 AS expires
    FROM downsampled_history
)
SELECT 'minute' AS grain, id, {floor_timestamp_sql("start_ts", 60)} AS start_ts,
    {floor_timestamp_sql("dated.start_ts", 60)} + INTERVAL 60 SECOND AS end_ts, count(*) AS n_points,
    avg(downsample_avg) AS downsample_avg, min(downsample_avg) AS min_val, max(downsample_avg) AS max_val
FROM dated WHERE expires AND id IS NOT NULL AND isfinite(downsample_avg) GROUP BY 2, 3, 4
UNION ALL
SELECT 'second', id, start_ts, end_ts, 1, downsample_avg, NULL, NULL FROM dated WHERE NOT expires"""

UPSERT_DOWNSAMPLED = f"""
WITH fresh AS ({DOWNSAMPLE_SECONDS})
SELECT *, CASE WHEN EXISTS (FROM downsampled_history old WHERE old.id = fresh.id AND old.start_ts = fresh.start_ts)
    THEN 'updated' ELSE 'inserted' END AS outcome
FROM fresh
UNION ALL
SELECT *, 'kept' FROM downsampled_history ANTI JOIN fresh USING (id, start_ts)"""

BACKFILL_ANOMALY_WINDOWS = f"""
WITH fresh AS ({BAND_WINDOWS})
SELECT *, true AS recomputed FROM fresh
UNION ALL
SELECT *, false FROM window_history old
ANTI JOIN fresh ON fresh.id = old.id AND {floor_timestamp_sql("fresh.start_ts", 5)} = {floor_timestamp_sql("old.start_ts", 5)}"""

COMPACT_DOWNSAMPLED = f"""
WITH distinct_values AS (
    SELECT id, start_ts, downsample_avg AS value, max(end_ts) AS last_end, count(*) AS copies
    FROM {VALID_MEANS} GROUP BY 1, 2, 3
)
SELECT id, start_ts, max(last_end) AS end_ts, {rounded_mean_sql("value")} AS downsample_avg,
    CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_values
FROM distinct_values GROUP BY id, start_ts"""

DOWNSAMPLE_ROLLUPS = " UNION ALL ".join(
    f"""
SELECT '{grain}' AS grain, id, {floor_timestamp_sql("event_ts", seconds)} AS start_ts, count(*) AS n_readings,
    {rounded_mean_sql("val")} AS downsample_avg, min(val) AS min_val, max(val) AS max_val
FROM {VALID_READINGS} GROUP BY 2, 3"""
    for grain, seconds in (("second", 1), ("minute", 60), ("hour", 3600))
)

LOAD_SENSOR_LOCATIONS = r"""
WITH fields AS (
    SELECT line_no, list_transform(string_split(csv_line, ',')[1:3],
        lambda field: regexp_replace(regexp_replace(field, '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1')) AS f
    FROM node_lines
)
SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS id, TRY_CAST(f[2] AS DOUBLE) AS lat, TRY_CAST(f[3] AS DOUBLE) AS lon
FROM fields
WHERE regexp_full_match(array_to_string(f, ','), '\d+(,-?\d+(\.\d+)?){2}')
    AND id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180"""

MERGE_SENSOR_LOCATIONS = f"""
WITH delivered AS (FROM ({LOAD_SENSOR_LOCATIONS}) QUALIFY line_no = max(line_no) OVER (PARTITION BY id))
SELECT id, coalesce(delivered.lat, old.lat) AS lat, coalesce(delivered.lon, old.lon) AS lon,
    CASE WHEN old.lat IS NULL THEN 'inserted'
        WHEN delivered.lat <> old.lat OR delivered.lon <> old.lon THEN 'updated' ELSE 'kept' END AS outcome
FROM {DEDUPLICATED_LOCATIONS} old FULL JOIN delivered USING (id)"""

RESULT_TABLE_WRITE_MODES = f"""
WITH marked AS (
    SELECT *, coalesce({utc_day_sql("start_ts")} = {utc_day_sql("max(start_ts) OVER ()")}, false) AS is_new FROM window_history
),
modes(write_mode, keeps_old, takes_new) AS (
    VALUES ('append', true, true), ('overwrite', false, true), ('ignore', true, false), ('error', true, false)
)
SELECT write_mode, write_mode = 'error' AS refused, count(is_new) AS n_rows,
    CAST(coalesce(sum(num_anomaly), 0) AS BIGINT) AS tot_anom, max(start_ts) AS last_ts
FROM modes LEFT JOIN marked ON CASE WHEN is_new THEN takes_new ELSE keeps_old END GROUP BY write_mode"""
