"""DuckDB reference queries for :mod:`kilnwatch.plans.detector`."""

from kilnwatch.plans.common_sql import (
    VALID_READINGS,
    band_statistics_sql,
    floor_timestamp_sql,
    rounded_mean_sql,
    verdicts,
)

_BAND_STATISTICS = band_statistics_sql(
    VALID_READINGS, floor_timestamp_sql("event_ts", 5), "event_ts, seq"
)

BAND_WINDOWS = (
    f"SELECT * EXCLUDE (w) FROM {verdicts(VALID_READINGS, 'event_ts', 'event_ts, seq')}"
)

ROLLING_MEAN = f"SELECT seq, id, event_ts, val, rolling_mean, reference_mean FROM {_BAND_STATISTICS}"

BAND_HITS = f"""
SELECT seq, id, event_ts, val, reference_mean - 3 * std_temp AS lower_limit,
    reference_mean + 3 * std_temp AS upper_limit, CASE WHEN val > reference_mean THEN 'high' ELSE 'low' END AS side
FROM {_BAND_STATISTICS} WHERE excess > 3 * sigma"""

BAND_WHOLE_SERIES = f"""
SELECT id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_readings, max(std_temp) AS std_temp,
    count(*) FILTER (excess > 3 * sigma) AS num_anomaly, num_anomaly > 1 AS anomaly
FROM {band_statistics_sql(VALID_READINGS, "0", "event_ts, seq")} GROUP BY id"""

BAND_WIDTH_SWEEP = f"""
WITH windows AS (
    SELECT id, width, count(*) FILTER (excess > width * sigma) AS hits
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS width FROM {_BAND_STATISTICS}) GROUP BY id, w, width
)
SELECT id, width, count(*) AS n_windows, CAST(sum(hits) AS BIGINT) AS n_hits, count(*) FILTER (hits > 1) AS n_flagged
FROM windows GROUP BY id, width"""

DOWNSAMPLE_SECONDS = f"""
SELECT id, start_ts, start_ts + INTERVAL 1 SECOND AS end_ts, {rounded_mean_sql("val")} AS downsample_avg
FROM (SELECT *, {floor_timestamp_sql("event_ts", 1)} AS start_ts FROM {VALID_READINGS}) GROUP BY id, start_ts"""

MEDIAN_MAD = f"""
SELECT id, count(*) AS n_readings, max(centre) AS median_val, median(abs(val - centre)) AS mad
FROM (SELECT *, median(val) OVER (PARTITION BY id) AS centre FROM {VALID_READINGS}) GROUP BY id"""

ZSCORE_PLAIN = f"""
SELECT seq, id, val, CASE WHEN min(val) OVER sensor < max(val) OVER sensor
    THEN (val - favg(val) OVER sensor) / stddev_samp(val) OVER sensor END AS z
FROM {VALID_READINGS} WINDOW sensor AS (PARTITION BY id)"""

ZSCORE_HYBRID = f"""
SELECT seq, id, val, (val - median_val) / nullif(mad, 0) AS z FROM {VALID_READINGS} JOIN ({MEDIAN_MAD}) USING (id)"""

NOISE_MODEL_FIT = f"""
WITH moments AS (
    SELECT id, count(*) AS n_readings, max(mean) AS centre, avg(pow(val - mean, 2)) AS m2, avg(pow(val - mean, 3)) AS m3
    FROM (SELECT *, favg(val) OVER (PARTITION BY id) AS mean FROM {VALID_READINGS}) GROUP BY id
),
fitted AS (SELECT *, least(greatest(cbrt(m3 / 2), 0), sqrt(m2)) AS noise_mean FROM moments WHERE n_readings >= 3)
SELECT id, n_readings, centre - noise_mean AS base_temp,
    sqrt((sqrt(m2) - noise_mean) * (sqrt(m2) + noise_mean)) AS base_sigma, noise_mean
FROM fitted"""

STUCK_RUNS = f"""
SELECT first(seq ORDER BY event_ts, seq) AS first_seq, id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
    count(*) AS n_readings, val
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_ts, seq)
        - row_number() OVER (PARTITION BY id, val ORDER BY event_ts, seq) AS run
    FROM {VALID_READINGS}
)
GROUP BY id, val, run HAVING count(*) >= 20"""
