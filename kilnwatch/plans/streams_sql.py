"""DuckDB reference queries for :mod:`kilnwatch.plans.streams`: the expected output after all input is processed."""

from kilnwatch.plans.common_sql import (
    STATUS_COLOR,
    DEDUPLICATED_LOCATIONS,
    VALID_WINDOWS,
    VALID_MEANS,
    VALID_READINGS,
    VALID_MESSAGES,
    floor_timestamp_sql,
    rounded_mean_sql,
    verdicts,
)
from kilnwatch.plans.detector_sql import MEDIAN_MAD

_MESSAGES_BY_SECOND = f"(SELECT *, {floor_timestamp_sql('event_ts', 1)} AS start_ts FROM {VALID_MESSAGES})"

ANOMALY_STREAM_JOB = f"""
SELECT * EXCLUDE (w) FROM {verdicts(VALID_MESSAGES, "event_ts", "event_ts, topic_partition, topic_offset")}"""

ARRIVAL_BATCH_ANOMALY_JOB = f"""
SELECT id, w AS batch_ts, start_ts, end_ts, std_temp, num_anomaly, anomaly
FROM {verdicts(VALID_MESSAGES, "broker_ts", "broker_ts, topic_partition, topic_offset")}"""

DOWNSAMPLE_STREAM_JOB = f"""
SELECT id, start_ts, start_ts + INTERVAL 1 SECOND AS end_ts, {rounded_mean_sql("val")} AS downsample_avg
FROM {_MESSAGES_BY_SECOND} GROUP BY id, start_ts"""

STREAM_DOWNSAMPLE_ON_TIME = f"""
SELECT id, start_ts, {rounded_mean_sql("timely")} AS downsample_avg, count(timely) AS n_on_time,
    count(*) - count(timely) AS n_late
FROM (SELECT *, CASE WHEN broker_ts <= start_ts + INTERVAL 11 SECOND THEN val END AS timely FROM {_MESSAGES_BY_SECOND})
GROUP BY id, start_ts"""

STREAM_CLOSED_SECONDS = f"""
SELECT id, start_ts, start_ts + INTERVAL 1 SECOND AS end_ts, {rounded_mean_sql("val")} AS downsample_avg
FROM {_MESSAGES_BY_SECOND} WHERE abs(epoch_us(broker_ts) - epoch_us(event_ts)) <= 10000000
GROUP BY id, start_ts"""

BOTH_STREAMS_JOB = f"""
SELECT *
FROM (SELECT id, count(*) AS n_seconds, max(downsample_avg) AS max_avg FROM ({DOWNSAMPLE_STREAM_JOB}) GROUP BY id)
JOIN (
    SELECT id, count(*) AS n_windows, CAST(sum(num_anomaly) AS BIGINT) AS tot_anom
    FROM ({ANOMALY_STREAM_JOB}) GROUP BY id
) USING (id)"""

TOPIC_TO_TOP_SENSORS = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(num_anomaly) DESC, id) AS INT) AS place, id,
    CAST(sum(num_anomaly) AS BIGINT) AS tot_anom
FROM ({ANOMALY_STREAM_JOB}) GROUP BY id QUALIFY place <= 10"""

TOPIC_TO_LIVE_DASHBOARD = f"""
SELECT id, count(*) OVER own AS n_windows, count(*) FILTER (anomaly) OVER own AS n_flagged,
    CAST(sum(num_anomaly) OVER own AS BIGINT) AS tot_anom, start_ts, num_anomaly, anomaly
FROM ({ANOMALY_STREAM_JOB}) WINDOW own AS (PARTITION BY id) QUALIFY start_ts = max(start_ts) OVER own"""

STREAM_DEDUPE_RESENDS = f"SELECT DISTINCT id, event_ts, val FROM {VALID_MESSAGES}"

STREAM_BASELINE_SCORES = f"""
SELECT topic_partition, topic_offset, id, event_ts, val, (val - median_val) / nullif(mad, 0) AS z
FROM {VALID_MESSAGES} LEFT JOIN ({MEDIAN_MAD}) USING (id)"""

STREAM_SLIDING_STATS = f"""
SELECT id, {floor_timestamp_sql("event_ts", 5)} - to_seconds(back) AS window_start, count(*) AS n_readings, avg(val) AS mean_val,
    stddev_samp(val) AS std_val, min(val) AS min_val, max(val) AS max_val
FROM (SELECT *, unnest(range(0, 30, 5)) AS back FROM {VALID_READINGS}) GROUP BY 1, 2"""

STREAM_ACTIVITY_SESSIONS = f"""
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY id ORDER BY event_ts) + INTERVAL 10 SECOND AS opens
    FROM {VALID_READINGS}
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY event_ts) AS run FROM marked)
SELECT id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_readings, avg(val) AS mean_val,
    max(val) AS max_val
FROM numbered GROUP BY id, run"""

STREAM_ANOMALY_TOTALS = """
SELECT id, count(*) AS n_windows, count(*) FILTER (anomaly) AS n_flagged, CAST(sum(num_anomaly) AS BIGINT) AS tot_anom,
    max(start_ts) FILTER (anomaly) AS last_flagged_ts
FROM window_history WHERE id IS NOT NULL GROUP BY id"""

STREAM_LIVE_STATUS = f"""
SELECT id, start_ts, num_anomaly, anomaly, lat, lon, {STATUS_COLOR} AS color
FROM {VALID_WINDOWS} LEFT JOIN {DEDUPLICATED_LOCATIONS} USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_ts DESC, num_anomaly DESC, anomaly DESC) = 1"""

STREAM_ALERT_TRANSITIONS = f"""
SELECT id, slot_ts, CASE WHEN flagged THEN 'raised' ELSE 'cleared' END AS transition, peak_anom
FROM (SELECT id, slot_ts, bool_or(anomaly) AS flagged, max(num_anomaly) AS peak_anom FROM {VALID_WINDOWS} GROUP BY 1, 2)
QUALIFY flagged <> lag(flagged, 1, false) OVER (PARTITION BY id ORDER BY slot_ts)"""

STREAM_FLAGGED_SECONDS = f"""
SELECT w.id, w.start_ts AS window_ts, num_anomaly, m.start_ts AS second_ts, downsample_avg
FROM window_history w JOIN {VALID_MEANS} m
    ON m.id = w.id AND m.start_ts >= w.start_ts AND m.start_ts < w.start_ts + INTERVAL 5 SECOND
WHERE anomaly"""
