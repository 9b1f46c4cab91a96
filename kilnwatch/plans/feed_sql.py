"""DuckDB reference queries for :mod:`kilnwatch.plans.feed`."""

from kilnwatch.plans.common_sql import (
    CHECKED_MESSAGES,
    VALID_READINGS,
    VALID_MESSAGES,
    floor_timestamp_sql,
)

DECODE_READINGS = f"SELECT * FROM {VALID_MESSAGES}"

REJECTED_MESSAGES = f"""
SELECT topic_partition, topic_offset, broker_ts, reason, n_bytes FROM {CHECKED_MESSAGES} WHERE reason IS NOT NULL"""

INGEST_THROUGHPUT = f"""
SELECT {floor_timestamp_sql("broker_ts", 5)} AS batch_ts, count(*) AS n_messages, CAST(sum(n_bytes) AS BIGINT) AS n_bytes,
    count(reason) AS n_invalid, count(DISTINCT id) FILTER (reason IS NULL) AS n_sensors,
    median(delay) FILTER (reason IS NULL) AS median_delay_ms, max(delay) FILTER (reason IS NULL) AS max_delay_ms
FROM (SELECT *, (epoch_us(broker_ts) - epoch_us(event_ts)) / 1000 AS delay FROM {CHECKED_MESSAGES}) GROUP BY 1"""

OFFSET_GAPS = """
SELECT topic_partition, topic_offset + 1 AS first_missing, lead(topic_offset) OVER in_order - 1 AS last_missing,
    last_missing - topic_offset AS n_missing, broker_ts AS before_ts, lead(broker_ts) OVER in_order AS after_ts
FROM topic_messages WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset) QUALIFY n_missing > 0"""

OUT_OF_ORDER_PROFILE = """
SELECT id, count(*) AS n_readings, count(*) FILTER (late > 0) AS n_out_of_order,
    count(*) FILTER (late > 10000000) AS n_over_10s, max(late) // 1000 AS max_late_ms
FROM (
    SELECT id, max(epoch_us(event_ts)) OVER (PARTITION BY id ORDER BY seq) - epoch_us(event_ts) AS late
    FROM readings WHERE id IS NOT NULL AND event_ts IS NOT NULL
)
GROUP BY id"""

FLEET_COVERAGE = f"""
WITH sent AS (SELECT id, count(*) AS n FROM readings WHERE id IS NOT NULL GROUP BY id),
usable AS (
    SELECT id, count(*) AS n, count(DISTINCT (event_ts, val)) AS n_distinct, min(event_ts) AS first_ts,
        max(event_ts) AS last_ts
    FROM {VALID_READINGS} GROUP BY id
),
listed AS (SELECT id, count(*) AS n FROM nodes WHERE id IS NOT NULL GROUP BY id)
SELECT id, coalesce(sent.n, 0) AS n_rows, coalesce(usable.n, 0) AS n_usable,
    coalesce(usable.n - n_distinct, 0) AS n_resent, first_ts, last_ts, coalesce(listed.n, 0) AS n_listed,
    CASE WHEN n_listed = 0 THEN 'unlisted' WHEN n_usable = 0 THEN 'silent' ELSE 'ok' END AS status
FROM sent LEFT JOIN usable USING (id) FULL JOIN listed USING (id)"""
