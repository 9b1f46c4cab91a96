"""Shared SQL fragments for the DuckDB reference queries, written for readability rather than performance."""

from __future__ import annotations


def utc_day_sql(ts: str) -> str:
    """Return SQL for the UTC date of a timestamp, regardless of the connection's time zone."""
    return f"CAST(make_timestamp(epoch_us({ts})) AS DATE)"


def floor_timestamp_sql(ts: str, seconds: int) -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned interval."""
    return f"to_timestamp(floor(epoch({ts}) / {seconds}) * {seconds})"


def fixed_point_sql(value: str) -> str:
    """Return SQL that converts a temperature to a fixed-point integer for exact arithmetic."""
    return f"CAST(round({value} * 1e9) AS HUGEINT)"


def rounded_mean_sql(value: str) -> str:
    """Return a SQL aggregate for the exact mean, rounded half away from zero to two decimals."""
    total = f"sum({fixed_point_sql(value)})"
    divisor = f"(count({value}) * 10000000)"
    return f"CAST(sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor})) AS DOUBLE) / 100"


def round_half_even_sql(value: str, digits: int) -> str:
    """Return SQL that rounds a double half to even, based on its decimal string representation."""
    scaled = f"CAST(TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(34, 17)) * {10**digits} AS VARCHAR)"
    return f"coalesce(round_even(CAST({scaled} AS DOUBLE), 0) / {10**digits} + 0.0, {value})"


def haversine_sql(a: str, b: str) -> str:
    """Return SQL for the haversine distance in metres between two rows with ``lat`` and ``lon``."""
    return f"""2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({a}.lat - {b}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({a}.lon - {b}.lon) / 2), 2))))"""


def band_statistics_sql(readings: str, window_start: str, order_by: str) -> str:
    """Return a subquery that adds the window ``w``, means, ``std_temp``, ``excess`` and ``sigma`` to each reading.

    ``excess`` and ``sigma`` are exact integers on the same scale. A reading is a hit if ``excess > width * sigma``.
    """
    return f"""(
    WITH scaled AS (SELECT *, {window_start} AS w, CAST(round(val * 1e6) AS HUGEINT) AS u FROM {readings}),
    sums AS (
        SELECT *, sum(u) OVER three AS total, count(*) OVER three AS terms, count(*) OVER whole AS n,
            count(*) OVER whole * sum(u * u) OVER whole - sum(u) OVER whole * sum(u) OVER whole AS scatter
        FROM scaled
        WINDOW whole AS (PARTITION BY id, w),
            three AS (PARTITION BY id, w ORDER BY {order_by} ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
    ),
    compared AS (
        SELECT *, coalesce(lag(total) OVER ordered, last_value(total) OVER ordered) AS previous_total,
            coalesce(lag(terms) OVER ordered, last_value(terms) OVER ordered) AS previous_terms,
            CAST(floor(sqrt(scatter / nullif(n * (n - 1), 0)) / 1000) AS HUGEINT) AS below
        FROM sums
        WINDOW ordered AS (
            PARTITION BY id, w ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    ),
    rounded AS (
        SELECT *, below + CAST(scatter >= (1000 * below + 500) * (1000 * below + 500) * n * (n - 1) AS INT) AS milli
        FROM compared
    )
    SELECT *, total / terms / 1e6 AS rolling_mean, previous_total / previous_terms / 1e6 AS reference_mean,
        milli / 1000 AS std_temp, abs(previous_terms * u - previous_total) AS excess,
        previous_terms * milli * 1000 AS sigma
    FROM rounded)"""


def verdicts(readings: str, time_col: str, order_by: str) -> str:
    """Return a subquery with the band detector's result per sensor and five-second window ``w`` of ``time_col``."""
    return f"""(
    SELECT id, w, {floor_timestamp_sql("min(event_ts)", 1)} AS start_ts, {floor_timestamp_sql("max(event_ts)", 1)} AS end_ts,
        max(std_temp) AS std_temp, round(last(rolling_mean ORDER BY {order_by}), 3) AS rol_avg_read,
        CAST(count(*) FILTER (excess > 3 * sigma) AS INT) AS num_anomaly, num_anomaly > 1 AS anomaly
    FROM {band_statistics_sql(readings, floor_timestamp_sql(time_col, 5), order_by)} GROUP BY id, w)"""


STATUS_COLOR = "CASE WHEN anomaly THEN 'rgb(222,0,0)' ELSE 'rgb(0,222,0)' END"

VALID_READINGS = "(SELECT * FROM readings WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(val))"

VALID_MEANS = f"""(
    SELECT *, {utc_day_sql("start_ts")} AS utc_day FROM downsampled_history
    WHERE id IS NOT NULL AND isfinite(downsample_avg))"""

PER_SECOND_MEANS = f"(SELECT id, utc_day, start_ts, avg(downsample_avg) AS temperature FROM {VALID_MEANS} GROUP BY ALL)"

SERIES_POINTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY id, utc_day ORDER BY start_ts, downsample_avg) - 1 AS pos,
        count(*) OVER (PARTITION BY id, utc_day) AS n
    FROM {VALID_MEANS})"""

VALID_WINDOWS = f"""(
    SELECT *, {utc_day_sql("start_ts")} AS utc_day, {floor_timestamp_sql("start_ts", 5)} AS slot_ts FROM window_history
    WHERE id IS NOT NULL AND start_ts IS NOT NULL)"""

NEWEST_WINDOWS = """(
    SELECT * EXCLUDE (end_ts) FROM window_history WHERE start_ts IS NOT NULL
    ORDER BY start_ts DESC, num_anomaly DESC, id NULLS LAST, std_temp NULLS LAST, rol_avg_read NULLS LAST, anomaly
    LIMIT 90)"""

DEDUPLICATED_LOCATIONS = """(
    SELECT * FROM nodes WHERE id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lat, lon) = 1)"""

CHECKED_MESSAGES = r"""(
    WITH texts AS (SELECT *, TRY(decode(payload)) AS text FROM topic_messages),
    documents AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts),
    members AS (
        SELECT *,
            CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.id' AS BIGINT) END AS id,
            CASE WHEN regexp_full_match(doc ->> '$.ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_strptime(doc ->> '$.ts', '%Y-%m-%dT%H:%M:%S') END AS ts,
            CASE WHEN json_type(doc, '$.millis') = 'VARCHAR' AND regexp_full_match(doc ->> '$.millis', '\d{3}')
                THEN TRY_CAST(doc ->> '$.millis' AS INT) END AS millis,
            CASE WHEN json_type(doc, '$.val') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(doc ->> '$.val' AS DOUBLE) END AS val
        FROM documents
    )
    SELECT topic_partition, topic_offset, broker_ts, id, make_timestamptz(epoch_us(ts) + millis * 1000) AS event_ts,
        val, coalesce(octet_length(payload), 0) AS n_bytes,
        CASE WHEN n_bytes = 0 THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN id IS NULL THEN 'bad_id'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN millis IS NULL THEN 'bad_millis'
            WHEN isfinite(val) IS NOT TRUE THEN 'bad_val' END AS reason
    FROM members)"""

VALID_MESSAGES = (
    f"(SELECT * EXCLUDE (n_bytes, reason) FROM {CHECKED_MESSAGES} WHERE reason IS NULL)"
)
