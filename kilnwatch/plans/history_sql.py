"""DuckDB reference queries for :mod:`kilnwatch.plans.history`."""

from kilnwatch.plans.common_sql import PER_SECOND_MEANS, SERIES_POINTS, VALID_MEANS

_SUCCESSIVE_SECONDS = f"""(
    SELECT *, lead(start_ts) OVER in_time AS next_ts, lead(temperature) OVER in_time AS next_temperature,
        CAST(epoch(next_ts) - epoch(start_ts) - 1 AS BIGINT) AS missing
    FROM {PER_SECOND_MEANS} WINDOW in_time AS (PARTITION BY id ORDER BY start_ts))"""

COLLECT_SERIES = f"""
SELECT id, utc_day, min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(*) AS n_points,
    list(downsample_avg ORDER BY pos) AS downsampled_ts
FROM {SERIES_POINTS} GROUP BY id, utc_day"""

REPORTING_GAPS = f"""
SELECT id, start_ts + INTERVAL 1 SECOND AS gap_start, next_ts AS gap_end, missing AS missing_seconds
FROM {_SUCCESSIVE_SECONDS} WHERE missing >= 5"""

GAP_FILLED_SERIES = f"""
SELECT id, start_ts, temperature, false AS interpolated FROM {PER_SECOND_MEANS}
UNION ALL
SELECT id, to_timestamp(epoch(start_ts) + step), temperature + (next_temperature - temperature) * step / (missing + 1),
    true
FROM (SELECT *, unnest(range(1, missing + 1)) AS step FROM {_SUCCESSIVE_SECONDS} WHERE missing BETWEEN 1 AND 60)"""

SENSOR_DRIFT = f"""
SELECT id, count(*) AS n_points, avg(y) AS mean_temp, CASE WHEN max(x) > 0 THEN regr_slope(y, x) END AS slope_per_day,
    CASE WHEN max(x) > 0 AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT id, downsample_avg AS y, (epoch(start_ts) - min(epoch(start_ts)) OVER (PARTITION BY id)) / 86400 AS x
    FROM {VALID_MEANS}
)
GROUP BY id"""

LEVEL_SHIFT = f"""
WITH splits AS (
    SELECT id, utc_day, pos, start_ts AS shift_ts,
        avg(round(downsample_avg * 100)) OVER earlier / 100 AS mean_before,
        avg(round(downsample_avg * 100)) OVER later / 100 AS mean_after,
        pos * (n - pos) / n * pow(mean_before - mean_after, 2) AS gain
    FROM {SERIES_POINTS}
    WINDOW earlier AS (PARTITION BY id, utc_day ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY id, utc_day ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY pos BETWEEN 10 AND n - 10
),
strongest AS (SELECT * FROM splits QUALIFY gain >= max(gain) OVER (PARTITION BY id, utc_day) - 1e-9)
SELECT * FROM strongest QUALIFY pos = min(pos) OVER (PARTITION BY id, utc_day)"""
