"""DuckDB reference queries for the plans in :mod:`kilnwatch.plans.outliers` that can be expressed in SQL."""

from kilnwatch.plans.common_sql import PER_SECOND_MEANS, SERIES_POINTS

SEASONAL_COMPONENT = f"""
SELECT id, utc_day, phase, season_points, count(*) AS n_points,
    avg(downsample_avg) - avg(avg(downsample_avg)) OVER (PARTITION BY id, utc_day) AS seasonal
FROM (SELECT *, n // 5 AS season_points, pos % season_points AS phase FROM {SERIES_POINTS} WHERE n >= 5)
GROUP BY id, utc_day, phase, season_points"""

SEASONAL_RESIDUAL = f"""
SELECT id, utc_day, pos, start_ts, downsample_avg, coalesce(pattern.seasonal, 0) AS seasonal,
    downsample_avg - coalesce(pattern.seasonal, 0) - median(downsample_avg) OVER (PARTITION BY id, utc_day) AS residual
FROM (SELECT *, pos % nullif(n // 5, 0) AS phase FROM {SERIES_POINTS})
LEFT JOIN ({SEASONAL_COMPONENT}) pattern USING (id, utc_day, phase)"""

SEASON_LENGTH = f"""
WITH centred AS (
    SELECT id, utc_day, epoch(start_ts) AS t, temperature - avg(temperature) OVER sensor_day AS d
    FROM {PER_SECOND_MEANS} WINDOW sensor_day AS (PARTITION BY id, utc_day)
    QUALIFY count(*) OVER sensor_day >= 120
        AND max(temperature) OVER sensor_day - min(temperature) OVER sensor_day > 1e-9
),
correlations AS (
    SELECT a.id, a.utc_day, count(*) AS n_seconds, CAST(a.lag AS INT) AS season_seconds,
        coalesce(sum(a.d * b.d), 0) / sum(a.d * a.d) AS autocorrelation
    FROM (SELECT *, unnest(range(5, 61)) AS lag FROM centred) a
    LEFT JOIN centred b ON b.id = a.id AND b.utc_day = a.utc_day AND b.t = a.t + a.lag
    GROUP BY a.id, a.utc_day, a.lag
),
strongest AS (
    SELECT * FROM correlations QUALIFY autocorrelation >= max(autocorrelation) OVER (PARTITION BY id, utc_day) - 1e-9
)
SELECT * FROM strongest QUALIFY season_seconds = min(season_seconds) OVER (PARTITION BY id, utc_day)"""
