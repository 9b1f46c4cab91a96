"""Batch job that counts each sensor's seasonal outliers per day or over its full history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.clock import day_span, from_micros, utc_day
from kilnwatch.operators.cleaning import build_daily_series, build_full_series
from kilnwatch.operators.esd import count_outliers
from kilnwatch.operators.esd_settings import EsdConfig
from kilnwatch.operators.lowess import Lowess
from kilnwatch.operators.seasonal import Season
from kilnwatch.schemas import DAILY_ANOMALIES, GLOBAL_ANOMALIES
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.table import Table

SEASONAL_HYBRID_ESD = EsdConfig(hybrid=True, season=Season(trend=Lowess()))


def run_over_history(
    downsampled: DataFrame,
    store: TableStore,
    run_label: str,
    test: EsdConfig = SEASONAL_HYBRID_ESD,
) -> Table:
    """Append each sensor's outlier count over all of ``downsampled``. Retries must reuse the same ``run_label``."""
    table = store.table(GLOBAL_ANOMALIES)
    table.append_batch(count_outliers(build_full_series(downsampled), test), run_label)
    return table


def run_for_days(
    downsampled: DataFrame,
    store: TableStore,
    days: Sequence[date],
    test: EsdConfig = SEASONAL_HYBRID_ESD,
) -> Table:
    """Overwrite the outlier counts for the given UTC days in one pass, evaluating each day independently."""
    table = store.table(DAILY_ANOMALIES)
    if days:
        start = day_span(min(days))[0]
        end = day_span(max(days))[1]
        # The range filter enables predicate pushdown; the isin filter selects the exact days.
        day_filter = (
            (F.col("start_ts") >= start)
            & (F.col("start_ts") < end)
            & utc_day("start_ts").isin(list(days))
        )
        table.replace_days(
            count_outliers(build_daily_series(downsampled.where(day_filter)), test),
            days,
        )
    return table


def stored_days(downsampled: DataFrame) -> list[date]:
    """Return the distinct UTC dates of ``start_ts`` in ascending order."""
    return sorted(
        day for (day,) in downsampled.select(utc_day("start_ts")).distinct().collect()
    )


def get_latest_end_ts(downsampled: DataFrame) -> datetime | None:
    """Return the latest ``end_ts``, or ``None`` if there is none."""
    micros = downsampled.agg(F.unix_micros(F.max("end_ts"))).first()[0]
    return None if micros is None else from_micros(micros)


def filter_last_24_hours(downsampled: Table, as_of: datetime) -> DataFrame:
    """Read the rows that start in the 24 hours before ``as_of``, scanning at most two daily partitions."""
    return downsampled.read_between(as_of - timedelta(hours=24), as_of)
