"""Retention for the downsampled table: expired days are rolled up to one row per sensor and minute."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.clock import MINUTE, day_span, floor_to, add_seconds
from kilnwatch.functions.numbers import exact_mean
from kilnwatch.jobs.global_anomalies import stored_days
from kilnwatch.operators.cleaning import filter_valid_means
from kilnwatch.schemas import BY_BATCH, BY_DAY, DOWNSAMPLED, TableSpec
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.table import Table

MINUTES = TableSpec(
    "downsampled_minutes",
    "id bigint, start_ts timestamp, n_points bigint, downsample_avg double, min_val double, max_val double",
    "start_ts",
    (BY_DAY, BY_BATCH),
)
_PROGRESS = TableSpec(
    "retention_progress",
    "run bigint, is_done boolean, first_kept_day date",
    folders=(BY_BATCH,),
)


def expire_seconds(
    store: TableStore, as_of: datetime, retention: timedelta = timedelta(hours=24)
) -> None:
    """Roll up, then delete, the per-second rows of every UTC day that ended ``retention`` or more before ``as_of``.

    Expired rows that lack a sensor id or a finite mean are dropped. Each run records its progress once the rollup is
    written. If it fails before that, the next run overwrites the rollup; if after, the next run first finishes the
    deletion. Late rows for an expired day are added to its per-minute aggregates by the next run.
    """
    downsampled = store.table(DOWNSAMPLED)
    progress = store.table(_PROGRESS)

    def record_progress(run_id: int, is_done: bool, cutoff_day: date) -> None:
        progress_df = store.spark.range(1).select(
            *map(F.lit, (run_id, is_done, cutoff_day))
        )
        progress.append_batch(
            progress_df.toDF(*progress.schema.names), f"{run_id}-{is_done}"
        )

    def delete_expired(run_id: int, cutoff_day: date) -> None:
        expired = _read_before_day(downsampled, cutoff_day)
        downsampled.replace_days(expired.limit(0), stored_days(expired))
        record_progress(run_id, True, cutoff_day)

    last_run = (
        progress.read_or_empty().orderBy(F.desc("run"), F.desc("is_done")).first()
    )
    if last_run and not last_run.is_done:
        delete_expired(last_run.run, last_run.first_kept_day)
    run_id = last_run.run + 1 if last_run else 1
    cutoff_day = (as_of - retention).astimezone(UTC).date()
    if (
        downsampled.exists()
        and not (expired := _read_before_day(downsampled, cutoff_day)).isEmpty()
    ):
        store.table(MINUTES).append_batch(
            _aggregate_by_minute(expired), f"run-{run_id}"
        )
        record_progress(run_id, False, cutoff_day)
        delete_expired(run_id, cutoff_day)


def read_retained_history(store: TableStore) -> DataFrame:
    """Union the per-minute rollups of expired days with the retained per-second rows, labelled by ``grain``."""
    total_points = F.sum("n_points")
    by_minute = (
        store.table(MINUTES)
        .read_or_empty()
        .groupBy(F.lit("minute").alias("grain"), "id", "start_ts")
    )
    minutes_df = by_minute.agg(
        add_seconds("start_ts", MINUTE).alias("end_ts"),
        total_points.alias("n_points"),
        (F.sum(F.col("n_points") * F.col("downsample_avg")) / total_points).alias(
            "downsample_avg"
        ),
        F.min("min_val").alias("min_val"),
        F.max("max_val").alias("max_val"),
    )
    seconds_df = (
        store.table(DOWNSAMPLED)
        .read_or_empty()
        .withColumns({"grain": F.lit("second"), "n_points": F.lit(1)})
    )
    return minutes_df.unionByName(seconds_df, allowMissingColumns=True)


def _read_before_day(table: Table, day: date) -> DataFrame:
    return table.read_between(datetime.min.replace(tzinfo=UTC), day_span(day)[0])


def _aggregate_by_minute(downsampled: DataFrame) -> DataFrame:
    return (
        filter_valid_means(downsampled)
        .groupBy("id", floor_to("start_ts", MINUTE).alias("start_ts"))
        .agg(
            F.count("*").alias("n_points"),
            exact_mean("downsample_avg").alias("downsample_avg"),
            F.min("downsample_avg").alias("min_val"),
            F.max("downsample_avg").alias("max_val"),
        )
    )
