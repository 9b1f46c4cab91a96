"""Streaming aggregations of each sensor's readings: sliding-window statistics and activity sessions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilnwatch.functions.clock import (
    MICROS_PER_SECOND,
    floor_to,
    from_micros,
    timestamp_literal,
    add_seconds,
    utc_day,
)
from kilnwatch.functions.numbers import exact_mean, to_hundredths, sample_std
from kilnwatch.operators.cleaning import filter_valid_readings
from kilnwatch.schemas import TableSpec
from kilnwatch.sources.files import SharedPath
from kilnwatch.sources.table import Table
from kilnwatch.streaming.journal import Journal, get_or_compute_changes
from kilnwatch.streaming.runner import StreamRunner

SLIDING_STATS = TableSpec(
    "sliding_stats",
    "id bigint, window_start timestamp, n_readings bigint, mean_val double, std_val double,"
    " min_val double, max_val double",
    "window_start",
    slot_seconds=1,
    live=True,
    revised=True,
)
SESSIONS = TableSpec(
    "activity_sessions",
    "id bigint, start_ts timestamp, end_ts timestamp, n_readings bigint, mean_val double, max_val double",
    "end_ts",
    slot_seconds=1,
    live=True,
    revised=True,
)

_MAX_DAY_RANGES = 16
_PARTIAL_STATS_SCHEMA = "id bigint, window_start timestamp, n_readings bigint, total double, squares double, min_val double, max_val double"


def start_sliding_stats(
    readings: DataFrame,
    runner: StreamRunner,
    step_seconds: int = 5,
    steps_per_window: int = 6,
) -> StreamingQuery:
    """Compute per-sensor statistics over sliding windows, by default 30 seconds long and sliding every 5 seconds.

    Readings are pre-aggregated per step, so only the partial aggregates are exploded into overlapping windows.
    """
    stream_name = "sliding_stats"
    journal = Journal(runner, stream_name, _PARTIAL_STATS_SCHEMA, "window_start")
    table = runner.store.table(SLIDING_STATS)
    window_starts = F.array(
        *[
            add_seconds("step_start", -offset * step_seconds)
            for offset in range(steps_per_window)
        ]
    )
    count, total = F.col("n_readings"), F.col("total")
    stat_cols = {
        "mean_val": total / count / 100,
        "std_val": sample_std(count, total, F.col("squares")),
    }

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        step_stats = _merge_partial_stats(df, "step_start")
        return _merge_partial_stats(
            step_stats.withColumn("window_start", F.explode(window_starts)),
            "window_start",
        )

    def write_batch(partial_stats: DataFrame, batch_id: str) -> None:
        with journal.recording(partial_stats, batch_id) as all_partial_stats:
            table.revise(
                _merge_partial_stats(all_partial_stats, "window_start").withColumns(
                    stat_cols
                )
            )

    agg_inputs = filter_valid_readings(readings).select(
        "id",
        floor_to("event_ts", step_seconds).alias("step_start"),
        F.lit(1).alias("n_readings"),
        to_hundredths("val").alias("total"),
        (to_hundredths("val") ** 2).alias("squares"),
        F.col("val").alias("min_val"),
        F.col("val").alias("max_val"),
    )
    return runner.start(
        stream_name, agg_inputs, write_batch, step_seconds, prepare=aggregate_by_window
    )


def start_sessions(
    readings: DataFrame, runner: StreamRunner, gap_seconds: int = 10
) -> StreamingQuery:
    """Sessionize each sensor's readings, starting a new session after more than ``gap_seconds`` of inactivity.

    New readings are merged with stored sessions within the gap, so a late reading can still merge two sessions. Besides
    the sessions table, the only long-lived state is an upper bound on session length, which limits the range to scan.
    """
    stream_name = "sessions"
    table = runner.store.table(SESSIONS)
    length_bound = _SessionLengthBound(runner.state_folder(stream_name) / "longest")

    def compute_changes(new_sessions: DataFrame) -> DataFrame:
        partial_sessions = new_sessions.withColumn("is_stored", F.lit(False))
        if table.exists():
            stored_sessions = _read_candidate_sessions(
                table, new_sessions, gap_seconds, length_bound.seconds()
            )
            partial_sessions = partial_sessions.unionByName(
                stored_sessions.withColumn("is_stored", F.lit(True))
            )
        return _merge_partial_sessions(partial_sessions, gap_seconds)

    def write_batch(new_sessions: DataFrame, batch_id: str) -> None:
        changes = get_or_compute_changes(
            runner.state_folder(stream_name) / "changes",
            batch_id,
            lambda: compute_changes(new_sessions),
        )
        length_bound.cover(changes)
        table.revise(
            changes.where(~F.col("is_stored")), removed=changes.where("is_stored")
        )
        table.settle()

    valid_readings = filter_valid_readings(readings).select("id", "event_ts", "val")
    return runner.start(
        stream_name,
        valid_readings,
        write_batch,
        prepare=partial(_build_partial_sessions, gap_seconds=gap_seconds),
    )


class _SessionLengthBound:
    """An upper bound on stored session length, persisted as empty marker files named after powers of two."""

    def __init__(self, state_dir: SharedPath) -> None:
        self._folder = state_dir

    def seconds(self) -> int:
        return max(map(int, self._folder.names()), default=0)

    def cover(self, sessions: DataFrame) -> None:
        max_seconds = (
            sessions.agg(
                F.max(F.unix_seconds("end_ts") - F.unix_seconds("start_ts"))
            ).first()[0]
            + 1
        )
        (self._folder / str(2 ** max_seconds.bit_length())).touch()


def _merge_partial_stats(partial_stats: DataFrame, time_col: str) -> DataFrame:
    return partial_stats.groupBy("id", time_col).agg(
        *[F.sum(name).alias(name) for name in ("n_readings", "total", "squares")],
        F.min("min_val").alias("min_val"),
        F.max("max_val").alias("max_val"),
    )


def _build_partial_sessions(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each sensor's readings into intervals of ``gap_seconds``.

    An interval cannot contain a session gap, and the number of intervals depends on elapsed time, not data volume.
    """
    return (
        readings.groupBy("id", floor_to("event_ts", gap_seconds).alias("interval"))
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            F.count("*").alias("n_readings"),
            exact_mean("val").alias("mean_val"),
            F.max("val").alias("max_val"),
        )
        .drop("interval")
    )


def _read_candidate_sessions(
    table: Table, new_sessions: DataFrame, gap_seconds: int, max_session_seconds: int
) -> DataFrame:
    """Read the stored sessions that could merge with a new partial session of the same sensor.

    Lookup bounds are computed per day, so an outlier date does not widen the other scans.
    """
    sensor_bounds = new_sessions.groupBy("id", utc_day("start_ts").alias("day")).agg(
        add_seconds(F.min("start_ts"), -gap_seconds).alias("first_ts"),
        add_seconds(F.max("end_ts"), gap_seconds).alias("last_ts"),
    )
    daily_bounds = (
        sensor_bounds.groupBy("day")
        .agg(F.unix_micros(F.min("first_ts")), F.unix_micros(F.max("last_ts")))
        .drop("day")
    )
    ranges = sorted(map(tuple, daily_bounds.collect()))
    while len(ranges) > _MAX_DAY_RANGES:
        merge_idx = min(
            range(1, len(ranges)), key=lambda i: ranges[i][0] - ranges[i - 1][1]
        )
        ranges[merge_idx - 1 : merge_idx + 1] = [
            (ranges[merge_idx - 1][0], ranges[merge_idx][1])
        ]

    def read_overlapping(start: int, end: int) -> DataFrame:
        sessions = table.read_between(
            from_micros(start),
            from_micros(end + max_session_seconds * MICROS_PER_SECOND),
        )
        return sessions.where(F.col("start_ts") <= timestamp_literal(end))

    stored_sessions = reduce(
        DataFrame.union, [read_overlapping(*bounds) for bounds in ranges]
    ).join(sensor_bounds, "id")
    overlaps = (F.col("end_ts") >= F.col("first_ts")) & (
        F.col("start_ts") <= F.col("last_ts")
    )
    return stored_sessions.where(overlaps).select(*table.schema.names).distinct()


def _merge_partial_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the merged sessions that contain new data, plus the stored sessions they replace (``is_stored``)."""
    sensor_window = Window.partitionBy("id").orderBy("start_ts", "is_stored")
    prev_max_end = F.max("end_ts").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = (
        sessions.withColumn(
            "opens", F.col("start_ts") > add_seconds(prev_max_end, gap_seconds)
        )
        .withColumn("session", F.count_if("opens").over(sensor_window))
        .withColumn(
            "is_untouched",
            F.bool_and("is_stored").over(Window.partitionBy("id", "session")),
        )
        .where(~F.col("is_untouched"))
    )
    merged_df = sessionized_df.groupBy("id", "session").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n_readings").alias("n_readings"),
        (F.sum(_total_hundredths()) / F.sum("n_readings") / 100).alias("mean_val"),
        F.max("max_val").alias("max_val"),
        F.lit(False).alias("is_stored"),
    )
    return merged_df.select(*sessions.columns).unionByName(
        sessionized_df.where("is_stored").select(*sessions.columns)
    )


def _total_hundredths() -> Column:
    """Recover the integer sum in hundredths from a stored mean, so repeated merges accumulate no rounding error."""
    return F.rint(F.col("mean_val") * F.col("n_readings") * 100)
