"""Streams that derive alerts from detector windows and join flagged windows to their temperature readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilnwatch.functions.clock import (
    MINUTE,
    WINDOW_SECONDS,
    ceil_to_second,
    floor_to,
    add_seconds,
)
from kilnwatch.operators.alerts import aggregate_slots
from kilnwatch.operators.cleaning import filter_valid_windows, filter_valid_means
from kilnwatch.operators.joins import LookupTable, repeat_rows
from kilnwatch.schemas import BY_BATCH, BY_DAY, BY_SENSOR, TableSpec
from kilnwatch.sources.table import Table
from kilnwatch.sources.workspace import materialize
from kilnwatch.streaming.journal import Journal
from kilnwatch.streaming.runner import BatchWriter, StreamRunner

TRANSITIONS = TableSpec(
    "alert_transitions",
    "id bigint, slot_ts timestamp, transition string, peak_anom int",
    "slot_ts",
    slot_seconds=WINDOW_SECONDS,
    live=True,
    revised=True,
)
LIVE_TRANSITIONS = TRANSITIONS.named("live_transitions")
FLAGGED_SECONDS = TableSpec(
    "flagged_seconds",
    "id bigint, window_ts timestamp, num_anomaly int, second_ts timestamp, downsample_avg double",
    "window_ts",
    (BY_DAY, BY_BATCH),
)

_SLOT_SCHEMA = "slot_ts timestamp, flagged boolean, peak_anom int"
_SEGMENT_SLOT_SCHEMA = f"id bigint, stretch_ts timestamp, {_SLOT_SCHEMA}"
_SEGMENT_SECONDS = 5 * MINUTE
_MAX_RECENT_SEGMENTS = 4
_BOUNDARIES_SCHEMA = f"stretch_ts timestamp, ends array<struct<{_SLOT_SCHEMA}>>"
_ALL_BOUNDARIES = TableSpec(
    "all_ends",
    f"id bigint, {_BOUNDARIES_SCHEMA}",
    "stretch_ts",
    slot_seconds=_SEGMENT_SECONDS,
    live=True,
    revised=True,
)
_RECENT_BOUNDARIES = TableSpec(
    "recent_ends",
    f"id bigint, recent array<struct<{_BOUNDARIES_SCHEMA}>>",
    folders=(BY_SENSOR,),
    revised=True,
)


def start_transitions(windows: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Maintain a table of the slots in which a sensor's alert was "raised" or "cleared".

    A late window can add or retract a transition in its own slot and in the next one, which may be days later. Each
    updated five-minute segment is therefore evaluated with the boundaries (first and last slots) of the sensor's other
    segments. Recent boundaries are kept in a small state table, and the full history is read only for sensors that
    receive an older window.
    """
    stream_name = "transitions"
    write_batch = _build_transition_writer(
        stream_name, runner, TRANSITIONS, _SEGMENT_SLOT_SCHEMA, F.max
    )
    valid_windows = filter_valid_windows(windows).select(
        "id", "start_ts", "num_anomaly", "anomaly"
    )
    return runner.start(
        stream_name, valid_windows, write_batch, prepare=_build_segment_slots
    )


def start_live_transitions(changes: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Like :func:`start_transitions`, but consume the running detector's changelog.

    A window's latest result replaces its earlier ones, so a late message can also clear a flagged slot.
    """
    stream_name = "live_transitions"
    schema = f"{_SEGMENT_SLOT_SCHEMA}, batch_number bigint"
    write_batch = _build_transition_writer(
        stream_name,
        runner,
        LIVE_TRANSITIONS,
        schema,
        lambda name: F.max_by(name, "batch_number"),
    )
    results = changes.where(F.col("weight") > 0).select(
        "id",
        floor_to("start_ts", _SEGMENT_SECONDS).alias("stretch_ts"),
        floor_to("start_ts", WINDOW_SECONDS).alias("slot_ts"),
        F.col("anomaly").alias("flagged"),
        F.col("num_anomaly").alias("peak_anom"),
        "batch_number",
    )
    return runner.start(stream_name, results, write_batch)


def start_flagged_seconds(
    windows: DataFrame, downsampled: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Join each flagged window to its sensor's per-second means for the five seconds after the window starts.

    A match is written by the batch in which its second side arrives, whichever side that is and however late. Each
    window is exploded into the five seconds it covers, which turns the range join into an equi-join.
    """
    stream_name = "flagged_seconds"
    journal = Journal(
        runner, stream_name, f"{FLAGGED_SECONDS.schema}, copies bigint", "second_ts"
    )
    table = runner.store.table(FLAGGED_SECONDS)

    def count_duplicates(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("copies"))

    def write_batch(row_counts: DataFrame, batch_id: str) -> None:
        with journal.recording(row_counts, batch_id) as journal_df:
            table.append_batch(_build_new_pairs(journal_df), batch_id)

    covered_seconds = F.array(
        *[
            add_seconds(ceil_to_second("start_ts"), offset)
            for offset in range(WINDOW_SECONDS)
        ]
    )
    flagged_windows = (
        filter_valid_windows(windows)
        .where("anomaly")
        .select(
            "id",
            F.col("start_ts").alias("window_ts"),
            "num_anomaly",
            F.explode(covered_seconds).alias("second_ts"),
        )
    )
    means = filter_valid_means(downsampled).select(
        "id", F.col("start_ts").alias("second_ts"), "downsample_avg"
    )
    combined_df = flagged_windows.unionByName(means, allowMissingColumns=True)
    return runner.start(stream_name, combined_df, write_batch, prepare=count_duplicates)


def _build_new_pairs(journal_df: DataFrame) -> DataFrame:
    """Join windows to means where either side ``is_new``, repeating each pair by the product of their ``copies``."""
    is_window = F.isnotnull("window_ts")
    mean_metadata = F.struct("copies", "is_new").alias("other")
    flagged_windows = journal_df.where(is_window).drop("downsample_avg")
    means = journal_df.where(~is_window).select(
        "id", "second_ts", "downsample_avg", mean_metadata
    )
    pairs = flagged_windows.join(means, ["id", "second_ts"]).where(
        F.col("is_new") | F.col("other.is_new")
    )
    return repeat_rows(pairs, F.col("copies") * F.col("other.copies"))


def _build_segment_slots(windows: DataFrame) -> DataFrame:
    return (
        aggregate_slots(windows)
        .drop("tot_anom")
        .withColumn("stretch_ts", floor_to("slot_ts", _SEGMENT_SECONDS))
    )


def _build_transition_writer(
    stream_name: str,
    runner: StreamRunner,
    spec: TableSpec,
    slot_schema: str,
    agg_func: Callable[[str], Column],
) -> BatchWriter:
    """Build a writer that updates table ``spec`` from new slots. ``agg_func`` merges a slot's values across batches."""
    journal = Journal(runner, stream_name, slot_schema, "stretch_ts")
    history_table = runner.state_table(stream_name, _ALL_BOUNDARIES)
    recent_table = runner.state_table(stream_name, _RECENT_BOUNDARIES)
    table = runner.store.table(spec)

    def write_batch(new_slots: DataFrame, batch_id: str) -> None:
        with journal.recording(new_slots, batch_id) as journal_df:
            segment_slots = materialize(_merge_segment_slots(journal_df, agg_func))
        updated_boundaries = materialize(_get_segment_boundaries(segment_slots))
        unchanged_boundaries = materialize(
            _read_unchanged_boundaries(updated_boundaries, recent_table, history_table)
        )
        boundary_slots = unchanged_boundaries.select(
            "id", "stretch_ts", F.inline("ends"), F.lit(False).alias("is_new")
        )
        transitions = materialize(
            _detect_transitions(segment_slots.unionByName(boundary_slots))
        )
        table.revise(
            transitions.where(F.isnotnull("transition")),
            removed=transitions.where(F.isnull("transition")),
        )
        for state_table, df in (
            (history_table, updated_boundaries),
            (
                recent_table,
                _collect_recent_boundaries(
                    updated_boundaries.unionByName(unchanged_boundaries)
                ),
            ),
        ):
            state_table.revise(df)
            state_table.settle()

    return write_batch


def _merge_segment_slots(
    journal_df: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Aggregate rows from all batches into one row per sensor and slot."""
    agg_exprs = [agg_func(name).alias(name) for name in ("flagged", "peak_anom")]
    return journal_df.groupBy("id", "stretch_ts", "slot_ts").agg(
        *agg_exprs, F.max("is_new").alias("is_new")
    )


def _get_segment_boundaries(segment_slots: DataFrame) -> DataFrame:
    """Return the first and last slot for each sensor and segment."""
    boundary_exprs = [
        F.struct(
            *[
                agg_func(name, "slot_ts").alias(name)
                for name in ("slot_ts", "flagged", "peak_anom")
            ]
        )
        for agg_func in (F.min_by, F.max_by)
    ]
    return segment_slots.groupBy("id", "stretch_ts").agg(
        F.array_distinct(F.array(*boundary_exprs)).alias("ends")
    )


def _read_unchanged_boundaries(
    updated_boundaries: DataFrame, recent_table: Table, history_table: Table
) -> DataFrame:
    """Read unchanged segment boundaries for the updated sensors, including all adjacent to an updated segment."""
    earliest_updates = updated_boundaries.groupBy("id").agg(
        F.min("stretch_ts").alias("earliest")
    )
    recent_df = recent_table.read_or_empty().join(earliest_updates, "id")
    oldest_retained_ts = F.get("recent", _MAX_RECENT_SEGMENTS - 1)["stretch_ts"]
    is_late = F.coalesce(F.col("earliest") <= oldest_retained_ts, F.lit(False))
    boundaries = recent_df.where(~is_late).select("id", F.inline("recent"))
    late_sensors = LookupTable(recent_df.where(is_late).select("id"), ["id"])
    if late_sensors.size:
        boundaries = boundaries.unionByName(
            late_sensors.join_to(history_table.read(), "semi")
        )
    return boundaries.join(updated_boundaries, ["id", "stretch_ts"], "anti")


def _collect_recent_boundaries(boundaries: DataFrame) -> DataFrame:
    """Collect each sensor's most recent segment boundaries into one row, newest first."""
    recency_rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("stretch_ts"))
    )
    recent_df = boundaries.withColumn("age", recency_rank).where(
        F.col("age") <= _MAX_RECENT_SEGMENTS
    )
    return recent_df.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("stretch_ts", "ends")), False).alias(
            "recent"
        )
    )


def _detect_transitions(slots: DataFrame) -> DataFrame:
    """Compute ``transition`` for each slot with a new window and for the next slot; null if the state is unchanged."""
    sensor_window = Window.partitionBy("id").orderBy("slot_ts")
    state_changed = F.col("flagged") != F.lag("flagged", default=False).over(
        sensor_window
    )
    return (
        slots.withColumn(
            "transition",
            F.when(
                state_changed, F.when(F.col("flagged"), "raised").otherwise("cleared")
            ),
        )
        .withColumn(
            "affected",
            F.col("is_new") | F.lag("is_new", default=False).over(sensor_window),
        )
        .where("affected")
        .select("id", "slot_ts", "transition", "peak_anom")
    )
