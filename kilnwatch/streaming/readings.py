"""Streams that deduplicate individual readings or score them against a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kilnwatch.operators.baselines import robust_score
from kilnwatch.operators.joins import LookupTable
from kilnwatch.schemas import BY_BATCH, BY_DAY, TableSpec
from kilnwatch.streaming.journal import get_or_compute_changes
from kilnwatch.streaming.runner import StreamRunner

CLEAN_READINGS = TableSpec(
    "clean_readings",
    "id bigint, event_ts timestamp, val double",
    "event_ts",
    (BY_DAY, BY_BATCH),
    live=True,
)
SCORED_READINGS = TableSpec(
    "scored_readings",
    "topic_partition bigint, topic_offset bigint, id bigint, event_ts timestamp, val double, z double",
    "event_ts",
    (BY_DAY, BY_BATCH),
    bulk=True,
)


def start_deduplicator(messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Start a stream that deduplicates readings, no matter how late a duplicate arrives.

    Duplicates share an event time, so the clean readings table also serves as the deduplication state: each batch is
    checked only against the time ranges it overlaps.
    """
    table = runner.store.table(CLEAN_READINGS)
    dedup_keys = table.schema.names

    def append_new_readings(readings: DataFrame, batch_label: str) -> None:
        deduped = readings.select(*dedup_keys).distinct()
        existing = table.read_near(readings, except_batch=batch_label)
        table.append_batch(
            deduped if existing is None else deduped.join(existing, dedup_keys, "anti"),
            batch_label,
        )

    return runner.start_on_topic("deduplicator", messages, append_new_readings)


def start_scorer(
    messages: DataFrame, baselines: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Start a stream that scores each reading against its sensor's ``median_val`` and ``mad`` in ``baselines``.

    A snapshot of the baselines is saved with the checkpoint on the first start and reused after a restart.
    """
    stream_name = "scorer"
    snapshot_df = get_or_compute_changes(
        runner.state_folder(stream_name) / "baselines", "start", lambda: baselines
    )
    baseline_lookup = LookupTable(
        snapshot_df.select("id", "median_val", "mad"), ["id"], is_stored=True
    )
    table = runner.store.table(SCORED_READINGS)

    def score_batch(readings: DataFrame, batch_label: str) -> None:
        table.append_batch(
            baseline_lookup.join_to(readings, "left").withColumn("z", robust_score()),
            batch_label,
        )

    return runner.start_on_topic(stream_name, messages, score_batch)
