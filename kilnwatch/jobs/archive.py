"""Jobs that move data between the raw topic and the typed readings archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.operators import downsample
from kilnwatch.operators import messages as wire
from kilnwatch.operators.band import ARRIVAL_ORDER
from kilnwatch.schemas import ARCHIVE, REJECTS, ROLLUPS
from kilnwatch.sources.background import in_background
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.table import Table
from kilnwatch.sources.topic import Topic
from kilnwatch.sources.workspace import materialize


def archive_messages(messages: DataFrame, store: TableStore, run_label: str) -> Table:
    """Decode a batch of messages into the archive, partitioned by event date, and quarantine invalid ones.

    Late readings mean several batches can write to the same date. Rows are therefore stored under ``run_label``, and a
    rerun with that label overwrites only its own rows. Rejects are found in a second, lightweight scan because the
    batch may be far too large to cache.
    """
    archive = store.table(ARCHIVE)
    with in_background(
        store.spark, lambda: quarantine_messages(messages, store, run_label)
    ):
        archive.append_batch(
            wire.select_accepted_readings(wire.decode(wire.spread(messages))), run_label
        )
    return archive


def quarantine_messages(
    messages: DataFrame, store: TableStore, run_label: str
) -> Table:
    """Validate a batch without archiving it, storing each invalid message with its rejection reason and raw bytes."""
    quarantine = store.table(REJECTS)
    quarantine.append_batch(wire.find_rejects(messages), run_label)
    return quarantine


def to_sequenced_readings(archived: DataFrame) -> DataFrame:
    """Convert archive rows to readings whose ``seq`` increases in broker arrival order."""
    ordered = archived.orderBy(*ARRIVAL_ORDER)
    return materialize(
        ordered.select(
            F.monotonically_increasing_id().alias("seq"), "id", "event_ts", "val"
        )
    )


def replay_readings(readings: DataFrame, topic: Topic) -> DataFrame:
    """Publish archived readings to a topic and return the encoded messages."""
    encoded = wire.encode(readings)
    topic.publish(encoded)
    return encoded


def roll_up(readings: DataFrame, store: TableStore) -> Table:
    """Rebuild the rollup table of per-second, per-minute and hourly means."""
    rollups = store.table(ROLLUPS)
    rollups.write(downsample.rollups(readings), "overwrite")
    return rollups
