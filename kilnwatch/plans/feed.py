"""Query plans for decoding, publishing and auditing the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilnwatch.jobs import archive
from kilnwatch.operators import gaps, health
from kilnwatch.sources.dataset import read_input
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.topic import ParquetTopic
from kilnwatch.sources.workspace import create_scratch_dir

_CAPTURE = "topic_messages"


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the captured topic messages into an archive of readings with millisecond event times."""
    return archive.archive_messages(
        read_input(spark, data_dir, _CAPTURE), TableStore.scratch(spark), _CAPTURE
    ).read()


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined message with the first validation check it failed."""
    quarantine = archive.quarantine_messages(
        read_input(spark, data_dir, _CAPTURE), TableStore.scratch(spark), _CAPTURE
    )
    return quarantine.read().drop("payload")


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived readings as messages that the streaming jobs can replay."""
    return archive.replay_readings(
        read_input(spark, data_dir, "readings"),
        ParquetTopic(create_scratch_dir(spark, "topic")),
    )


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message volume, invalid message count, active sensors and delivery latency per five-second window."""
    return health.compute_throughput(read_input(spark, data_dir, _CAPTURE))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the captured topic messages."""
    return gaps.find_missing_offsets(read_input(spark, data_dir, _CAPTURE))


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the count and lateness of out-of-order readings for each sensor."""
    return health.profile_out_of_order_readings(read_input(spark, data_dir, "readings"))


def fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the location list to find silent sensors, unlisted sensors and invalid readings."""
    return health.compute_sensor_coverage(
        read_input(spark, data_dir, "readings"), read_input(spark, data_dir, "nodes")
    )
