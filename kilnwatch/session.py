"""Recommended Spark session configuration and the size thresholds used for query planning.

No operator depends on these settings for correctness: days and windows are computed in UTC regardless of the
session time zone, and every expression works with ANSI mode on or off.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.kilnwatch.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.kilnwatch.maxBroadcastRows"
TASK_ROWS = "spark.kilnwatch.taskRows"
GROUPS_ARE_SMALL = "spark.kilnwatch.groupsAreSmall"

_BLOCK_ROWS = 125_000

THROUGHPUT_SETTINGS = {
    # Spark's default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Telemetry arrives roughly in time order, so each task writes to few partitions and can skip sorting by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Rows are only cached for seconds, and compressing them would take as long as decoding them.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Otherwise small cached aggregates would keep all shuffle partitions and write one tiny file per partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Readings compress to a few bytes each in a shuffle, so the default 1 MB minimum would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
"""Defaults that streams apply to their micro-batches unless the session overrides them."""

RECOMMENDED_SETTINGS = {
    **THROUGHPUT_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A micro-batch generates more classes than the default cache size of 100, so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("kilnwatch").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each entry in ``settings`` that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is considered skewed and split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "1000000"))


def groups_are_small(spark: SparkSession) -> bool:
    """Return whether skew detection can be skipped, for example in a small micro-batch."""
    return spark.conf.get(GROUPS_ARE_SMALL, "false") == "true"


def get_block_rows(spark: SparkSession) -> int:
    """Return the rows per block for splitting a skewed group. Blocks are small so they balance evenly across tasks."""
    return min(get_max_group_rows(spark), _BLOCK_ROWS)


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a task count for ``row_count`` rows in full waves, or None to let Spark choose if one wave is enough.

    Spark sizes tasks by shuffle bytes, but a reading takes ten times as much memory in a sort as in a shuffle.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(row_count / int(spark.conf.get(TASK_ROWS, "500000")) / cores)
    return waves * cores if waves > 1 else None


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row count above which a lookup table is shuffled instead of broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "1000000"))
