"""Gap detection in sequences that should be contiguous: per-sensor seconds and topic partition offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnwatch.functions.clock import DAY, WINDOW_SECONDS
from kilnwatch.operators.cleaning import average_per_second

_OFFSETS_PER_BLOCK = 2**17


def find_reporting_gaps(
    downsampled: DataFrame, min_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return gaps of at least ``min_seconds`` between consecutive stored values of each sensor."""
    seconds = average_per_second(downsampled).select(
        "id", F.unix_seconds("start_ts").alias("at")
    )
    return (
        _find_gaps(seconds, "id", DAY)
        .where(F.col("n_missing") >= min_seconds)
        .select(
            "id",
            F.timestamp_seconds(F.col("before.at") + 1).alias("gap_start"),
            F.timestamp_seconds("after.at").alias("gap_end"),
            F.col("n_missing").alias("missing_seconds"),
        )
    )


def fill_gaps(downsampled: DataFrame, max_seconds: int = 60) -> DataFrame:
    """Return each sensor's per-second values, filling gaps of up to ``max_seconds`` by linear interpolation."""
    observed = average_per_second(downsampled)
    seconds = observed.select(
        "id", F.unix_seconds("start_ts").alias("at"), "temperature"
    )
    temperature_delta = F.col("after.temperature") - F.col("before.temperature")
    interpolated = (
        _find_gaps(seconds, "id", DAY)
        .where(F.col("n_missing") <= max_seconds)
        .withColumn("step", F.explode(F.sequence(F.lit(1), "n_missing")))
        .select(
            "id",
            F.timestamp_seconds(F.col("before.at") + F.col("step")).alias("start_ts"),
            (
                F.col("before.temperature")
                + temperature_delta * F.col("step") / (F.col("n_missing") + 1)
            ).alias("temperature"),
            F.lit(True).alias("interpolated"),
        )
    )
    return observed.withColumn("interpolated", F.lit(False)).unionByName(interpolated)


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges per topic partition, with the broker timestamps before and after each."""
    offsets = messages.select(
        "topic_partition", F.col("topic_offset").alias("at"), "broker_ts"
    )
    return _find_gaps(offsets, "topic_partition", _OFFSETS_PER_BLOCK).select(
        "topic_partition",
        (F.col("before.at") + 1).alias("first_missing"),
        (F.col("after.at") - 1).alias("last_missing"),
        "n_missing",
        F.col("before.broker_ts").alias("before_ts"),
        F.col("after.broker_ts").alias("after_ts"),
    )


def _find_gaps(df: DataFrame, key: str, block_size: int) -> DataFrame:
    """Return the rows ``before`` and ``after`` each gap in the integer column ``at``, which must be unique per key.

    Uniqueness limits each block to ``block_size`` rows, regardless of key skew. Only the first and last row of
    each block are compared across blocks.
    """
    df = df.select(
        key,
        "at",
        F.struct(*[name for name in df.columns if name != key]).alias("before"),
    )
    block = F.floor(F.col("at") / block_size)
    block_window = Window.partitionBy(key, block).orderBy("at")
    with_neighbours = df.withColumns(
        {
            "after": F.lead("before").over(block_window),
            "previous": F.lag("at").over(block_window),
        }
    )
    is_boundary = F.isnull("after") | F.isnull("previous")
    boundary_window = Window.partitionBy(key, F.when(~is_boundary, block)).orderBy("at")
    return (
        with_neighbours.where(is_boundary | (_n_missing() > 0))
        .withColumn(
            "after", F.coalesce("after", F.lead("before").over(boundary_window))
        )
        .select(key, "before", "after", _n_missing().alias("n_missing"))
        .where(F.col("n_missing") > 0)
    )


def _n_missing() -> Column:
    return F.col("after.at") - F.col("before.at") - 1
