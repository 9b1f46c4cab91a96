"""Joins between a large, possibly skewed table and a lookup table with few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kilnwatch.session import get_block_rows, get_max_broadcast_rows, get_max_group_rows
from kilnwatch.sources.workspace import materialize

_SAMPLES_PER_FULL_GROUP = 200


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the per-task row limit, with their ``estimated_rows``.

    Counts are estimated from a small sample, so very little data is shuffled. The estimate only selects the
    execution strategy: a key near the limit may be classified either way without affecting the result.
    """
    sampled_keys, estimated_rows = _sample_keys(df, keys)
    return (
        sampled_keys.groupBy(*keys)
        .agg(estimated_rows)
        .where(F.col("estimated_rows") > get_max_group_rows(df.sparkSession))
    )


def estimate_key_skew(
    df: DataFrame, keys: Sequence[str], max_keys: int
) -> tuple[int, list[Row]]:
    """Return the estimated row count, and ``key_hash`` and ``estimated_rows`` for up to ``max_keys`` skewed keys."""
    sampled_keys, estimated_rows = _sample_keys(df, keys)
    rollup_key = F.explode(F.array(F.xxhash64(*keys), F.lit(None))).alias("key_hash")
    key_counts = sampled_keys.select(rollup_key).groupBy("key_hash").agg(estimated_rows)
    total_and_skewed = key_counts.where(
        F.isnull("key_hash")
        | (F.col("estimated_rows") > get_max_group_rows(df.sparkSession))
    )
    estimates = total_and_skewed.orderBy(F.asc_nulls_first("key_hash")).take(
        max_keys + 1
    )
    return (estimates[0].estimated_rows if estimates else 0), estimates[1:]


def _sample_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return a small sample of the key columns and an aggregate that scales sample counts to estimated rows."""
    sample_fraction = min(
        1.0, _SAMPLES_PER_FULL_GROUP / get_max_group_rows(df.sparkSession)
    )
    return df.select(*keys).sample(fraction=sample_fraction, seed=0), F.ceil(
        F.count("*") / sample_fraction
    ).alias("estimated_rows")


class LookupTable:
    """A narrow table with few rows per key, materialized and counted once for reuse across joins.

    It is broadcast if it is within ``spark.kilnwatch.maxBroadcastRows``, which avoids shuffling the other side.
    Otherwise both sides are shuffled, and skewed keys are salted to spread them over several tasks.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], is_stored: bool = False
    ) -> None:
        self.keys = list(keys)
        self.table = table if is_stored else materialize(table)
        self.size = self.table.count()

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` with the lookup table; ``how`` is inner, left, semi or anti."""
        max_broadcast_rows = get_max_broadcast_rows(df.sparkSession)
        if self.size <= max_broadcast_rows:
            return df.join(F.broadcast(self.table), self.keys, how)
        return self._salted_join(df, how, max_broadcast_rows)

    def _salted_join(self, df: DataFrame, how: str, max_salted_keys: int) -> DataFrame:
        salt_count = F.ceil(F.col("estimated_rows") / get_block_rows(df.sparkSession))
        skewed_keys = materialize(
            find_skewed_keys(df, self.keys)
            .orderBy(F.desc("estimated_rows"))
            .limit(max_salted_keys)
            .select(*self.keys, salt_count.alias("_shares"))
        )

        def add_salt_count(side: DataFrame) -> DataFrame:
            return side.join(F.broadcast(skewed_keys), self.keys, "left").fillna(
                {"_shares": 1}
            )

        # Salt by input partition id because, unlike a random number, it is stable across task retries.
        # Rows with a null join key never match, so they can take any salt.
        partition_id = F.spark_partition_id().cast("bigint")
        has_null_key = F.array_contains(
            F.array(*[F.isnull(key) for key in self.keys]), True
        )
        left = add_salt_count(df).withColumn(
            "_salt",
            F.when(has_null_key, partition_id).otherwise(
                partition_id % F.col("_shares")
            ),
        )
        right = add_salt_count(self.table).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
        )
        return (
            left.drop("_shares")
            .join(right.drop("_shares"), [*self.keys, "_salt"], how)
            .drop("_salt")
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``lookup_df`` through a single-use :class:`LookupTable`."""
    return LookupTable(lookup_df, keys).join_to(df, how)


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times to expand rows joined as counts, splitting large counts across tasks."""
    block_size = get_block_rows(df.sparkSession)
    blocks = df.withColumn(
        "_done", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(block_size)))
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(num_copies - F.col("_done"), F.lit(block_size))
    )
    return (
        blocks.repartition(*blocks.columns)
        .withColumn("_done", F.explode(copy_indices))
        .drop("_done")
    )
