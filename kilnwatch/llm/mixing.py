"""Temperature-based source mixing: each source is weighted by its share of tokens raised to an exponent.

An exponent of 1 preserves the corpus distribution, and 0 weights all sources equally. The exponent is found by
bisection. Each source then fills its quota of the token budget from blocks of documents, using one seeded permutation
per epoch. A source with n documents has about sqrt(n) blocks, which keeps both block count and block size small.
Planning uses only token counts; the texts themselves are only filtered and repeated.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnwatch.llm.support.words import WORD_PATTERN
from kilnwatch.operators.joins import LookupTable, join_lookup
from kilnwatch.sources.workspace import materialize

_BISECTIONS = 50


@dataclass(frozen=True)
class MixtureTarget:
    """Constraints for a source mixture. ``max_epochs`` takes precedence over ``entropy`` if they conflict.

    ``budget`` is the total token count and defaults to the corpus size. ``entropy`` is the minimum entropy of the
    source weights in bits and defaults to the midpoint between the corpus and uniform entropies. ``max_epochs`` caps
    how many times any source is repeated.
    """

    budget: int | None = None
    entropy: float | None = None
    max_epochs: float = 4.0


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes: ``sources[i]`` is the number of sources with ``tokens[i]`` tokens.

    A corpus of T tokens has at most sqrt(2T) distinct source sizes, regardless of the number of sources.
    """

    tokens: np.ndarray
    sources: np.ndarray

    def norm(self, exponent: float) -> float:
        return float(self.sources @ self.tokens**exponent)

    def entropy(self, exponent: float) -> float:
        weights = self.tokens**exponent / self.norm(exponent)
        return float(-self.sources @ (weights * np.log2(weights)))

    def budget(self, target: MixtureTarget) -> float:
        return self.norm(1) if target.budget is None else target.budget

    def exponent_for(self, target: MixtureTarget) -> float:
        """Return the exponent closest to 1 that satisfies ``target``."""

        def exceeds_max_epochs(exponent: float) -> bool:
            min_tokens = self.tokens.min()
            return self.budget(
                target
            ) * min_tokens**exponent > target.max_epochs * min_tokens * self.norm(
                exponent
            )

        if exceeds_max_epochs(1):
            raise ValueError(
                f"The budget is more than {target.max_epochs} times the corpus."
            )
        default_entropy = (self.entropy(1) + math.log2(self.sources.sum())) / 2
        min_entropy = default_entropy if target.entropy is None else target.entropy
        return max(
            _bisect_boundary(lambda exponent: self.entropy(exponent) >= min_entropy),
            _bisect_boundary(exceeds_max_epochs),
        )


def mix_sources(
    docs: DataFrame,
    target: MixtureTarget = MixtureTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a source mixture, returning one row per document occurrence with ``epoch`` and ``position`` columns.

    Epochs start at 0. Sorting by ``position`` (0 to 1) interleaves the sources' blocks according to their weights.
    ``tokens`` gives each document's token count and defaults to its word count. Each source is within half a document
    of its quota. A null ``source`` is treated as a separate source, and documents with no tokens are dropped. Rows with
    the same ``doc_id`` and text, including nulls, are sampled together as one document with their combined token count.
    """
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    )
    hash_cols = [
        F.xxhash64("source").alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ]
    doc_sizes = materialize(
        docs.select(*hash_cols, token_count.cast("bigint").alias("tokens"))
    ).where(F.col("tokens") > 0)
    source_aggs = [
        F.sum("tokens").alias("total"),
        F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
    ]
    source_stats = LookupTable(
        doc_sizes.groupBy("source").agg(*source_aggs), ["source"]
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        return source_stats.join_to(df).withColumn("block", F.pmod("draw", "blocks"))

    block_plan = _plan_epoch_blocks(
        assign_blocks(doc_sizes), _token_quota(source_stats.table, target), seed
    )
    has_tokens = (
        F.col("text").rlike(WORD_PATTERN)
        if tokens is None
        else tokens.cast("bigint") > 0
    )
    keyed_docs = (
        docs.where(has_tokens)
        .drop("epoch", "position")
        .select(F.struct("*").alias("row"), *hash_cols)
    )
    sampled_docs = join_lookup(
        assign_blocks(keyed_docs), block_plan, ["source", "block"]
    ).where(F.col("draw") <= F.col("last_draw"))
    return sampled_docs.select("row.*", "epoch", "position")


def _bisect_boundary(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] to find the point where ``predicate`` changes from true to false."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        low, high = (mid, high) if predicate(mid) else (low, mid)
    return high


def _token_quota(source_stats: DataFrame, target: MixtureTarget) -> Column:
    """Return an expression for each source's token quota, based on its ``total`` token count."""
    histogram = source_stats.groupBy("total").count().orderBy("total").toArrow()
    if not histogram.num_rows:
        return F.lit(0)
    sizes = SourceSizes(
        histogram["total"].to_numpy().astype(float), histogram["count"].to_numpy()
    )
    exponent = sizes.exponent_for(target)
    return F.round(
        F.pow("total", exponent) * (sizes.budget(target) / sizes.norm(exponent))
    ).cast("bigint")


def _plan_epoch_blocks(doc_sizes: DataFrame, quota: Column, seed: int) -> DataFrame:
    """Select the blocks for each epoch, with ``last_draw`` as the inclusive hash cutoff for the source's quota."""
    blocks = (
        doc_sizes.groupBy("source", "block", "total")
        .agg(F.sum("tokens").alias("size"))
        .withColumn("quota", quota)
    )
    epochs = F.explode(
        F.sequence(F.lit(0), F.expr("(quota - 1) div total").cast("int"))
    )
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "source", "epoch", "block")
    )
    token_offset = (
        F.col("epoch") * F.col("total")
        + F.sum("size").over(epoch_window)
        - F.col("size")
    )
    block_plan = materialize(
        blocks.where(F.col("quota") > 0)
        .withColumn("epoch", epochs)
        .withColumns(
            {
                "room": F.col("quota") - token_offset,
                "position": token_offset / F.col("quota"),
            }
        )
        .where(F.col("room") > 0)
        .select("source", "block", "epoch", "position", "size", "room")
    )
    plan_cols = ["source", "block", "epoch", "position"]
    fits_quota = F.col("size") <= F.col("room")
    doc_midpoint = (
        F.sum("tokens").over(Window.partitionBy("source").orderBy("draw"))
        - F.col("tokens") / 2
    )
    partial_blocks = (
        join_lookup(doc_sizes, block_plan.where(~fits_quota), ["source", "block"])
        .groupBy(*plan_cols, "room", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("middle", doc_midpoint)
        .where(F.col("middle") <= F.col("room"))
        .groupBy(*plan_cols)
        .agg(F.max("draw").alias("last_draw"))
    )
    return (
        block_plan.where(fits_quota)
        .select(*plan_cols, F.lit(2**63 - 1).alias("last_draw"))
        .unionByName(partial_blocks)
    )
