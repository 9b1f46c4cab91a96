"""Skew-aware window functions that stay parallel when one group holds much of the table.

A Spark window sends each group to a single task. That is the cheapest plan for typical sensors, but does not scale
to an id shared by thousands of devices. :func:`split_groups_by_size` therefore splits the rows into two branches:

* ``small`` groups fit in one task. They use plain window functions, which all share one shuffle. Its partition
  count grows with the table to keep per-task memory bounded.
* ``large`` groups are numbered by a distributed sort and split into blocks of consecutive rows. Windows run per
  block, and only block aggregates or a few boundary rows are exchanged between blocks.

Both branches produce the same results. If there are no large groups, that branch is omitted from the plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kilnwatch.operators.joins import (
    LookupTable,
    estimate_key_skew,
    join_lookup,
    find_skewed_keys,
)
from kilnwatch.session import (
    get_block_rows,
    groups_are_small,
    get_max_group_rows,
    estimate_task_count,
)
from kilnwatch.sources.workspace import materialize

BLOCK_COLUMN = "_block"
_MAX_SORT_TASKS = 100_000
_MAX_FILTER_GROUPS = 200

Transform = Callable[[DataFrame], DataFrame]


def split_groups_by_size(df: DataFrame, keys: Sequence[str]) -> Groups:
    """Split ``df`` into small and large groups by ``keys``, which must not be null.

    Runs one lightweight job to detect the large groups. If there are few, they are selected by a filter on the key
    hash; a hash collision only routes a small group through the large branch. Otherwise they are selected by a join.
    """
    keys = list(keys)
    if groups_are_small(df.sparkSession):
        return Groups(keys, df, None, 0)
    total_rows, skewed_groups = estimate_key_skew(df, keys, _MAX_FILTER_GROUPS + 1)
    if not skewed_groups:
        small, large, large_rows = df, None, 0
    elif len(skewed_groups) <= _MAX_FILTER_GROUPS:
        is_large = F.xxhash64(*keys).isin([group.key_hash for group in skewed_groups])
        small = df.where(~is_large)
        large = df.where(is_large)
        large_rows = sum(group.estimated_rows for group in skewed_groups)
    else:
        skewed_keys = LookupTable(find_skewed_keys(df, keys), keys)
        small = skewed_keys.join_to(df, "anti")
        large = skewed_keys.join_to(df, "semi")
        large_rows = skewed_keys.table.agg(F.sum("estimated_rows")).first()[0]
    num_tasks = estimate_task_count(df.sparkSession, total_rows - large_rows)
    return Groups(
        keys,
        small.repartition(num_tasks, *keys) if num_tasks else small,
        large,
        large_rows,
        tasks=num_tasks,
    )


@dataclass(frozen=True)
class Groups:
    """Grouped rows split into ``small`` and ``large`` branches; ``large_rows`` estimates the latter's row count.

    If ``small`` is too big for one task per core, it is already hash-partitioned by key into ``tasks`` partitions.
    """

    keys: list[str]
    small: DataFrame
    large: DataFrame | None
    large_rows: int
    tasks: int | None = field(default=None, kw_only=True)

    def rows(self) -> DataFrame:
        """Return the union of both branches."""
        return self.small if self.large is None else self.small.unionByName(self.large)

    def map(
        self, transform: Transform, large_transform: Transform | None = None
    ) -> Self:
        """Apply ``transform`` to both branches, or use ``large_transform`` for the large branch if given."""
        large = (
            None if self.large is None else (large_transform or transform)(self.large)
        )
        return replace(self, small=transform(self.small), large=large)

    def with_columns(self, **columns: Column) -> Self:
        return self.map(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> Self:
        return self.map(lambda df: df.where(condition))

    def aggregate(self, *subgroup_keys: str, **aggregates: Column) -> Groups:
        """Aggregate to one row per group, or per distinct value of ``subgroup_keys`` within each group."""
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        aggregated = self.map(
            lambda df: df.groupBy(*self.keys, *subgroup_keys).agg(*agg_exprs)
        )
        return Groups(
            self.keys,
            aggregated.small,
            aggregated.large,
            self.large_rows,
            tasks=self.tasks,
        )

    def with_totals(self, *subgroup_keys: str, **aggregates: Column) -> Self:
        """Add the aggregates of each row's group, or of its subgroup if ``subgroup_keys`` are given.

        Each must be a single aggregate function, as ``Column.over`` requires. A large group may have nearly as many
        subgroups as rows, so its subgroups are split by size again as independent groups.
        """
        keys = [*self.keys, *subgroup_keys]

        def aggregate_with_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*keys) if subgroup_keys else self._whole_group()
            return df.withColumns(
                {name: aggregate.over(window) for name, aggregate in aggregates.items()}
            )

        def aggregate_and_join(df: DataFrame) -> DataFrame:
            return join_lookup(df, self.aggregate(**aggregates).large, keys)

        def aggregate_subgroups(df: DataFrame) -> DataFrame:
            return split_groups_by_size(df, keys).with_totals(**aggregates).rows()

        return self.map(
            aggregate_with_window,
            aggregate_subgroups if subgroup_keys else aggregate_and_join,
        )

    def with_median(
        self, name: str, column: str, frequency_column: str | None = None
    ) -> Self:
        """Add the exact per-group median of ``column`` to every row, optionally weighted by ``frequency_column``."""
        weight = F.col(frequency_column) if frequency_column else F.lit(1)

        def add_median_with_window(df: DataFrame) -> DataFrame:
            return df.withColumn(
                name, F.percentile(column, 0.5, weight).over(self._whole_group())
            )

        def add_median_from_histogram(df: DataFrame) -> DataFrame:
            histogram = df.groupBy(*self.keys, F.col(column).alias("_value")).agg(
                F.sum(weight).alias("_count")
            )
            value = F.col("_value")
            cumulative_count = F.col("_up_to")
            half_total = F.col("_total") / 2
            medians = (
                split_groups_by_size(materialize(histogram), self.keys)
                .ordered_by("_value")
                .with_totals(_total=F.sum("_count"))
                .with_running_sum("_up_to", F.col("_count"))
                .where(
                    (cumulative_count >= half_total)
                    & (cumulative_count - F.col("_count") <= half_total)
                )
                .aggregate(**{name: F.min(value) / 2 + F.max(value) / 2})
            )
            return join_lookup(df, medians.rows(), self.keys)

        return self.map(add_median_with_window, add_median_from_histogram)

    def ordered_by(self, *order: str) -> OrderedGroups:
        """Number each group's rows in ascending ``order``. Tied rows must be interchangeable."""

        def number_with_window(df: DataFrame) -> DataFrame:
            ordered_window = Window.partitionBy(*self.keys).orderBy(*order)
            unbounded_window = ordered_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return df.withColumns(
                {
                    "pos": F.row_number().over(ordered_window).cast("bigint") - 1,
                    "n": F.count("*").over(unbounded_window),
                }
            )

        numbered = self.map(
            number_with_window, lambda df: self.number_by_sorting(df, order)
        )
        return OrderedGroups(
            self.keys,
            numbered.small,
            numbered.large,
            self.large_rows,
            list(order),
            tasks=self.tasks,
        )

    def number_by_sorting(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add ``pos`` and ``n`` to rows of large groups, using a range-partitioned sort across many tasks."""
        spark = df.sparkSession
        num_tasks = math.ceil(self.large_rows / get_max_group_rows(spark))
        num_tasks = min(
            max(num_tasks, spark.sparkContext.defaultParallelism), _MAX_SORT_TASKS
        )
        # Use the input partition id as the last range key, so that long runs of tied rows are also split.
        sorted_df = materialize(
            df.drop("pos", "n")
            .withColumn("_piece", F.spark_partition_id())
            .repartitionByRange(num_tasks, *self.keys, *order, "_piece")
            .sortWithinPartitions(*self.keys, *order)
            .withColumns(
                {
                    "_piece": F.spark_partition_id(),
                    "_serial": F.monotonically_increasing_id(),
                }
            )
        )
        group_window = Window.partitionBy(*self.keys)
        preceding_rows = F.sum("_size").over(group_window.orderBy("_piece")) - F.col(
            "_size"
        )
        partition_offsets = (
            sorted_df.groupBy(*self.keys, "_piece")
            .agg(F.count("*").alias("_size"), F.min("_serial").alias("_first"))
            .withColumns(
                {
                    "_shift": preceding_rows - F.col("_first"),
                    "n": F.sum("_size").over(group_window),
                }
            )
            .drop("_size", "_first")
        )
        return (
            join_lookup(sorted_df, partition_offsets, [*self.keys, "_piece"])
            .withColumn("pos", F.col("_serial") + F.col("_shift"))
            .drop("_piece", "_serial", "_shift")
        )

    def _whole_group(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)


@dataclass(frozen=True)
class OrderedGroups(Groups):
    """Groups whose rows have a zero-based position ``pos`` and the group size ``n``."""

    order: list[str]

    def with_neighbours(self, column: str, **offsets: int) -> Self:
        """Add lag (negative offset) or lead (positive offset) values of ``column``; null outside the group."""

        def add_shifted_columns(
            df: DataFrame, keys: list[str], order: list[str]
        ) -> DataFrame:
            window = Window.partitionBy(*keys).orderBy(*order)
            return df.withColumns(
                {
                    name: F.lag(column, -offset).over(window)
                    for name, offset in offsets.items()
                }
            )

        return self.map_locally(
            add_shifted_columns,
            before=max(0, -min(offsets.values())),
            after=max(0, *offsets.values()),
        )

    def map_locally(
        self,
        transform: Callable[[DataFrame, list[str], list[str]], DataFrame],
        before: int,
        after: int,
    ) -> Self:
        """Apply ``transform(df, keys, order)``, which may read ``before`` preceding and ``after`` following rows.

        Blocks of a large group overlap by that many rows; the duplicated rows are dropped afterwards.
        """

        def transform_overlapping_blocks(df: DataFrame) -> DataFrame:
            block_size = max(get_block_rows(df.sparkSession), before, after)
            blocks = F.sequence(
                block_index(block_size, -after), block_index(block_size, before)
            )
            transformed = transform(
                df.withColumn(BLOCK_COLUMN, F.explode(blocks)),
                [*self.keys, BLOCK_COLUMN],
                ["pos"],
            )
            return transformed.where(
                F.col(BLOCK_COLUMN) == block_index(block_size)
            ).drop(BLOCK_COLUMN)

        return self.map(
            lambda df: transform(df, self.keys, self.order),
            transform_overlapping_blocks,
        )

    def with_running_sum(self, name: str, value: Column) -> Self:
        """Add the per-group running sum of ``value``, which must not be null."""
        return self._with_running(
            name,
            value,
            F.sum,
            lambda carry, block_sum: F.coalesce(carry + block_sum, block_sum),
        )

    def with_running_max(self, name: str, value: Column) -> Self:
        """Add the per-group running maximum of ``value``."""
        return self._with_running(name, value, F.max, F.greatest)

    def _whole_group(self) -> WindowSpec:
        """Return an unbounded window, ordered so Spark computes totals in the same pass as row numbers and lags."""
        ordered_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def _with_running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        def build_running_aggregate(*keys: str) -> Column:
            return aggregate(value).over(
                Window.partitionBy(*keys)
                .orderBy("pos")
                .rowsBetween(Window.unboundedPreceding, 0)
            )

        def accumulate_by_block(df: DataFrame) -> DataFrame:
            keys = [*self.keys, BLOCK_COLUMN]
            df = df.withColumn(
                BLOCK_COLUMN, block_index(get_block_rows(df.sparkSession))
            )
            preceding_blocks = (
                Window.partitionBy(*self.keys)
                .orderBy(BLOCK_COLUMN)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            prefix_aggregates = (
                df.groupBy(*keys)
                .agg(aggregate(value).alias("_own"))
                .select(
                    *keys, aggregate("_own").over(preceding_blocks).alias("_carried")
                )
            )
            running_value = combine(F.col("_carried"), build_running_aggregate(*keys))
            return (
                join_lookup(df, prefix_aggregates, keys)
                .withColumn(name, running_value)
                .drop(BLOCK_COLUMN, "_carried")
            )

        return self.map(
            lambda df: df.withColumn(name, build_running_aggregate(*self.keys)),
            accumulate_by_block,
        )


def block_index(block_size: int, offset: int = 0) -> Column:
    """Return the index of the block of ``block_size`` rows that contains position ``pos + offset``."""
    return F.floor((F.col("pos") + offset) / block_size)
