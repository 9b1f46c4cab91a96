"""Connected components of matching nodes within groups, computed without materializing all pairs.

A small group is processed by one task. An oversized group is split into blocks that each fit in a task. The first
pass compares nodes within each block, together with a few probe nodes replicated to every block of their group. This
connects a large cluster of similar nodes in linear time. The second pass compares the nodes outside the group's
largest component with the whole group, one tile per task, so no edge between two components is missed. A task skips
pairs that are already known to be connected and emits only a spanning forest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.llm.support.steps import checkpoint, map_batches
from kilnwatch.llm.support.words import run_start_mask
from kilnwatch.operators.components import connected_components
from kilnwatch.operators.joins import LookupTable, join_lookup

_NUM_PROBES = 16

Matcher = Callable[[int, np.ndarray], np.ndarray]
"""Takes a row index and candidate row indices within a tile, and returns the candidates that match the row."""

MatcherFactory = Callable[[pa.RecordBatch], Matcher]
"""Builds a matcher from the rows of a tile."""


def link_within_groups(
    members: DataFrame, contents: DataFrame, test: MatcherFactory, max_files: int
) -> DataFrame:
    """Return each ``node`` that is connected to a smaller one, with the smallest node of its component as ``root``.

    ``members`` is a materialized table of ``group``, ``node`` and ``weight``, the fraction of a block the node uses.
    ``contents`` has ``node`` and the columns that ``test`` reads. Scratch tables have at most ``max_files`` files.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_contents = tiles.select("tile", "side", "node", "root", "probes_too").join(
            contents, "node"
        )
        ordered = with_contents.repartition("tile").sortWithinPartitions(
            "tile", "side", "node"
        )
        return map_batches(ordered, partial(_find_links, test), "a bigint, b bigint")

    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(F.sum("weight")).alias("blocks")
    )
    large_groups = LookupTable(
        group_sizes.where(F.col("blocks") > 1).coalesce(max_files), ["group"]
    )
    blocks = _assign_blocks(
        large_groups.join_to(members, "left").fillna(1, ["size", "blocks"])
    )
    roots = connected_components(find_edges(blocks), max_files)
    if not large_groups.size:
        return roots
    labelled = LookupTable(roots, ["node"], is_stored=True).join_to(
        large_groups.join_to(members), "left"
    )
    tiles = _build_tiles(
        checkpoint(
            labelled.withColumn("root", F.coalesce("root", "node")).coalesce(max_files)
        )
    )
    # The first pass already compared each side 0 node with its own block.
    new_edges = checkpoint(
        find_edges(
            tiles.where((F.col("side") == 1) | (F.col("block") != _own("blocks")))
        )
    )
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(new_edges.union(roots), max_files)
    )


def _own(count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), count_column)


def _index_sequence(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def _assign_blocks(members: DataFrame) -> DataFrame:
    num_probes = F.least(F.lit(_NUM_PROBES), F.col("size") / F.col("blocks"))
    is_probe = F.pmod(F.xxhash64("group", "node"), "size") < num_probes
    block_ids = F.when(is_probe, _index_sequence("blocks")).otherwise(
        F.array(_own("blocks"))
    )
    assigned = members.withColumn("block", F.explode(block_ids)).withColumn(
        "probes_too", F.lit(False)
    )
    return assigned.withColumns(
        {"tile": F.xxhash64("group", "block"), "side": F.lit(0), "root": F.col("node")}
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Pair each strip of nodes outside a group's largest component (side 0) with each block of the group (side 1)."""
    components = members.groupBy("group", "root").agg(F.sum("weight").alias("weight"))
    group_stats = components.groupBy("group").agg(
        F.max(F.struct("weight", "root"))["root"].alias("largest"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("strips"),
    )
    with_stats = join_lookup(members, group_stats.where(F.col("strips") > 0), ["group"])
    with_stats = with_stats.withColumn("probes_too", F.col("root") != F.col("largest"))
    probe_side = with_stats.where("probes_too").withColumn(
        "block", F.explode(_index_sequence("blocks"))
    )
    candidate_side = with_stats.withColumn(
        "strip", F.explode(_index_sequence("strips"))
    )
    return (
        probe_side.withColumns({"strip": _own("strips"), "side": F.lit(0)})
        .unionByName(
            candidate_side.withColumns({"block": _own("blocks"), "side": F.lit(1)})
        )
        .withColumn("tile", F.xxhash64("group", "strip", "block"))
    )


def _find_links(
    test: MatcherFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in _rebatch_by_tile(batches):
        tiles, *columns = (
            np.array(batch[name])
            for name in ("tile", "side", "node", "probes_too", "root")
        )
        edges = set()
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(tiles)), len(tiles)]
        ):
            edges.update(
                _spanning_forest_edges(
                    *(column[start:stop].copy() for column in columns),
                    test(batch[start:stop]),
                )
            )
        yield {"a": [a for a, _ in edges], "b": [b for _, b in edges]}


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = np.flatnonzero(run_start_mask(combined["tile"].to_numpy()))[
            -1
        ]
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _spanning_forest_edges(
    sides: np.ndarray,
    nodes: np.ndarray,
    is_also_probe: np.ndarray,
    labels: np.ndarray,
    matcher: Matcher,
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges by comparing side 0 with side 1, or with itself if side 1 is empty.

    A pair whose candidate is also a probe occurs again with the sides swapped, so it is compared only when the probe
    is the smaller node.
    """
    num_probes = np.searchsorted(sides, 1)
    for row in range(min(num_probes, len(sides) - 1)):
        start = num_probes if num_probes < len(sides) else row + 1
        should_compare = ~is_also_probe[start:] | (nodes[start:] > nodes[row])
        candidates = start + np.flatnonzero(
            should_compare & (labels[start:] != labels[row])
        )
        for label in (
            set(labels[matcher(row, candidates)].tolist()) if len(candidates) else ()
        ):
            yield int(labels[row]), label
            labels[labels == label] = labels[row]
