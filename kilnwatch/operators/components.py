"""Connected components of a graph, using small-star operations (Kiveris et al., 2014) and pointer jumping.

The edge count never grows. Each iteration at least halves path lengths and groups the edges only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnwatch.operators.joins import LookupTable
from kilnwatch.session import get_max_broadcast_rows
from kilnwatch.sources.workspace import materialize

_BROADCAST_JUMPS = 3


def connected_components(edges: DataFrame, max_files: int | None = None) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has endpoint columns ``a`` and ``b``. Each iteration materializes the edges, in at most ``max_files``
    files if specified.
    """
    is_min_neighbour = F.col("root") == F.col("least")
    while True:
        oriented = materialize(
            _orient_edges(edges).coalesce(max_files)
            if max_files
            else _orient_edges(edges)
        )
        pointers = oriented.where(is_min_neighbour).select(
            F.col("node").alias("b"), F.col("least").alias("parent")
        )
        parents = LookupTable(pointers, ["b"], is_stored=True)

        # Small-star step: connect each node and its smaller neighbours to its minimum neighbour.
        source_node = F.when(is_min_neighbour, F.col("node")).otherwise(F.col("root"))
        edges = oriented.select(source_node.alias("a"), F.col("least").alias("b"))
        if (
            oriented.count() == parents.size
            and not parents.join_to(edges, "semi").count()
        ):
            return oriented.drop("least")
        for _ in range(
            _BROADCAST_JUMPS
            if parents.size <= get_max_broadcast_rows(edges.sparkSession)
            else 1
        ):
            edges = parents.join_to(edges, "left").select(
                "a", F.coalesce("parent", "b").alias("b")
            )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger endpoint (``node``) to its smaller endpoint (``root``).

    Duplicates and self-loops are dropped. ``least`` holds the minimum ``root`` of each node.
    """
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    oriented = non_loop_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    return (
        oriented.repartition("node")
        .distinct()
        .withColumn("least", F.min("root").over(Window.partitionBy("node")))
    )
