import pytest
from pyspark.sql import functions as F

from kilnwatch.llm.support.linking import _build_tiles


@pytest.mark.parametrize("outsiders", [1, 250])
def test_splits_large_group_into_bounded_tiles_covering_all_pairs(spark, outsiders):
    group_size, block_docs = 4_000, 100
    members = spark.range(group_size).select(
        F.lit(0).alias("group"),
        F.col("id").alias("node"),
        F.least("id", F.lit(outsiders)).alias("root"),
        F.lit(1 / block_docs).alias("weight"),
        F.lit(group_size // block_docs).cast("bigint").alias("blocks"),
    )
    tiles = _build_tiles(members)
    assert (
        tiles.groupBy("tile").count().agg(F.max("count")).first()[0] <= 2.5 * block_docs
    )
    probes = tiles.where("side = 0").select("tile", F.col("node").alias("probe"))
    pairs = probes.join(tiles.where("side = 1"), "tile").select("probe", "node")
    assert pairs.count() == pairs.distinct().count() == outsiders * group_size
