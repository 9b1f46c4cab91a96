"""Intermediate tables stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kilnwatch.sources.files import ManagedDirectory

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCOPE_DIR_KEY = "kilnwatch.scopeFolder"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be left unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kilnwatch-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the shared root, deleted when the :func:`scratch_scope` or the application exits."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_DIR_KEY)
    scratch_dir = _create_managed_dir(spark, scope_dir or shared_root(spark), purpose)
    if not scope_dir:
        scratch_dir.discard_at_exit()
    return str(scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block, so streams do not accumulate them."""
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_DIR_KEY)
    scope_dir = _create_managed_dir(spark, shared_root(spark), "scope")
    sc.setLocalProperty(_SCOPE_DIR_KEY, str(scope_dir))
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_DIR_KEY, outer_scope_dir)
        scope_dir.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back, computing it once and truncating its lineage."""
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "rows")
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context for reuse across multiple writes. Lost cache blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _create_managed_dir(
    spark: SparkSession, parent: str, purpose: str
) -> ManagedDirectory:
    return ManagedDirectory(spark, f"{parent}/kilnwatch-{purpose}-{uuid.uuid4().hex}")
