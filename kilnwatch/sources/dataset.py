"""Batch and streaming readers for the input tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kilnwatch import schemas

INPUT_SCHEMAS = {
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "readings": schemas.READING_SCHEMA,
    "downsampled_history": schemas.DOWNSAMPLED_SCHEMA,
    "window_history": schemas.WINDOW,
    "nodes": schemas.LOCATION_SCHEMA,
    "node_lines": schemas.LOCATION_LINE_SCHEMA,
    "inspections": schemas.INSPECTION_SCHEMA,
}

_BATCH_BYTES_PER_CORE = 128 * 2**20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the :data:`INPUT_SCHEMAS` tables as a batch DataFrame."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the :data:`INPUT_SCHEMAS` tables as a file stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet file or an append-only directory as a stream.

    A backlog is processed in micro-batches sized to the cluster, unless ``options`` sets a per-trigger limit.
    """
    options = dict(options or {})
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger",
            str(spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE),
        )
    # The file stream source only accepts a single file if it is given as a glob pattern.
    glob_pattern = re.sub(r"([^/]+)/*\Z", r"{\1}", path)
    return spark.readStream.schema(schema).options(**options).parquet(glob_pattern)
