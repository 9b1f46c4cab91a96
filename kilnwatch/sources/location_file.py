"""Readers for sensor location CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnwatch.operators.groups import split_groups_by_size
from kilnwatch.schemas import LOCATION_SCHEMA


def read_location_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``id``, ``lat`` and ``lon`` columns of a CSV file by header name, ignoring any other columns.

    No records are dropped; non-numeric values become null.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=True)
    schema = StructType.fromDDL(LOCATION_SCHEMA)
    return raw_df.select(
        *[
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def read_location_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, or of a directory's files in name order, with a 1-based ``line_no``."""
    lines_df = spark.read.text(path).select(
        F.lit(0).alias("delivery"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("csv_line"),
    )
    ordered_lines = split_groups_by_size(lines_df, ["delivery"]).ordered_by(
        "file_path", "file_block_start", "serial"
    )
    return ordered_lines.rows().select((F.col("pos") + 1).alias("line_no"), "csv_line")
