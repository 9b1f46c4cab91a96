"""Helpers for running NumPy steps over the texts of a DataFrame in chunks of a few megabytes."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kilnwatch.session import apply_default_settings
from kilnwatch.sources.workspace import materialize

CHUNK_BYTES = 2 * 2**20
BATCH_BYTES = 16 * 2**20
CENSUS_RATE = 0.002

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Step = Callable[[pa.RecordBatch], dict]
"""Maps a chunk of input rows to its output columns, keyed by column name."""


def text_bytes(column: str = "text") -> Column:
    """Return a text column as valid UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).cast(
        "binary"
    )


def corpus_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def choose_partition_count(
    spark: SparkSession, size: float, max_partition_size: int
) -> int:
    """Return a partition count that keeps partitions within ``max_partition_size`` and uses every core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size / max_partition_size)
    )


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def with_computed_columns(
    rows: DataFrame,
    inputs: Mapping[str, Column],
    make_step: Callable[[], Step],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` to ``rows``, computed from ``inputs`` by a step created once per task.

    Only the input columns are sent from the JVM to Python.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_step(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = None
        for chunk in chunks(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes
        ):
            step = step or make_step()
            yield pa.RecordBatch.from_pydict(
                step(chunk), arrow_schema
            ).to_struct_array()
        del step
        _release_memory()

    # Mark the UDF as nondeterministic, or Spark would re-evaluate it for every filter on its result.
    step_udf = F.arrow_udf(apply_step, schema).asNondeterministic()
    temp_column = temp_column_name()
    input_struct = F.struct(*[column.alias(alias) for alias, column in inputs.items()])
    output_columns = {field: F.col(temp_column)[field] for field in schema.names}
    return (
        rows.withColumn(temp_column, step_udf(input_struct))
        .withColumns(output_columns)
        .drop(temp_column)
    )


def map_batches(
    rows: DataFrame,
    run: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``run`` to each partition's batches. It must yield dicts of columns that match ``output_ddl``."""
    _limit_arrow_batch_size(rows.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in run(batches)
        )
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty chunks of about ``chunk_bytes``."""
    for batch in batches:
        row_bytes = np.full(batch.num_rows, 8)
        for column in batch.columns:
            if pa.types.is_binary(column.type):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_bytes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(row_bytes) - row_bytes) // chunk_bytes
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a shared scratch table and immediately clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def frequent_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    min_count: float,
    max_keys: int,
    sample_rate: float | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent unsigned keys in the texts, sorted by key, with their estimated corpus counts.

    The counts come from a ``sample_rate`` fraction of the texts (default :data:`CENSUS_RATE`), so callers may use
    them only to partition or pack work, never to determine a result.
    """
    sample_rate = sample_rate or CENSUS_RATE

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in chunks(batches):
            keys, counts = np.unique(extract_keys(chunk["text"]), return_counts=True)
            yield {"key": keys.view(np.int64), "count": counts}

    sample = (
        docs.select("text")
        .sample(fraction=sample_rate, seed=0)
        .select(text_bytes().alias("text"))
    )
    partial_counts = map_batches(sample, count_keys, "key bigint, count bigint")
    counts = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    top_keys = (
        counts.where(F.col("count") >= min_count * sample_rate)
        .orderBy(F.desc("count"), "key")
        .limit(max_keys)
    )
    table = top_keys.toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["count"].to_numpy()[order] / sample_rate


def _release_memory() -> None:
    """Release unused Arrow memory. Spark reuses Python workers, which would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )
