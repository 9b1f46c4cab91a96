"""Batched shuffle for word-level records, using compressed packets instead of one Spark row per record.

Each task buffers several megabytes of records and emits one row per destination, with the records serialised as a
small Parquet table. Spark shuffles these rows. With very many buckets, packets would shrink to single records, so they
are routed to bucket ranges first and split further in another shuffle. Two shuffles cover a million buckets.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kilnwatch.llm.support.steps import map_batches, choose_partition_count
from kilnwatch.llm.support.words import run_start_mask

PACKET_SCHEMA = "route int, parcel binary"
MAX_FAN_OUT = "spark.kilnwatch.llm.maxFanOut"

# Records are partitioned in runs small enough to fit in the CPU cache.
_RUN_BYTES = 4 * 2**20
_BUFFER_BYTES = 24 * 2**20
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class Exchange:
    """Shuffles records by their ``bucket`` column.

    ``spans`` gives the number of buckets per route in each shuffle. For better compression, list mostly increasing
    columns in ``ascending``, low-cardinality columns in ``repetitive`` and columns of mostly small numbers in
    ``small``. A task flushes its buffered records once they reach ``buffer_bytes``.
    """

    buckets: int
    spans: Sequence[int]
    ascending: Sequence[str]
    repetitive: Sequence[str]
    small: Sequence[str]
    buffer_bytes: int

    @classmethod
    def among(
        cls,
        spark: SparkSession,
        num_buckets: int,
        ascending: Sequence[str] = (),
        repetitive: Sequence[str] = (),
        small: Sequence[str] = (),
        buffer_bytes: int = _BUFFER_BYTES,
    ) -> Exchange:
        num_hops = max(
            1,
            math.ceil(
                math.log2(num_buckets)
                / math.log2(int(spark.conf.get(MAX_FAN_OUT, "1024")))
            ),
        )
        fan_out = math.ceil(num_buckets ** (1 / num_hops))
        spans = [fan_out**hop for hop in reversed(range(num_hops))]
        return cls(num_buckets, spans, ascending, repetitive, small, buffer_bytes)

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self.buckets).astype(np.int32)

    def pack(self, tables: Iterable[pa.Table], hop: int = 0) -> Iterator[dict]:
        """Buffer records by route and yield batches of packets matching :data:`PACKET_SCHEMA`."""
        buffers: dict[int, list[pa.Table]] = defaultdict(list)
        pending_bytes = 0

        def flush() -> dict:
            routes = sorted(buffers)
            return {
                "route": routes,
                "parcel": [
                    self._wrap(pa.concat_tables(buffers.pop(route))) for route in routes
                ],
            }

        for run in coalesce_tables(tables, _RUN_BYTES):
            for route, records in self._sorted_out(hop, run).items():
                buffers[route].append(records)
            pending_bytes += run.get_total_buffer_size()
            if pending_bytes >= self.buffer_bytes:
                pending_bytes = 0
                yield flush()
        yield flush()

    def deliver(self, packets: DataFrame, divisible: bool = False) -> DataFrame:
        """Co-locate each bucket's packets. If ``divisible``, Spark may split a skewed bucket across several tasks."""
        for hop in range(1, len(self.spans)):
            packets = map_batches(
                self._by_route(packets, divisible=True),
                partial(self._forward, hop),
                PACKET_SCHEMA,
            )
        return self._by_route(packets, divisible)

    def _by_route(self, packets: DataFrame, divisible: bool) -> DataFrame:
        """Repartition and sort packets by route.

        Indivisible buckets are assigned round-robin, as hash partitioning is uneven with only a few buckets per task.
        """
        num_partitions = choose_partition_count(
            packets.sparkSession, self.buckets, _BUCKETS_PER_TASK
        )
        shuffled = (
            packets.hint("rebalance", "route")
            if divisible
            else packets.repartitionById(num_partitions, "route")
        )
        return shuffled.sortWithinPartitions("route")

    def _sorted_out(self, hop: int, records: pa.Table) -> dict[int, pa.Table]:
        routes = records["bucket"].to_numpy() // self.spans[hop]
        order = np.argsort(
            routes.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        routes, records = routes[order], records.take(order)
        bounds = pairwise(
            [*np.flatnonzero(run_start_mask(routes)).tolist(), len(routes)]
        )
        return {
            int(routes[start]): records.slice(start, stop - start)
            for start, stop in bounds
        }

    def _forward(self, hop: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, tables in unpack_buckets(batches):
            yield from self.pack(tables, hop)

    def _wrap(self, records: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        binary_cols = {
            field.name for field in records.schema if pa.types.is_binary(field.type)
        } - set(self.repetitive)
        pq.write_table(
            records,
            sink,
            compression="zstd",
            use_dictionary=["bucket", *self.repetitive],
            column_encoding={
                **dict.fromkeys(self.ascending, "DELTA_BINARY_PACKED"),
                **dict.fromkeys(self.small, "BYTE_STREAM_SPLIT"),
                **dict.fromkeys(binary_cols, "DELTA_LENGTH_BYTE_ARRAY"),
            },
            write_statistics=False,
            store_schema=False,
        )
        return sink.getvalue().to_pybytes()


def unpack_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.Table]]]:
    """Yield each shuffled bucket's id and its records, lazily deserialised as one table per packet."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["route"].to_pylist(), batch["parcel"])
    )
    for route, group in groupby(rows, itemgetter(0)):
        yield route, (
            pq.ParquetFile(pa.BufferReader(packet.as_buffer())).read(use_threads=False)
            for _, packet in group
        )


def coalesce_tables(
    tables: Iterable[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into non-empty tables of about ``target_bytes`` each."""
    buffer: list[pa.Table] = []
    pending_bytes = 0

    def flush() -> pa.Table:
        combined = pa.concat_tables(buffer).combine_chunks()
        buffer.clear()
        return combined

    for table in filter(len, tables):
        buffer.append(table)
        pending_bytes += table.get_total_buffer_size()
        if pending_bytes >= target_bytes:
            pending_bytes = 0
            yield flush()
    if buffer:
        yield flush()
