"""Storage for a tokenised corpus, using directly addressable codes for random access to any token.

A folder holds segments of a few million tokens, and a Parquet table ``manifest`` that lists each ``file`` with its
``start`` token offset in the corpus. The manifest is written last, and only files listed in it belong to the corpus.
Within a segment, ids are remapped by frequency so that the common ones fit in the first level of the codes.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilnwatch.llm.support import array_files
from kilnwatch.llm.support.exchange import coalesce_tables
from kilnwatch.llm.support.steps import (
    CHUNK_BYTES,
    with_computed_columns,
    checkpoint,
    chunks,
    corpus_bytes,
    map_batches,
    choose_partition_count,
    temp_column_name,
    text_bytes,
)
from kilnwatch.llm.support.succinct import AddressableCodes, EliasFano
from kilnwatch.llm.support.tokenising import make_batch_encoder
from kilnwatch.llm.support.words import unflatten_binary, counts_to_offsets
from kilnwatch.operators.joins import join_lookup
from kilnwatch.sources.files import ManagedDirectory, SharedPath

_RANGE_BYTES = 256 * 2**20


@dataclass(frozen=True)
class Segment:
    """The encoded tokens of consecutive documents. Document ``i`` spans ``[offsets[i], offsets[i + 1])``.

    Documents with a null id come last and have no entry in ``doc_ids``.
    """

    doc_ids: np.ndarray
    offsets: EliasFano
    ids_by_frequency: np.ndarray
    codes: AddressableCodes

    @classmethod
    def of(cls, doc_ids: pa.ChunkedArray, token_ids: pa.ChunkedArray) -> Segment:
        flat_ids = pc.list_flatten(token_ids).to_numpy()
        counts = np.bincount(flat_ids)
        order = np.argsort(-counts, kind="stable").astype(np.int32)
        codes = AddressableCodes.of(np.argsort(order).astype(np.int32)[flat_ids])
        offsets = EliasFano.of(
            counts_to_offsets(pc.list_value_length(token_ids).to_numpy())
        )
        return cls(
            doc_ids.drop_null().to_numpy(),
            offsets,
            order[: np.count_nonzero(counts)],
            codes,
        )

    @classmethod
    def open(cls, uri: str) -> Segment:
        return array_files.load(uri, cls)

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions`` in this segment, without decoding neighbouring tokens."""
        if np.any((positions < 0) | (positions >= self.offsets.last)):
            raise IndexError(f"The segment has {self.offsets.last} tokens.")
        return self.ids_by_frequency[self.codes[positions]]

    def tokens_between(self, start: int, stop: int) -> np.ndarray:
        return self.ids_by_frequency[self.codes.between(start, stop)]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    segment_tokens: int = 2**21,
) -> None:
    """Encode every text, append ``end_id`` and write the token ids in ``doc_id`` order to a new shared ``folder``.

    ``tokenizer_file`` is in the JSON format of the tokenizers library and is read only on the driver. No special
    tokens are added, so an empty text encodes to just ``end_id``. Rows with a duplicate ``doc_id`` are all kept and
    ordered by text hash. Rows with a null ``doc_id`` come last.
    """
    spark = docs.sparkSession
    output_dir = ManagedDirectory(spark, folder)
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    partitioned = texts.repartitionByRange(
        choose_partition_count(spark, corpus_bytes(docs), _RANGE_BYTES), *sort_keys
    )
    write = partial(
        _write_segments,
        output_dir.uri(),
        Path(tokenizer_file).read_text("utf-8"),
        end_id,
        segment_tokens,
    )
    segment_schema = (
        "part int, file string, start bigint, n_tokens bigint, n_docs bigint"
    )
    segments = checkpoint(
        map_batches(partitioned.sortWithinPartitions(*sort_keys), write, segment_schema)
    )

    # Start offsets are local to each partition. A running total, over one row per partition, makes them global.
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    base_offsets = sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("base"),
    )
    manifest = segments.join(base_offsets, "part").withColumn(
        "start", F.col("base") + F.col("start")
    )
    manifest.drop("part", "base").write.parquet(str(output_dir / "manifest"))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's ``file`` (a URI for :meth:`Segment.open`), ``start``, ``n_tokens`` and ``n_docs``."""
    root = SharedPath(spark, folder)
    return spark.read.parquet(str(root / "manifest")).withColumn(
        "file", F.concat(F.lit(f"{root.uri()}/"), "file")
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read the corpus as one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    total_tokens = manifest.agg(F.sum("n_tokens")).first()[0] or 0
    files = manifest.select("file", "start").repartition(
        choose_partition_count(spark, 4 * total_tokens, _RANGE_BYTES)
    )
    output_schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_batches(files, partial(_read_segments, packed), output_schema)


def look_up_tokens(rows: DataFrame, folder: str) -> DataFrame:
    """Add the ``token`` at each row's zero-based corpus position ``place``, or null if that is null or out of range.

    Rows are shuffled by position range, and only the requested tokens of a segment are decoded. Spark may split a
    hot segment across several tasks. Duplicate rows are preserved.
    """
    manifest = read_manifest(rows.sparkSession, folder)
    bin_col = temp_column_name()
    segment_col = temp_column_name()
    position = F.col("place").cast("bigint")

    # Bin positions by the mean segment length to turn the range join into an equi-join.
    bin_size = math.ceil(manifest.agg(F.avg("n_tokens")).first()[0] or 1)
    overlapping_bins = F.expr(
        f"explode(sequence(start div {bin_size}, (start + n_tokens - 1) div {bin_size}))"
    )
    segment_list = F.collect_list(F.struct("file", "start", "n_tokens")).alias(
        segment_col
    )
    bins = (
        manifest.withColumn(bin_col, overlapping_bins)
        .groupBy(bin_col)
        .agg(segment_list)
    )
    candidates = join_lookup(
        rows.withColumn(bin_col, F.expr(f"bigint(place) div {bin_size}")),
        bins,
        [bin_col],
        "left",
    )

    segment = F.get(
        F.filter(
            segment_col,
            lambda s: (position >= s.start) & (position < s.start + s.n_tokens),
        ),
        0,
    )
    assigned = (
        candidates.withColumn(segment_col, segment)
        .hint("rebalance", bin_col)
        .sortWithinPartitions(position)
    )
    inputs = {
        "file": F.col(segment_col)["file"],
        "place": position - F.col(segment_col)["start"],
    }
    return with_computed_columns(
        assigned, inputs, lambda: _read_tokens_at_positions, "token int"
    ).drop(bin_col, segment_col)


def _read_tokens_at_positions(chunk: pa.RecordBatch) -> dict:
    files = chunk["file"].dictionary_encode()
    file_indices = files.indices.fill_null(-1).to_numpy()
    positions = chunk["place"].fill_null(0).to_numpy()
    tokens = np.zeros(len(chunk), np.int32)
    for file_index, file in enumerate(files.dictionary.to_pylist()):
        in_file = file_indices == file_index
        tokens[in_file] = Segment.open(file).tokens_at(positions[in_file])
    return {"token": pa.array(tokens, mask=file_indices < 0)}


def _write_segments(
    folder: str,
    tokenizer_json: str,
    end_id: int,
    segment_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    def encode_chunks() -> Iterator[pa.Table]:
        encode = None
        for chunk in chunks(batches, min(2 * CHUNK_BYTES, 2 * segment_tokens)):
            encode = encode or make_batch_encoder(tokenizer_json)
            ids = encode(chunk["text"])
            offsets = ids.offsets.to_numpy()
            terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
            id_lists = pa.ListArray.from_arrays(
                offsets + np.arange(len(offsets)), terminated_ids
            )
            yield pa.table({"doc_id": chunk["doc_id"], "ids": id_lists})

    partition_id = TaskContext.get().partitionId()
    start = 0
    for segment_index, table in enumerate(
        coalesce_tables(encode_chunks(), 4 * segment_tokens)
    ):
        segment = Segment.of(*table.columns)
        file = (
            f"segment-{partition_id:06}-{segment_index:04}-{uuid.uuid4().hex[:8]}.dac"
        )
        array_files.save(f"{folder}/{file}", segment)
        n_tokens = segment.offsets.last
        yield {
            "part": [partition_id],
            "file": [file],
            "start": [start],
            "n_tokens": [n_tokens],
            "n_docs": [len(table)],
        }
        start += n_tokens


def _read_segments(packed: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        segment = Segment.open(row["file"])
        offsets = segment.offsets[np.arange(segment.offsets.size)]
        ids = segment.tokens_between(0, offsets[-1]).astype("<i4", copy=False)
        null_doc_ids = pa.nulls(len(offsets) - 1 - len(segment.doc_ids), pa.int64())
        yield {
            "doc_id": pa.concat_arrays([pa.array(segment.doc_ids), null_doc_ids]),
            "start": row["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": (
                unflatten_binary(ids.view(np.uint8), 4 * offsets)
                if packed
                else pa.ListArray.from_arrays(offsets, ids)
            ),
        }
