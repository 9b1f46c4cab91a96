"""Exact substring deduplication across documents using super-k-mer partitioning (Li et al., 2013).

A window's minimiser is the smallest hash of its short n-grams. Identical windows have the same minimiser, and
adjacent windows usually do too, so each run of them is shuffled to the minimiser's bucket as one string, a
super-k-mer. Shuffle volume is then about three times the corpus size instead of one copy per word of the window.
Each bucket finds its duplicate windows by sorting their text, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.llm.support.exchange import (
    PACKET_SCHEMA,
    Exchange,
    coalesce_tables,
    unpack_buckets,
)
from kilnwatch.llm.support.steps import (
    with_computed_columns,
    checkpoint,
    chunks,
    corpus_bytes,
    frequent_keys,
    map_batches,
    choose_partition_count,
    temp_column_name,
    text_bytes,
)
from kilnwatch.llm.support.words import (
    Words,
    count_between,
    find_sorted,
    concat_ranges,
    run_start_mask,
    mix64,
    window_hashes,
)

_PHRASE_WORDS = 4
_BUCKET_BYTES = 6 * 2**20
_COMMON_PHRASE_COUNT = 4_000
_MOST_COMMON_PHRASES = 1_000_000


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by single spaces. Windows are matched
    against the original input. Repeats within one document are kept, as are texts shorter than a window. Rows that
    share a ``doc_id`` are not deduplicated against each other. Rows with a null ``doc_id`` are excluded from matching.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    spans_by_text = (
        repeated_spans(docs, window)
        .groupBy(F.struct("doc_id", "text_hash").alias(key_col))
        .agg(F.collect_set(F.struct("start", "stop")).alias(spans_col))
    )
    joined = docs.withColumn(key_col, F.struct(*_identity())).join(
        spans_by_text, key_col, "left"
    )
    inputs = {"text": text_bytes(), "cuts": F.col(spans_col)}
    return with_computed_columns(
        joined,
        inputs,
        lambda: _remove_spans,
        "n_words bigint, n_removed bigint, kept_text string",
    ).drop(key_col, spans_col)


def repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return the word spans to remove, from ``start`` (inclusive) to ``stop`` (exclusive). Spans may overlap.

    ``text_hash`` is Spark's ``hash(text)``, which distinguishes texts that share a ``doc_id``.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = docs.sparkSession
    ngram_size = min(_PHRASE_WORDS, window)
    windows_per_run = (window - ngram_size + 2) / 2
    shuffle_bytes = (
        corpus_bytes(docs) * (windows_per_run + window - 1) / windows_per_run
    )
    exchange = Exchange.among(
        spark,
        choose_partition_count(spark, shuffle_bytes, _BUCKET_BYTES),
        ["doc_id"],
        ["size", "text_hash"],
    )
    hot_keys, _ = frequent_keys(
        docs,
        lambda texts: window_hashes(Words(texts).hashes(), ngram_size),
        _COMMON_PHRASE_COUNT,
        _MOST_COMMON_PHRASES,
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return exchange.pack(
            _super_kmers(chunk, window, ngram_size, hot_keys, exchange)
            for chunk in chunks(batches)
        )

    texts = docs.select(*_identity(), text_bytes().alias("text")).where(
        F.col("doc_id").isNotNull()
    )
    # A duplicate's bucket depends on its chunk, so row order must be deterministic across task retries.
    buckets = exchange.deliver(
        map_batches(
            texts.sortWithinPartitions("doc_id", "text_hash"),
            pack_batches,
            PACKET_SCHEMA,
        )
    )
    spans = map_batches(
        buckets,
        partial(_find_bucket_repeats, window),
        "doc_id bigint, text_hash int, start int, stop int",
    )
    return checkpoint(spans)


def _identity() -> list:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash("text").alias("text_hash"),
    ]


def _super_kmers(
    chunk: pa.RecordBatch,
    window: int,
    ngram_size: int,
    hot_keys: np.ndarray,
    exchange: Exchange,
) -> pa.Table:
    """Return one record per run of windows sharing a minimiser, with the ``text`` of ``size`` words from ``start``."""
    words = Words(chunk["text"])
    window_starts = words.window_starts(window)
    minimisers = _minimisers(
        words, window_starts, window - ngram_size + 1, ngram_size, hot_keys
    )
    run_starts = np.flatnonzero(run_start_mask(minimisers, words.owner[window_starts]))
    kmer_starts = window_starts[run_starts]
    doc_indices = words.owner[kmer_starts]
    sizes = np.diff(run_starts, append=len(window_starts)) + window - 1
    records = pa.table(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "text_hash": chunk["text_hash"].take(doc_indices),
            "start": (kmer_starts - words.offsets[doc_indices]).astype(np.int32),
            "size": sizes.astype(np.int32),
            "text": words.joined(concat_ranges(kmer_starts, sizes), sizes),
        }
    )
    # Duplicates found map-side need no text and can go to any bucket. Salt them to avoid skew from frequent passages.
    is_duplicate = _is_duplicate(records)
    salted_keys = mix64(
        records["doc_id"].to_numpy().view(np.uint64) + minimisers[run_starts]
    )
    texts = pc.if_else(is_duplicate, pa.scalar(None, pa.binary()), records["text"])
    buckets = exchange.bucket_of(
        np.where(is_duplicate, salted_keys, minimisers[run_starts])
    )
    return (
        records.drop_columns("text")
        .append_column("text", texts)
        .append_column("bucket", pa.array(buckets))
    )


def _minimisers(
    words: Words,
    window_starts: np.ndarray,
    ngrams_per_window: int,
    ngram_size: int,
    hot_keys: np.ndarray,
) -> np.ndarray:
    """Return each window's minimiser.

    Frequent n-grams rank last to avoid skew: each would otherwise route many distinct windows to one bucket.
    """
    hashes = window_hashes(words.hashes(), ngram_size)
    ranks = (hashes >> 1) | (
        (find_sorted(hot_keys, hashes) >= 0).astype(np.uint64) << 63
    )
    min_ranks = ranks[: max(len(ranks) - ngrams_per_window + 1, 0)].copy()
    for shift in range(1, ngrams_per_window):
        np.minimum(min_ranks, ranks[shift : shift + len(min_ranks)], out=min_ranks)
    return min_ranks[window_starts]


def _is_duplicate(records: pa.Table) -> np.ndarray:
    """Return a mask of records whose text is null or identical to that of a record with a smaller ``doc_id``."""
    encoded = records["text"].combine_chunks().dictionary_encode("encode")
    text_ids = encoded.indices.to_numpy()
    doc_ids = records["doc_id"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    return (doc_ids > min_doc_ids[text_ids]) | records["text"].is_null().to_numpy()


def _find_bucket_repeats(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield the repeated spans in each bucket.

    Exact duplicates are emitted incrementally, so only distinct super-k-mers accumulate in memory.
    """
    for _, tables in unpack_buckets(batches):
        retained = []
        for incoming in coalesce_tables(tables, 2 * _BUCKET_BYTES):
            records = pa.concat_tables([*retained, incoming])
            is_duplicate = _is_duplicate(records)
            retained = [records.filter(~is_duplicate)]
            rows = np.flatnonzero(is_duplicate)
            yield _spans(records, rows, 0, records["size"].to_numpy()[rows])
        yield from (
            _repeated_windows(records, window) for records in retained if len(records)
        )


def _repeated_windows(records: pa.Table, window: int) -> dict:
    words = Words(records["text"].combine_chunks())
    window_starts = words.window_starts(window)
    hashes = window_hashes(words.hashes(), window)[window_starts]
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    candidates = window_starts[order[~(is_run_start & np.roll(is_run_start, -1))]]

    window_texts = words.joined(
        (candidates[:, None] + np.arange(window)).ravel(),
        np.full(len(candidates), window),
    )
    text_ids = pc.rank(window_texts, tiebreaker="dense").to_numpy()
    doc_ids = records["doc_id"].to_numpy()[words.owner[candidates]]
    min_doc_ids = np.full(len(candidates) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    repeats = np.sort(candidates[doc_ids > min_doc_ids[text_ids]])

    run_starts = np.flatnonzero(
        run_start_mask(repeats - np.arange(len(repeats)), words.owner[repeats])
    )
    rows = words.owner[repeats[run_starts]]
    return _spans(
        records,
        rows,
        repeats[run_starts] - words.offsets[rows],
        np.diff(run_starts, append=len(repeats)) + window - 1,
    )


def _spans(
    records: pa.Table, rows: np.ndarray, offsets: np.ndarray | int, sizes: np.ndarray
) -> dict:
    selected = {
        name: records[name].to_numpy()[rows]
        for name in ("doc_id", "text_hash", "start")
    }
    return {
        **selected,
        "start": selected["start"] + offsets,
        "stop": selected["start"] + offsets + sizes,
    }


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"])
    starts, stops = (column.to_numpy() for column in chunk["cuts"].flatten().flatten())
    doc_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(chunk["cuts"]).fill_null(0).to_numpy()
    )
    keep_mask = ~words.covered(doc_offsets + starts, doc_offsets + stops)
    kept_counts = count_between(keep_mask, words.offsets)
    kept_text = words.joined(np.flatnonzero(keep_mask), kept_counts).view(pa.string())
    return {
        "n_words": words.counts,
        "n_removed": words.counts - kept_counts,
        "kept_text": kept_text,
    }
