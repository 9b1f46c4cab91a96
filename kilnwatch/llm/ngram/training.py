"""Count the n-grams in a corpus and write one trie per shard, using a single shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.llm.ngram import layout
from kilnwatch.llm.ngram.layout import (
    NGrams,
    Header,
    Lexicon,
    Shard,
    Sharding,
    path_columns,
    quantise,
)
from kilnwatch.llm.support import array_files
from kilnwatch.llm.support.exchange import (
    PACKET_SCHEMA,
    Exchange,
    coalesce_tables,
    unpack_buckets,
)
from kilnwatch.llm.support.steps import (
    BATCH_BYTES,
    CHUNK_BYTES,
    checkpoint,
    chunks,
    corpus_bytes,
    frequent_keys,
    map_batches,
    choose_partition_count,
    text_bytes,
)
from kilnwatch.llm.support.succinct import EliasFano, PackedInts
from kilnwatch.llm.support.trie import TrieLevel
from kilnwatch.llm.support.words import (
    counts_to_offsets,
    run_start_mask,
    sort_rows,
    sorted_distinct,
)
from kilnwatch.sources.files import ManagedDirectory

_BYTES_PER_TOKEN = 6
_LEXICON_WORDS = 2**18
_LEXICON_SAMPLE_BYTES = 32 * 2**20
_SHARD_REPORT_SCHEMA = (
    "shard int, tokens bigint, unsplit_words bigint,"
    " split array<struct<place: bigint, parent: bigint, total: bigint, followers: bigint>>"
)


def train_model(
    docs: DataFrame,
    folder: str,
    order: int = 2,
    discount: float = 0.9,
    shard_grams: int = 1_000_000,
) -> None:
    """Train an n-gram model on all texts and write it to a new ``folder`` on shared storage.

    Rows are not deduplicated, and an empty text counts as a single end token. A model trained on no rows gives every
    token probability 1. Time and space scale linearly with ``order``. ``shard_grams`` bounds per-task memory and does
    not affect scores.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("The order is at least 2, and the discount between 0 and 1.")
    spark = docs.sparkSession
    uri = ManagedDirectory(spark, folder).uri()
    total_bytes = max(corpus_bytes(docs), 1)
    lexicon = _build_lexicon(docs, order, total_bytes)
    sharding = _plan_shards(docs, order, total_bytes, shard_grams)
    int_cols = [*path_columns(order), "count"]
    exchange = Exchange.among(
        spark, sharding.shards, small=int_cols, buffer_bytes=layout.SEND_BUFFER_BYTES
    )

    def count_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        texts = (chunk["text"] for chunk in chunks(batches, CHUNK_BYTES // 2))
        return exchange.pack(map(partial(_count, order, lexicon, sharding), texts))

    counts = exchange.deliver(
        map_batches(
            docs.select(text_bytes().alias("text")), count_and_pack, PACKET_SCHEMA
        )
    )
    write_shards = partial(_write_shards, uri, order, discount, lexicon, sharding)
    reports = checkpoint(map_batches(counts, write_shards, _SHARD_REPORT_SCHEMA))
    array_files.save(
        f"{uri}/{layout.HEADER_FILE}",
        _build_header(reports, order, discount, lexicon, sharding),
    )


def _build_lexicon(docs: DataFrame, order: int, total_bytes: int) -> Lexicon:
    """Build a lexicon of the most frequent words in a sample.

    Counts the last word of each n-gram, which may also be the end or padding token.
    """

    def extract_word_keys(texts: pa.Array) -> np.ndarray:
        sample = NGrams(texts, order)
        return sample.keys[sample.paths[-1]]

    sample_rate = min(1.0, _LEXICON_SAMPLE_BYTES / total_bytes)
    return Lexicon.of(
        *frequent_keys(
            docs, extract_word_keys, 1.5 / sample_rate, _LEXICON_WORDS, sample_rate
        )
    )


def _plan_shards(
    docs: DataFrame, order: int, total_bytes: int, shard_grams: int
) -> Sharding:
    """Choose the shard count and the hot contexts to split across shards.

    No context may fill more than an eighth of a shard, so at most eight contexts of each length are split per shard.
    """
    estimated_ngrams = total_bytes / _BYTES_PER_TOKEN
    n_shards = choose_partition_count(
        docs.sparkSession, (order - 1) * estimated_ngrams, shard_grams
    )
    split_threshold = estimated_ngrams / n_shards / 8

    def extract_context_keys(texts: pa.Array) -> np.ndarray:
        sample = NGrams(texts, order)
        path_keys = [sample.keys[indices] for indices in sample.paths[:-1]]
        return np.concatenate(
            [layout.context_keys(path_keys[:length]) for length in range(1, order)]
        )

    hot_keys, counts = frequent_keys(
        docs, extract_context_keys, split_threshold, 8 * (order - 1) * n_shards
    )
    return Sharding(
        n_shards,
        hot_keys,
        np.minimum(np.ceil(counts / split_threshold), n_shards).astype(np.int64),
    )


def _count(
    order: int, lexicon: Lexicon, sharding: Sharding, texts: pa.Array
) -> pa.Table:
    ngrams = NGrams(texts, order)
    sort_indices, is_run_start = sort_rows(*ngrams.paths)
    counts = np.diff(np.flatnonzero(is_run_start), append=len(sort_indices)).astype(
        np.int32
    )
    distinct_paths = [indices[sort_indices[is_run_start]] for indices in ngrams.paths]
    return pa.table(
        {**ngrams.addressed(distinct_paths, lexicon, sharding), "count": counts}
    )


def _merge(
    tables: Iterable[pa.Table], order: int, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a shard's partial counts into its rare-word keys, sorted distinct n-grams (as id paths) and counts."""
    rare_keys, paths, counts = (
        np.zeros(0, np.uint64),
        np.zeros((order, 0), np.int32),
        np.zeros(0, np.int64),
    )
    for table in coalesce_tables(tables, 3 * BATCH_BYTES):
        merge_inputs = [(rare_keys, paths), lexicon.read(table, order)]
        rare_keys = sorted_distinct(np.concatenate([keys for keys, _ in merge_inputs]))
        paths = np.hstack(
            [
                lexicon.renumbered(ids, np.searchsorted(rare_keys, keys))
                for keys, ids in merge_inputs
            ]
        )
        sort_indices, is_run_start = sort_rows(*paths)
        counts = _segment_sums(
            np.append(counts, table["count"])[sort_indices],
            np.flatnonzero(is_run_start),
        )
        paths = paths.take(sort_indices[is_run_start], axis=1)
    return rare_keys, paths, counts


def _segment_sums(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``counts`` within each segment delimited by ``starts``."""
    return np.diff(counts_to_offsets(counts)[np.append(starts, len(counts))])


def _write_shards(
    folder: str,
    order: int,
    discount: float,
    lexicon: Lexicon,
    sharding: Sharding,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    for shard_id, tables in unpack_buckets(batches):
        shard, report = _build_shard(
            discount, lexicon, sharding, *_merge(tables, order, lexicon)
        )
        array_files.save(f"{folder}/{layout.shard_file(shard_id)}", shard)
        yield {"shard": [shard_id], "tokens": [shard.tokens], **report}


def _build_shard(
    discount: float,
    lexicon: Lexicon,
    sharding: Sharding,
    rare_keys: np.ndarray,
    paths: np.ndarray,
    counts: np.ndarray,
) -> tuple[Shard, dict]:
    """Build a shard and its partial statistics for the header.

    Children that are themselves split contexts are excluded from those statistics and counted in :func:`_build_header`.
    """
    split_indices = np.full(paths.shape, -1, np.int32)
    for depth, (rows, indices) in enumerate(
        sharding.split_contexts(np.append(lexicon.by_number, rare_keys)[paths[:-1]])
    ):
        split_indices[depth, rows] = indices
    start_masks = [run_start_mask(*paths[: depth + 1]) for depth in range(len(paths))]
    starts = [np.flatnonzero(mask) for mask in start_masks]
    n_tokens = int(counts.sum())
    totals = [_segment_sums(counts, rows) for rows in starts]

    backoffs, probabilities, split_stats = [], [], []
    for depth, (contexts, children) in enumerate(pairwise(starts)):
        first_child = np.flatnonzero(start_masks[depth][children])
        split_index = split_indices[depth][contexts]
        n_children = np.diff(first_child, append=len(children))
        denominators = np.repeat(
            np.where(split_index < 0, totals[depth], n_tokens), n_children
        )
        backoffs.append(quantise(discount * n_children, totals[depth]))
        probabilities.append(quantise(totals[depth + 1] - discount, denominators))
        for node in np.flatnonzero(split_index >= 0):
            child_rows = children[
                first_child[node] : first_child[node] + n_children[node]
            ]
            parent_index = split_indices[depth - 1, contexts[node]] if depth else -1
            split_stats.append(
                (
                    split_index[node],
                    parent_index,
                    totals[depth][node],
                    np.count_nonzero(split_indices[depth + 1, child_rows] < 0),
                )
            )

    shard = Shard(
        rare=EliasFano.of(rare_keys.astype(np.int64)),
        trie=TrieLevel.of(paths),
        tokens=n_tokens,
        depth_starts=counts_to_offsets([len(rows) for rows in starts]),
        totals=PackedInts.of(totals[0]),
        backoffs=PackedInts.of(np.concatenate(backoffs)),
        probabilities=PackedInts.of(np.concatenate(probabilities)),
    )
    return shard, {
        "unsplit_words": [np.count_nonzero(split_indices[0, starts[0]] < 0)],
        "split": [split_stats],
    }


def _build_header(
    reports: DataFrame,
    order: int,
    discount: float,
    lexicon: Lexicon,
    sharding: Sharding,
) -> Header:
    """Aggregate the shard reports into the model header.

    Every token is the context of exactly one other token, so token counts are derived from the one-word contexts.
    """
    shard_stats = reports.drop("split").toArrow()
    split_stats = (
        reports.select(F.inline("split"))
        .groupBy("place", "parent")
        .sum("total", "followers")
        .toArrow()
    )
    split_index, parent_index, total, n_children = (
        column.to_numpy() for column in split_stats.columns
    )
    has_parent = parent_index >= 0
    n_children = (
        n_children
        + np.bincount(parent_index[has_parent], minlength=len(sharding.split))[
            split_index
        ]
    )
    totals, backoffs = np.zeros((2, len(sharding.split)), np.int64)
    totals[split_index], backoffs[split_index] = total, quantise(
        discount * n_children, total
    )
    probabilities = np.full(len(sharding.split), -1)
    probabilities[split_index[has_parent]] = quantise(
        total[has_parent] - discount, totals[parent_index[has_parent]]
    )
    return Header(
        order=order,
        tokens=int(shard_stats["tokens"].to_numpy().sum()),
        distinct_tokens=int(
            shard_stats["unsplit_words"].to_numpy().sum()
            + np.count_nonzero(~has_parent)
        ),
        lexicon=lexicon,
        sharding=sharding,
        filled_shards=np.sort(shard_stats["shard"].to_numpy()),
        split_totals=totals,
        split_backoffs=backoffs,
        split_probabilities=probabilities,
    )
