"""Score texts with a sharded model by shuffling n-grams to their shards and regrouping the results by source chunk."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.llm.ngram import layout
from kilnwatch.llm.ngram.layout import (
    NGrams,
    Header,
    Shard,
    path_columns,
    probability,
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
    map_batches,
    choose_partition_count,
    text_bytes,
)
from kilnwatch.llm.support.trie import TrieLevel
from kilnwatch.llm.support.words import find_sorted, mix64
from kilnwatch.sources.files import SharedPath

_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
_LEAST_WAVE_BYTES = 128 * 2**20


def score_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its text under the model in ``folder``.

    ``base_score`` is the unigram log10 probability. ``n_known`` counts how many of the text's ``n_tokens`` were seen in
    training, and ``train_tokens`` is the size of the training corpus. An empty text is scored as a single end token.
    Ids may be null or duplicated. Other input columns are dropped.

    Shuffled n-grams are several times larger than their source texts, so a large corpus is scored in a few passes,
    each of which frees its shuffle files before the next starts.
    """
    uri = SharedPath(docs.sparkSession, folder).uri()
    header = _load_header(uri)
    total_bytes = corpus_bytes(docs)
    workload_bytes = (header.order - 1) * total_bytes
    n_passes = min(header.order, math.ceil(total_bytes / _LEAST_WAVE_BYTES))
    if n_passes <= 1:
        return _score_batch(docs, uri, header, workload_bytes)
    pass_id = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), n_passes)
    scored_dfs = [
        checkpoint(
            _score_batch(
                docs.where(pass_id == i), uri, header, workload_bytes / n_passes
            )
        )
        for i in range(n_passes)
    ]
    return reduce(DataFrame.union, scored_dfs)


def _score_batch(
    docs: DataFrame, uri: str, header: Header, workload_bytes: float
) -> DataFrame:
    spark = docs.sparkSession
    position_cols = ["origin", "slot"]
    word_cols = path_columns(header.order)
    request_exchange = Exchange.among(
        spark,
        header.sharding.shards,
        position_cols,
        [],
        word_cols,
        layout.SEND_BUFFER_BYTES,
    )
    n_response_buckets = choose_partition_count(spark, workload_bytes, 2 * CHUNK_BYTES)
    code_cols = [
        f"{kind}{depth}"
        for kind in ("backoff", "own")
        for depth in range(header.order - 1)
    ]
    response_exchange = Exchange.among(
        spark, n_response_buckets, position_cols, ["total"], code_cols
    )

    # Chunks are identified by their position in the partition, so row order must be deterministic across task retries.
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    requests = map_batches(
        sorted_texts,
        lambda batches: request_exchange.pack(_build_lookup_requests(uri, batches)),
        PACKET_SCHEMA,
    )
    shuffled_requests = request_exchange.deliver(requests, divisible=True)
    responses = map_batches(
        shuffled_requests,
        lambda batches: response_exchange.pack(
            _serve_lookup_requests(uri, response_exchange, batches)
        ),
        PACKET_SCHEMA,
    )
    return map_batches(
        response_exchange.deliver(responses),
        partial(_compute_scores, uri),
        _SCORES_SCHEMA,
    )


def _load_header(folder: str) -> Header:
    return array_files.load(
        f"{folder}/{layout.HEADER_FILE}", Header, [layout.Lexicon, layout.Sharding]
    )


def _build_lookup_requests(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield each chunk's n-grams, tagged with the chunk id (``origin``) and their position in it (``slot``).

    Only the first n-gram of each text carries the ``doc_id``.
    """
    header = _load_header(folder)
    for chunk_index, chunk in enumerate(chunks(batches, CHUNK_BYTES // 2)):
        ngrams = NGrams(chunk["text"], header.order)
        n_tokens = len(ngrams.paths[0])
        doc_indices = np.full(n_tokens, -1, np.int32)
        doc_indices[ngrams.text_starts] = np.arange(len(chunk))
        yield pa.table(
            {
                "origin": np.full(
                    n_tokens, TaskContext.get().partitionId() << 32 | chunk_index
                ),
                "slot": np.arange(n_tokens, dtype=np.int32),
                "opens_text": doc_indices >= 0,
                "doc_id": chunk["doc_id"].take(
                    pa.array(doc_indices, mask=doc_indices < 0)
                ),
                **ngrams.addressed(ngrams.paths, header.lexicon, header.sharding),
            }
        )


def _serve_lookup_requests(
    folder: str, response_exchange: Exchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    header = _load_header(folder)
    for shard_id, tables in unpack_buckets(batches):
        shard_exists = (
            find_sorted(header.filled_shards, np.array([shard_id], np.int32))[0] >= 0
        )
        shard = (
            array_files.load(
                f"{folder}/{layout.shard_file(shard_id)}", Shard, [TrieLevel]
            )
            if shard_exists
            else None
        )
        for table in coalesce_tables(tables, BATCH_BYTES):
            passthrough_cols = {
                name: table[name] for name in ("origin", "slot", "opens_text", "doc_id")
            }
            bucket = response_exchange.bucket_of(
                mix64(table["origin"].to_numpy().view(np.uint64))
            )
            yield pa.table(
                {
                    **passthrough_cols,
                    **_look_up_ngrams(header, shard, table),
                    "bucket": bucket,
                }
            )


def _look_up_ngrams(header: Header, shard: Shard | None, ngrams: pa.Table) -> dict:
    """Look up the count (``total``) of each n-gram's first word and two quantised codes for each prefix context.

    ``backoff`` is the context's backoff weight. ``own`` is the next word's discounted probability, or -1 if that word
    never followed the context in training.
    """
    rare_keys, paths = header.lexicon.read(ngrams, header.order)
    shape = (header.order - 1, len(ngrams))
    totals = np.zeros(len(ngrams), np.int64)
    backoff_codes = np.zeros(shape, np.int16)
    prob_codes = np.full(shape, -1, np.int16)
    if shard:
        indices, found = shard.rare.reader(len(rare_keys)).successor(
            rare_keys.astype(np.int64)
        )
        nodes_by_depth = shard.trie.walk(
            header.lexicon.renumbered(paths, np.where(found, indices, shard.rare.size))
        )
        for depth, level_nodes in enumerate(nodes_by_depth):
            rows = np.flatnonzero(level_nodes >= 0)
            nodes = level_nodes[rows] + shard.depth_starts[depth]
            if depth:
                prob_codes[depth - 1][rows] = shard.probabilities[
                    nodes - shard.depth_starts[1]
                ]
            else:
                totals[rows] = shard.totals[nodes]
            if depth < len(backoff_codes):
                backoff_codes[depth][rows] = shard.backoffs[nodes]

    path_keys = np.append(header.lexicon.by_number, rare_keys).take(paths[:-1])
    for depth, (rows, indices) in enumerate(header.sharding.split_contexts(path_keys)):
        backoff_codes[depth][rows] = header.split_backoffs[indices]
        if depth:
            prob_codes[depth - 1][rows] = header.split_probabilities[indices]
        else:
            totals[rows] = header.split_totals[indices]
        if shard:
            seen = prob_codes[depth][rows] >= 0
            prob_codes[depth][rows[seen]] += quantise(
                shard.tokens, header.split_totals[indices[seen]]
            )
    codes = {"backoff": backoff_codes, "own": prob_codes}
    return {
        "total": totals,
        **{
            f"{kind}{depth}": row
            for kind in codes
            for depth, row in enumerate(codes[kind])
        },
    }


def _compute_scores(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    header = _load_header(folder)
    for _, tables in unpack_buckets(batches):
        responses = pa.concat_tables(tables)
        for origin in pc.unique(responses["origin"]):
            yield _aggregate_doc_scores(
                header, responses.filter(pc.equal(responses["origin"], origin))
            )


def _aggregate_doc_scores(header: Header, responses: pa.Table) -> dict:
    row_by_slot = np.empty(len(responses), np.int64)
    row_by_slot[responses["slot"].to_numpy()] = np.arange(len(responses))
    doc_starts = np.flatnonzero(responses["opens_text"].to_numpy()[row_by_slot])

    # A token's count is the next slot's context total. This holds across texts, as END is also the start context.
    counts = np.roll(responses["total"].to_numpy()[row_by_slot], -1)
    unigram_probs = probs = (counts + 0.5) / (
        header.tokens + 0.5 * (header.distinct_tokens + 1)
    )
    codes = np.zeros((2, len(row_by_slot)), np.int16)
    is_truncated = np.zeros(len(row_by_slot), bool)
    for depth in range(header.order - 1):
        # Each longer context starts one slot earlier. If it would cross the start of the text, reuse the shorter one.
        context_rows = np.roll(row_by_slot, depth)
        codes = np.where(
            is_truncated,
            codes,
            [
                responses[f"{kind}{depth}"].to_numpy()[context_rows]
                for kind in ("own", "backoff")
            ],
        )
        probs = probability(codes[0]) + probability(codes[1]) * probs
        is_truncated.put(doc_starts + depth, True, mode="clip")
    return {
        "doc_id": responses["doc_id"].take(row_by_slot[doc_starts]).combine_chunks(),
        "n_tokens": np.diff(doc_starts, append=len(counts)),
        "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
        "train_tokens": np.full(len(doc_starts), header.tokens),
        "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
        "score": np.add.reduceat(np.log10(np.minimum(probs, 1)), doc_starts),
    }
