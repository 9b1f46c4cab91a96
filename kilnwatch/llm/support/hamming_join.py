"""Hamming-distance self-join of byte signatures using multi-index hashing (Norouzi et al., 2012).

If two signatures of m chunks differ in fewer than m(e + 1) symbols, then by the pigeonhole principle some chunk
differs in at most e. Indexing a signature by each of its chunks, with every combination of e symbols masked out,
therefore guarantees that every such pair shares a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.llm.support.exchange import (
    PACKET_SCHEMA,
    Exchange,
    coalesce_tables,
    unpack_buckets,
)
from kilnwatch.llm.support.linking import Matcher, link_within_groups
from kilnwatch.llm.support.steps import (
    CHUNK_BYTES,
    checkpoint,
    map_batches,
    choose_partition_count,
    text_bytes,
)
from kilnwatch.llm.support.words import as_matrix, run_start_mask, mix64
from kilnwatch.operators.components import connected_components
from kilnwatch.operators.joins import LookupTable

BLOCK_DOCS = "spark.kilnwatch.llm.blockDocs"

_BLOCK_BYTES = 4 * 2**20
_FILE_DOCS = 10_000
_KEYS_PER_PARTITION = 1_000_000
_SIGHTINGS = 16

CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Returns a mask of the rows in a signature matrix that are close enough to a query signature."""

TextMatcherFactory = Callable[[pa.Array], Matcher]
"""Builds a matcher for exact verification of an array of texts."""


@dataclass(frozen=True)
class MultiIndex:
    """An index over signatures of ``chunks`` chunks, each ``chunk_symbols`` bytes with up to ``errors`` mismatches.

    With ``errors=0`` this is standard LSH banding.
    """

    chunks: int = 32
    chunk_symbols: int = 6
    errors: int = 1

    def __post_init__(self) -> None:
        if not (
            0 <= self.errors < self.chunk_symbols <= 6 and 1 <= self.chunks <= 1024
        ):
            raise ValueError(
                "An index has up to 1024 chunks of up to six symbols, and fewer errors than symbols."
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def keys(self) -> int:
        return self.chunks * math.comb(self.chunk_symbols, self.errors)

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    def within_radius(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return (candidates != query).sum(axis=1, dtype=np.uint16) <= self.radius

    def entries(self, nodes: DataFrame) -> DataFrame:
        """Explode each ``signature`` into (``node``, ``key``) rows.

        A key holds a masked chunk in its low bits and identifies the chunk and mask in its high bits.
        """
        width = self.chunk_symbols
        masks = [
            ~sum(0xFF << 8 * pos for pos in positions)
            for positions in combinations(range(width), self.errors)
        ]
        symbols = F.substring("signature", F.col("chunk") * width + 1, width)
        key_prefix = (F.col("chunk") * len(masks) + F.col("blank")).cast("bigint")
        return (
            nodes.select(
                "node",
                "signature",
                F.explode(F.sequence(F.lit(0), F.lit(self.chunks - 1))).alias("chunk"),
            )
            .select(
                "node",
                "chunk",
                F.conv(F.hex(symbols), 16, 10).cast("bigint").alias("value"),
            )
            .select(
                "*",
                F.posexplode(F.lit(masks).cast("array<bigint>")).alias("blank", "mask"),
            )
            .select(
                "node",
                (
                    F.col("value").bitwiseAND(F.col("mask"))
                    + F.shiftleft(key_prefix, 8 * width)
                ).alias("key"),
            )
        )


def similar_groups(
    docs: DataFrame,
    signatures: DataFrame,
    index: MultiIndex,
    is_near: CandidateFilter,
    make_verifier: TextMatcherFactory,
) -> DataFrame:
    """Label each row of ``signatures`` with ``component_id``, the smallest ``doc_id`` reachable via verified matches.

    ``signatures`` has ``doc_id``, ``text``, ``signature`` and ``digest``; any other columns are passed through.
    Documents with equal digests match without comparison, and those with a null digest match nothing. One
    representative document is used per digest. Similar signatures form candidate clusters, and only their texts are
    fetched, once, to verify the pairs.
    """
    block_docs = int(docs.sparkSession.conf.get(BLOCK_DOCS, "1024"))
    doc_weight = F.lit(1 / block_docs)
    signatures = checkpoint(
        signatures.withColumn("text_hash", F.xxhash64("text")).drop("text")
    )
    # Most intermediate tables are small, so with one file per shuffle partition the file overhead would dominate.
    num_files = choose_partition_count(
        docs.sparkSession, signatures.count(), _FILE_DOCS
    )
    is_linkable = F.col("doc_id").isNotNull() & F.col("digest").isNotNull()
    representative = F.min(
        F.struct(F.col("doc_id").alias("node"), "text_hash", "signature")
    )
    digest_groups = (
        signatures.where(is_linkable)
        .groupBy("digest")
        .agg(representative.alias("first"), F.max("doc_id").alias("last"))
    )
    nodes = checkpoint(
        digest_groups.select("digest", "first.*", "last").coalesce(num_files)
    )

    buckets = checkpoint(
        _find_candidate_buckets(nodes, index, block_docs, num_files)
        .withColumn("weight", doc_weight)
        .coalesce(num_files)
    )
    candidate_links = link_within_groups(
        buckets,
        nodes.select("node", "signature"),
        partial(_make_signature_matcher, is_near),
        num_files,
    )

    clusters = candidate_links.union(
        candidate_links.select("root", "root").distinct()
    ).withColumnRenamed("root", "group")
    candidates = nodes.select("node", "text_hash", "signature").join(clusters, "node")
    texts = _join_texts(checkpoint(candidates.coalesce(num_files)), docs)
    weight = F.least(
        F.greatest(F.length("text") / _BLOCK_BYTES, doc_weight), F.lit(1.0)
    )
    texts = checkpoint(texts.withColumn("weight", weight).coalesce(num_files))
    members = texts.select("group", "node", "weight")
    payloads = texts.select("node", "signature", "text")
    verified_links = link_within_groups(
        members,
        payloads,
        partial(_make_text_matcher, is_near, make_verifier),
        num_files,
    )
    return _assign_components(
        signatures.drop("signature", "text_hash"), nodes, verified_links, num_files
    )


def _join_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each node to its text, deduplicating repeated document rows."""
    join_keys = ["node", "text_hash"]
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("node"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    matched_texts = LookupTable(
        nodes.select(*join_keys), join_keys, is_stored=True
    ).join_to(texts, "semi")
    return (
        matched_texts.dropDuplicates(join_keys)
        .join(nodes, join_keys)
        .withColumn("text", text_bytes())
    )


def _assign_components(
    digests: DataFrame, nodes: DataFrame, roots: DataFrame, num_files: int
) -> DataFrame:
    """Add ``component_id`` to each row.

    A duplicate inherits its representative's component, and needs an edge only if its ``doc_id`` has other texts.
    """
    representatives = LookupTable(
        nodes.where(F.col("last") > F.col("node"))
        .select("digest", "node")
        .coalesce(num_files),
        ["digest"],
    )
    node = F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id"))
    rows = (
        representatives.join_to(digests, "left").withColumn("node", node).drop("digest")
    )
    multi_node_flags = rows.groupBy("doc_id").agg(
        (F.min("node") < F.max("node")).alias("is_spread")
    )
    multi_node_ids = LookupTable(
        multi_node_flags.where("is_spread").coalesce(num_files), ["doc_id"]
    )
    if multi_node_ids.size:
        edges = multi_node_ids.join_to(rows, "semi").select(
            F.col("doc_id").alias("a"), F.col("node").alias("b")
        )
        roots = connected_components(edges.union(roots), num_files)
    labelled = LookupTable(roots, ["node"], is_stored=True).join_to(rows, "left")
    return labelled.withColumn("component_id", F.coalesce("root", "node")).drop(
        "root", "node"
    )


def _find_candidate_buckets(
    nodes: DataFrame, index: MultiIndex, block_docs: int, num_files: int
) -> DataFrame:
    """Return (``group``, ``node``) rows for buckets with multiple nodes, using one member's id as the ``group``.

    Similar signatures share most keys, so buckets with the same minimum node are merged to limit repeat comparisons.
    Hot keys, detected by sampling, bypass the shuffle and use their minimum sampled node as the group id.
    """
    spark = nodes.sparkSession
    entries = index.entries(nodes)
    sample_rate = min(1.0, _SIGHTINGS / (8 * block_docs))
    sample_by_key = index.entries(nodes.sample(fraction=sample_rate, seed=0)).groupBy(
        "key"
    )
    key_counts = sample_by_key.agg(
        F.min("node").alias("group"), F.count("*").alias("count")
    )
    hot_keys = LookupTable(
        key_counts.where(F.col("count") >= _SIGHTINGS)
        .drop("count")
        .coalesce(num_files),
        ["key"],
    )

    exchange = Exchange.among(
        spark,
        choose_partition_count(spark, nodes.count() * index.keys, _KEYS_PER_PARTITION),
        ["key"],
    )
    non_hot_entries = hot_keys.join_to(entries, "anti") if hot_keys.size else entries
    packets = map_batches(
        non_hot_entries,
        lambda batches: exchange.pack(_assign_buckets(exchange, batches)),
        PACKET_SCHEMA,
    )
    members = map_batches(
        exchange.deliver(packets), _find_key_collisions, "group bigint, node bigint"
    )
    return (
        members.union(hot_keys.join_to(entries).select("group", "node"))
        if hot_keys.size
        else members
    ).distinct()


def _assign_buckets(
    exchange: Exchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for entries in coalesce_tables(map(pa.table, batches), 2 * CHUNK_BYTES):
        keys, nodes = _sort_by_key(entries)
        yield pa.table(
            {
                "key": keys,
                "node": nodes,
                "bucket": exchange.bucket_of(mix64(keys.view(np.uint64))),
            }
        )


def _find_key_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for _, tables in unpack_buckets(batches):
        keys, nodes = _sort_by_key(pa.concat_tables(tables))
        starts = np.flatnonzero(run_start_mask(keys))
        sizes = np.diff(starts, append=len(keys))
        is_shared = np.repeat(sizes > 1, sizes)
        yield {
            "group": np.repeat(np.minimum.reduceat(nodes, starts), sizes)[is_shared],
            "node": nodes[is_shared],
        }


def _sort_by_key(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = entries["key"].to_numpy()
    order = np.argsort(keys)
    return keys[order], entries["node"].to_numpy()[order]


def _make_signature_matcher(is_near: CandidateFilter, tile: pa.RecordBatch) -> Matcher:
    signatures = as_matrix(tile["signature"])
    return lambda row, candidates: candidates[
        is_near(signatures[row], signatures[candidates])
    ]


def _make_text_matcher(
    is_near: CandidateFilter, make_verifier: TextMatcherFactory, tile: pa.RecordBatch
) -> Matcher:
    match_signatures = _make_signature_matcher(is_near, tile)
    verify_texts = make_verifier(tile["text"])
    return lambda row, candidates: verify_texts(row, match_signatures(row, candidates))
