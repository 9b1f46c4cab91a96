"""Near-duplicate detection by Jaccard similarity of word shingles, using b-bit MinHash (Li and König, 2010).

Signatures store 8 bits per MinHash value. A multi-index Hamming join finds all signature pairs within its radius, and
these candidates are verified against the full shingle sets. The default index has 192 symbols and a radius of 63,
giving a false negative rate of 1e-5 at similarity 0.8 and below 1e-9 at 0.85.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnwatch.llm.support.hamming_join import MultiIndex, similar_groups
from kilnwatch.llm.support.linking import Matcher
from kilnwatch.llm.support.steps import (
    with_computed_columns,
    checkpoint,
    temp_column_name,
    text_bytes,
)
from kilnwatch.llm.support.words import (
    Words,
    from_matrix,
    lower_ascii,
    counts_to_offsets,
    mix64,
    sorted_distinct,
    window_hashes,
)
from kilnwatch.operators.joins import LookupTable

_MAX_FALSE_NEGATIVE_RATE = 1e-3


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Cluster near duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents match if their exact Jaccard similarity is at least ``threshold``. Clusters are the connected components
    of these matches, and ``component_id`` is the minimum id in each.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms one shingle, and a text with no
    words has no shingles or matches. Rows with the same ``doc_id`` count as one document with the matches of all its
    texts. Rows with a null id match nothing, have no component and are kept.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold is over 0 and at most 1."
        )
    if false_negative_probability(index, threshold) > _MAX_FALSE_NEGATIVE_RATE:
        raise ValueError(
            f"{index} would miss pairs with the similarity {threshold}; give it shorter chunks."
        )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    signature_step = partial(_compute_signatures, shingle_words, index.symbols)
    signatures = with_computed_columns(
        texts,
        {"text": text_bytes()},
        lambda: signature_step,
        "n_shingles bigint, digest binary, signature binary",
    )
    make_matcher = partial(
        _make_jaccard_matcher,
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
    )
    groups = similar_groups(docs, signatures, index, index.within_radius, make_matcher)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each cluster from :func:`near_duplicate_groups`.

    Among rows with the same id, keep the one whose text sorts first.
    """
    id_counts = (
        near_duplicate_groups(docs, shingle_words, threshold, index)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = checkpoint(id_counts.where(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = LookupTable(
        duplicate_ids.select("doc_id"), ["doc_id"], is_stored=True
    ).join_to(docs, "anti")
    repeated_kept_ids = LookupTable(
        duplicate_ids.where("kept").select("doc_id"), ["doc_id"], is_stored=True
    )
    if not repeated_kept_ids.size:
        return unique_docs
    rank_col = temp_column_name()
    dedup_window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    ranked_docs = repeated_kept_ids.join_to(docs, "semi").withColumn(
        rank_col, F.row_number().over(dedup_window)
    )
    return unique_docs.union(ranked_docs.where(F.col(rank_col) == 1).drop(rank_col))


def false_negative_probability(index: MultiIndex, similarity: float) -> float:
    """Return the probability that two sets with this Jaccard similarity have signatures outside the index radius."""
    mismatch_prob = (1 - similarity) * 255 / 256
    num_symbols = index.symbols
    if not mismatch_prob:
        return 0.0

    def binomial_log_pmf(distance: int) -> float:
        log_comb = (
            math.lgamma(num_symbols + 1)
            - math.lgamma(distance + 1)
            - math.lgamma(num_symbols - distance + 1)
        )
        return (
            log_comb
            + distance * math.log(mismatch_prob)
            + (num_symbols - distance) * math.log1p(-mismatch_prob)
        )

    return sum(
        math.exp(binomial_log_pmf(distance))
        for distance in range(index.radius + 1, num_symbols + 1)
    )


def _compute_signatures(
    shingle_words: int, symbols: int, chunk: pa.RecordBatch
) -> dict:
    words = Words(lower_ascii(chunk["text"]))
    word_hashes = words.hashes()
    shingle_sets = [
        sorted_distinct(
            window_hashes(
                word_hashes[start:stop], min(shingle_words, max(stop - start, 1))
            )
        )
        for start, stop in pairwise(words.offsets.tolist())
    ]
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(set_sizes)
    starts = counts_to_offsets(set_sizes)[non_empty]

    # Multiplying by an odd number permutes the odd 32-bit integers.
    shingle_hashes = (np.concatenate(shingle_sets) | 1).astype(np.uint32)
    multipliers = (mix64(np.arange(1, symbols + 1, dtype=np.uint64)) | 1).astype(
        np.uint32
    )
    minhashes = np.zeros((symbols, len(shingle_sets)), np.uint64)
    permuted = np.empty_like(shingle_hashes)
    for row, multiplier in zip(minhashes, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(shingle_hashes, multiplier, out=permuted), starts
        )
    return {
        "n_shingles": set_sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ],
        "signature": from_matrix(mix64(minhashes).T.astype(np.uint8)),
    }


def _make_jaccard_matcher(
    shingle_words: int, threshold: Fraction, texts: pa.Array
) -> Matcher:
    shingle_ids: dict[tuple[bytes, ...], int] = {}

    def encode_shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        return np.array(
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in set(shingles)
            ]
        )

    shingle_sets = [encode_shingles(text) for text in texts.to_pylist()]
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    in_query = np.zeros(len(shingle_ids), bool)
    shingle_ids.clear()

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        in_query[shingle_sets[row]] = True
        overlap = np.array(
            [
                np.count_nonzero(in_query[shingle_sets[idx]])
                for idx in candidates.tolist()
            ],
            np.int64,
        )
        in_query[shingle_sets[row]] = False
        return candidates[
            overlap * threshold.denominator
            >= (set_sizes[row] + set_sizes[candidates] - overlap) * threshold.numerator
        ]

    return find_matches
