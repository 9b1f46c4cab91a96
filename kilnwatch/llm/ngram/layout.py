"""N-gram encoding, shard assignment and the on-disk model format."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kilnwatch.llm.support.succinct import EliasFano, PackedInts
from kilnwatch.llm.support.trie import TrieLevel
from kilnwatch.llm.support.words import (
    Words,
    unflatten_binary,
    find_sorted,
    flatten_binary,
    hash_values,
    lower_ascii,
    counts_to_offsets,
    mix64,
)

HEADER_FILE = "model.arrow"
STEPS_PER_DECADE = 64

# Use a large buffer: there are many shards, and each packet's overhead equals the cost of about a thousand n-grams.
SEND_BUFFER_BYTES = 64 * 2**20

# Sentinel tokens, safe because no word is empty or contains a space. END also serves as the start-of-text context,
# and NOTHING pads n-grams past the end of a text.
END, NOTHING = b" ", b""


def shard_file(shard: int) -> str:
    return f"shard-{shard:08}.arrow"


def path_columns(order: int) -> list[str]:
    """Return the column names for an n-gram's trie path, one per word in reading order."""
    return [f"word{depth}" for depth in range(order)]


def word_keys(words: pa.Array) -> np.ndarray:
    """Return the 62-bit hash keys that identify ``words`` in the shards."""
    return hash_values(words) >> 2


def context_keys(context: Sequence[np.ndarray]) -> np.ndarray:
    """Combine the word keys of each context into a single hash."""
    hashes = np.zeros(len(context[0]), np.uint64)
    for keys in context:
        hashes = mix64(hashes + keys)
    return hashes


def quantise(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Quantise the probability ``numerator / denominator`` to a log-scale integer code.

    The two terms are rounded separately, so a code can be rebased to another denominator without extra error.
    """
    return (
        np.rint(np.log10(denominator) * STEPS_PER_DECADE)
        - np.rint(np.log10(numerator) * STEPS_PER_DECADE)
    ).astype(np.int64)


def probability(codes: np.ndarray) -> np.ndarray:
    """Convert quantised codes back to probabilities. Code -1 maps to zero."""
    return np.append(
        10.0 ** (-np.arange(codes.max(initial=0) + 1) / STEPS_PER_DECADE), 0.0
    )[codes]


class NGrams:
    """The n-grams of a batch of texts, one per token, with that token as the second word.

    Lower-order n-grams are prefixes of these. ``paths`` holds one array of indices into the word ``keys`` for each of
    the :func:`path_columns`.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = Words(lower_ascii(texts))
        self.keys = word_keys(
            pa.concat_arrays([words.vocabulary, pa.array([END, NOTHING])])
        )
        self.text_starts = counts_to_offsets(words.counts + 1)[:-1]
        end_id = len(words.vocabulary)
        pad_id = len(words.vocabulary) + 1
        tokens = np.insert(words.ids, words.offsets[1:], end_id).astype(np.intp)
        self.paths = [np.roll(tokens, 1), tokens]
        for _ in range(2, order):
            self.paths.append(np.roll(self.paths[-1], -1))
            self.paths[-1][self.text_starts - 1] = pad_id

    def addressed(
        self, paths: Sequence[np.ndarray], lexicon: Lexicon, sharding: Sharding
    ) -> dict:
        """Return the encoded n-gram columns, plus a ``bucket`` column with each n-gram's shard id."""
        word_ids = lexicon.numbers_of(self.keys)
        path_keys = [self.keys[indices] for indices in paths]
        return {
            **lexicon.spell([word_ids[indices] for indices in paths], path_keys),
            "bucket": sharding.shard_of(path_keys),
        }


@dataclass(frozen=True)
class Lexicon:
    """Dictionary encoding of common words for shuffle and storage. Rare words are encoded as 0 plus their hash key.

    ``keys`` is sorted ascending, and ``numbers`` holds the matching ids, with smaller ids for more frequent words.
    The choice of words affects only packet and shard sizes.
    """

    keys: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> Lexicon:
        return cls(
            keys, np.argsort(np.argsort(-counts, kind="stable")).astype(np.int32) + 1
        )

    def numbers_of(self, keys: np.ndarray) -> np.ndarray:
        sort_indices = np.argsort(keys)
        word_ids = np.empty(len(keys), np.int32)
        word_ids[sort_indices] = np.append(self.numbers, np.int32(0))[
            find_sorted(self.keys, keys[sort_indices])
        ]
        return word_ids

    @staticmethod
    def spell(word_ids: Sequence[np.ndarray], keys: Sequence[np.ndarray]) -> dict:
        """Encode n-grams as word ids in the :func:`path_columns`, with rare-word keys concatenated in ``rare``."""
        is_rare = [column == 0 for column in word_ids]
        rare_keys = np.column_stack(keys).compress(np.column_stack(is_rare).ravel())
        columns = dict(zip(path_columns(len(word_ids)), word_ids))
        return {
            **columns,
            "rare": unflatten_binary(
                rare_keys.view(np.uint8),
                rare_keys.itemsize * counts_to_offsets(sum(is_rare)),
            ),
        }

    @cached_property
    def by_number(self) -> np.ndarray:
        """Lookup table from word id to hash key."""
        keys = np.zeros(len(self.keys) + 1, np.uint64)
        keys[self.numbers] = self.keys
        return keys

    def read(self, table: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Decode a ``table`` encoded by :meth:`spell` into sorted distinct rare-word keys and paths of word ids.

        Common words keep their lexicon ids. Rare words are assigned the ids after those, in key order.
        """
        paths = np.stack([table[name].to_numpy() for name in path_columns(order)])
        rare_keys, rare_indices = np.unique(
            flatten_binary(table["rare"].combine_chunks())[0].view(np.uint64),
            return_inverse=True,
        )
        rows, depths = np.divmod(np.flatnonzero(np.column_stack(paths == 0)), order)
        paths[depths, rows] = len(self.by_number) + rare_indices
        return rare_keys, paths

    def renumbered(self, paths: np.ndarray, rare_indices: np.ndarray) -> np.ndarray:
        """Remap the rare-word ids in ``paths``, given their positions (``rare_indices``) in another key array."""
        rare_offset = len(self.by_number)
        return np.concatenate(
            [np.arange(rare_offset), rare_offset + rare_indices], dtype=np.int32
        ).take(paths)


@dataclass(frozen=True)
class Sharding:
    """Partitions n-grams by their first word, salting hot contexts to limit skew.

    N-grams that start with a context in ``split`` are spread over that context's ``parts`` shards by the next word.
    """

    shards: int
    split: np.ndarray
    parts: np.ndarray

    def split_contexts(
        self, path_keys: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each context length, yield the rows that start with a split context and its index in ``split``.

        A context counts as split only if all of its prefixes are also split.
        """
        rows = np.arange(len(path_keys[0]))
        for length in range(1, len(path_keys) + 1):
            contexts = context_keys([keys[rows] for keys in path_keys[:length]])
            split_indices = (
                pc.index_in(contexts, pa.array(self.split)).fill_null(-1).to_numpy()
            )
            matches = np.flatnonzero(split_indices >= 0)
            rows = rows[matches]
            yield rows, split_indices[matches]

    def shard_of(self, path_keys: Sequence[np.ndarray]) -> np.ndarray:
        partition_keys = path_keys[0].copy()
        for (rows, split_indices), next_keys in zip(
            self.split_contexts(path_keys[:-1]), path_keys[1:]
        ):
            partition_keys[rows] += (
                next_keys[rows] % self.parts.astype(np.uint64)[split_indices]
            )
        return (partition_keys % self.shards).astype(np.int32)


@dataclass(frozen=True)
class Shard:
    """One model shard: a trie over word ids, the keys of its ``rare`` words and the number of ``tokens`` it covers.

    Nodes are numbered consecutively across depths, with each depth's offset in ``depth_starts``. ``totals`` holds the
    count of each first word, ``backoffs`` the quantised backoff weight of each context, and ``probabilities`` the
    quantised discounted probability of each node below the first level. For children of a split context, that
    probability is relative to the shard's token count.
    """

    rare: EliasFano
    trie: TrieLevel
    tokens: int
    depth_starts: np.ndarray
    totals: PackedInts
    backoffs: PackedInts
    probabilities: PackedInts


@dataclass(frozen=True)
class Header:
    """Model-wide metadata, including the totals and quantised codes of contexts that are split across shards."""

    order: int
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    sharding: Sharding
    filled_shards: np.ndarray
    split_totals: np.ndarray
    split_backoffs: np.ndarray
    split_probabilities: np.ndarray
