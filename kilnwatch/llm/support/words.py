"""Vectorized word splitting, hashing and sliding windows over a chunk of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CACHED_WORDS = 2_000_000
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words:
    """All words of ``texts`` in order. Text ``i`` contains the words in ``[offsets[i], offsets[i + 1])``."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = flatten_binary(texts)
        is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def values(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).astype(np.int32),
            np.int32(len(self.data)),
        )
        return unflatten_binary(self.data, boundaries).take(
            np.arange(0, 2 * len(self), 2, dtype=np.int32)
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in :attr:`vocabulary`."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        return hash_values(self.vocabulary)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall in any of the given word ranges."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )[:-1]
            > 0
        )

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces, in groups whose sizes are given by ``counts``."""
        return pc.binary_join(
            pa.ListArray.from_arrays(
                counts_to_offsets(counts), self.values.take(indices)
            ),
            b" ",
        )


class EncodingCache:
    """A per-task cache of token ids by word, which avoids encoding repeated words.

    When full, it evicts the newer half, because frequent words tend to be cached first.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Encode ``words`` and return one list of token ids for each pair of consecutive ``offsets``."""
        if len(self._words) > _CACHED_WORDS:
            self._words, self._ids = (
                self._words[: _CACHED_WORDS // 2],
                self._ids[: _CACHED_WORDS // 2],
            )
        encoded = words.dictionary_encode()
        cache_indices = self._places_of(encoded.dictionary)
        ids = self._ids.take(cache_indices).take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _places_of(self, distinct_words: pa.Array) -> np.ndarray:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(as_strings(distinct_words.take(misses)))]
            )
        return cache_indices


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a binary array, which must not contain nulls."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data bytes and value offsets. The inverse of :func:`flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_matrix(values: pa.Array) -> np.ndarray:
    """Return equal-length binary values as the rows of a byte matrix."""
    return flatten_binary(values)[0].reshape(len(values), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return unflatten_binary(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def as_strings(values: pa.Array) -> list[str]:
    return values.view(pa.string()).to_numpy(zero_copy_only=False).tolist()


def lower_ascii(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts.view(pa.string())).view(pa.binary())


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value by summing its eight-byte blocks, each mixed with its position."""
    data, offsets = flatten_binary(values)
    block_counts = np.diff(offsets) // 8 + 1
    block_offsets = counts_to_offsets(block_counts)
    positions = np.repeat(
        offsets[:-1] - 8 * block_offsets[:-1], block_counts
    ) + 8 * np.arange(block_offsets[-1])
    bytes_left = np.repeat(offsets[1:], block_counts) - positions
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )[positions]
    block_hashes = mix64(
        mix64(blocks & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
        + (bytes_left + 1).view(np.uint64)
    )
    return np.diff(np.append(np.uint64(0), np.cumsum(block_hashes))[block_offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute one hash for each sliding window of ``width`` consecutive ``hashes``."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= 0x9E3779B97F4A7C15
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def sort_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending sort order of rows of small non-negative integers, and the sorted rows' run-start mask.

    If a row and its index can be packed into one integer, a plain sort is used, which is several times faster.
    """
    num_rows = len(columns[0])
    widths = [int(column.max(initial=0)).bit_length() for column in columns]
    if sum(widths) + num_rows.bit_length() > 63:
        if len(columns) > 2:
            order, is_run_start = sort_rows(*columns[:-1])
            ranks = np.empty(num_rows, np.int64)
            ranks[order] = np.cumsum(is_run_start) - 1
            return sort_rows(ranks, columns[-1])
        order = np.lexsort(columns[::-1])
        return order, run_start_mask(*(column[order] for column in columns))
    packed = np.zeros(num_rows, np.int64)
    for column, width in zip(
        [*columns, np.arange(num_rows)], [*widths, num_rows.bit_length()]
    ):
        packed <<= width
        packed |= column
    packed.sort()
    return packed & (2 ** num_rows.bit_length() - 1), run_start_mask(
        packed >> num_rows.bit_length()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of the ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def count_between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set ``flags`` between each pair of consecutive ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
