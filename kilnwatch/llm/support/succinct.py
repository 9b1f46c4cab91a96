"""Succinct data structures that support vectorized queries directly on a memory-mapped file.

Each is a dataclass of NumPy arrays, numbers and other such dataclasses, so that ``array_files`` can serialize it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kilnwatch.llm.support.words import counts_to_offsets

_BLOCK_WORDS = 4
_CACHED_QUERIES = 16_384
_DECODED_PER_QUERY = 12
_ONE = np.uint64(1)


@dataclass(frozen=True)
class PackedInts:
    """A bit-packed array of integers of ``width`` bits each (at most 57)."""

    width: int
    data: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int | None = None) -> PackedInts:
        """Pack the low ``width`` bits of ``values``. The width defaults to the bit length of the largest value."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        groups = np.zeros((len(values) // 8 + 1, 8), np.uint64)
        groups.ravel()[: len(values)] = values
        groups &= np.uint64(2**width - 1)
        # Eight values fill a whole number of bytes, so the k-th value has the same bit offset in every group.
        packed = np.zeros((len(groups), width + 8), np.uint8)
        for slot in range(8):
            byte, bit = divmod(slot * width, 8)
            np.ndarray(len(packed), "<u8", packed, byte, packed.strides[:1])[
                :
            ] |= groups[:, slot] << np.uint64(bit)
        return cls(width, np.append(packed[:, :width], np.zeros(8, np.uint8)))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        words = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))[
            bit_offsets >> 3
        ]
        return (words >> (bit_offsets & 7)) & (2**self.width - 1)

    def first(self, count: int) -> np.ndarray:
        """Unpack the first ``count`` values, in groups of eight to match the storage layout."""
        groups = np.empty((count // 8 + 1, 8), np.int64)
        for slot in range(8):
            byte, bit = divmod(slot * self.width, 8)
            groups[:, slot] = (
                np.ndarray(len(groups), "<i8", self.data, byte, (self.width,)) >> bit
            )
        return groups.ravel()[:count] & (2**self.width - 1)


@dataclass(frozen=True)
class Bitmap:
    """A bit vector of fewer than 2 ** 32 bits, with a rank directory of the set bits before each 256-bit block."""

    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, flags: np.ndarray) -> Bitmap:
        padded = np.zeros(
            (len(flags) // (64 * _BLOCK_WORDS) + 1) * 64 * _BLOCK_WORDS, bool
        )
        padded[: len(flags)] = flags
        words = np.packbits(padded, bitorder="little").view("<u8")
        return cls(
            words,
            counts_to_offsets(np.bitwise_count(words))[:-1:_BLOCK_WORDS].astype(
                np.uint32
            ),
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            (
                self.words.view(np.uint8)[positions >> 3]
                >> (positions.astype(np.uint8) & 7)
            )
            & 1
        ).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block = positions // (64 * _BLOCK_WORDS)
        word = positions >> 6
        low_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        total = self.ranks[block].astype(np.int64) + np.bitwise_count(
            self.words[word] & low_mask
        )
        for offset in range(_BLOCK_WORDS - 1):
            block_word = block * _BLOCK_WORDS + offset
            total += np.bitwise_count(self.words[block_word]) * (block_word < word)
        return total

    def select(self, ranks: np.ndarray, bit: int = 1) -> np.ndarray:
        """Return the position of the k-th bit equal to ``bit``, for each zero-based k in ``ranks``."""
        block_ranks = (
            self.ranks.astype(np.int64)
            if bit
            else np.arange(len(self.ranks)) * 64 * _BLOCK_WORDS - self.ranks
        )
        flip_mask = np.uint64(0 if bit else 2**64 - 1)
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        word = block * _BLOCK_WORDS
        remaining = (ranks - block_ranks[block]).astype(np.uint8)
        for _ in range(_BLOCK_WORDS - 1):
            count = np.bitwise_count(self.words[word] ^ flip_mask)
            advance = count <= remaining
            word = word + advance
            remaining = remaining - count * advance
        bits = self.words[word] ^ flip_mask
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count((bits >> bit_offset) & np.uint64(2**half - 1))
            advance = count <= remaining
            bit_offset = bit_offset + np.uint8(half) * advance
            remaining = remaining - count * advance
        return 64 * word + bit_offset

    def next_zero(self, positions: np.ndarray, zeros_before: np.ndarray) -> np.ndarray:
        """Find the first unset bit at or after each position. It is usually in the same word."""
        zero_bits = ~self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        result = positions + np.bitwise_count((zero_bits - _ONE) & ~zero_bits)
        needs_select = zero_bits == 0
        result[needs_select] = self.select(zeros_before[needs_select], 0)
        return result


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence with the low bits of each value bit-packed and the high bits unary-coded."""

    size: int
    last: int
    low: PackedInts
    high: Bitmap

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        last = int(values[-1]) if len(values) else 0
        width = min(max((last // max(len(values), 1)).bit_length() - 1, 0), 57)
        unary = np.zeros(len(values) + (last >> width) + 2, bool)
        unary[(values >> width) + np.arange(len(values))] = True
        return cls(len(values), last, PackedInts.of(values, width), Bitmap.of(unary))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return ((self.high.select(indices) - indices) << self.low.width) | self.low[
            indices
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        if len(targets) > _CACHED_QUERIES:
            batch_results = map(
                self.successor,
                np.array_split(targets, len(targets) // _CACHED_QUERIES + 1),
            )
            return tuple(map(np.concatenate, zip(*batch_results)))
        clamped = np.minimum(targets, self.last + 1)
        high = clamped >> self.low.width
        low = clamped & (2**self.low.width - 1)
        start = np.where(
            high > 0, self.high.select(np.maximum(high - 1, 0), 0) - high + 1, 0
        )
        end = self.high.next_zero(start + high, high) - high
        remaining = end - start
        active = np.flatnonzero(remaining > 0)
        while len(active):
            first, size = start[active], remaining[active]
            half = size >> 1
            is_below = self.low[first + half] < low[active]
            size = (size - is_below) >> 1
            start[active], remaining[active] = first + is_below * (half + 1), size
            active = active.compress(size > 0)
        return start, (start < end) & (self.low[start] == low)

    def reader(self, num_queries: int) -> EliasFano | DecodedEliasFano:
        """Return this sequence, or a decoded copy if decoding in one pass is cheaper than ``num_queries`` lookups."""
        if num_queries * _DECODED_PER_QUERY < self.size:
            return self
        indices = np.arange(self.size)
        high = (
            np.flatnonzero(
                np.unpackbits(self.high.words.view(np.uint8), bitorder="little").view(
                    bool
                )
            )
            - indices
        )
        return DecodedEliasFano((high << self.low.width) | self.low.first(self.size))


@dataclass(frozen=True)
class DecodedEliasFano:
    """A decoded :class:`EliasFano` sequence, kept in memory for one large batch of queries."""

    values: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self.values[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self.values, targets)
        return indices, np.append(self.values, -1)[indices] == targets


@dataclass(frozen=True)
class AddressableCodes:
    """Directly addressable codes (Brisaboa et al., 2013): variable-length integers with random access.

    Each level stores one chunk of bits per value, and a bitmap marking the values that continue on the next level. A
    value's rank in that bitmap is its index on the next level.
    """

    chunks: PackedInts
    goes_on: Bitmap | None = None
    rest: AddressableCodes | None = None

    @classmethod
    def of(
        cls, values: np.ndarray, widths: list[int] | None = None
    ) -> AddressableCodes:
        width, *remaining_widths = widths or _optimal_widths(values)
        chunks = PackedInts.of(values, width)
        if not remaining_widths:
            return cls(chunks)
        high_bits = values >> width
        return cls(
            chunks,
            Bitmap.of(high_bits > 0),
            cls.of(high_bits[high_bits > 0], remaining_widths),
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        values = self.chunks[indices]
        if self.rest:
            continued = np.flatnonzero(self.goes_on[indices])
            values[continued] |= (
                self.rest[self.goes_on.rank(indices[continued])] << self.chunks.width
            )
        return values

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the range ``[start, stop)``, using one rank query per level instead of one per value."""
        indices = np.arange(start, stop)
        values = self.chunks[indices]
        if self.rest:
            continued = np.flatnonzero(self.goes_on[indices])
            next_start = int(self.goes_on.rank(np.array([start]))[0])
            values[continued] |= (
                self.rest.between(next_start, next_start + len(continued))
                << self.chunks.width
            )
        return values


def _optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, including the bitmaps and their rank directories."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    level_sizes = [
        len(values),
        *(np.count_nonzero(values >= 2**bit) for bit in range(1, max_bits)),
    ]
    flag_bits = 1 + 32 / (64 * _BLOCK_WORDS)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                level_sizes[low] * (high - low + flag_bits * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]
