"""CGK embedding: fingerprints whose Hamming distance tracks edit distance (Chakraborty et al., 2016).

A random walk scans a text, and a random bit keyed by the step and the current character decides whether it advances.
All texts share these random bits. After an insertion, two walks read different characters and advance independently
until they realign, after which they stay aligned. The fingerprint consists of bits sampled uniformly along the walks.

Walks rarely realign after many edits, so near-duplicate detection also applies LSH banding to MinHash signatures of
character n-grams. An edit changes only the n-grams that overlap it, so near duplicates share most of their n-grams
regardless of text length.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.llm.support.hamming_join import MultiIndex, similar_groups
from kilnwatch.llm.support.linking import Matcher
from kilnwatch.llm.support.steps import (
    BATCH_BYTES,
    Step,
    with_computed_columns,
    text_bytes,
)
from kilnwatch.llm.support.words import (
    as_strings,
    from_matrix,
    counts_to_offsets,
    run_start_mask,
    mix64,
    window_hashes,
)

BANDS = MultiIndex(chunks=16, chunk_symbols=5, errors=0)
BITS = 8 * BANDS.symbols

_COIN_ROWS = 1021
_LONGEST_WALK = 2**40

# If edits change at most 1/6 of the n-grams, the Jaccard similarity is at least 5/7. The probability that such a pair
# shares none of the 64 MinHash bands, or fewer than 186 of their 320 symbols, is below 1e-5.
_SEARCH = MultiIndex(BANDS.chunks + 64, BANDS.chunk_symbols, errors=0)
_GRAMS_PER_SPOILED = 6
_LEAST_SHARED_MINIMA = 186
_WIDEST_GRAM = 8
_GRAMS_AT_ONCE = 1024

_FEW_PAIRS = 3
_CELLS_AT_ONCE = 2**17
_WIDEST_STRIDE = 1024
_COUNTED_WIDTH = 3
_COUNTED_BINS = 2048


def fingerprint(
    rows: DataFrame,
    columns: Mapping[str, str] | None = None,
    seed: int = 0,
    walks: int = BANDS.chunks,
) -> DataFrame:
    """Add a binary fingerprint of :data:`BITS` bits per text column. ``columns`` maps input names to output names.

    The default maps ``text`` to ``fingerprint``. A fingerprint depends only on the text, the seed and the number of
    ``walks`` its bits are split across, and is all zeros for null or empty text. Each walk costs one pass over the text
    and adds a chance to realign after an edit. Near-duplicate detection uses the default of one walk per band.
    """
    if walks < 1 or BANDS.chunks % walks:
        raise ValueError(
            f"The walks must share the {BANDS.chunks} bands of a fingerprint evenly."
        )
    columns = columns or {"text": "fingerprint"}
    inputs = {
        output_col: text_bytes(input_col) for input_col, output_col in columns.items()
    }
    output_schema = ", ".join(f"`{output_col}` binary" for output_col in inputs)
    return with_computed_columns(
        rows,
        inputs,
        partial(_make_fingerprint_step, seed, walks),
        output_schema,
        BATCH_BYTES,
    )


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate the fraction of the longer walk on which two fingerprinted texts agree (0 to 1; 1 for equal texts)."""

    def slice_as_bigint(column: Column | str, start: int) -> Column:
        return F.conv(F.hex(F.substring(column, start + 1, 7)), 16, 10).cast("bigint")

    distances = [
        F.bit_count(
            slice_as_bigint(one, start).bitwiseXOR(slice_as_bigint(other, start))
        )
        for start in range(0, BITS // 8, 7)
    ]
    return F.greatest(1 - 2 * reduce(add, distances) / BITS, F.lit(0.0))


def edit_distance_groups(
    docs: DataFrame,
    max_edits: int | None = None,
    chars_per_edit: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates by edit distance, returning only ``doc_id`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component. Two texts match if they differ by at most one
    edit per ``chars_per_edit`` code points of the shorter text, capped at ``max_edits`` if given.

    Candidate pairs share a fingerprint band or a MinHash band and are verified by exact edit distance, so there are no
    false positives. The false negative rate at the edit limit is below 1e-5 for any text length. If ``chars_per_edit``
    is below 6, all pairs are candidates.

    Identical texts always match, and null text is treated as empty. Rows with the same ``doc_id`` count as one
    document, and rows with a null ``doc_id`` have no component.
    """
    if (max_edits is not None and max_edits < 0) or chars_per_edit < 1:
        raise ValueError(
            "The number of edits is not negative, and each needs at least one character."
        )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    make_step = partial(_make_signature_step, seed, chars_per_edit)
    signatures = with_computed_columns(
        texts, {"text": text_bytes()}, make_step, "signature binary", BATCH_BYTES
    )
    signatures = signatures.withColumn("digest", F.unhex(F.sha2(text_bytes(), 256)))
    return similar_groups(
        docs,
        signatures,
        _SEARCH,
        _are_candidates,
        partial(_make_edit_distance_matcher, max_edits, chars_per_edit),
    )


def within_edits(one: str, other: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``, using diagonal transition (Ukkonen, 1985)."""
    target_diag = len(other) - len(one)
    limit = min(limit, max(len(one), len(other)))
    if abs(target_diag) > limit:
        return False
    left_codes = np.append(_code_points(one), -1)
    right_codes = np.append(_code_points(other), -2)

    # Furthest offset reached on each diagonal. Negative diagonals index from the end of the array.
    wavefront = np.full(2 * limit + 3, -2)
    wavefront[0] = _find_first_mismatch(one, other, 0, 0)
    for edits in range(1, limit + 1):
        if wavefront[target_diag] == len(one):
            break
        remaining = limit - edits
        diags = np.arange(
            max(-edits, target_diag - remaining, -len(one)),
            min(edits, target_diag + remaining, len(other)) + 1,
        )
        starts = np.maximum(
            np.maximum(wavefront[diags], wavefront[diags + 1]) + 1, wavefront[diags - 1]
        )
        wavefront[diags] = starts = np.minimum(
            starts, np.minimum(len(one), len(other) - diags)
        )
        is_match = left_codes[starts] == right_codes[starts + diags]
        for start, diag in zip(starts[is_match].tolist(), diags[is_match].tolist()):
            wavefront[diag] = _find_first_mismatch(one, other, start + 1, diag)
    return bool(wavefront[target_diag] == len(one))


def _find_first_mismatch(one: str, other: str, start: int, shift: int) -> int:
    """Return the first index ``i >= start`` where ``one[i] != other[i + shift]`` or either string ends."""
    end, stride = min(len(one), len(other) - shift), 1
    while stride and start < end:
        stop = min(start + stride, end)
        if one[start:stop] == other[start + shift : stop + shift]:
            start, stride = stop, 2 * stride
        else:
            stride //= 2
    return start


class _BatchEditMatcher:
    """Vectorised one-to-many equivalent of :func:`within_edits`."""

    def __init__(self, texts: list[str]) -> None:
        self.texts = texts
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = counts_to_offsets(self.lengths + 1)

    def within_edits(
        self, row: int, candidates: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` whose edit distance to ``row`` is within their respective ``limits``."""
        if len(candidates) > _FEW_PAIRS:
            # Prefilter on n-gram counts: an edit removes at most the n-grams that overlap it.
            surplus = np.maximum(
                self._gram_counts[candidates] - self._gram_counts[row], 0
            ).sum(axis=1, dtype=np.int32)
            length_deficit = np.maximum(self.lengths[row] - self.lengths[candidates], 0)
            is_feasible = surplus + length_deficit <= _COUNTED_WIDTH * limits
            candidates, limits = candidates[is_feasible], limits[is_feasible]
        if len(candidates) <= _FEW_PAIRS:
            pairs = zip(candidates.tolist(), limits.tolist())
            return candidates[
                [
                    within_edits(self.texts[row], self.texts[idx], limit)
                    for idx, limit in pairs
                ]
            ]
        batch_size = max(_CELLS_AT_ONCE // (2 * int(limits.max()) + 3), 1)
        batches = [
            slice(start, start + batch_size)
            for start in range(0, len(candidates), batch_size)
        ]
        return np.concatenate(
            [
                self._reaching_the_end(row, candidates[batch], limits[batch])
                for batch in batches
            ]
        )

    @cached_property
    def _gram_counts(self) -> np.ndarray:
        ngram_hashes = (
            window_hashes(_code_points(text).astype(np.uint64), _COUNTED_WIDTH)
            for text in self.texts
        )
        bins_per_text = (
            (hashes % _COUNTED_BINS).astype(np.intp) for hashes in ngram_hashes
        )
        return np.array(
            [np.bincount(bins, minlength=_COUNTED_BINS) for bins in bins_per_text],
            np.int32,
        )

    @cached_property
    def _tape(self) -> np.ndarray:
        """All texts concatenated in the smallest dtype that fits their alphabet. Codes start at 2; 0 ends each text."""
        code_points = _code_points(" ".join([*self.texts, " " * _WIDEST_STRIDE]))
        dense_codes = np.cumsum(np.bincount(code_points) > 0) + 1
        buffer = dense_codes.astype(np.min_scalar_type(dense_codes[-1]))[code_points]
        buffer[self.starts[1:] - 1] = 0
        return buffer

    def _reaching_the_end(
        self, row: int, candidates: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` within their edit limits, advancing all diagonals of all pairs one edit at a time.

        ``wavefront`` has one row per diagonal and one column per pair.
        """
        query_len = int(self.lengths[row])
        max_limit = int(limits.max())
        buffer = self._tape
        query = np.append(
            buffer[self.starts[row] :][:query_len],
            np.ones(_WIDEST_STRIDE + 1, buffer.dtype),
        )
        query_windows = sliding_window_view(query, _WIDEST_STRIDE)
        buffer_windows = sliding_window_view(buffer, _WIDEST_STRIDE)
        main_diag, matches = max_limit + 1, []
        wavefront = np.full((2 * main_diag + 1, len(candidates)), -1, np.int32)
        for edits in range(max_limit + 1):
            lengths = self.lengths[candidates].astype(np.int32)
            remaining = max_limit - edits
            target_diags = lengths - query_len
            low = max(-edits, int(target_diags.min()) - remaining, -query_len)
            high = min(edits, int(target_diags.max()) + remaining)
            diags = np.arange(low, high + 1, dtype=np.int32)[:, None]
            band = wavefront[max_limit + low : main_diag + high + 2]
            starts = np.maximum(np.maximum(band[1:-1], band[2:]) + 1, band[:-2])
            starts = np.minimum(starts, np.clip(lengths - diags, 0, query_len))
            offsets = np.minimum(starts + diags, lengths) + self.starts[candidates]
            _extend_matches(
                query_windows,
                buffer_windows,
                starts,
                offsets,
                np.flatnonzero(query.take(starts) == buffer.take(offsets)),
            )
            band[1:-1] = starts
            is_match = (
                wavefront[main_diag + target_diags, np.arange(len(candidates))]
                == query_len
            )
            matches.append(candidates[is_match])
            is_active = ~is_match & (limits > edits)
            if not is_active.any():
                break
            if not is_active.all():
                candidates = candidates[is_active]
                limits = limits[is_active]
                wavefront = wavefront.compress(is_active, axis=1)
        return np.concatenate(matches)


def _extend_matches(
    one: np.ndarray,
    other: np.ndarray,
    starts: np.ndarray,
    offsets: np.ndarray,
    cells: np.ndarray,
) -> None:
    """Advance the given ``cells`` of ``starts`` in place to the next mismatch.

    ``one`` and ``other`` are sliding window views, indexed by ``starts`` and ``offsets`` respectively.
    """
    left_pos = starts.take(cells) + 1
    right_pos = offsets.take(cells) + 1
    stride = 1
    while len(cells):
        stride = min(
            8 * stride, _WIDEST_STRIDE, max(32 * _CELLS_AT_ONCE // len(cells), 1)
        )
        mismatches = one[left_pos, :stride] != other[right_pos, :stride]
        first_mismatch = mismatches.argmax(axis=1)
        is_active = (first_mismatch == 0) & ~mismatches[:, 0]
        starts.put(cells, left_pos + first_mismatch)
        cells = cells[is_active]
        left_pos = left_pos[is_active] + stride
        right_pos = right_pos[is_active] + stride


def _are_candidates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    is_equal = others == one
    bands = is_equal[:, : BANDS.symbols].reshape(
        len(others), BANDS.chunks, BANDS.chunk_symbols
    )
    shared_minhashes = is_equal[:, BANDS.symbols :].sum(axis=1, dtype=np.uint16)
    return bands.all(axis=2).any(axis=1) | (shared_minhashes >= _LEAST_SHARED_MINIMA)


def _make_edit_distance_matcher(
    max_edits: int | None, chars_per_edit: int, texts: pa.Array
) -> Matcher:
    strings = as_strings(texts)
    histograms = np.array(
        [np.bincount(_to_symbols(text), minlength=256) for text in strings], np.int32
    )
    matcher = _BatchEditMatcher(strings)
    allowed_edits = (matcher.lengths // chars_per_edit).clip(0, max_edits)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        # Prefilter on symbol counts: an edit reduces one text's surplus over the other by at most one symbol.
        limits = np.minimum(allowed_edits[candidates], allowed_edits[row])
        length_deficit = np.maximum(
            matcher.lengths[row] - matcher.lengths[candidates], 0
        )
        is_feasible = (
            np.maximum(histograms[candidates] - histograms[row], 0).sum(axis=1)
            + length_deficit
            <= limits
        )
        return matcher.within_edits(row, candidates[is_feasible], limits[is_feasible])

    return find_matches


def _make_signature_step(seed: int, chars_per_edit: int) -> Step:
    walks = _RandomWalks(seed, BANDS.chunks)
    multipliers = (
        np.random.RandomState(seed).randint(
            0, 2**32, (_SEARCH.symbols - BANDS.symbols, 1), np.uint32
        )
        | 1
    )

    def compute_minhash(text: str) -> np.ndarray:
        # Multiplying by an odd number permutes the odd 32-bit integers.
        hashes = _grams(text, chars_per_edit).astype(np.uint32) | 1
        chunks = (
            hashes[start : start + _GRAMS_AT_ONCE]
            for start in range(0, len(hashes), _GRAMS_AT_ONCE)
        )
        minhashes = reduce(
            np.minimum, ((multipliers * chunk).min(axis=1) for chunk in chunks)
        )
        return mix64(minhashes.astype(np.uint64)).astype(np.uint8)

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].dictionary_encode()
        unique_texts = as_strings(texts.dictionary)
        signatures = np.hstack(
            [
                walks.sample(unique_texts),
                [compute_minhash(text) for text in unique_texts],
            ]
        )
        return {"signature": from_matrix(signatures).take(texts.indices)}

    return compute_signatures


def _grams(text: str, chars_per_edit: int) -> np.ndarray:
    """Hash each character n-gram of the padded text.

    Repeated n-grams are salted with their occurrence number, so repetition does not reduce the distinct hash count.
    """
    ngram_size = min(chars_per_edit // _GRAMS_PER_SPOILED, _WIDEST_GRAM)
    if not ngram_size:
        return np.zeros(1, np.uint64)
    padding = " " * ngram_size
    hashes = np.sort(
        window_hashes(
            _code_points(padding + text + padding).astype(np.uint64), ngram_size
        )
    )
    if len(text) < chars_per_edit:
        # A text this short can only match exactly, so a single hash is enough.
        return hashes.sum(keepdims=True)
    indices = np.arange(len(hashes), dtype=np.uint64)
    return mix64(
        hashes + indices - np.maximum.accumulate(indices * run_start_mask(hashes))
    )


def _make_fingerprint_step(seed: int, count: int) -> Step:
    walks = _RandomWalks(seed, count)

    def compute_fingerprints(batch: pa.RecordBatch) -> dict:
        texts = pa.concat_arrays(batch.columns).dictionary_encode()
        fingerprints = from_matrix(walks.sample(as_strings(texts.dictionary))).take(
            texts.indices
        )
        return {
            name: fingerprints.slice(i * len(batch), len(batch))
            for i, name in enumerate(batch.column_names)
        }

    return compute_fingerprints


class _RandomWalks:
    """Random walk tables shared by all texts. Each walk has its own 256 symbols, the first marking end of text."""

    def __init__(self, seed: int, count: int) -> None:
        rng = np.random.RandomState(seed)
        coin_flips = rng.randint(0, 2, (_COIN_ROWS, 256 * count)).astype(
            np.intp, copy=False
        )
        coin_flips[:, ::256] = 0
        self.count, self.coins = count, list(coin_flips)

        # Reservoir sampling of size 1 per bit: step t replaces the bit with probability 1 / (t + 1). The sampled step
        # is then uniform for any walk length, and matches the step sampled by a longer walk whenever possible.
        bits_by_step: dict[int, list[int]] = {}
        for bit in range(BITS // count):
            step = 0
            while step < _LONGEST_WALK:
                bits_by_step.setdefault(step, []).append(bit)
                step = int((step + 1) / (1 - rng.random_sample()))
        self.samples = [
            (step, bits, rng.randint(0, 2, (256 * count, len(bits)), bool))
            for step, bits in sorted(bits_by_step.items())
        ]

    def sample(self, texts: list[str]) -> np.ndarray:
        """Return one row of fingerprint bytes per text. Each step is vectorised across all walks and texts."""
        sequences = [_to_symbols(text) for text in texts]
        positions = np.repeat(
            counts_to_offsets([len(symbols) for symbols in sequences])[:-1], self.count
        )
        active_walks = np.arange(len(positions))
        alphabet_offsets = 256 * (active_walks % self.count)
        result = np.zeros((len(positions), BITS // self.count), bool)
        steps_done = 0
        coin_flips = self.coins
        read_symbols = np.concatenate(sequences).take
        for sample_step, bits, bit_values in self.samples:
            for step in range(steps_done, sample_step):
                positions += coin_flips[step % _COIN_ROWS].take(
                    alphabet_offsets + read_symbols(positions)
                )
            steps_done = sample_step
            is_active = read_symbols(positions) > 0
            positions = positions[is_active]
            active_walks = active_walks[is_active]
            alphabet_offsets = alphabet_offsets[is_active]
            if not len(active_walks):
                break
            result[active_walks[:, None], bits] = bit_values[
                alphabet_offsets + read_symbols(positions)
            ]
        return np.packbits(result.reshape(len(texts), BITS), axis=1)


def _to_symbols(text: str) -> np.ndarray:
    """Map each character to a symbol from 1 to 255 and append 0 as the end-of-text marker."""
    symbols = np.zeros(len(text) + 1, np.uint8)
    symbols[:-1] = _code_points(text) % 255 + 1
    return symbols


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
