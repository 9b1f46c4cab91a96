"""A CRF tagger that labels the words of each line using word-shape features and nearby cue words."""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.llm.pii.crf import Crf, Sequences, fit_crf
from kilnwatch.llm.pii.patterns import is_card
from kilnwatch.llm.support.steps import text_bytes
from kilnwatch.llm.support.words import WORD_PATTERN, Words, as_strings, sorted_distinct

_MIN_CUE_COUNT = 8
_CUE = re.compile(r"[^\W\d].")
_NO_CUE = "cue "
_BOUNDARY_FEATURES = ["brief ", "digits ", "classes ", "opening ", "closing ", _NO_CUE]
_ASCII_SHAPES = bytes.maketrans(
    f"{string.ascii_letters}{string.digits}".encode(), b"a" * 26 + b"A" * 26 + b"9" * 10
)
_NON_ASCII = re.compile(r"[^\x00-\x7f]")


@dataclass(frozen=True)
class Tagger:
    """A trained PII tagger. Label 0 is non-PII and label i is ``kinds[i - 1]``. Unknown features map to id 0."""

    kinds: list[str]
    cues: list[str]
    feature_numbers: dict[str, int]
    crf: Crf

    def label(self, words: Words) -> np.ndarray:
        symbols, features = _featurise_words(words, self.cues)
        return self.crf.viterbi(
            _build_line_sequences(words, symbols, features, self.feature_numbers)
        )


def fit_tagger(labelled_df: DataFrame, max_examples: int = 5_000) -> Tagger:
    """Train on at most ``max_examples`` short rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Each word is labelled with the kind of the first span it overlaps. Null or incomplete spans are ignored, and a
    tagger trained without any spans predicts none.
    """
    training_df = labelled_df.select(text_bytes().alias("text"), "spans")
    examples = (
        training_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    )
    texts = examples["text"].combine_chunks()
    raw_spans = examples["spans"].to_pylist()
    spans = [
        [span for span in row_spans or [] if span and None not in span.values()]
        for row_spans in raw_spans
    ]
    kinds = sorted({span["kind"] for row_spans in spans for span in row_spans})

    def get_word_label(word: re.Match, row_spans: list[dict]) -> int:
        overlapping_kinds = (
            span["kind"]
            for span in row_spans
            if span["start"] < word.end() and word.start() < span["end"]
        )
        return next((kinds.index(kind) + 1 for kind in overlapping_kinds), 0)

    labels = [
        get_word_label(word, row_spans)
        for text, row_spans in zip(as_strings(texts), spans)
        for word in re.finditer(WORD_PATTERN, text)
    ]
    words = Words(texts)
    cue_counts = Counter(_extract_cue_candidates(words.values).to_pylist())
    cues = sorted(
        cue
        for cue, count in cue_counts.items()
        if count >= _MIN_CUE_COUNT and _CUE.match(cue)
    )
    symbols, features = _featurise_words(words, cues)
    feature_names = sorted({name for row in features for name in row} - {_NO_CUE})
    feature_ids = {name: feature_id for feature_id, name in enumerate(feature_names, 1)}
    crf = fit_crf(
        _build_line_sequences(words, symbols, features, feature_ids),
        np.array(labels, int),
        len(feature_ids) + 1,
        len(kinds) + 1,
    )
    return Tagger(kinds, cues, feature_ids, crf)


def _extract_cue_candidates(words: pa.Array) -> pa.Array:
    """Normalise each word into a candidate cue by lowercasing it and trimming punctuation.

    ``name=value`` becomes ``name=``, and card numbers that pass the Luhn check become ``valid checksum``.
    """
    normalised = pc.utf8_lower(
        pc.ascii_trim(words.view(pa.string()), string.punctuation)
    )
    is_number = pc.ascii_is_decimal(normalised)
    numeric_cues = [
        "valid checksum" if is_card(number) else number
        for number in normalised.filter(is_number).to_pylist()
    ]
    candidates = pc.replace_substring_regex(normalised, "=.*", "=")
    return pc.replace_with_mask(
        candidates, is_number, pa.array(numeric_cues, pa.string())
    )


def _char_shape(match: re.Match) -> str:
    character = match[0]
    return (
        "A"
        if character.isupper()
        else "a" if character.isalpha() else "9" if character.isdigit() else "~"
    )


def _shape_features(shape: str) -> list[str]:
    """Return the features of a word shape, in which each letter is ``a`` or ``A`` and each digit is ``9``."""
    stripped = shape.strip(string.punctuation) or shape
    prefix, _, suffix = shape.partition(stripped)
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    return [
        f"brief {short_shape if len(short_shape) < 8 else 'mixed'}",
        f"digits {re.sub(r'(?i)(a)+', r'a', stripped) if len(stripped) < 16 else 'long'}",
        f"classes {''.join(sorted(set(stripped) & set('aA9')))} {min(len(stripped).bit_length(), 5)} {len(short_shape) >= 8}",
        f"opening {prefix[-1:]}",
        f"closing {suffix[:1]}",
    ]


def _featurise_words(
    words: Words, cues: list[str]
) -> tuple[np.ndarray, list[list[str]]]:
    """Return each word's symbol id and each symbol's features. Words with the same shape and cue share a symbol."""
    joined_shapes = (
        b"\n".join([*words.vocabulary.to_numpy(zero_copy_only=False), b""])
        .translate(_ASCII_SHAPES)
        .decode()
    )
    shapes = pa.array(
        _NON_ASCII.sub(_char_shape, joined_shapes).split("\n")[:-1], pa.string()
    ).dictionary_encode()
    cue_ids = (
        pc.index_in(
            _extract_cue_candidates(words.vocabulary), pa.array(cues, pa.string())
        )
        .fill_null(len(cues))
        .to_numpy()
    )
    cue_names = [*cues, ""]
    pairs, symbols = np.unique(
        shapes.indices.to_numpy().astype(np.int64) * len(cue_names) + cue_ids,
        return_inverse=True,
    )
    features_by_shape = [
        _shape_features(shape) for shape in shapes.dictionary.to_pylist()
    ]
    features = [
        [
            *features_by_shape[pair // len(cue_names)],
            f"cue {cue_names[pair % len(cue_names)]}",
        ]
        for pair in pairs.tolist()
    ]
    return symbols[words.ids], [*features, _BOUNDARY_FEATURES]


def _build_line_sequences(
    words: Words,
    symbols: np.ndarray,
    features: list[list[str]],
    feature_ids: dict[str, int],
) -> Sequences:
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    lengths = np.diff(sorted_distinct(np.concatenate([words.offsets, line_starts])))
    return Sequences(
        symbols,
        lengths,
        np.array([[feature_ids.get(name, 0) for name in row] for row in features]),
    )
