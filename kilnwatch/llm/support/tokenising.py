"""Batch text encoding with the tokenizers library, using a cache to avoid encoding repeated words."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import partial
from itertools import batched, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kilnwatch.llm.support.words import (
    EncodingCache,
    Words,
    as_strings,
    unflatten_binary,
    flatten_binary,
)

_PROBE_TEXT = " One  two,\tit's\n3 \r\n\x0b\x0c é ΟΔΟΣ 45 . ! " + " ".join(
    f"a{mark}b" for mark in string.punctuation
)
_WORDS_PER_CALL = 64


def make_batch_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes UTF-8 texts as token ids with the given tokenizer, adding no special tokens.

    Texts are encoded word by word if a probe text shows that the tokenizer drops whitespace and splits at punctuation.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation = "".join(set(string.punctuation) - set(added_token_chars))
    cache = EncodingCache(
        partial(_encode_words, tokenizer, _end_of_word_ids(tokenizer))
    )

    def encode_full_texts(texts: pa.Array) -> pa.ListArray:
        return _encode(tokenizer, as_strings(texts))

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        words = Words(_separate_punctuation(punctuation, texts))
        return cache.encode(words.values, words.offsets)

    probe = pa.array([_PROBE_TEXT.encode()])
    return (
        encode_by_word
        if encode_by_word(probe).equals(encode_full_texts(probe))
        else encode_full_texts
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _end_of_word_ids(tokenizer: Tokenizer) -> np.ndarray:
    """Return the ids of the tokens that have the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab() if suffix else {}
    return np.array(
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)],
        int,
    )


def _encode_words(
    tokenizer: Tokenizer, word_end_ids: np.ndarray, words: list[str]
) -> pa.ListArray:
    """Encode each word, joining alphabetic words for speed if end-of-word tokens can split the result again."""
    is_alpha = np.array(list(map(str.isalpha, words)), bool) & (len(word_end_ids) > 0)
    ids = _encode(
        tokenizer,
        list(map(" ".join, batched(compress(words, is_alpha), _WORDS_PER_CALL))),
    ).flatten()
    end_offsets = np.flatnonzero(np.isin(ids, word_end_ids)) + 1
    if len(end_offsets) != is_alpha.sum():
        return _encode(tokenizer, words)
    alpha_ids = pa.ListArray.from_arrays(np.append(0, end_offsets), ids)
    other_ids = _encode(tokenizer, list(compress(words, ~is_alpha)))
    return pa.concat_arrays([alpha_ids, other_ids]).take(
        np.argsort(np.argsort(~is_alpha, kind="stable"))
    )


def _separate_punctuation(punctuation: str, texts: pa.Array) -> pa.Array:
    """Insert a space before each ``punctuation`` character that follows an ASCII letter."""
    data, offsets = flatten_binary(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    positions = np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] != 0x20)) + 1
    positions = positions[np.isin(data[positions], list(punctuation.encode()))]
    return unflatten_binary(
        np.insert(data, positions, 0x20), offsets + np.searchsorted(positions, offsets)
    )
