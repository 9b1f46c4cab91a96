"""Byte-level BPE tokenizer built on SentencePiece that produces the same token ids as tiktoken for a ranks file.

SentencePiece merges characters by score, whereas tiktoken merges bytes by rank. To match tiktoken, each byte is mapped
to a unique character, each token becomes a piece scored by its negated rank, and normalisation is disabled. The model
is serialised directly from the vocabulary, without training.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.llm.support.steps import Step, with_computed_columns, text_bytes
from kilnwatch.llm.support.words import (
    EncodingCache,
    unflatten_binary,
    flatten_binary,
    is_space,
    counts_to_offsets,
)

# GPT-2-style pre-tokenization pattern. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_FIRST_CHARACTER = 0x100
_BYTE_CHARACTERS = "".join(chr(_FIRST_CHARACTER + byte) for byte in range(256))

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)


def load_model(ranks_file: str | Path) -> bytes:
    """Build a SentencePiece model from a file with one base64 token and rank per line, read only on the driver."""
    lines = map(
        bytes.split, filter(bytes.strip, Path(ranks_file).read_bytes().splitlines())
    )
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if set(tokens_by_rank) != set(range(len(tokens_by_rank))):
        raise ValueError("Ranks must count from 0 without gaps.")
    return serialise_model(
        [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
    )


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a ``ModelProto`` in which each token's id is its index in ``tokens``."""
    if not {bytes([byte]) for byte in range(256)} <= set(tokens):
        raise ValueError("A byte-level vocabulary has a token for every byte.")

    # Field numbers and enum values come from sentencepiece_model.proto.
    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, piece_type),
        )

    normal_type, unknown_type, bpe_type = 1, 2, 2
    pieces = b"".join(
        encode_piece(_bytes_to_piece(token), -float(rank), normal_type)
        for rank, token in enumerate(tokens)
    )
    no_space_handling = _encode_field(3, 0) + _encode_field(4, 0) + _encode_field(5, 0)
    normaliser = _encode_field(3, _encode_field(1, b"identity") + no_space_handling)
    return (
        pieces
        + encode_piece("<unk>", 0.0, unknown_type)
        + _encode_field(2, _encode_field(3, bpe_type))
        + normaliser
    )


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenize each text into an ``ids`` column. Special-token strings are encoded as ordinary text."""
    return with_computed_columns(
        docs,
        {"text": text_bytes()},
        partial(_make_encode_step, model),
        "ids array<int>",
    )


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null for a null array or any null or unknown id."""
    return with_computed_columns(
        df, {"ids": F.col("ids")}, partial(_make_decode_step, model), "decoded binary"
    )


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""

    def make_step() -> Step:
        encode_step = _make_encode_step(model)
        decode_step = _make_decode_step(model)
        return lambda batch: (encoded := encode_step(batch)) | decode_step(
            pa.record_batch(encoded)
        )

    return with_computed_columns(
        docs, {"text": text_bytes()}, make_step, "ids array<int>, decoded binary"
    )


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _bytes_to_piece(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_CHARACTERS)[0]


def _list_pieces(processor: sentencepiece.SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.unk_id())))


def _make_encode_step(model: bytes) -> Step:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids_by_piece = {piece: [rank] for rank, piece in enumerate(_list_pieces(processor))}
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_words(words: list[str]) -> pa.ListArray:
        pre_tokens = list(map(pre_tokenize, words))
        pieces = [
            _bytes_to_piece(pre_token.encode())
            for pre_token in chain.from_iterable(pre_tokens)
        ]
        # A pre-token in the vocabulary maps directly to its id, even if BPE merges would not produce it.
        ids = pa.array(
            list(
                map(ids_by_piece.get, pieces, processor.encode(pieces, num_threads=1))
            ),
            pa.list_(pa.int32()),
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(counts_to_offsets(list(map(len, pre_tokens)))), ids.values
        )

    cache = EncodingCache(encode_words)
    return lambda batch: {"ids": cache.encode(*_split_at_whitespace(batch["text"]))}


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the start of whitespace runs. No pre-token or regex lookahead crosses these boundaries."""
    data, text_offsets = flatten_binary(texts)
    space_mask = is_space(data)
    space_starts = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    after_wide_space = (data[space_starts - 1] >= 0x80) & np.isin(
        data[space_starts - 2], _WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts[~after_wide_space]] = is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return unflatten_binary(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


def _make_decode_step(model: bytes) -> Step:
    pieces = _list_pieces(sentencepiece.SentencePieceProcessor(model_proto=model))
    vocab = pa.array(
        [bytes(ord(char) - _FIRST_CHARACTER for char in piece) for piece in pieces]
    )

    def decode_batch(batch: pa.RecordBatch) -> dict:
        id_lists = batch["ids"]
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return {
            "decoded": pc.binary_join(
                pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
            )
        }

    return decode_batch
