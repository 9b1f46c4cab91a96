"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a raw-content Zstandard dictionary built from sample text. Texts are compressed in small chunks and
the sizes summed, because back-references within a long text would mask the differences between dictionaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnwatch.llm.support.steps import Step, with_computed_columns, text_bytes
from kilnwatch.llm.support.words import as_strings
from kilnwatch.operators.joins import LookupTable

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PIECE_BYTES = 2048
_EXCERPT_CHARS = 2048
_LEVEL = 5
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def fit_dictionaries(
    docs: DataFrame, sample_docs: int = 256, dictionary_bytes: int = 65_536
) -> dict[str, bytes]:
    """Build a compression dictionary per ``lang`` from the prefixes of up to ``sample_docs`` distinct texts.

    Sampling depends only on text content. Rows with a null language or no letters are ignored. Raises ``ValueError``
    for more than :data:`MAX_LANGUAGES` languages, because classification compresses every text once per language.
    """
    labelled_docs = docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(F.col("lang").cast("string"), F.xxhash64("text").alias("draw"), "text")
    languages = LookupTable(
        labelled_docs.groupBy("lang").agg(
            F.approx_count_distinct("draw").alias("texts")
        ),
        ["lang"],
    )
    if languages.size > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has {languages.size} values; at most {MAX_LANGUAGES} are supported."
        )
    samples = (
        languages.join_to(labelled_docs)
        .where(F.pmod("draw", "texts") < 2 * sample_docs)
        .select(
            "lang",
            "draw",
            F.make_valid_utf8(F.substring("text", 1, _EXCERPT_CHARS)).alias("text"),
        )
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("rank") <= sample_docs)
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "text")))["text"])
    )
    return {
        lang: _build_dictionary(texts, dictionary_bytes)
        for lang, texts in samples.collect()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict the language from ``text`` alone, adding ``lang_pred``, ``score`` and ``rejected`` columns.

    The score is the fraction of bytes the best dictionary saves over the second best, or over an empty dictionary if
    there is only one language. Predictions scoring below ``min_margin`` are rejected. Ties score 0 and resolve to the
    language that sorts first. If the text has no letters or there are no dictionaries, the result is a rejected ``und``.
    """
    make_step = partial(
        _make_classify_step, dict(sorted(dictionaries.items())), min_margin
    )
    return with_computed_columns(
        docs,
        {"text": text_bytes()},
        make_step,
        "lang_pred string, score double, rejected boolean",
    )


def _words(text: str) -> list[bytes]:
    """Split text into lowercase words, dropping ASCII non-letters.

    Case, digits and punctuation carry little language signal and break up dictionary matches.
    """
    return text.lower().encode().translate(_LETTERS_ONLY).split()


def _build_dictionary(texts: list[str], dict_size: int) -> bytes:
    bytes_per_text = math.ceil(1.5 * dict_size / len(texts))
    return b"".join(
        b" " + b" ".join(dict.fromkeys(_words(text)))[:bytes_per_text] for text in texts
    )[:dict_size].ljust(8)


def _make_compressor(dictionary: bytes, dict_size: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_PIECE_BYTES,
        dict_size=dict_size,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _make_classify_step(dictionaries: dict[str, bytes], min_margin: float) -> Step:
    languages = list(dictionaries)
    dict_contents = [
        *dictionaries.values(),
        *([bytes(8)] if len(languages) == 1 else []),
    ]
    compressors = [
        _make_compressor(content, max(map(len, dict_contents)))
        for content in dict_contents
    ]

    def classify(text: str) -> tuple[str, float, bool]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        normalised = b" ".join([b"", *_words(text), b""])
        chunks = [
            normalised[start : start + _PIECE_BYTES]
            for start in range(0, len(normalised), _PIECE_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in compressors
        ]
        best_idx = int(np.argmin(sizes[: len(languages)]))
        margin = max(
            0.0, 1 - sizes[best_idx] / min(sizes[:best_idx] + sizes[best_idx + 1 :])
        )
        return languages[best_idx], margin, margin < min_margin

    def classify_batch(batch: pa.RecordBatch) -> dict:
        return dict(
            zip(
                ("lang_pred", "score", "rejected"),
                zip(*map(classify, as_strings(batch["text"]))),
            )
        )

    return classify_batch
