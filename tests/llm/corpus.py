"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tests.llm.brute_force import Doc

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words n_removed kept_text text_hash start epoch position row draw block tokens score rejected lang_pred rank ids"
    " decoded node root group signature digest kept count spans redacted fingerprint quality n_tokens"
).split()


def generate_words(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), list(words)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"x{seed}y{pos}"
    return " ".join(words)


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", docs).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


_SHARED_PASSAGE = " ".join(generate_words(0, 60))

EDGE_CASE_DOCS: list[Doc] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "oNE"),
    (6, "É é   x\x1cy\x85 \x00 😀😀 中文 ΟΔΟΣ İ é ́"),
    (7, _SHARED_PASSAGE),
    (7, _SHARED_PASSAGE),
    (8, _SHARED_PASSAGE.upper().replace(" ", "\n\n")),
    (9, " ".join(generate_words(1, 40))),
    (9, _SHARED_PASSAGE),
    (10, " ".join(generate_words(1, 40))),
    (None, _SHARED_PASSAGE),
    (None, None),
    (-(2**63), f"it's  they'll 12345 <|endoftext|> {_SHARED_PASSAGE[:150]}  \n"),
    (2**63 - 1, f"a b\na b\n \n \na b \n{_SHARED_PASSAGE}"),
    (11, "ha " * 300),
    (12, "ha " * 20),
    (13, "z" * 5_000),
]

LONG_DOC: Doc = (14, " ".join([*generate_words(2, 600_000), _SHARED_PASSAGE]))
"""A document longer than one chunk that ends with the shared passage."""
