"""Each corpus operator applied to all of ``<data_dir>/documents.parquet``, with long outputs given as digests.

The tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names, unless a query
is given another.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwatch.llm import (
    bpe,
    edit_embedding,
    language,
    minhash,
    mixing,
    ngram,
    pii,
    quality,
    substrings,
    token_files,
)
from kilnwatch.llm.pii.patterns import PATTERNS
from kilnwatch.sources.workspace import materialize, create_scratch_dir

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_documents(spark, data_dir), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mixture the size of the corpus, with source weights halfway to uniform in entropy."""
    return mixing.mix_sources(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted with 20% of the documents held out."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _fold_id() == 0)
    predictions = language.identify_language(
        docs, language.fit_dictionaries(docs.where(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    model = bpe.load_model(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    return bpe.round_trip(read_documents(spark, data_dir), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose two-word shingles have a Jaccard similarity of at least 0.8."""
    return minhash.near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document; return counts and a digest of the pattern matches, and a list of all spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    detections = pii.find_personal_data(
        read_documents(spark, data_dir), pii.fit_tagger(pii.starter_examples(spark))
    )
    digest = F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PATTERNS),
        digest,
        format_spans("spans").alias("spans"),
    )


def lightly_edited_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose edit distance is at most one per 50 characters."""
    return edit_embedding.edit_distance_groups(read_documents(spark, data_dir))


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files and read back each document's start offset, token count and checksum."""
    output_dir = f"{create_scratch_dir(spark, 'tokens')}/corpus"
    docs = read_documents(spark, data_dir)
    token_files.write_token_files(
        docs, output_dir, tokenizer_file(WORD_BPE_FILE, tokenizer_dir), end_id=1
    )
    tokens = token_files.read_token_files(spark, output_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 80% of the corpus."""
    model_dir = f"{create_scratch_dir(spark, 'ngrams')}/model"
    docs = read_documents(spark, data_dir)
    ngram.train_model(docs.where(_fold_id() != 1), model_dir, order=3)
    scores = ngram.score_texts(docs, model_dir)
    return scores.select(
        "doc_id", (_fold_id() == 1).alias("held_out"), *scores.columns[1:]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, its probability of being good, and whether to keep it."""
    signals = materialize(
        quality.quality_signals(read_documents(spark, data_dir)).select(
            "doc_id", *quality.SIGNALS
        )
    )
    scored = quality.score_quality(signals, quality.fit_label_model(signals))
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def _fold_id() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5
