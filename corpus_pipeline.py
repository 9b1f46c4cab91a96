"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last return
the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; any others are dropped. Empty input produces
empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwatch.llm import bpe, language, minhash, mixing, pii
from kilnwatch.llm.queries import BYTE_BPE_FILE, read_documents, tokenizer_file
from kilnwatch.llm.support.steps import checkpoint

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents without a confident prediction.

    The model is fitted on the labelled documents. Texts with no letters are dropped, and the result is empty if no
    document is labelled.
    """
    predicted = language.identify_language(docs, language.fit_dictionaries(docs))
    return (
        predicted.where(~F.col("rejected"))
        .withColumn("lang", F.col("lang_pred"))
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row of each cluster's first.

    Rows with no words or a null id are not clustered and are always retained.
    """
    return minhash.drop_near_duplicates(
        docs.select(*COLUMNS), shingle_words=5, threshold=0.8
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. Null text stays null."""
    tagged = pii.find_personal_data(docs, pii.fit_tagger(pii.starter_examples(spark)))
    masked = tagged.withColumn(
        "text", F.when(F.col("text").isNotNull(), F.col("redacted"))
    )
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    A null source is treated as a separate source. Texts with no words are dropped.
    """
    return mixing.mix_sources(docs.select(*COLUMNS)).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as byte-level BPE ``ids`` and flag whether it round-trips. Null text yields no tokens."""
    decoded = bpe.round_trip(docs, bpe.load_model(tokenizer_file(BYTE_BPE_FILE)))
    matches = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("ids").cast("bigint")
    return decoded.select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "ids",
        matches.alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory and reading it back."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
