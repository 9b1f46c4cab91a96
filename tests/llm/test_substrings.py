import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kilnwatch.llm import substrings
from kilnwatch.llm.support.exchange import MAX_FAN_OUT
from kilnwatch.llm.support.words import Words, sorted_distinct, window_hashes
from tests.builders import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_DOC,
    EDGE_CASE_DOCS,
    documents,
    in_order,
    generate_words,
)
from tests.test_recovery import fail_first_task_attempt

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def assert_matches_brute_force(df, docs, window):
    deduplicated_df = substrings.remove_repeated_passages(df, window)
    assert collect_sorted_rows(deduplicated_df, *RESULT_COLUMNS) == in_order(
        brute_force.without_repeats(docs, window)
    )


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    docs = [(2, "a b c d"), (3, "x b c y"), (4, "x a\tb  c d e"), (1, "p q r p q r")]
    expected = [
        (1, 6, 0, "p q r p q r"),
        (2, 4, 0, "a b c d"),
        (3, 4, 0, "x b c y"),
        (4, 6, 4, "x e"),
    ]
    assert (
        collect_sorted_rows(
            substrings.remove_repeated_passages(documents(spark, docs), 3),
            *RESULT_COLUMNS
        )
        == expected
    )


def test_handles_edge_cases_and_long_documents(spark):
    docs = [*EDGE_CASE_DOCS, LONG_DOC]
    assert_matches_brute_force(documents(spark, docs), docs, 13)


@pytest.mark.parametrize("window", [1, 4, 13])
def test_small_vocabulary_texts_match_brute_force(spark, window):
    docs = [
        (doc_id, " ".join(generate_words(doc_id, doc_id % 90, vocabulary=3)))
        for doc_id in range(200)
    ]
    assert_matches_brute_force(documents(spark, docs), docs, window)


def test_removes_frequent_passage_with_extra_shuffles_and_task_retries(
    spark, configure, monkeypatch
):
    passage = generate_words(0, 55)
    docs = [
        (
            n,
            " ".join(
                generate_words(n, 20) + passage * (n % 3 == 0) + generate_words(-n, 5)
            ),
        )
        for n in range(1, 900)
    ]
    hot_keys = sorted_distinct(
        window_hashes(Words(pa.array([" ".join(passage).encode()])).hashes(), 4)
    )
    monkeypatch.setattr(substrings, "frequent_keys", lambda *_: (hot_keys, None))
    configure(MAX_FAN_OUT, 2)
    assert_matches_brute_force(
        fail_first_task_attempt(documents(spark, docs)), docs, 13
    )


def test_preserves_extra_columns(spark):
    docs = documents(spark, [(1, "a")]).withColumn("nested", F.array(F.lit(1)))
    assert collect_sorted_rows(
        substrings.remove_repeated_passages(docs), "start", "text_hash", "nested"
    ) == [("extra", "extra", [1])]
