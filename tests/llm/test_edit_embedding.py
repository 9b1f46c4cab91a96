import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilnwatch.llm import edit_embedding
from kilnwatch.llm.edit_embedding import (
    BITS,
    edit_distance_groups,
    fingerprint,
    fingerprint_similarity,
    within_edits,
)
from kilnwatch.llm.queries import lightly_edited_copies
from tests.builders import make_dataframe, table, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import LONG_DOC, EDGE_CASE_DOCS, documents, generate_words


def add_typos(text: str, num_typos: int, seed: int) -> str:
    """Return a copy of ``text`` with random character insertions, deletions and substitutions."""
    rng, characters = random.Random(seed), list(text)
    for _ in range(num_typos):
        pos, (num_deleted, inserted) = rng.randrange(len(characters)), rng.choice(
            [(0, "q"), (1, ""), (1, "q")]
        )
        characters[pos : pos + num_deleted] = inserted
    return "".join(characters)


def compute_similarities(spark, pairs):
    pairs_df = make_dataframe(
        spark,
        "n int, one string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    fingerprints = fingerprint(pairs_df.coalesce(2), {"one": "a", "other": "b"})
    return np.array(
        [
            sim
            for _, sim in collect_sorted_rows(
                fingerprints.select("n", fingerprint_similarity("a", "b"))
            )
        ]
    )


@given(st.text("abc", max_size=12), st.text("abc", max_size=12), st.integers(0, 12))
def test_within_edits_matches_brute_force(left, right, max_edits):
    assert within_edits(left, right, max_edits) == (
        brute_force.edit_distance(left, right) <= max_edits
    )


def test_fingerprint_depends_only_on_text(spark):
    rows = set(
        collect_sorted_rows(
            fingerprint(documents(spark, EDGE_CASE_DOCS).coalesce(1)),
            "text",
            "fingerprint",
        )
    )
    assert rows == set(
        collect_sorted_rows(
            fingerprint(documents(spark, EDGE_CASE_DOCS).repartition(6)),
            "text",
            "fingerprint",
        )
    )
    fingerprints = dict(rows)
    assert fingerprints[None] == fingerprints[""] == bytes(BITS // 8)
    assert len(set(fingerprints.values())) == len(rows) - 1


def test_similarity_is_robust_to_insertions_and_deletions(spark, sample):
    texts = [doc["text"] for doc in sample if 1_000 < doc["n_chars"] < 4_000][:100]
    assert (
        np.median(
            compute_similarities(
                spark, [(text, add_typos(text, 3, n)) for n, text in enumerate(texts)]
            )
        )
        > 0.9
    )
    assert np.median(compute_similarities(spark, zip(texts, texts[1:]))) < 0.1


def test_similarity_approximates_unchanged_fraction_across_lengths(spark):
    lengths = (400, 8_000, 200_000)
    pairs = [
        (LONG_DOC[1][:length], LONG_DOC[1][: length * 3 // 4] + "ABCD" * (length // 16))
        for length in lengths
    ]
    assert np.abs(compute_similarities(spark, pairs) - 0.75).max() < 0.1


def test_recall_against_brute_force_across_lengths(spark, sample):
    sources = list(
        {
            doc["text"][:30]: doc["text"] for doc in sample if doc["n_chars"] > 2_000
        }.values()
    )[:160]
    texts = [text[: 60 * 2 ** (n % 6)] for n, text in enumerate(sources)]
    copies = [
        add_typos(text, min(1 + n % 8, len(text) // 55), n)
        for n, text in enumerate(texts)
    ]
    docs = list(enumerate([*texts, *copies, "Hallo", "Hello", "x", ""]))
    expected = brute_force.connected_components(
        docs, lambda a, b: within_edits(a, b, min(8, len(a) // 50, len(b) // 50))
    )
    actual = dict(collect_sorted_rows(edit_distance_groups(documents(spark, docs))))
    assert all(expected[actual[doc_id]] == expected[doc_id] for doc_id in expected)
    recalled = [
        actual[doc_id] == group_id
        for doc_id, group_id in expected.items()
        if group_id != doc_id
    ]
    assert len(recalled) >= len(copies) > 100
    assert np.mean(recalled) >= 0.95


def test_rejects_invalid_parameters(spark):
    docs_df = documents(spark, [])
    with pytest.raises(ValueError, match="evenly"):
        fingerprint(docs_df, walks=3)
    with pytest.raises(ValueError, match="at least one character"):
        edit_distance_groups(docs_df, chars_per_edit=0)


def test_groups_contain_only_near_duplicates(spark, sample):
    texts = list(
        {
            doc["text"][300:340]: doc["text"]
            for doc in sample
            if 1_000 < doc["n_chars"] < 4_000
        }.values()
    )[:150]
    texts = [f"{text} {str(n) * 30}" for n, text in enumerate(texts)]
    copies = [
        (1_000 + n, add_typos(text, 1 + n % 6, n)) for n, text in enumerate(texts)
    ]
    non_matches = [(2_000 + n, text + "q" * 20) for n, text in enumerate(texts)]
    edge_cases = [(-3, None), (-2, ""), (-1, "x"), (-1, "x"), (None, "x")]
    groups = edit_distance_groups(
        documents(spark, [*enumerate(texts), *copies, *non_matches, *edge_cases]),
        max_edits=6,
    )
    actual = dict(collect_sorted_rows(groups))
    assert np.mean([actual[1_000 + n] == n for n in range(len(texts))]) >= 0.9
    assert all(
        actual[doc_id] == doc_id for doc_id, _ in [*enumerate(texts), *non_matches]
    )
    edge_case_groups = groups.where(F.isnull("doc_id") | (F.col("doc_id") < 0))
    assert collect_sorted_rows(edge_case_groups) == [
        (-3, -3),
        (-2, -3),
        (-1, -1),
        (-1, -1),
        (None, None),
    ]


def test_edit_threshold_scales_with_length_and_is_inclusive(spark, tmp_path):
    # The texts and their corrupted copies are synthetic test data.
    texts = [
        " ".join(generate_words(n, 20_000))[: 60 * 4 ** (n % 6)] for n in range(24)
    ] + ["ha " * 1_000]
    copies = [
        (100 + n, add_typos(text, len(text) // 51, n)) for n, text in enumerate(texts)
    ]
    boundary_texts = [" ".join(generate_words(50 + n, 300 * (n + 1))) for n in range(6)]
    boundary_copies = [
        (300 + n, text + "#" * (len(text) // 50 + n % 2))
        for n, text in enumerate(boundary_texts)
    ]
    docs = [
        *enumerate(texts),
        *copies,
        *enumerate(boundary_texts, 200),
        *boundary_copies,
    ]
    pq.write_table(
        table("doc_id bigint, text string", docs), tmp_path / "documents.parquet"
    )
    duplicate_ids = {doc_id for doc_id, _ in [*copies, *boundary_copies[::2]]}
    expected = [
        (doc_id, doc_id - 100 if doc_id in duplicate_ids else doc_id)
        for doc_id, _ in docs
    ]
    assert collect_sorted_rows(lightly_edited_copies(spark, str(tmp_path))) == expected


def find_linked_indices(texts, chars_per_edit):
    matcher = edit_embedding._make_edit_distance_matcher(
        None, chars_per_edit, pa.array([text.encode() for text in texts])
    )
    return [
        sorted(matcher(row, np.arange(len(texts))).tolist())
        for row in range(len(texts))
    ]


@pytest.mark.parametrize("chars_per_edit", [1, 2, 4])
def test_batched_comparison_matches_brute_force(chars_per_edit):
    rng = random.Random(chars_per_edit)
    texts = ["".join(rng.choices("aa \0😀", k=rng.randrange(14))) for _ in range(120)]

    def is_within_threshold(left, right):
        return (
            brute_force.edit_distance(left, right)
            <= min(len(left), len(right)) // chars_per_edit
        )

    expected = [
        [n for n, right in enumerate(texts) if is_within_threshold(left, right)]
        for left in texts
    ]
    assert find_linked_indices(texts, chars_per_edit) == expected


def test_matcher_avoids_pairwise_checks_for_many_near_misses(monkeypatch):
    # The text and its corrupted copies are synthetic test data.
    texts = [
        add_typos(" ".join(generate_words(1, 400))[:1_000], 8 + n % 9, n)
        for n in range(60)
    ]
    expected = [
        [
            n
            for n, b in enumerate(texts)
            if within_edits(a, b, min(len(a), len(b)) // 50)
        ]
        for a in texts
    ]
    calls = []
    monkeypatch.setattr(
        edit_embedding,
        "within_edits",
        lambda *args: calls.append(args) or within_edits(*args),
    )
    assert find_linked_indices(texts, 50) == expected
    assert len(calls) <= 3 * len(texts) < sum(map(len, expected)) < len(texts) ** 2 / 2
