"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from kilnwatch.llm.pii import find_personal_data, fit_tagger, starter_examples
from kilnwatch.llm.pii.crf import CONTEXT_RADIUS, Crf, Sequences
from kilnwatch.llm.pii.patterns import SPANS_TYPE
from tests.builders import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import LONG_DOC, EDGE_CASE_DOCS, documents

MASKING_CASES = {
    "Write to jo.doe@mail.example.com, é😀 or 10.0.0.255.": "Write to <EMAIL>, é😀 or <IP>.",
    "pay with 4111 1111 1111 1111 or call +1 (555) 010-9999": "pay with <CARD> or call <PHONE>",
    "not 10.0.0.256, 4111111111111112 or +1 234": "not 10.0.0.256, 4111111111111112 or +1 234",
    "from 10.0.0.1 4111111111111111 with password=a1b2c3d4e5f6a7b8": "from <IP> <CARD_NUMBER> with <SECRET>",
    "root@10.1.2.3 logs in": "<EMAIL> logs in",
    "We met Dr. Ansa Quill at noon.": "We met Dr. <PERSON> at noon.",
    "she moved to 14 Alder Road, near us": "she moved to <ADDRESS>, near us",
    "ring (555) 010-4477 or quote SSN 078-05-1120 today": "ring <LOCAL_PHONE> or quote SSN <ID_NUMBER> today",
    'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" first': 'set token = "<SECRET>" first',
    "Licensed under the Example Public License, version 3.": "Licensed under the Example Public License, version 3.",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(starter_examples(spark))


def collect_spans(df, column):
    rows = df.select("text", column).toArrow().to_pylist()
    return [
        (row["text"], [tuple(span.values()) for span in row[column]]) for row in rows
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    n_labels = 3
    crf = Crf(
        rng.normal(size=(6, 2 * CONTEXT_RADIUS + 1, n_labels)) / 3,
        rng.normal(size=(n_labels, n_labels)),
    )
    sequences = Sequences(
        rng.integers(0, 4, lengths.sum()), lengths, rng.integers(0, 6, (5, 2))
    )
    input_order = np.argsort(sequences.tokens)
    best_labels = []
    marginals = []
    transition_counts = np.zeros((n_labels, n_labels))
    for emissions in np.split(
        crf.emissions(sequences)[input_order], np.cumsum(lengths)[:-1]
    ):
        paths = np.array(list(product(range(n_labels), repeat=len(emissions))))
        scores = emissions[np.arange(len(emissions)), paths].sum(1)
        scores += crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        probabilities = np.exp(scores) / np.exp(scores).sum()
        best_labels += paths[scores.argmax()].tolist()
        marginals += [np.bincount(labels, probabilities) for labels in paths.T]
        np.add.at(
            transition_counts, (paths[:, :-1], paths[:, 1:]), probabilities[:, None]
        )
    assert crf.viterbi(sequences).tolist() == best_labels
    assert crf.expectations(sequences)[0][input_order] == pytest.approx(
        np.array(marginals)
    )
    assert crf.expectations(sequences)[1] == pytest.approx(transition_counts)


def test_redacts_handwritten_examples(spark, tagger):
    assert (
        dict(
            collect_sorted_rows(
                find_personal_data(documents(spark, enumerate(MASKING_CASES)), tagger),
                "text",
                "redacted",
            )
        )
        == MASKING_CASES
    )


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = starter_examples(spark, 1_500, seed=1)
    expected = {
        (text, span)
        for text, spans in collect_spans(examples, "spans")
        for span in spans
    }
    rows = collect_spans(find_personal_data(examples, tagger), "spans")
    predicted = {
        (text, span)
        for text, spans in rows
        for span in spans
        if span[0] in tagger.kinds
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_pattern_spans_match_reference_regexes_and_are_preserved(
    spark, tagger, sample_docs
):
    rng = random.Random(0)
    fragments = [
        *"..@@+- ()a_é",
        "1",
        "25",
        "256",
        "007",
        "4111",
        "1111",
        "b.c",
        "1.2.3",
    ]
    fuzz_docs = [
        (0, "".join(rng.choices(fragments, k=rng.randrange(25)))) for _ in range(5_000)
    ]
    long_docs = [
        (14, LONG_DOC[1].replace(" w1 ", "\n") + " a@b.c"),
        (15, "0" * 5_000 + "1.1.1." + "9" * 5_000),
    ]
    docs = [*EDGE_CASE_DOCS, *long_docs, *sample_docs, *fuzz_docs]
    rows = (
        find_personal_data(documents(spark, docs), tagger)
        .select("text", "pattern_spans", "spans")
        .collect()
    )
    assert len(rows) == len(docs)
    for text, pattern_spans, spans in rows:
        assert list(map(tuple, pattern_spans)) == brute_force.pattern_spans(text)
        assert spans[: len(pattern_spans)] == pattern_spans


def test_plain_prose_is_not_redacted(spark, tagger, sample):
    prose_docs = [
        (doc["doc_id"], doc["text"])
        for doc in sample
        if not any(map(str.isdigit, doc["text"]))
    ]
    assert (
        collect_sorted_rows(
            find_personal_data(documents(spark, prose_docs), tagger),
            "doc_id",
            "redacted",
        )
        == prose_docs
    )


def test_tagger_learns_only_entity_types_in_training_data(spark):
    rows = [
        (f"badge B-{n} was seen {n} times", [("badge", 6, 11)]) for n in range(100, 140)
    ]
    rows_with_nulls = [(None, None), ("no badge", [None, (None, 0, 2)])]
    docs = documents(spark, [(1, "badge B-987 was lost")])
    for training_rows, expected in (
        (rows + rows_with_nulls, "badge <BADGE> was lost"),
        ([], "badge B-987 was lost"),
    ):
        tagger = fit_tagger(
            spark.createDataFrame(training_rows, f"text string, spans {SPANS_TYPE}")
        )
        assert collect_sorted_rows(find_personal_data(docs, tagger), "redacted") == [
            (expected,)
        ]
