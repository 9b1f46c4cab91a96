import numpy as np
import pyarrow.parquet as pq
import pytest

from kilnwatch.llm import queries
from kilnwatch.llm.quality import (
    RULES,
    estimate_accuracies,
    fit_label_model,
    score_quality,
    quality_signals,
)
from tests.builders import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import LONG_DOC, EDGE_CASE_DOCS, documents, in_order


@pytest.fixture(scope="module")
def labels(sample_dir):
    return dict(
        collect_sorted_rows(
            pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
        )
    )


def fit_and_score_quality(spark, docs):
    signals = quality_signals(documents(spark, docs))
    return score_quality(signals, fit_label_model(signals))


def test_quality_counts_match_brute_force(spark, sample_docs):
    docs = [*EDGE_CASE_DOCS, LONG_DOC, *sample_docs]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    counts = collect_sorted_rows(fit_and_score_quality(spark, docs), *columns)
    assert counts == in_order(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in docs
    )


def test_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_bad = np.linspace(0.5, 0.9, len(RULES))
    accuracy_on_good = np.linspace(0.99, 0.7, len(RULES))
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), len(RULES))) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.7
    )
    model = estimate_accuracies(RULES, *np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)


def test_label_model_outperforms_all_rules_pass_baseline(spark, sample_dir, labels):
    signals = quality_signals(queries.read_documents(spark, sample_dir))
    scored_df = score_quality(signals, fit_label_model(signals)).where(
        "NOT base_failed"
    )
    rows = collect_sorted_rows(
        scored_df.select(
            "doc_id", "kept", *[rule.vote().alias(rule.name) for rule in RULES]
        )
    )
    model_accuracy = np.mean(
        [is_kept == labels[doc_id] for doc_id, is_kept, *_ in rows if doc_id in labels]
    )
    baseline_accuracy = np.mean(
        [
            (-1 not in votes) == labels[doc_id]
            for doc_id, _, *votes in rows
            if doc_id in labels
        ]
    )
    assert model_accuracy > max(baseline_accuracy, 0.99)


@pytest.mark.parametrize("label", [0, 1], ids=["all_junk", "all_clean"])
def test_single_class_corpus_is_not_split(spark, sample, labels, label):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in sample
        if labels.get(doc["doc_id"]) == label
    ]
    predictions = collect_sorted_rows(
        fit_and_score_quality(spark, docs).where("NOT base_failed"), "kept"
    )
    assert np.mean(predictions) == pytest.approx(label, abs=0.02)


def test_base_filter_thresholds(spark):
    def make_text(n_unique, n_repeated):
        return " ".join(
            f"w{i}"
            for i in [
                *range(n_repeated),
                *range(100, 100 + n_unique),
                *range(n_repeated),
            ]
        )

    docs = enumerate(
        [make_text(49, 0), make_text(50, 0), make_text(50, 25), make_text(49, 25), None]
    )
    assert collect_sorted_rows(
        fit_and_score_quality(spark, docs), "doc_id", "base_failed"
    ) == list(enumerate([True, False, False, True, True]))
