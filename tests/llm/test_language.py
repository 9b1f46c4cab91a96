import numpy as np
import pytest

from kilnwatch.llm import queries
from kilnwatch.llm.language import fit_dictionaries, identify_language
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, with_conflicting_columns

RESULT_COLUMNS = ("doc_id", "lang_pred", "score", "rejected")


@pytest.fixture(scope="module")
def dictionaries(spark, sample_dir):
    return fit_dictionaries(
        with_conflicting_columns(queries.read_documents(spark, sample_dir))
    )


def test_identifies_held_out_documents_and_rejects_only_short_texts(
    spark, sample_dir, sample
):
    predicted = collect_sorted_rows(
        queries.predicted_languages(spark, sample_dir), *RESULT_COLUMNS, "held_out"
    )
    is_correct = np.array(
        [row[1] == doc["lang"] for row, doc in zip(predicted, sample, strict=True)]
    )
    score, rejected, held_out = map(np.array, list(zip(*predicted))[2:])
    assert 0.15 < held_out.mean() < 0.25
    assert is_correct[held_out].mean() > 0.97
    assert is_correct[held_out & ~rejected].mean() > 0.99
    assert all(
        doc["n_chars"] < 100
        for doc, is_rejected in zip(sample, rejected)
        if is_rejected
    )
    assert 0 <= score.min() <= score.max() <= 1


def test_dictionaries_are_bounded_and_independent_of_partitioning(
    spark, sample_dir, dictionaries
):
    assert (
        fit_dictionaries(
            queries.read_documents(spark, sample_dir).drop("doc_id").repartition(7)
        )
        == dictionaries
    )
    assert max(map(len, dictionaries.values())) == 65_536


def test_prediction_reflects_entire_long_text(spark, sample, dictionaries):
    german, french = (
        " ".join(doc["text"] for doc in sample if doc["lang"] == lang)
        for lang in ("de", "fr")
    )
    docs = documents(spark, [(1, german * 2 + french * 8)])
    assert collect_sorted_rows(
        identify_language(docs, dictionaries), "lang_pred", "rejected"
    ) == [("fr", False)]


def test_only_texts_without_letters_are_undetermined(spark, dictionaries):
    predicted = collect_sorted_rows(
        identify_language(
            documents(spark, [*EDGE_CASE_DOCS, (20, "12 ... 😀")]), dictionaries
        ),
        *RESULT_COLUMNS,
    )
    assert len(predicted) == len(EDGE_CASE_DOCS) + 1
    undetermined = [row for row in predicted if row[1] not in dictionaries]
    assert undetermined == [(n, "und", 0, True) for n in (1, 2, 3, 20, None)]


def test_handles_ties_single_language_and_no_dictionaries(spark):
    docs = documents(spark, [(1, "alpha beta gamma delta")])
    dictionary = b" alpha beta gamma delta "
    assert collect_sorted_rows(
        identify_language(docs, {"b": dictionary, "a": dictionary}), *RESULT_COLUMNS
    ) == [(1, "a", 0, True)]
    assert collect_sorted_rows(
        identify_language(docs, {"b": dictionary}), "lang_pred", "rejected"
    ) == [("b", False)]
    invalid_training_df = make_dataframe(
        spark, "text string, lang string", [("alpha", None), (None, "a"), ("123", "b")]
    )
    assert collect_sorted_rows(
        identify_language(docs, fit_dictionaries(invalid_training_df)), *RESULT_COLUMNS
    ) == [(1, "und", 0, True)]
