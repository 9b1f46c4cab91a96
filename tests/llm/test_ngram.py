import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kilnwatch.llm.ngram import score_texts, train_model
from kilnwatch.llm.ngram.layout import STEPS_PER_DECADE, NGrams, Shard
from kilnwatch.llm.queries import language_model_scores
from kilnwatch.llm.support import array_files, steps
from kilnwatch.llm.support.exchange import MAX_FAN_OUT
from kilnwatch.llm.support.trie import TrieLevel
from tests.builders import table, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import LONG_DOC, EDGE_CASE_DOCS, documents, in_order
from tests.test_recovery import fail_first_task_attempt


def assert_matches_unquantised_model(scores, training, docs, order):
    model = brute_force.LanguageModel([text for _, text in training], order, 0.9)
    for actual, expected in zip(
        scores,
        in_order((doc_id, *model.score(text)) for doc_id, text in docs),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4] == pytest.approx(expected[4], rel=1e-9)
        assert actual[5] == pytest.approx(
            expected[5], abs=(order - 1) * actual[1] / STEPS_PER_DECADE
        )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_seen_unseen_and_edge_case_texts(spark, tmp_path, sample_docs, order):
    training = EDGE_CASE_DOCS[::2] + sample_docs[:100]
    docs = EDGE_CASE_DOCS + sample_docs[50:150] + [LONG_DOC] * (order == 2)
    train_model(documents(spark, training), f"{tmp_path}/model", order)
    scores = collect_sorted_rows(
        score_texts(documents(spark, docs), f"{tmp_path}/model")
    )
    assert_matches_unquantised_model(scores, training, docs, order)


@pytest.mark.parametrize(
    "training", [[], [(1, None)], [(1, "One")]], ids=["no_rows", "no_words", "one_word"]
)
def test_handles_empty_and_minimal_training_data(spark, tmp_path, training):
    train_model(documents(spark, training), f"{tmp_path}/model")
    scores = collect_sorted_rows(
        score_texts(documents(spark, EDGE_CASE_DOCS), f"{tmp_path}/model")
    )
    assert_matches_unquantised_model(scores, training, EDGE_CASE_DOCS, 2)


def test_scores_unaffected_by_split_contexts_extra_shuffles_and_task_retries(
    spark, tmp_path, sample_docs, configure, monkeypatch
):
    docs = documents(
        spark,
        [(doc_id, text.replace(". ", " the the the ")) for doc_id, text in sample_docs],
    )
    train_model(docs.where("doc_id % 2 = 0"), f"{tmp_path}/few", order=3)
    expected = collect_sorted_rows(score_texts(docs, f"{tmp_path}/few"))
    monkeypatch.setattr(steps, "CENSUS_RATE", 1.0)
    configure(MAX_FAN_OUT, 8)
    train_model(
        fail_first_task_attempt(docs.where("doc_id % 2 = 0")),
        f"{tmp_path}/many",
        order=3,
        shard_grams=3_000,
    )
    assert (
        collect_sorted_rows(
            score_texts(fail_first_task_attempt(docs), f"{tmp_path}/many")
        )
        == expected
    )
    shard_sizes = sorted(file.stat().st_size for file in tmp_path.glob("many/shard-*"))
    assert len(shard_sizes) > 30
    assert shard_sizes[-1] < 2 * shard_sizes[len(shard_sizes) // 2]


@pytest.mark.parametrize("words", [0, 50])
def test_scores_unaffected_by_lexicon_size(
    spark, tmp_path, sample_docs, monkeypatch, words
):
    monkeypatch.setattr("kilnwatch.llm.ngram.training._LEXICON_WORDS", words)
    training = sample_docs[:40]
    docs = EDGE_CASE_DOCS + sample_docs[20:60]
    train_model(documents(spark, training), f"{tmp_path}/model")
    scores = collect_sorted_rows(
        score_texts(documents(spark, docs), f"{tmp_path}/model")
    )
    assert_matches_unquantised_model(scores, training, docs, 2)


def test_word_order_affects_model_score_but_not_base_score(spark, tmp_path):
    train_model(
        documents(spark, [(n, f"the kiln number {n} is hot") for n in range(50)]),
        f"{tmp_path}/model",
    )
    docs = documents(
        spark, [(1, "The kiln number 99 is hot"), (2, "hot is 99 number kiln the")]
    )
    original_row, reversed_row = collect_sorted_rows(
        score_texts(docs, f"{tmp_path}/model"), "doc_id", "base_score", "score"
    )
    assert reversed_row[2] < reversed_row[1] == pytest.approx(original_row[1])
    assert original_row[1] < original_row[2] < 0


def test_corpus_scoring_uses_trigram_model(spark, tmp_path):
    texts = ["old kiln cools", "new kiln heats", "old kiln heats"]
    held_out = [n for n in range(60) if zlib.crc32(str(n).encode()) % 5 == 1]
    docs = [(n, texts[2 if n in held_out else n % 2]) for n in range(60)]
    pq.write_table(
        table("doc_id bigint, text string", docs), tmp_path / "documents.parquet"
    )
    scores = collect_sorted_rows(
        language_model_scores(spark, str(tmp_path)).drop("held_out")
    )
    assert_matches_unquantised_model(
        scores, [doc for doc in docs if doc[0] not in held_out], docs, 3
    )


def test_scores_unaffected_by_batching(spark, tmp_path, sample_docs, monkeypatch):
    monkeypatch.setattr("kilnwatch.llm.ngram.scoring._LEAST_WAVE_BYTES", 1)
    training = sample_docs[:40]
    docs = EDGE_CASE_DOCS + sample_docs[20:60]
    train_model(documents(spark, training), f"{tmp_path}/model", order=3)
    scores = collect_sorted_rows(
        score_texts(documents(spark, docs), f"{tmp_path}/model")
    )
    assert_matches_unquantised_model(scores, training, docs, 3)


@pytest.mark.parametrize("order", [2, 3, 5])
def test_emits_one_ngram_per_token_for_any_order(order):
    ngrams = NGrams(pa.array([b"the kiln is hot", b"", b"cool"]), order)
    assert [len(positions) for positions in ngrams.paths] == [5 + 1 + 2] * order


def test_lower_order_ngrams_add_no_trie_leaves(spark, tmp_path):
    train_model(
        documents(spark, [(1, " ".join(f"w{n}" for n in range(500)))]),
        f"{tmp_path}/model",
        order=3,
    )
    shards = [
        array_files.load(file.as_uri(), Shard, [TrieLevel])
        for file in tmp_path.glob("model/shard-*")
    ]
    assert sum(shard.trie.below.below.labels.size - 1 for shard in shards) == 501


def test_handles_split_contexts_of_all_lengths_and_at_text_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(steps, "CENSUS_RATE", 1.0)
    texts = [
        text
        for n in range(60)
        for text in (f"the kiln is at {n % 40} the end", f"{n} kiln is", "the", "")
    ]
    training = list(enumerate(texts[:200]))
    docs = list(enumerate([*texts, "kiln the is at", "the kiln is cold"]))
    train_model(
        documents(spark, training), f"{tmp_path}/model", order=4, shard_grams=100
    )
    scores = collect_sorted_rows(
        score_texts(documents(spark, docs), f"{tmp_path}/model")
    )
    assert_matches_unquantised_model(scores, training, docs, 4)
