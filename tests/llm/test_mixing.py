from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilnwatch.llm.mixing import SourceSizes, MixtureTarget, mix_sources
from kilnwatch.session import MAX_BROADCAST_ROWS
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.corpus import LONG_DOC, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"
SIZES = SourceSizes(np.array([100.0, 900.0, 8_100.0]), np.array([2, 1, 1]))
SOURCES = ["web"] * 1_500 + ["books"] * 300 + [None] * 60
ROWS = [
    (doc_id, "word " * (1 + doc_id % 19), source)
    for doc_id, source in enumerate(SOURCES)
]


def count_tokens_by_source(rows):
    totals = Counter()
    for _, text, source, *_ in rows:
        totals[source] += len(text.split())
    return totals


def test_exponent_achieves_target_entropy():
    weights = np.array([10, 10, 30, 90]) / 140
    target = MixtureTarget(entropy=-weights @ np.log2(weights), max_epochs=100)
    assert SIZES.exponent_for(target) == pytest.approx(0.5)


def test_exponent_is_clamped_between_uniform_and_proportional_sampling():
    assert SIZES.exponent_for(MixtureTarget(entropy=0)) == 1
    assert SIZES.exponent_for(
        MixtureTarget(entropy=5, max_epochs=100)
    ) == pytest.approx(0)


def test_max_epochs_takes_precedence_over_target_entropy():
    assert SIZES.exponent_for(
        MixtureTarget(budget=2_800, entropy=2, max_epochs=2)
    ) == pytest.approx(0.5)
    with pytest.raises(ValueError, match="budget"):
        SIZES.exponent_for(MixtureTarget(budget=40_000))


@pytest.mark.parametrize("budget", [None, 3_000, 40_000])
def test_samples_each_source_evenly_to_its_token_quota(spark, budget):
    totals = count_tokens_by_source(ROWS)
    target = MixtureTarget(budget, max_epochs=6)
    sizes = SourceSizes(np.array(list(totals.values()), float), np.ones(3))
    weights = sizes.tokens ** sizes.exponent_for(target)
    docs = with_conflicting_columns(make_dataframe(spark, SCHEMA, ROWS))
    mixed = collect_sorted_rows(
        mix_sources(docs, target), "doc_id", "text", "source", "epoch", "position"
    )
    sample_counts = Counter(doc_id for doc_id, *_ in mixed)
    first_half_tokens = count_tokens_by_source(row for row in mixed if row[4] < 0.5)
    for source, quota in zip(totals, weights / weights.sum() * sizes.budget(target)):
        assert count_tokens_by_source(mixed)[source] == pytest.approx(quota, abs=10)
        assert first_half_tokens[source] == pytest.approx(
            quota / 2, abs=10 * np.sqrt(totals[source])
        )
        epochs = quota / totals[source]
        assert {
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        } <= {np.floor(epochs), np.ceil(epochs)}
    assert len({(row[0], row[3]) for row in mixed}) == len(mixed)


def test_mixture_depends_on_seed_but_not_query_plan(spark, configure):
    docs = make_dataframe(spark, SCHEMA, ROWS)
    mixed = collect_sorted_rows(mix_sources(docs))
    assert collect_sorted_rows(mix_sources(docs, seed=1)) != mixed
    configure(MAX_BROADCAST_ROWS, 1)
    assert collect_sorted_rows(mix_sources(docs.repartition(5))) == mixed


def test_single_source_keeps_all_rows_with_tokens(spark):
    nonempty_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (1, "c", None),
        (*LONG_DOC, None),
        (None, "d", None),
    ]
    docs = make_dataframe(
        spark, SCHEMA, [*nonempty_rows, (2, None, None), (3, " ", "empty")]
    )
    assert collect_sorted_rows(mix_sources(docs), *docs.columns) == nonempty_rows


def test_accepts_custom_token_count_column(spark):
    docs = make_dataframe(
        spark,
        f"{SCHEMA}, tokens int",
        [(1, None, "a", 5), (2, "x", "a", None), (3, "y", "b", 5)],
    )
    assert collect_sorted_rows(
        mix_sources(docs, MixtureTarget(20), F.col("tokens")), "doc_id", "epoch"
    ) == [(1, 0), (1, 1), (3, 0), (3, 1)]
