"""Weakly supervised quality scoring: rules vote or abstain, and their accuracies are learned without labels.

Expectation-maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on good and on bad documents.
It needs only the frequency of each vote pattern, which Spark aggregates over the whole corpus.
Each document is then scored by its posterior probability of being good, so one failed rule need not reject it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.llm.support.steps import with_computed_columns, text_bytes
from kilnwatch.llm.support.words import Words, count_between, flatten_binary

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that the text has more than once",
    "n_lines": "lines with a word",
    "n_letters": "ASCII letters and all code points beyond ASCII",
    "n_capitals": "letters from A to Z",
    "n_exclamations": "exclamation marks",
    "n_letterless_words": "words without a letter",
    "n_short_words": "words of up to three letters and nothing else, as most function words are",
    "n_stutters": "words that equal the word before",
}
MAX_RULES = 12

_PRIOR_VOTES = 10.0
_PRIOR_ACCURACY = np.array([[0.4], [0.98]])
_ITERATIONS = 500


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that applies thresholds to the SQL expression ``measure``.

    Votes good at or below ``good``, votes bad at or above ``bad``, and abstains in between or on a null measure.
    If ``bad`` is less than ``good``, the direction is reversed and low values are bad.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        scaled_measure = (F.expr(self.measure) - self.good) / (self.bad - self.good)
        return F.when(scaled_measure <= 0, 1).when(scaled_measure >= 1, -1).otherwise(0)


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", good=0.05, bad=0.2),
    QualityRule("letters", "try_divide(n_letters, word_chars)", good=0.92, bad=0.9),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", good=0.15, bad=0.4),
    QualityRule(
        "exclamations", "try_divide(n_exclamations, n_words)", good=0.03, bad=0.2
    ),
    QualityRule(
        "letterless words", "try_divide(n_letterless_words, n_words)", good=0.1, bad=0.2
    ),
    QualityRule(
        "function words", "try_divide(n_short_words, n_words)", good=0.15, bad=0.08
    ),
    QualityRule(
        "word length", "abs(try_divide(word_chars, n_words) - 6.5)", good=3.5, bad=4.5
    ),
    QualityRule(
        "repeated phrases", "try_divide(n_repeat_words, n_words)", good=0.2, bad=0.4
    ),
    QualityRule(
        "repeated lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.3
    ),
    QualityRule("stutters", "try_divide(n_stutters, n_words)", good=0.05, bad=0.2),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on bad and on good documents."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_bad: np.ndarray
    accuracy_on_good: np.ndarray

    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each rule's log-likelihood ratio (good to bad) for a positive vote and for a negative vote."""
        acc_bad = self.accuracy_on_bad
        acc_good = self.accuracy_on_good
        return np.log(acc_good / (1 - acc_bad)), np.log((1 - acc_good) / acc_bad)

    def prior(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def probability(self) -> Column:
        """Return the probability that a :func:`quality_signals` row is good (the class prior if all rules abstain)."""
        log_odds = F.lit(self.prior())
        for rule, pos_llr, neg_llr in zip(self.rules, *self.evidence()):
            log_odds += F.array(
                F.lit(float(neg_llr)), F.lit(0.0), F.lit(float(pos_llr))
            )[rule.vote() + 1]
        return 1 / (1 + F.exp(-log_odds))


def quality_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns in :data:`SIGNALS`, all 0 for a text without words. Lines are split on line feeds."""
    return with_computed_columns(
        docs,
        {"text": text_bytes()},
        lambda: _compute_signals,
        ", ".join(f"{name} bigint" for name in SIGNALS),
    )


def fit_label_model(
    signals: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Fit a label model to the votes on all rows, aggregated into at most 3 ** :data:`MAX_RULES` vote patterns.

    A weak prior assumes that good documents pass rules. It makes the classes identifiable and fully determines the
    model on empty input.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"A model has from 1 to {MAX_RULES} rules.")
    vote_counts = signals.groupBy(
        *[rule.vote().alias(f"vote{i}") for i, rule in enumerate(rules)]
    ).count()
    table = vote_counts.orderBy(*vote_counts.columns).toArrow()
    *votes, counts = (column.to_numpy() for column in table.columns)
    return estimate_accuracies(rules, np.column_stack(votes), counts)


def estimate_accuracies(
    rules: Sequence[QualityRule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation on the patterns in ``votes`` (1, 0 or -1 per rule), weighted by ``counts``."""
    positive = (votes > 0).astype(float)
    negative = (votes < 0).astype(float)
    posterior = 1 / (1 + 9.0 ** (negative.sum(axis=1) - 1.5))
    for _ in range(_ITERATIONS):
        weights = np.stack([counts * (1 - posterior), counts * posterior])
        correct = np.stack([weights[0] @ negative, weights[1] @ positive])
        acc_bad, acc_good = (correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            weights @ (positive + negative) + _PRIOR_VOTES
        )
        # Clamp each rule to no worse than chance, so passing it never lowers a document's score.
        model = LabelModel(
            rules,
            (weights[1].sum() + 2) / (counts.sum() + 3),
            np.maximum(acc_bad, 1 - acc_good),
            acc_good,
        )
        pos_llr, neg_llr = model.evidence()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-model.prior() - positive @ pos_llr - negative @ neg_llr)
        )
        if np.allclose(previous, posterior, rtol=0, atol=1e-9):
            break
    return model


def score_quality(
    signals: DataFrame, model: LabelModel, min_words: int = 50, threshold: float = 0.5
) -> DataFrame:
    """Add the ``quality`` probability and the ``base_failed`` and ``kept`` flags to :func:`quality_signals` output.

    A text fails the base filter if it has too few words for the rules to measure, or if over half of its words are in
    repeated phrases. Any other text is kept if its probability is at least ``threshold``.
    """
    base_failed = (F.col("n_words") < min_words) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    scored = signals.withColumns(
        {"quality": model.probability(), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def _compute_signals(chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"])
    data, offsets = flatten_binary(words.vocabulary)

    def count_per_word(byte_values: bytes) -> np.ndarray:
        return count_between(np.isin(np.arange(256), list(byte_values))[data], offsets)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(word_values[words.ids]))[words.offsets])

    utf8_lead_bytes = bytes(range(0xC0, 0x100))
    char_counts = count_per_word(bytes(range(0x80)) + utf8_lead_bytes)
    letter_counts = count_per_word(string.ascii_letters.encode() + utf8_lead_bytes)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in chunk["text"].to_pylist()
    ]
    bigram_starts = words.window_starts(2)
    adjacent_repeats = bigram_starts[
        words.ids[bigram_starts] == words.ids[bigram_starts + 1]
    ]
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(char_counts),
        "n_symbols": sum_per_text(count_per_word(b"#*$%&|<>")),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": list(map(len, lines_per_text)),
        "n_letters": sum_per_text(letter_counts),
        "n_capitals": sum_per_text(count_per_word(string.ascii_uppercase.encode())),
        "n_exclamations": sum_per_text(count_per_word(b"!")),
        "n_letterless_words": sum_per_text(letter_counts == 0),
        "n_short_words": sum_per_text(
            (letter_counts == char_counts) & (letter_counts <= 3)
        ),
        "n_stutters": np.bincount(words.owner[adjacent_repeats], minlength=len(chunk)),
    }


def _count_repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """Count the words of each text covered by an n-gram of ``width`` words that repeats within that text.

    Collision-free n-gram ids are built one word at a time, pruning unique prefixes at each step.
    """
    starts = words.window_starts(width)
    ngram_ids = words.owner[starts].astype(np.int64)
    for shift in range(width):
        extended_ids = ngram_ids * len(words.vocabulary) + words.ids[starts + shift]
        ngram_ids = (
            pa.array(extended_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return count_between(words.covered(starts, starts + width), words.offsets)
