"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import combinations
from pathlib import Path

import tiktoken

Doc = tuple[int | None, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def without_repeats(docs: list[Doc], n: int) -> list[tuple]:
    """Remove n-grams seen in a lower-id document and return (id, word count, removed count, remaining text) rows."""
    min_ids = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: -doc[0]
    ):
        min_ids.update(dict.fromkeys(ngrams(words(text), n), doc_id))
    result = []
    for doc_id, text in docs:
        tokens = words(text)
        starts = [
            i
            for i, ngram in enumerate(ngrams(tokens, n))
            if doc_id is not None and min_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(n)}
        result.append(
            (
                doc_id,
                len(tokens),
                len(removed),
                " ".join(t for i, t in enumerate(tokens) if i not in removed),
            )
        )
    return result


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    tokens = tokenize_lowercase(text)
    return set(ngrams(tokens, min(n, len(tokens)))) if tokens else set()


def connected_components(
    items: list[tuple[int | None, object]], is_match: Callable[[object, object], bool]
) -> dict:
    """Map each id to the smallest id in its connected component."""
    labels = {doc_id: doc_id for doc_id, _ in items}
    for (left_id, left), (right_id, right) in combinations(
        [item for item in items if item[0] is not None], 2
    ):
        if labels[left_id] != labels[right_id] and is_match(left, right):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def near_duplicates(docs: list[Doc], shingle_size: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in docs]
    labels = connected_components(
        shingle_sets, lambda a, b: bool(a) and 5 * len(a & b) >= 4 * len(a | b)
    )
    return [
        (doc_id, len(grams), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, grams in shingle_sets
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def tiktoken_encoding(ranks_file: Path, pattern: str) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return max(map(float, match.split("."))) <= 255
        if kind == "card":
            luhn_digits = "".join(
                str(int(digit) * (1 + pos % 2))
                for pos, digit in enumerate(reversed(digits))
            )
            return len(digits) in range(13, 20) and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or len(digits) in range(9, 16)

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    matches = [
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    covered = {
        i + offset
        for i, trigram in enumerate(ngrams(tokens, 3))
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


class LanguageModel:
    """A dictionary-backed n-gram model with interpolated absolute discounting and no quantisation."""

    def __init__(self, texts: list[str | None], order: int, discount: float) -> None:
        self.order, self.discount = order, discount
        self.followers: dict[tuple, Counter] = defaultdict(Counter)
        for text in texts:
            for *history, token in self._grams(text):
                for start in range(order):
                    self.followers[tuple(history[start:])][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.followers.items()}
        )

    def score(self, text: str | None) -> tuple[int, int, int, float, float]:
        """Return total, in-vocabulary and training token counts, then unigram and full-model log10 probabilities."""
        unigrams = self.followers[()]
        grams = self._grams(text)
        unigram_log_prob = log_prob = 0.0
        for *history, token in grams:
            prob = (unigrams[token] + 0.5) / (
                self.totals[()] + 0.5 * (len(unigrams) + 1)
            )
            unigram_log_prob += math.log10(prob)
            for context in (
                tuple(history[-length:]) for length in range(1, self.order)
            ):
                if counts := self.followers.get(context):
                    discounted_count = max(counts[token] - self.discount, 0)
                    prob = (
                        discounted_count + self.discount * len(counts) * prob
                    ) / self.totals[context]
            log_prob += math.log10(prob)
        return (
            len(grams),
            sum(gram[-1] in unigrams for gram in grams),
            self.totals[()],
            unigram_log_prob,
            log_prob,
        )

    def _grams(self, text: str | None) -> list[tuple]:
        return ngrams(
            [None] * (self.order - 1) + tokenize_lowercase(text) + [None], self.order
        )
