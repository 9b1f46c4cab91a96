"""Detect and redact PII in a corpus using the regex patterns and the tagger."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kilnwatch.llm.pii.patterns import PATTERNS, SPANS_TYPE, Span, pattern_spans
from kilnwatch.llm.pii.tagger import Tagger
from kilnwatch.llm.support.steps import with_computed_columns, text_bytes
from kilnwatch.llm.support.words import WORD_PATTERN, Words, as_strings, count_between

_WITHOUT_PUNCTUATION = re.compile(r"(?:\((?=\d+\)))?[^\W_](?:.*[^\W_])?")


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``pattern_spans`` (regex matches), ``spans`` (all matches) and ``redacted`` text with masks like ``<EMAIL>``.

    Each span has a ``kind`` and covers the code points ``[start, end)``. Spans are ordered by kind (email, ip, card,
    phone, then the tagger's kinds) and then by start. The tagger only adds words that do not overlap a pattern span.
    Spans from different patterns may overlap, in which case they share one mask. Text with no spans is left unchanged.
    """
    added_schema = f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}, redacted string"
    return with_computed_columns(
        docs,
        {"text": text_bytes()},
        lambda: partial(_detect_and_redact, tagger),
        added_schema,
    )


def redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_and_redact(tagger: Tagger, chunk: pa.RecordBatch) -> dict:
    texts = as_strings(chunk["text"])
    words = Words(chunk["text"])
    labels = tagger.label(words)
    kinds = [*PATTERNS, *tagger.kinds]
    regex_spans = list(map(pattern_spans, texts))
    spans = list(regex_spans)
    for row in np.flatnonzero(count_between(labels > 0, words.offsets)):
        tagger_spans = _tagged_spans(
            texts[row],
            labels[words.offsets[row] : words.offsets[row + 1]],
            tagger,
            regex_spans[row],
        )
        spans[row] = sorted(
            [*regex_spans[row], *tagger_spans],
            key=lambda span: (kinds.index(span.kind), span.start),
        )
    return {
        "pattern_spans": regex_spans,
        "spans": spans,
        "redacted": list(map(redact, texts, spans)),
    }


def _tagged_spans(
    text: str, labels: np.ndarray, tagger: Tagger, regex_spans: list[Span]
) -> Iterator[Span]:
    """Yield a span for each run of words on a line with the same PII label, trimming surrounding punctuation."""
    covered = bytearray(len(text))
    for _, start, end in regex_spans:
        covered[start:end] = b"\1" * (end - start)
    labelled_words = zip(re.finditer(WORD_PATTERN, text), labels.tolist())
    for label, run in groupby(
        labelled_words,
        lambda pair: pair[1] and pair[1] * (covered.find(1, *pair[0].span()) < 0),
    ):
        if label:
            run_words = [word for word, _ in run]
            for match in _WITHOUT_PUNCTUATION.finditer(
                text, run_words[0].start(), run_words[-1].end()
            ):
                yield Span(tagger.kinds[label - 1], *match.span())
