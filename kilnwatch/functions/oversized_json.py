"""Python fallback for payloads that exceed the limits of Spark's JSON parser.

Spark rejects 1,000 levels of nesting, 1,000-digit numbers, 50,000-character keys, and duplicate keys inside a
field that is read as a variant. Python's parser accepts all of these, up to about 10,000 levels of nesting.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_COUNT = 900
_SAFE_BYTES = 40_000


def reduce_oversized_json(payload: Column, fields: Sequence[str]) -> Column:
    """Reduce a binary payload that may exceed the limits to JSON text with only ``fields``; null for other payloads.

    Only these payloads are sent from the JVM to Python. Fields that are objects or arrays are omitted, so they read
    as null. A payload that is not a JSON object becomes the JSON literal ``null``.
    """
    text = payload.cast("string")
    size = F.length(payload)
    is_deep = size - F.length(F.translate(text, "[{", "").cast("binary")) > _SAFE_COUNT
    has_long_number = text.rlike(rf"(?<![-+.eE\d])[-+.eE\d]{{{_SAFE_COUNT}}}")
    is_oversized = (size > _SAFE_COUNT) & (
        (size > _SAFE_BYTES) | is_deep | has_long_number
    )
    # A key containing a Unicode escape may also decode to a requested field name.
    nested_regex = rf'(?:"(?:{"|".join(fields)})|\\u00\w{{2,{2 + max(map(len, fields))}}})"\s*:\s*[\[{{]'
    use_fallback = is_oversized | (
        F.contains(F.substring(text, 2, _SAFE_BYTES), F.lit("{"))
        & text.rlike(nested_regex)
    )

    def reduce_batch(payloads: pa.Array) -> pa.Array:
        if payloads.null_count == len(payloads):
            return pa.nulls(len(payloads), pa.string())
        return pa.array(
            [body and _reduce_payload(body, fields) for body in payloads.to_pylist()],
            pa.string(),
        )

    return F.arrow_udf(reduce_batch, "string")(F.when(use_fallback, payload))


def _reduce_payload(payload: bytes, fields: Sequence[str]) -> str:
    try:
        parsed = json.loads(payload.decode(), parse_int=_parse_int, parse_constant=int)
    except (ValueError, RecursionError):
        return "null"
    if not isinstance(parsed, dict):
        return "null"
    return json.dumps(
        {
            name: parsed[name]
            for name in fields
            if _is_supported_scalar(parsed.get(name))
        }
    )


def _parse_int(digits: str) -> int | float:
    return int(digits) if len(digits) <= 20 else float(digits)


def _is_supported_scalar(value: object) -> bool:
    if isinstance(value, str):
        return len(value) < _SAFE_COUNT
    return isinstance(value, int | float) and abs(value) != float("inf")
