"""The wire format of the topic: ``{"id": 58, "ts": "2024-05-13T23:56:02", "millis": "081", "val": 30.94}``.

``ts`` and ``millis`` together give the sensor's event time in UTC. Nearly all messages use this canonical format and
take a fast path that splits on delimiters; all other payloads fall back to Spark's JSON parser. That parser rejects
some valid JSON, so the rare payloads that might exceed its limits are first reduced to their four fields.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.numbers import is_finite
from kilnwatch.functions.oversized_json import reduce_oversized_json
from kilnwatch.operators.cleaning import filter_valid_readings

ENVELOPE_COLUMNS = ["topic_partition", "topic_offset", "broker_ts"]

# Payload fields and timestamp format.
PAYLOAD_FIELDS = ("id", "ts", "millis", "val")
PAYLOAD_SCHEMA = ", ".join(f"{name} variant" for name in PAYLOAD_FIELDS)
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_MILLIS_PATTERN = r"\d{3}"

_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,17})"
_NON_LEAP_MONTH_DAY_PATTERN = (
    r"(?!02-(?:29|30)|(?:0[2469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_VALID_TIMESTAMP_PATTERN = (
    rf"(?!0000)\d{{4}}-{_NON_LEAP_MONTH_DAY_PATTERN}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def spread(messages: DataFrame) -> DataFrame:
    """Repartition a batch of messages across all cores if most would otherwise be idle during decoding."""
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    if 2 * messages.rdd.getNumPartitions() >= num_cores:
        return messages
    return messages.repartition(num_cores, "topic_partition", "topic_offset")


def decode(messages: DataFrame) -> DataFrame:
    """Decode each message into ``id``, ``event_ts`` and ``val``, or a rejection ``reason``.

    The reason names the first failed check: empty, malformed, bad_id, bad_ts, bad_millis or bad_val. Only
    rejected messages keep their ``payload``. Invalid payloads never raise an error.
    """
    return build_decoder()(messages)


def build_decoder() -> Callable[[DataFrame], DataFrame]:
    """Build the :func:`decode` transform once, so a stream can reuse its many expressions for every micro-batch."""
    text = F.col("payload").cast("string")
    is_canonical = F.col("is_usual")
    steps = [
        {
            "is_usual": _is_canonical_payload(_TIMESTAMP_PATTERN),
            "reduced": reduce_oversized_json(F.col("payload"), PAYLOAD_FIELDS),
        },
        {
            "parsed": F.when(
                ~is_canonical, _parse_single_object(F.coalesce("reduced", text))
            )
        },
        {
            "members": F.when(is_canonical, _extract_canonical_fields(text)).otherwise(
                _parse_json_fields()
            )
        },
        {
            "n_bytes": F.coalesce(F.length("payload"), F.lit(0)).cast("bigint"),
            "malformed": ~is_canonical
            & (F.isnull("parsed") | F.isnotnull("parsed._broken")),
            "ts": F.concat("members.ts", F.lit("Z")).try_cast("timestamp"),
            **{name: F.col("members")[name] for name in ("id", "millis", "val")},
        },
    ]
    # The generator blocks predicate pushdown. Without it, each downstream filter would parse the payload again.
    validated_fields = F.inline(F.array(_validate_fields()))
    rejected_payload = F.when(F.isnotnull("reason"), F.col("payload"))

    def decode_batch(messages: DataFrame) -> DataFrame:
        for columns in steps:
            messages = messages.withColumns(columns)
        return messages.select(
            *ENVELOPE_COLUMNS, "n_bytes", "payload", validated_fields
        ).withColumn("payload", rejected_payload)

    return decode_batch


def select_accepted_readings(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded readings with their partition, offset and broker timestamp."""
    return decoded.where(F.isnull("reason")).select(
        *ENVELOPE_COLUMNS, "id", "event_ts", "val"
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that failed validation, with the reason and original payload."""
    return decoded.where(F.isnotnull("reason")).select(
        *ENVELOPE_COLUMNS, "reason", "n_bytes", "payload"
    )


def find_rejects(messages: DataFrame) -> DataFrame:
    """Return the :func:`rejected` rows for raw messages, decoding only those that a regex cannot confirm as valid."""
    candidates = messages.where(~_is_canonical_payload(_VALID_TIMESTAMP_PATTERN))
    return rejected(decode(spread(candidates)))


def encode(readings: DataFrame) -> DataFrame:
    """Serialize each valid reading to a JSON ``payload``, keeping its fields as separate columns."""
    utc_timestamp = F.expr(
        "timestamp_ntz '1970-01-01 00:00:00' + unix_micros(event_ts) * interval 1 microsecond"
    )
    # Unlike date_format, casting a timestamp_ntz to string does not depend on the session time zone.
    fields = filter_valid_readings(readings).select(
        "seq",
        "id",
        F.replace(
            F.substring_index(utc_timestamp.cast("string"), ".", 1),
            F.lit(" "),
            F.lit("T"),
        ).alias("ts"),
        F.lpad(F.pmod(F.unix_millis("event_ts"), 1000).cast("string"), 3, "0").alias(
            "millis"
        ),
        "val",
    )
    # No field needs escaping, and string concatenation is much faster than to_json.
    payload = F.expr(
        """concat('{"id": ', id, ', "ts": "', ts, '", "millis": "', millis, '", "val": ', val, '}')"""
    )
    return fields.select("seq", payload.alias("payload"), "id", "ts", "millis", "val")


def _is_canonical_payload(timestamp_pattern: str) -> Column:
    fields_pattern = rf'"id": ?{_INTEGER_PATTERN}, ?"ts": ?"{timestamp_pattern}", ?"millis": ?"{_MILLIS_PATTERN}", ?"val": ?{_INTEGER_PATTERN}(?:\.\d+)?'
    return F.isnotnull("payload") & F.col("payload").cast("string").rlike(
        rf"\A\{{{fields_pattern}}}\z"
    )


def _validate_fields() -> Column:
    """Build a reading struct from the typed fields, with the first failed check as its ``reason``."""
    reason = (
        F.when(F.col("n_bytes") == 0, "empty")
        .when(F.col("malformed"), "malformed")
        .when(F.isnull("id"), "bad_id")
        .when(F.isnull("ts"), "bad_ts")
        .when(F.isnull("millis"), "bad_millis")
        .when(F.isnull("val") | ~is_finite("val"), "bad_val")
    )
    event_ts = F.timestamp_millis(F.unix_millis("ts") + F.col("millis"))
    return F.struct("id", event_ts.alias("event_ts"), "val", reason.alias("reason"))


def _parse_single_object(text: Column) -> Column:
    """Parse a payload that is exactly one UTF-8 JSON object; otherwise return null or set ``_broken``.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped in an array
    with its own hash as a sentinel, which is the second element only if nothing but whitespace follows the object.
    """
    sentinel = F.xxhash64(text).cast("string")
    is_single_value = (
        F.get_json_object(
            F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "$[1]"
        )
        == sentinel
    )
    is_candidate = (
        F.is_valid_utf8(text) & text.rlike(r"\A[ \t\r\n]*\{") & is_single_value
    )
    return F.when(
        is_candidate,
        F.from_json(text, f"{PAYLOAD_SCHEMA}, _broken string", _STRICT_JSON_OPTIONS),
    )


def _parse_json_fields() -> Column:
    """Extract typed fields from the parsed JSON; a field is null if it is missing or has the wrong type or format."""

    def extract_number(name: str, json_types: str, target_type: str) -> Column:
        field = F.col("parsed")[name]
        return F.when(
            F.schema_of_variant(field).rlike(rf"\A({json_types})"),
            field.try_cast(target_type),
        )

    def extract_string(name: str, pattern: str) -> Column:
        field = F.col("parsed")[name]
        value = field.try_cast("string")
        return F.when(
            (F.schema_of_variant(field) == "STRING") & value.rlike(rf"\A{pattern}\z"),
            value,
        )

    return F.struct(
        extract_number("id", "BIGINT", "bigint").alias("id"),
        extract_string("ts", _TIMESTAMP_PATTERN).alias("ts"),
        extract_string("millis", _MILLIS_PATTERN).try_cast("int").alias("millis"),
        extract_number("val", "BIGINT|DECIMAL|DOUBLE", "double").alias("val"),
    )


def _extract_canonical_fields(text: Column) -> Column:
    """Extract the fields of a canonical payload by splitting on delimiters."""
    return F.struct(
        _piece(_piece(text, ",", 1), ":", -1).try_cast("bigint").alias("id"),
        _piece(text, '"', 6).alias("ts"),
        _piece(text, '"', -4).try_cast("int").alias("millis"),
        _piece(_piece(text, ":", -1), "}", 1).try_cast("double").alias("val"),
    )


def _piece(text: Column, delimiter: str, part_number: int) -> Column:
    """Return one part like ``split_part`` (1-based, negative from the end), without building the other parts."""
    return F.substring_index(
        F.substring_index(text, delimiter, part_number),
        delimiter,
        -1 if part_number > 0 else 1,
    )
