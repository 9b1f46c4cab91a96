"""Tests for the message wire format. The corrupted payloads are synthetic test data."""

import json
import math
import random
import re
from datetime import UTC, datetime, timedelta

from kilnwatch import schemas
from kilnwatch.jobs import archive
from kilnwatch.operators import messages
from kilnwatch.operators.cleaning import filter_valid_readings
from kilnwatch.plans import feed
from kilnwatch.sources.dataset import read_input
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.topic import ParquetTopic, KafkaTopic, from_kafka_records
from tests.builders import at, make_dataframe, collect_sorted_rows

VALID_PAYLOAD = (
    b'{"id": 58, "ts": "2024-02-29T23:56:02", "millis": "081", "val": 30.94}'
)

EXPECTED_REJECTION_REASONS = {
    VALID_PAYLOAD: None,
    VALID_PAYLOAD.replace(b" ", b""): None,
    b" \n" + VALID_PAYLOAD + b"\r\n": None,
    VALID_PAYLOAD.replace(b'"id"', rb'"\u0069d"'): None,
    VALID_PAYLOAD.replace(b"58", b"-9223372036854775808"): None,
    VALID_PAYLOAD.replace(b"30.94", b"3e1"): None,
    VALID_PAYLOAD.replace(b"30.94", b"1" + b"0" * 60): None,
    VALID_PAYLOAD.replace(
        b"}", ', "meta": {"id": "x", "id": 2, "°": [null]}}'.encode()
    ): None,
    VALID_PAYLOAD.replace(b"}", b', "_broken": "no"}'): None,
    VALID_PAYLOAD.replace(b"}", b', "deep": ' + b"[" * 999 + b"]" * 999 + b"}"): None,
    VALID_PAYLOAD.replace(
        b"}", b', "deep": ' + b'{"a":' * 3_000 + b"1" + b"}" * 3_001
    ): None,
    VALID_PAYLOAD.replace(b"}", b', "long": ' + b"7" * 1_500 + b"}"): None,
    VALID_PAYLOAD.replace(b"}", b', "' + b"n" * 60_000 + b'": 1}'): None,
    VALID_PAYLOAD.replace(b"30.94", b" 30." + b"9" * 1_500): None,
    VALID_PAYLOAD.replace(
        b"}", b', "deep": ' + b"[" * 999 + b"]" * 998 + b"}"
    ): "malformed",
    VALID_PAYLOAD.replace(b"}", b', "long": 0' + b"7" * 1_500 + b"}"): "malformed",
    VALID_PAYLOAD.replace(b"30.94", b'{"a": NaN}'): "malformed",
    VALID_PAYLOAD.replace(b"58", b"5" * 1_500): "bad_id",
    VALID_PAYLOAD.replace(b"30.94", b"5" * 1_500): "bad_val",
    VALID_PAYLOAD.replace(b"30.94", b'{"a":1,"a":2}'): "bad_val",
    VALID_PAYLOAD.replace(b'"val": 30.94', rb'"\u0076al": [{"a":1,"a":2}]'): "bad_val",
    None: "empty",
    b"": "empty",
    b" ": "malformed",
    b"null": "malformed",
    b"[" + VALID_PAYLOAD + b"]": "malformed",
    VALID_PAYLOAD[:-1]: "malformed",
    VALID_PAYLOAD + VALID_PAYLOAD: "malformed",
    VALID_PAYLOAD + b",1": "malformed",
    VALID_PAYLOAD + b"] and more": "malformed",
    VALID_PAYLOAD.replace(b'"', b"'"): "malformed",
    VALID_PAYLOAD.replace(b"}", b",}"): "malformed",
    VALID_PAYLOAD.replace(b"58", b"058"): "malformed",
    VALID_PAYLOAD.replace(b"30.94", b"NaN"): "malformed",
    VALID_PAYLOAD.replace(b"}", b', "note": "\xff"}'): "malformed",
    b"{}": "bad_id",
    VALID_PAYLOAD.upper(): "bad_id",
    VALID_PAYLOAD.replace(b"58", b"58.0"): "bad_id",
    VALID_PAYLOAD.replace(b"58", b'"58"'): "bad_id",
    VALID_PAYLOAD.replace(b"58", b"9223372036854775808"): "bad_id",
    VALID_PAYLOAD.replace(b"2024", b"2023"): "bad_ts",
    VALID_PAYLOAD.replace(b"23:56:02", b"24:00:00"): "bad_ts",
    VALID_PAYLOAD.replace(b":02", b":60"): "bad_ts",
    VALID_PAYLOAD.replace(b":02", b":02Z"): "bad_ts",
    VALID_PAYLOAD.replace(b":02", rb":02\n"): "bad_ts",
    VALID_PAYLOAD.replace(b'"081"', b"181"): "bad_millis",
    VALID_PAYLOAD.replace(b"081", "٠٨١".encode()): "bad_millis",
    VALID_PAYLOAD.replace(b"30.94", b'"30.94"'): "bad_val",
    VALID_PAYLOAD.replace(b"30.94", b"true"): "bad_val",
    VALID_PAYLOAD.replace(b"30.94", b"1e999"): "bad_val",
}


def make_messages_df(spark, payloads):
    return make_dataframe(
        spark,
        schemas.MESSAGE_SCHEMA,
        [(offset, 0, at(0), payload) for offset, payload in enumerate(payloads)],
    )


def decode_payloads(spark, payloads):
    return messages.decode(make_messages_df(spark, payloads))


def decode_in_python(payload: bytes) -> tuple | str:
    """Return the decoded reading, or the rejection reason if the payload is invalid."""
    try:
        fields = json.loads(payload.decode(), parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    sensor, ts, millis, value = map(fields.get, ("id", "ts", "millis", "val"))
    if type(sensor) is not int or not -(2**63) <= sensor < 2**63:
        return "bad_id"
    try:
        parsed_ts = datetime.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", ts)[0]
        )
    except (TypeError, ValueError):
        return "bad_ts"
    if not (isinstance(millis, str) and re.fullmatch("[0-9]{3}", millis)):
        return "bad_millis"
    if type(value) not in (int, float) or not math.isfinite(value):
        return "bad_val"
    return (
        sensor,
        parsed_ts.replace(tzinfo=UTC) + timedelta(milliseconds=int(millis)),
        value,
    )


def test_decode_reports_first_matching_rejection_reason(spark):
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            decode_payloads(spark, EXPECTED_REJECTION_REASONS), "topic_offset", "reason"
        )
    ]
    assert dict(zip(EXPECTED_REJECTION_REASONS, reasons)) == EXPECTED_REJECTION_REASONS


def test_decode_matches_python_reference_on_fuzzed_payloads(spark):
    rng, payloads = random.Random(3), []
    for _ in range(20_000):
        payload = bytearray(
            rng.choice([VALID_PAYLOAD, VALID_PAYLOAD.replace(b"02-29", b"10-30")])
        )
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(payload) + 1)
            replacement = rng.choices(
                b'0123999 \n\t"\\,:.-+eE{}[]\xc3\0', k=rng.randrange(2)
            )
            payload[start : start + rng.randrange(2)] = replacement
        payloads.append(bytes(payload))
    decoded_rows = collect_sorted_rows(
        decode_payloads(spark, payloads),
        "topic_offset",
        "reason",
        "id",
        "event_ts",
        "val",
    )
    for offset, reason, *reading in decoded_rows:
        assert (reason or tuple(reading)) == decode_in_python(
            payloads[offset]
        ), payloads[offset]
    rejected_rows = collect_sorted_rows(
        messages.find_rejects(make_messages_df(spark, payloads)),
        "topic_offset",
        "reason",
    )
    assert rejected_rows == [
        (offset, reason) for offset, reason, *_ in decoded_rows if reason
    ]


def test_find_rejects_detects_all_invalid_dates(spark):
    days = [
        f"{year}-{month:02}-{day:02}"
        for year in (1900, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    payloads = [VALID_PAYLOAD.replace(b"2024-02-29", day.encode()) for day in days]
    expected = [
        (offset,)
        for offset, payload in enumerate(payloads)
        if decode_in_python(payload) == "bad_ts"
    ]
    assert (
        collect_sorted_rows(
            messages.find_rejects(make_messages_df(spark, payloads)), "topic_offset"
        )
        == expected
    )


def test_published_readings_round_trip(spark, odd_dir, tmp_path):
    readings_df = read_input(spark, odd_dir, "readings")
    topic = ParquetTopic(str(tmp_path))
    archive.replay_readings(readings_df, topic)
    decoded_df = messages.decode(topic.read(spark))
    assert collect_sorted_rows(
        decoded_df, "topic_offset", "id", "event_ts", "val"
    ) == collect_sorted_rows(filter_valid_readings(readings_df))


def test_published_columns_match_payload_fields(spark, odd_dir):
    for _, payload, *field_values in collect_sorted_rows(
        feed.publish_readings(spark, odd_dir)
    ):
        assert list(json.loads(payload).items()) == list(
            zip(("id", "ts", "millis", "val"), field_values)
        )


def test_encode_uses_utc_and_truncates_to_millis_during_dst_transition(spark):
    readings_df = make_dataframe(
        spark, schemas.READING_SCHEMA, [(1, 7, at(9_000.045999), 32.1)]
    )
    assert collect_sorted_rows(messages.encode(readings_df), "ts", "millis") == [
        ("2024-03-10T02:30:00", "045")
    ]


def test_archive_messages_is_idempotent_and_lossless(spark, odd_dir, tmp_path):
    messages_df = read_input(spark, odd_dir, "topic_messages")
    store = TableStore(spark, str(tmp_path))
    for partition in (0, 1, 0):
        partition_df = messages_df.where(messages_df.topic_partition == partition)
        archived_df = archive.archive_messages(
            partition_df, store, f"partition-{partition}"
        ).read()
    rejects_df = store.table(schemas.REJECTS).read()
    key_columns = ("topic_partition", "topic_offset")
    assert sorted(
        collect_sorted_rows(archived_df, *key_columns)
        + collect_sorted_rows(rejects_df, *key_columns)
    ) == collect_sorted_rows(messages_df, *key_columns)
    assert set(collect_sorted_rows(rejects_df, *key_columns, "payload")) <= set(
        collect_sorted_rows(messages_df, *key_columns, "payload")
    )
    day_partitions = {
        path.name for path in (tmp_path / schemas.ARCHIVE.name).glob("utc_day=*")
    }
    assert day_partitions == {
        "utc_day=1970-01-01",
        "utc_day=2024-03-09",
        "utc_day=2024-03-10",
    }


def test_kafka_options():
    topic = KafkaTopic(
        "broker:9092",
        "temperatures",
        {"kafka.security.protocol": "SSL", "minPartitions": "9"},
    )
    client_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.writer_options() == {**client_options, "topic": "temperatures"}
    assert topic.reader_options() == {
        **client_options,
        "subscribe": "temperatures",
        "startingOffsets": "earliest",
        "minPartitions": "9",
    }


def test_from_kafka_records_converts_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        make_dataframe(
            spark, schema, [(None, VALID_PAYLOAD, "temperatures", 3, 17, at(1))]
        )
    )
    assert (
        messages_df.schema == make_dataframe(spark, schemas.MESSAGE_SCHEMA, []).schema
    )
    assert collect_sorted_rows(messages_df) == [(17, 3, at(1), VALID_PAYLOAD)]
