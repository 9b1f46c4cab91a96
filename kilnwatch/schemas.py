"""Fixed input schemas and the storage layout of every output table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from kilnwatch.functions.clock import WINDOW_SECONDS

MESSAGE_SCHEMA = (
    "topic_offset bigint, topic_partition bigint, broker_ts timestamp, payload binary"
)
READING_SCHEMA = "seq bigint, id bigint, event_ts timestamp, val double"
DOWNSAMPLED_SCHEMA = (
    "id bigint, start_ts timestamp, end_ts timestamp, downsample_avg double"
)
WINDOW = (
    "id bigint, start_ts timestamp, end_ts timestamp, std_temp double, rol_avg_read double,"
    " num_anomaly int, anomaly boolean"
)
LOCATION_SCHEMA = "id bigint, lat double, lon double"
LOCATION_LINE_SCHEMA = "line_no bigint, csv_line string"
INSPECTION_SCHEMA = (
    "inspection_id bigint, id bigint, inspected_ts timestamp, faulty boolean"
)

ENVELOPE_SCHEMA = "topic_partition bigint, topic_offset bigint, broker_ts timestamp"
DECODED_SCHEMA = f"{ENVELOPE_SCHEMA}, id bigint, event_ts timestamp, val double"

BY_DAY = "utc_day"
"""Partition column: the UTC day of the table's time column."""
BY_BATCH = "batch"
"""Partition column, also exposed as an extra table column: the micro-batch or run that appended the row."""
BY_SENSOR = "bucket"
"""Partition column: a hash bucket of the sensor id."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    Upserts match rows on ``key``. If ``slot_seconds`` is set, their ``time_column`` values must also fall into the
    same epoch-aligned interval of that length.

    ``live`` marks tables that streaming queries write or read every few seconds; their rows are stored in time order.
    ``revised`` marks tables in which those queries replace existing rows. Appends are coalesced into a few files
    unless ``bulk`` is set, meaning they are large enough for each task to fill its own file.
    """

    name: str
    schema: str
    time_column: str | None = None
    folders: tuple[str, ...] = (BY_DAY,)
    key: tuple[str, ...] = ("id",)
    slot_seconds: int | None = None
    live: bool = False
    revised: bool = False
    bulk: bool = False

    def named(self, name: str) -> TableSpec:
        return replace(self, name=name)


# The dashboard and the daily job reference these three tables by name.
WINDOWS = TableSpec(
    "anomaly_window_tbl",
    WINDOW,
    "start_ts",
    slot_seconds=WINDOW_SECONDS,
    live=True,
    revised=True,
)
DOWNSAMPLED = TableSpec(
    "downsampled_table",
    DOWNSAMPLED_SCHEMA,
    "start_ts",
    slot_seconds=1,
    live=True,
    revised=True,
)
GLOBAL_ANOMALIES = TableSpec(
    "global_anomalies_table",
    "id bigint, start_ts timestamp, end_ts timestamp, num_anomaly int",
    folders=(BY_BATCH,),
)

DAILY_ANOMALIES = TableSpec(
    "daily_anomalies",
    "id bigint, utc_day date, start_ts timestamp, end_ts timestamp, num_anomaly int",
    "start_ts",
)
ARCHIVE = TableSpec(
    "reading_archive", DECODED_SCHEMA, "event_ts", (BY_DAY, BY_BATCH), bulk=True
)
REJECTS = TableSpec(
    "rejects",
    f"{ENVELOPE_SCHEMA}, reason string, n_bytes bigint, payload binary",
    "broker_ts",
    (BY_DAY, BY_BATCH),
)
LOCATIONS = TableSpec("locations", LOCATION_SCHEMA, folders=(BY_SENSOR,))
BAD_LOCATION_LINES = TableSpec(
    "bad_location_lines", f"{LOCATION_LINE_SCHEMA}, reason string", folders=(BY_BATCH,)
)
LOCATION_LINES = TableSpec(
    "location_lines", f"line_no bigint, {LOCATION_SCHEMA}", folders=()
)
COMPACTED = TableSpec(
    "downsampled_compacted",
    f"{DOWNSAMPLED_SCHEMA}, n_rows bigint, n_values bigint",
    "start_ts",
)
DOWNSAMPLED_QUARANTINE = TableSpec(
    "downsampled_quarantine", DOWNSAMPLED_SCHEMA, "start_ts"
)
ROLLUPS = TableSpec(
    "rollups",
    "grain string, id bigint, start_ts timestamp, n_readings bigint, downsample_avg double,"
    " min_val double, max_val double",
    "start_ts",
    ("grain", BY_DAY),
)
TEMPERATURE_SKETCHES = TableSpec(
    "temperature_sketches", "id bigint, utc_day date, sketch binary"
)
