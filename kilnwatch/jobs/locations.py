"""Jobs that load and update the sensor location table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.operators.locations import upsert_locations, parse_lines
from kilnwatch.schemas import BAD_LOCATION_LINES, LOCATION_LINES, LOCATIONS
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.table import Table
from kilnwatch.sources.workspace import materialize


def load_locations(lines: DataFrame, store: TableStore, run_label: str) -> Table:
    """Store every valid line of a location file, including duplicate ids, and quarantine invalid lines."""
    table = store.table(LOCATION_LINES)
    table.write(_validate_and_quarantine(lines, store, run_label), "overwrite")
    return table


def merge_locations(lines: DataFrame, store: TableStore, run_label: str) -> DataFrame:
    """Upsert a location file into the location table, keyed by sensor. Return every sensor with its ``outcome``."""
    table = store.table(LOCATIONS)
    table.recover()
    merged = materialize(
        upsert_locations(
            table.read_or_empty(), _validate_and_quarantine(lines, store, run_label)
        )
    )
    table.upsert(merged.where(F.col("outcome") != "kept"))
    return merged


def _validate_and_quarantine(
    lines: DataFrame, store: TableStore, run_label: str
) -> DataFrame:
    parsed = parse_lines(lines)
    store.table(BAD_LOCATION_LINES).append_batch(
        parsed.where(F.isnotnull("reason")), run_label
    )
    return parsed.where(F.isnull("reason"))
