"""Backfill and compaction jobs that repair tables affected by outages, replays or provisional values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.operators import band, downsample
from kilnwatch.operators.cleaning import is_valid_mean
from kilnwatch.schemas import COMPACTED, DOWNSAMPLED_QUARANTINE
from kilnwatch.sources.background import in_background
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.table import Table
from kilnwatch.sources.workspace import materialize


def backfill_windows(
    readings: DataFrame, windows: Table, order: Sequence[str] = band.ARCHIVE_ORDER
) -> DataFrame:
    """Rerun anomaly detection on archived readings, upsert the window results, and return the recomputed rows.

    ``readings`` must be complete for every five-second window it covers.
    """
    recomputed = materialize(band.detect_windows(readings, order))
    windows.upsert(recomputed)
    return recomputed


def backfill_seconds(readings: DataFrame, downsampled: Table) -> DataFrame:
    """Downsample archived readings, upsert the one-second means, and return the recomputed rows.

    ``readings`` must be complete for every second it covers.
    """
    recomputed = materialize(downsample.downsample(readings))
    downsampled.upsert(recomputed)
    return recomputed


def compact_seconds(downsampled: DataFrame, store: TableStore) -> Table:
    """Rebuild a copy with one row per sensor and second, quarantining rows that lack an id or a finite mean."""
    invalid_df = downsampled.where(~F.coalesce(is_valid_mean(), F.lit(False)))
    compacted = store.table(COMPACTED)
    with in_background(
        store.spark,
        lambda: store.table(DOWNSAMPLED_QUARANTINE).write(invalid_df, "overwrite"),
    ):
        compacted.write(downsample.compact(downsampled), "overwrite")
    return compacted
