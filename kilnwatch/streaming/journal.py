"""Persistent streaming state that never expires and is loaded selectively.

Readings can arrive minutes late, and faulty clocks produce timestamps in the future or in 1970. A watermark would
drop late data, and without one Spark's state store grows unbounded. These streams instead append each micro-batch's
records to a *journal*, a time-partitioned Parquet table. Later batches read only the partitions and keys they
affect, so the cost scales with batch size rather than history, and late rows are never dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnwatch.operators.joins import join_lookup
from kilnwatch.schemas import BY_BATCH, BY_DAY, TableSpec
from kilnwatch.sources.background import in_background
from kilnwatch.sources.dataset import stream_parquet
from kilnwatch.sources.files import SharedPath
from kilnwatch.sources.folder_table import PartitionedTable
from kilnwatch.streaming.runner import StreamRunner

_MAX_FILTER_KEYS = 2_000
_MAX_FILTER_INTERVALS = 100


class Journal:
    """A stream's state records, keyed by sensor and by the interval start in ``interval_column``."""

    def __init__(
        self, runner: StreamRunner, stream_name: str, schema: str, interval_column: str
    ) -> None:
        spec = TableSpec(
            "journal", schema, interval_column, (BY_DAY, BY_BATCH), live=True
        )
        state_dir = runner.state_folder(stream_name)
        self._table = PartitionedTable(
            state_dir.spark, spec, str(state_dir), runner.store.slice_minutes
        )
        self._interval = interval_column
        self._compact_first = runner.compact_journals

    @contextmanager
    def recording(self, batch_df: DataFrame, batch_label: str) -> Iterator[DataFrame]:
        """Append a batch in the background and yield it with all earlier records for the same sensors and intervals.

        ``is_new`` marks the rows from the current batch. Do not cache the yielded DataFrame, because Spark invalidates
        that cache as soon as the append completes.
        """
        self._table.recover()
        if self._compact_first:
            self._table.merge_batches(except_batch=batch_label)
            self._compact_first = False
        stored_df = self._table.read_near(batch_df, except_batch=batch_label)
        records = batch_df.withColumn("is_new", F.lit(True))
        with in_background(
            batch_df.sparkSession,
            lambda: self._table.append_batch(batch_df, batch_label),
        ):
            if stored_df is not None:
                records = records.unionByName(
                    self._touched_by(batch_df, stored_df).withColumn(
                        "is_new", F.lit(False)
                    )
                )
            yield records

    def _touched_by(self, batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Filter stored rows to the batch's keys, using predicate pushdown for few keys and a semi join for many."""
        keys_df = batch_df.select("id", self._interval).distinct()
        key_rows = keys_df.select("id", F.unix_micros(self._interval)).take(
            _MAX_FILTER_KEYS + 1
        )
        sensors_by_interval = defaultdict(list)
        for sensor_id, micros in key_rows:
            sensors_by_interval[micros].append(f"{sensor_id}L")
        if (
            len(key_rows) > _MAX_FILTER_KEYS
            or len(sensors_by_interval) > _MAX_FILTER_INTERVALS
        ):
            return join_lookup(stored_df, keys_df, keys_df.columns, "semi")
        conditions = [
            f"{self._interval} = timestamp_micros({micros}) AND id IN ({', '.join(sensor_ids)})"
            for micros, sensor_ids in sensors_by_interval.items()
        ]
        return stored_df.where(" OR ".join(conditions))


class StreamHandoff:
    """A directory-based queue that passes rows from one stream to another exactly once.

    Each batch is written to a staging directory and then published file by file, so a replay moves only the remaining
    files. The reader archives processed files to a sibling directory.
    """

    def __init__(self, runner: StreamRunner, stream_name: str, schema: str) -> None:
        self._staged, self._offered, self._taken = (
            runner.state_folder(stream_name) / name
            for name in ("staged", "offered", "taken")
        )
        self._offered.make_folder()
        self._schema = schema

    def offer(self, df: DataFrame, batch_label: str) -> None:
        _write_batch_if_absent(
            self._staged, batch_label, lambda: df.to(StructType.fromDDL(self._schema))
        )
        for name in self._staged.names():
            if name.endswith(".parquet"):
                (self._staged / name).move_to(self._offered / name)

    def stream(self) -> DataFrame:
        options = {"cleanSource": "archive", "sourceArchiveDir": str(self._taken)}
        return stream_parquet(
            self._offered.spark, str(self._offered), self._schema, options
        )


def get_or_compute_changes(
    directory: SharedPath, batch_label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return a batch's changes to a table, computing and persisting them on the first attempt.

    Use this when the changes are derived from the table they update. They are persisted before being applied, so a
    replay reuses them instead of counting the batch twice.
    """
    _write_batch_if_absent(directory, batch_label, compute)
    return directory.spark.read.parquet(str(directory))


def _write_batch_if_absent(
    directory: SharedPath, batch_label: str, compute: Callable[[], DataFrame]
) -> None:
    marker = f"_decided_{batch_label}"
    if not directory.holds(marker):
        compute().write.mode("overwrite").parquet(str(directory))
        (directory / marker).touch()
