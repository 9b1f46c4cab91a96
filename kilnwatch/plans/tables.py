"""Query plans for the table write and maintenance jobs, each run against a stored copy of its input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwatch.functions.clock import from_micros, utc_day
from kilnwatch.jobs import archive, global_anomalies, locations, repair, retention
from kilnwatch.operators import downsample, reports
from kilnwatch.operators.joins import LookupTable
from kilnwatch.operators.locations import deduplicate_locations
from kilnwatch.schemas import DOWNSAMPLED, LOCATIONS, WINDOWS, TableSpec
from kilnwatch.sources.dataset import read_input
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.table import WRITE_MODES, Table, TableExistsError

_SENSOR_SECOND = ["id", "start_ts"]

_SENSOR_REPORT = """
WITH alerts AS (
    SELECT id, count(*) AS n_windows, sum(num_anomaly) AS tot_anom, count_if(num_anomaly >= :min_hits) AS n_alerts,
        max(start_ts) FILTER (WHERE num_anomaly >= :min_hits) AS last_alert_ts
    FROM anomaly_window_tbl WHERE id IS NOT NULL GROUP BY id
),
temperatures AS (
    SELECT id, count(finite) AS n_points, min(finite) AS min_temp, max(finite) AS max_temp
    FROM (SELECT id, if(abs(downsample_avg) < double('inf'), downsample_avg, NULL) AS finite FROM downsampled_table)
    WHERE id IS NOT NULL GROUP BY id
)
SELECT id, zeroifnull(n_windows) AS n_windows, zeroifnull(tot_anom) AS tot_anom, zeroifnull(n_alerts) AS n_alerts,
    last_alert_ts, zeroifnull(n_points) AS n_points, min_temp, max_temp
FROM alerts FULL JOIN temperatures USING (id)
"""


def global_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's seasonal hybrid ESD outliers over the full downsampled table and return the stored result."""
    history = read_input(spark, data_dir, "downsampled_history")
    return global_anomalies.run_over_history(
        history, TableStore.scratch(spark), "all"
    ).read()


def daily_global_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled 24-hour outlier job for every stored day."""
    history = read_input(spark, data_dir, "downsampled_history")
    days = global_anomalies.stored_days(history)
    return global_anomalies.run_for_days(
        history, TableStore.scratch(spark), days
    ).read_or_empty()


def scan_downsampled_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the last 24 hours of the downsampled table from its daily partitions."""
    history = read_input(spark, data_dir, "downsampled_history")
    as_of = global_anomalies.get_latest_end_ts(history) or from_micros(0)
    return global_anomalies.filter_last_24_hours(
        _write_scratch_table(history, DOWNSAMPLED), as_of
    )


def last_day_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outlier job on the 24 hours up to the latest stored timestamp, for runs not aligned to midnight."""
    last_day = scan_downsampled_day(spark, data_dir)
    return global_anomalies.run_over_history(
        last_day, TableStore.scratch(spark), "last_day"
    ).read()


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 90 latest windows, scanning only the newest partitions as the dashboard does when polling."""
    table = _write_scratch_table(read_input(spark, data_dir, "window_history"), WINDOWS)
    return reports.get_latest_windows(table.read_newest(reports.MAP_MARKERS))


def sql_sensor_report(
    spark: SparkSession, data_dir: str, min_hits: int = 2
) -> DataFrame:
    """Report each sensor's alerts and temperature range using SQL over the stored tables.

    An alert is a window with at least ``min_hits`` anomalies.
    """
    store = TableStore.scratch(spark)
    store.table(WINDOWS).write(read_input(spark, data_dir, "window_history"), "error")
    store.table(DOWNSAMPLED).write(
        read_input(spark, data_dir, "downsampled_history"), "error"
    )
    return store.sql(_SENSOR_REPORT, {"min_hits": min_hits})


def downsampled_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy to the downsampled table and return the retained history.

    Days that ended at least 24 hours before the latest stored timestamp are rolled up to minute grain.
    """
    history = read_input(spark, data_dir, "downsampled_history")
    store = TableStore.scratch(spark)
    store.table(DOWNSAMPLED).write(history, "error")
    retention.expire_seconds(
        store, global_anomalies.get_latest_end_ts(history) or from_micros(0)
    )
    return retention.read_retained_history(store)


def upsert_downsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive's one-second means over provisional ones and return the table with each row's outcome."""
    history = read_input(spark, data_dir, "downsampled_history")
    table = _write_scratch_table(history, DOWNSAMPLED)
    new_rows = repair.backfill_seconds(read_input(spark, data_dir, "readings"), table)
    return downsample.with_upsert_outcomes(table.read(), history, new_rows)


def backfill_anomaly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the window table by rerunning the detector on the archive; ``recomputed`` marks the new rows."""
    table = _write_scratch_table(read_input(spark, data_dir, "window_history"), WINDOWS)
    new_rows = repair.backfill_windows(read_input(spark, data_dir, "readings"), table)
    recomputed_keys = LookupTable(
        new_rows.select(*_SENSOR_SECOND, F.lit(True).alias("recomputed")),
        _SENSOR_SECOND,
        is_stored=True,
    )
    return recomputed_keys.join_to(table.read(), "left").fillna({"recomputed": False})


def compact_downsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the append-only downsampled table to one row per sensor and second."""
    return repair.compact_seconds(
        read_input(spark, data_dir, "downsampled_history"), TableStore.scratch(spark)
    ).read()


def downsample_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up archived readings to second, minute and hour grains."""
    return archive.roll_up(
        read_input(spark, data_dir, "readings"), TableStore.scratch(spark)
    ).read()


def load_sensor_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location file and return its valid records."""
    lines = read_input(spark, data_dir, "node_lines")
    return locations.load_locations(
        lines, TableStore.scratch(spark), "node_lines"
    ).read()


def merge_sensor_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newer location file into the locations table and return one location per sensor."""
    store = TableStore.scratch(spark)
    store.table(LOCATIONS).write(
        deduplicate_locations(read_input(spark, data_dir, "nodes")), "error"
    )
    return locations.merge_locations(
        read_input(spark, data_dir, "node_lines"), store, "node_lines"
    )


def result_table_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each save mode, write the latest day's windows to a table of earlier windows and summarize the result."""
    windows = read_input(spark, data_dir, "window_history")
    latest_day = windows.agg(utc_day(F.max("start_ts"))).first()[0]
    is_new = F.coalesce(utc_day("start_ts") == F.lit(latest_day), F.lit(False))

    def write_and_summarize(mode: str) -> DataFrame:
        table = _write_scratch_table(windows.where(~is_new), WINDOWS)
        write_rejected = False
        try:
            table.write(windows.where(is_new), mode)
        except TableExistsError:
            write_rejected = True
        return table.read().agg(
            F.lit(mode).alias("write_mode"),
            F.lit(write_rejected).alias("refused"),
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum("num_anomaly"), F.lit(0)).alias("tot_anom"),
            F.max("start_ts").alias("last_ts"),
        )

    with ThreadPoolExecutor(len(WRITE_MODES)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_and_summarize), mode)
            for mode in WRITE_MODES
        ]
    return reduce(DataFrame.unionByName, [future.result() for future in futures])


def _write_scratch_table(rows: DataFrame, spec: TableSpec) -> Table:
    table = TableStore.scratch(rows.sparkSession).table(spec)
    table.write(rows, "error")
    return table
