"""Tests for Parquet and JDBC tables. JDBC tests use embedded Derby, which ships with Spark and needs no server."""

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kilnwatch import schemas
from kilnwatch.schemas import DOWNSAMPLED, GLOBAL_ANOMALIES, LOCATIONS, WINDOWS
from kilnwatch.sources.folder_table import PartitionedTable
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.table import TableExistsError
from tests.builders import INF, NAN, at, make_dataframe, table, collect_sorted_rows
from tests.compare import assert_same_rows

DAY = 86_400
TODAY = date(2024, 3, 10)
TOMORROW = date(2024, 3, 11)


@pytest.fixture(params=["folder", "sliced_folder", "database"])
def store(request, spark, tmp_path):
    if request.param == "database":
        return TableStore(
            spark,
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
            {"numPartitions": "3"},
        )
    return TableStore(
        spark,
        str(tmp_path),
        slice_minutes=10 if request.param == "sliced_folder" else None,
    )


def seconds(spark, *rows):
    return make_dataframe(
        spark,
        schemas.DOWNSAMPLED_SCHEMA,
        [(sensor, at(start), at(start + 1), value) for sensor, start, value in rows],
    )


def inject_task_failure(df):
    failing_expr = F.when(F.col("id") == 2, F.raise_error("disk full")).otherwise(
        F.col("downsample_avg")
    )
    return df.repartition(2, "id").withColumn("downsample_avg", failing_expr)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_save_modes(spark, store):
    target = store.table(DOWNSAMPLED)
    assert not target.exists()
    assert target.read_or_empty().count() == 0
    writes = [
        (1, "error", [1]),
        (2, "append", [1, 2]),
        (3, "ignore", [1, 2]),
        (4, "overwrite", [4]),
    ]
    for sensor, mode, expected in writes:
        target.write(seconds(spark, (sensor, sensor * DAY, 1.0)), mode)
        assert [
            sensor for (sensor,) in collect_sorted_rows(target.read(), "id")
        ] == expected
    with pytest.raises(TableExistsError):
        target.write(seconds(spark, (5, 0, 1.0)), "error")
    with pytest.raises(ValueError, match="mode"):
        target.write(seconds(spark), "merge")
    assert collect_sorted_rows(target.read(), "id") == [(4,)]


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(spark, store):
    target = store.table(DOWNSAMPLED)
    unchanged_rows = [
        (1, 1, 3.0),
        (1, 1, 3.0),
        (None, 0, None),
        (-2, 0, 4.0),
        (1, -DAY, 5.0),
    ]
    target.write(
        seconds(spark, (1, 0, 1.0), (1, 0, 2.0), (3, 2 * DAY, 0.0), *unchanged_rows),
        "error",
    )
    upserted_rows = [(1, 0, 9.0), (1, DAY, 8.0)]
    for _ in range(2):
        target.upsert(
            seconds(spark, *upserted_rows), removed=seconds(spark, (3, 2 * DAY, None))
        )
        assert collect_sorted_rows(target.read()) == collect_sorted_rows(
            seconds(spark, *unchanged_rows, *upserted_rows)
        )


def test_upsert_replaces_window_when_start_ts_changes(spark, store):
    def make_windows_df(*starts):
        return make_dataframe(
            spark,
            schemas.WINDOW,
            [(1, at(start), None, None, None, 0, False) for start in starts],
        )

    target = store.table(WINDOWS)
    target.upsert(make_windows_df(3, 5))
    target.upsert(make_windows_df(1))
    assert collect_sorted_rows(target.read(), "start_ts") == [(at(1),), (at(5),)]


def test_upsert_by_sensor(spark, store):
    target = store.table(LOCATIONS)
    target.upsert(
        make_dataframe(
            spark, schemas.LOCATION_SCHEMA, [(sensor, 1.0, 1.0) for sensor in range(20)]
        )
    )
    target.upsert(
        make_dataframe(spark, schemas.LOCATION_SCHEMA, [(19, 2.0, 2.0), (20, 2.0, 2.0)])
    )
    assert collect_sorted_rows(target.read(), "id", "lat") == [
        (sensor, 1.0 + (sensor >= 19)) for sensor in range(21)
    ]


def test_append_batch_overwrites_batch_with_same_id(spark, store):
    target = store.table(GLOBAL_ANOMALIES)
    for batch_id, count in (
        ("1", 1),
        ("01", 2),
        ("a/b: c", 3),
        ("1", 4),
        ("a/b: c", 5),
    ):
        target.append_batch(
            make_dataframe(spark, GLOBAL_ANOMALIES.schema, [(1, at(0), at(1), count)]),
            batch_id,
        )
    assert collect_sorted_rows(target.read(), "num_anomaly") == [(2,), (4,), (5,)]


def test_replace_days_overwrites_only_specified_days(spark, store):
    target = store.table(DOWNSAMPLED)
    target.write(
        seconds(spark, (1, -1, 1.0), (1, 0, 1.0), (1, 5_000, 1.0), (1, DAY, 1.0)),
        "error",
    )
    target.replace_days(seconds(spark, (2, 7, 2.0)), [TODAY, TOMORROW])
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(
        seconds(spark, (1, -1, 1.0), (2, 7, 2.0))
    )


def test_read_by_time_range(spark, store):
    target = store.table(DOWNSAMPLED)
    target.write(
        seconds(
            spark, *[(1, start, 1.0) for start in (-DAY, -1, 0, DAY - 1, DAY, 9 * DAY)]
        ),
        "error",
    )
    assert collect_sorted_rows(target.read_between(at(-1), at(DAY)), "start_ts") == [
        (at(-1),),
        (at(0),),
        (at(DAY - 1),),
    ]
    assert target.read_between(at(3 * DAY), at(4 * DAY)).count() == 0
    assert collect_sorted_rows(
        target.read_near(seconds(spark, (5, DAY + 2, 0.0))), "start_ts"
    ) == [(at(DAY),)]


def test_read_near_filters_rows_within_partitions(spark, store):
    target = store.table(DOWNSAMPLED)
    target.write(
        seconds(
            spark, *[(1, start, 1.0) for start in (-3, 0, 29, 30, 34, 35, 9 * DAY)]
        ),
        "error",
    )
    nearby_df = target.read_near(
        seconds(spark, (2, 31, 0.0), (2, -1, 0.0), (2, 5 * DAY, 0.0))
    )
    assert collect_sorted_rows(nearby_df, "start_ts") == [
        (at(-3),),
        (at(30),),
        (at(34),),
    ]
    assert target.read_near(seconds(spark)) is None


def test_read_near_handles_many_disjoint_time_ranges(spark, store):
    target = store.table(DOWNSAMPLED)
    sparse_df = seconds(spark, *[(1, 600 * step, 1.0) for step in range(70)])
    target.write(sparse_df, "error")
    assert collect_sorted_rows(target.read_near(sparse_df)) == collect_sorted_rows(
        sparse_df
    )


def test_read_newest_reads_fewest_days_needed(spark, store):
    target = store.table(DOWNSAMPLED)
    target.write(
        seconds(spark, *[(1, day * DAY + DAY / 2, 1.0) for day in (0, 4, 4, 9)]),
        "error",
    )
    assert [target.read_newest(count).count() for count in (1, 2, 5)] == [1, 3, 4]


def test_jdbc_read_distributes_single_sensor_across_partitions(spark):
    jdbc_store = TableStore(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        {"numPartitions": "4"},
    )
    starts = [None, *(at(second) for second in range(0, DAY, 900))]
    windows_df = make_dataframe(
        spark,
        schemas.WINDOW,
        [(1, start, None, None, None, 0, False) for start in starts],
    )
    jdbc_store.table(WINDOWS).upsert(windows_df)
    result_df = jdbc_store.table(WINDOWS).read()
    assert collect_sorted_rows(result_df) == collect_sorted_rows(windows_df)
    assert max(
        collect_sorted_rows(result_df.groupBy(F.spark_partition_id()).count(), "count")
    ) <= (len(starts) // 2 + 1,)


def test_failed_write_raises_and_leaves_table_unchanged(spark, store):
    target = store.table(DOWNSAMPLED)
    initial_df = seconds(spark, (1, 0, 1.0))
    target.write(initial_df, "error")
    failing_df = inject_task_failure(
        seconds(spark, *[(sensor, 0, 2.0) for sensor in range(6)])
    )
    for attempt_write in (
        lambda: target.upsert(failing_df),
        lambda: target.replace_days(failing_df, [TODAY]),
    ):
        with pytest.raises(Exception, match="disk full"):
            attempt_write()
        assert collect_sorted_rows(target.read()) == collect_sorted_rows(initial_df)


def test_edge_case_values_round_trip_through_parquet(spark, tmp_path):
    rows = [
        (None, None, at(0.000001), NAN, None, 0, False),
        (2**62, at(-1), None, INF, -0.5, 2**31 - 1, True),
    ] * 2
    target = PartitionedTable(spark, WINDOWS, str(tmp_path), slice_minutes=10)
    target.write(make_dataframe(spark, schemas.WINDOW, rows), "error")
    assert_same_rows(target.read(), table(schemas.WINDOW, rows))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    target = PartitionedTable(spark, DOWNSAMPLED, str(tmp_path))
    target.write(seconds(spark, (1, 0, 1.0), (1, DAY, 1.0)), "error")
    files_before = list_parquet_files(tmp_path)
    target.upsert(seconds(spark, (1, DAY, 2.0)))
    assert list_parquet_files(tmp_path) & files_before == list_parquet_files(
        tmp_path / DOWNSAMPLED.name / f"utc_day={TODAY}"
    )
    assert not list_parquet_files(tmp_path / DOWNSAMPLED.name / "_merges")


def test_upsert_crash_between_partition_drop_and_move_loses_no_data(
    spark, tmp_path, monkeypatch
):
    target = PartitionedTable(spark, DOWNSAMPLED, str(tmp_path))
    target.write(seconds(spark, (1, 0, 1.0), (2, 0, 1.0)), "error")

    def drop_partition_then_fail(self, df):
        self._empty([f"utc_day={TODAY}"])
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(PartitionedTable, "_replace_folders", drop_partition_then_fail)
        target.upsert(seconds(spark, (1, 0, 2.0)))
    assert target.read().count() == 0
    for value in (2.0, 3.0):
        target.upsert(seconds(spark, (1, 0, value)))
    target.recover()
    assert collect_sorted_rows(target.read(), "id", "downsample_avg") == [
        (1, 3.0),
        (2, 1.0),
    ]


@pytest.mark.parametrize(("first", "second"), [(10, None), (None, 10), (10, 60)])
def test_changing_slice_minutes_is_rejected(spark, tmp_path, first, second):
    PartitionedTable(spark, DOWNSAMPLED, str(tmp_path), first).upsert(
        seconds(spark, (1, 0, 1.0))
    )
    with pytest.raises(ValueError, match="slice length"):
        PartitionedTable(spark, DOWNSAMPLED, str(tmp_path), second).upsert(
            seconds(spark, (1, 0, 2.0))
        )


def test_sql_queries_stored_tables(spark, store):
    store.table(DOWNSAMPLED).write(
        seconds(spark, (1, 0, 1.0), (1, 1, 2.0), (2, 0, 9.0)), "error"
    )
    statement = "SELECT sum(downsample_avg) FROM downsampled_table WHERE id = :sensor"
    assert collect_sorted_rows(store.sql(statement, {"sensor": 1})) == [(3.0,)]
