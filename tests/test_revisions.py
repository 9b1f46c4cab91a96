"""Tests that micro-batch cost scales with batch size, regardless of how much data is already stored."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kilnwatch import schemas
from kilnwatch.plans import streams_sql
from kilnwatch.sources import revised_table
from kilnwatch.sources.files import SharedPath
from kilnwatch.sources.folder_table import PartitionedTable
from kilnwatch.sources.revised_table import MergeOnReadTable
from kilnwatch.streaming import activity, alerts, dashboard, downsampler
from kilnwatch.streaming.runner import await_all_queries
from tests.builders import at, make_dataframe, payload, table, collect_sorted_rows
from tests.compare import assert_same_rows, run_sql
from tests.test_streams import CrashingRunner, StreamTestHarness
from tests.test_tables import DAY, list_parquet_files, seconds


@pytest.fixture
def feed(spark, tmp_path):
    return StreamTestHarness(spark, tmp_path)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda spec=schemas.DOWNSAMPLED: MergeOnReadTable(
        spark, spec, str(tmp_path), 10
    )


def corrupt_files(files) -> None:
    """Corrupt files on purpose, so that any attempt to read them fails the test."""
    assert files
    for file in files:
        file.write_bytes(b"spoiled")


def test_reads_latest_revision_before_and_after_compaction(
    spark, reopen, tmp_path, monkeypatch
):
    monkeypatch.setattr(revised_table, "REVISIONS_PER_GENERATION", 2)
    target = reopen()
    unchanged_rows = [(None, 0, 1.0), (9, 0, 1.0), (9, 0, 1.0)]
    target.write(
        seconds(spark, (1, 0, 0.0), (1, 0, 0.5), (2, 0, 0.0), *unchanged_rows), "error"
    )
    for value in (1.0, 2.0, None, 4.0, 5.0):
        target.revise(
            seconds(spark, (1, 0, value), (1, 3 * DAY, value)),
            removed=seconds(spark, (1, 0, 0), (2, 0, 0)),
        )
        reopen().settle()
        assert collect_sorted_rows(target.read()) == collect_sorted_rows(
            seconds(spark, (1, 0, value), (1, 3 * DAY, value), *unchanged_rows)
        )
    reopen().settle(everything=True)
    assert collect_sorted_rows(target.settled.read()) == collect_sorted_rows(
        target.read()
    )
    assert not any(
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(tmp_path / "downsampled_table_revisions")
    )
    target.revise(seconds(spark, (1, 5 * DAY, 6.0)))
    assert target.days()[-1] == date(2024, 3, 15)
    assert collect_sorted_rows(
        target.read_near(seconds(spark, (7, 5 * DAY, 0.0))), "downsample_avg"
    ) == [(6.0,)]


def test_range_read_ignores_superseded_window_start_in_same_slot(spark, reopen):
    for start in (4, 3, 1):
        reopen(schemas.WINDOWS).revise(
            make_dataframe(
                spark, schemas.WINDOW, [(1, at(start), None, None, None, 0, False)]
            )
        )
    assert [
        reopen(schemas.WINDOWS).read_between(at(start), at(5)).count()
        for start in (1, 2)
    ] == [1, 0]


def test_interrupted_compaction_leaves_rows_unchanged(spark, reopen, monkeypatch):
    for value in (1.0, 2.0, 3.0, 4.0):
        reopen().revise(seconds(spark, (1, 0, value), (int(value) + 1, 0, value)))
    expected = collect_sorted_rows(reopen().read())
    original_touch = SharedPath.touch

    def fail_on_compaction_marker(self):
        if str(self).endswith("_SETTLED"):
            raise OSError("power cut")
        original_touch(self)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(SharedPath, "touch", fail_on_compaction_marker)
        reopen().settle()
    assert collect_sorted_rows(reopen().read()) == expected
    reopen().settle(everything=True)
    assert collect_sorted_rows(reopen().settled.read()) == expected


def test_batches_write_constant_row_count_in_time_order(feed):
    rows_written = []
    for batch in range(4):
        feed.send(
            *[
                payload(sensor_id, at(10 * batch + second), 30.0)
                for second in range(10)
                for sensor_id in range(20)
            ]
        )
        files_before = list_parquet_files(feed.folder)
        await_all_queries(
            downsampler.start_downsampler(feed.stream("topic_messages"), feed.runner)
        )
        assert files_before <= list_parquet_files(feed.folder)
        rows_written.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in list_parquet_files(feed.folder) - files_before
            )
        )
    assert rows_written == [2 * 200] * 4
    for full_compaction in (False, True):
        feed.runner.store.table(schemas.DOWNSAMPLED).settle(full_compaction)
        for file in list_parquet_files(feed.folder / "tables"):
            timestamps = pq.ParquetFile(file).read()["start_ts"].to_pylist()
            assert timestamps == sorted(timestamps)


def test_journal_compaction_does_not_double_count_replayed_batch(feed, monkeypatch):
    def run_downsampler(runner):
        await_all_queries(
            downsampler.start_downsampler(feed.stream("topic_messages"), runner)
        )

    def fail_append(*_):
        raise OSError("power cut")

    for value in (10.0, 20.0):
        feed.send(payload(1, at(0), value))
        run_downsampler(feed.runner)
    feed.send(payload(1, at(0), 60.0))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_downsampler(CrashingRunner(feed.runner.store, feed.runner.checkpoints))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(PartitionedTable, "append_batch", fail_append)
        run_downsampler(replace(feed.runner, compact_journals=True))
    run_downsampler(feed.runner)
    assert collect_sorted_rows(feed.written(schemas.DOWNSAMPLED), "downsample_avg") == [
        (30.0,)
    ]
    assert (
        len(list(feed.folder.glob("state/downsampler/tables/journal/*/*/batch=*"))) == 2
    )


def test_on_time_windows_read_only_recent_state(feed):
    def process_batch(windows):
        rows = [
            (1, at(start), None, None, None, 2, flagged) for start, flagged in windows
        ]
        feed.deliver("window_history", table(schemas.WINDOW, rows))
        await_all_queries(
            alerts.start_transitions(feed.stream("window_history"), feed.runner)
        )

    process_batch([(day * DAY, day >= 10) for day in range(30)])
    process_batch([(9 * DAY + 3_600, True)])
    corrupt_files(list_parquet_files(feed.folder / "state/transitions/tables/all_ends"))
    process_batch([(29 * DAY + 5, False), (30 * DAY, True)])
    expected = [
        (at(9 * DAY + 3_600), "raised"),
        (at(29 * DAY + 5), "cleared"),
        (at(30 * DAY), "raised"),
    ]
    assert (
        collect_sorted_rows(feed.written(alerts.TRANSITIONS), "slot_ts", "transition")
        == expected
    )


def test_reading_at_unix_epoch_does_not_widen_session_scan(feed):
    def process_batch(*readings):
        feed.deliver(
            "readings",
            table(
                schemas.READING_SCHEMA,
                [(0, sensor_id, at(offset), 1.0) for sensor_id, offset in readings],
            ),
        )
        await_all_queries(activity.start_sessions(feed.stream("readings"), feed.runner))

    process_batch(
        *[(sensor_id, day * DAY + 100) for day in range(30) for sensor_id in (1, 2)]
    )
    corrupt_files(
        [
            file
            for day_dir in feed.folder.glob(
                "tables/activity_sessions/utc_day=2024-03-*"
            )
            for file in list_parquet_files(day_dir)
        ]
    )
    process_batch((1, 29 * DAY + 105), (2, -at(0).timestamp()))
    recent_df = feed.runner.store.table(activity.SESSIONS).read_between(at(29 * DAY))
    assert collect_sorted_rows(recent_df, "id", "n_readings") == [(1, 2), (2, 1)]


def test_late_reading_merges_into_multi_day_session(feed):
    for offsets in (range(0, 3 * DAY, 10), [5]):
        feed.deliver(
            "readings",
            table(
                schemas.READING_SCHEMA, [(0, 1, at(offset), 1.0) for offset in offsets]
            ),
        )
        await_all_queries(activity.start_sessions(feed.stream("readings"), feed.runner))
    assert collect_sorted_rows(feed.written(activity.SESSIONS), "n_readings") == [
        (3 * DAY // 10 + 1,)
    ]


def run_dashboard(spark, feed):
    nodes_df = make_dataframe(spark, schemas.LOCATION_SCHEMA, [(1, 48.0, 16.0)])
    dashboard.run_live_dashboard(feed.stream("topic_messages"), nodes_df, feed.runner)
    return feed.written(dashboard.LIVE_TOTALS).join(
        feed.written(dashboard.LIVE_STATUS), "id"
    )


def test_late_message_updates_totals_exactly_once(spark, feed):
    columns = ("n_windows", "n_flagged", "tot_anom", "start_ts", "anomaly", "lat")
    feed.send(
        *[
            payload(1, at(window_start + 1 + n / 100), 32.0)
            for window_start in (0, 5)
            for n in range(81)
        ]
    )
    assert collect_sorted_rows(run_dashboard(spark, feed), *columns) == [
        (2, 0, 0, at(6), False, 48.0)
    ]
    feed.send(payload(1, at(1.405), 100.0), payload(1, at(5), 32.0))
    for _ in range(2):
        assert collect_sorted_rows(run_dashboard(spark, feed), *columns) == [
            (2, 1, 3, at(5), False, 48.0)
        ]


def test_late_messages_raise_and_retract_live_alert(spark, feed):
    def send_and_collect_alerts(*payloads):
        feed.send(*payloads)
        nodes_df = make_dataframe(spark, schemas.LOCATION_SCHEMA, [])
        dashboard.run_live_dashboard(
            feed.stream("topic_messages"), nodes_df, feed.runner, with_alerts=True
        )
        return collect_sorted_rows(
            feed.written(alerts.LIVE_TRANSITIONS), "slot_ts", "transition", "peak_anom"
        )

    assert (
        send_and_collect_alerts(
            *[
                payload(1, at(window_start + 1 + n / 100), 32.0)
                for window_start in (0, 900)
                for n in range(81)
            ]
        )
        == []
    )
    assert send_and_collect_alerts(payload(1, at(1.405), 100.0)) == [
        (at(0), "raised", 3),
        (at(900), "cleared", 0),
    ]
    assert (
        send_and_collect_alerts(
            *[payload(1, at(3 + n / 100), 100.0) for n in range(81)]
        )
        == []
    )
    assert collect_sorted_rows(feed.written(dashboard.LIVE_TOTALS)) == [(1, 2, 0, 0)]


def test_live_dashboard_recovers_from_failure_in_each_stage(
    spark, feed, odd_dir, monkeypatch
):
    def fail_once_after(func):
        call_outcomes = iter([False])

        def wrapper(*args):
            func(*args)
            if not next(call_outcomes, True):
                raise OSError("power cut")

        return wrapper

    messages = pq.read_table(f"{odd_dir}/topic_messages.parquet")
    for batch_index, (target, attr_name) in enumerate(
        [(SharedPath, "move_to"), (dashboard, "_update")]
    ):
        feed.deliver(
            "topic_messages",
            messages.take(list(range(batch_index, messages.num_rows, 2))),
        )
        monkeypatch.setattr(
            target, attr_name, fail_once_after(getattr(target, attr_name))
        )
        if batch_index:
            with pytest.raises(StreamingQueryException, match="power cut"):
                run_dashboard(spark, feed)
        dashboard_df = run_dashboard(spark, feed)
    expected = run_sql(streams_sql.TOPIC_TO_LIVE_DASHBOARD, odd_dir)
    assert_same_rows(dashboard_df.select(*expected.column_names), expected)
    assert_same_rows(
        feed.written(schemas.WINDOWS), run_sql(streams_sql.ANOMALY_STREAM_JOB, odd_dir)
    )
