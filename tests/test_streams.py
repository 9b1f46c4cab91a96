"""Streams must produce the same tables regardless of micro-batch boundaries, restarts and replays."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kilnwatch import schemas
from kilnwatch.plans import feed_sql, streams, streams_sql
from kilnwatch.sources.dataset import read_input, stream_input
from kilnwatch.sources.files import SharedPath
from kilnwatch.sources.folder_table import PartitionedTable
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.workspace import shared_root
from kilnwatch.streaming import (
    activity,
    alerts,
    dashboard,
    detector,
    downsampler,
    readings,
)
from kilnwatch.streaming.runner import (
    StreamRunner,
    run_with_restarts,
    await_all_queries,
)
from tests import brute_force
from tests.builders import at, payload, table, collect_sorted_rows
from tests.compare import assert_same_rows, run_sql


class StreamTestHarness:
    """Provide incrementally populated input directories and a stream runner under one root directory."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark, self.folder = spark, folder
        self.runner = StreamRunner(
            TableStore(spark, str(folder / "tables"), slice_minutes=10),
            str(folder / "state"),
        )

    def deliver(self, name, rows) -> None:
        input_dir = self.folder / f"{name}.parquet"
        input_dir.mkdir(exist_ok=True)
        pq.write_table(rows, input_dir / f"{uuid.uuid4().hex}.parquet")

    def send(self, *payloads) -> None:
        self.deliver(
            "topic_messages",
            table(schemas.MESSAGE_SCHEMA, [(0, 0, at(0), body) for body in payloads]),
        )

    def stream(self, name):
        return stream_input(self.spark, str(self.folder), name)

    def written(self, spec):
        return self.runner.store.table(spec).read()


class CrashingRunner(StreamRunner):
    """Runner that fails after a micro-batch is fully written but before Spark commits it to the checkpoint."""

    def start(self, stream, rows, write_batch, *settings, **kwargs):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("power cut")

        return super().start(stream, rows, write_then_fail, *settings, **kwargs)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamTestHarness(spark, tmp_path)


def run_incrementally_with_crash(feed, odd_dir, inputs, start_query) -> None:
    """Process the input in three runs, crashing and retrying the second. Each run spans the full time range."""
    for run_index in range(3):
        for name in inputs:
            input_table = pq.read_table(f"{odd_dir}/{name}.parquet")
            feed.deliver(
                name, input_table.take(list(range(run_index, input_table.num_rows, 3)))
            )
        sources = [feed.stream(name) for name in inputs]
        if run_index == 1:
            with pytest.raises(StreamingQueryException, match="power cut"):
                await_all_queries(
                    start_query(
                        *sources,
                        CrashingRunner(feed.runner.store, feed.runner.checkpoints),
                    )
                )
        await_all_queries(start_query(*sources, feed.runner))


@pytest.mark.parametrize(
    ("stream", "start", "spec", "sql"),
    [
        (
            "detector",
            detector.start_detector,
            schemas.WINDOWS,
            streams_sql.ANOMALY_STREAM_JOB,
        ),
        (
            "arrival_detector",
            detector.start_arrival_detector,
            detector.ARRIVAL_WINDOWS,
            streams_sql.ARRIVAL_BATCH_ANOMALY_JOB,
        ),
        (
            "downsampler",
            downsampler.start_downsampler,
            schemas.DOWNSAMPLED,
            streams_sql.DOWNSAMPLE_STREAM_JOB,
        ),
        (
            "deduplicator",
            readings.start_deduplicator,
            readings.CLEAN_READINGS,
            streams_sql.STREAM_DEDUPE_RESENDS,
        ),
    ],
    ids=["detector", "arrival_detector", "downsampler", "deduplicator"],
)
def test_topic_streams_survive_restarts(feed, odd_dir, stream, start, spec, sql):
    run_incrementally_with_crash(feed, odd_dir, ["topic_messages"], start)
    assert_same_rows(feed.written(spec), run_sql(sql, odd_dir))
    assert_same_rows(
        feed.runner.rejects(stream).read().drop("payload"),
        run_sql(feed_sql.REJECTED_MESSAGES, odd_dir),
    )


@pytest.mark.parametrize(
    ("inputs", "start", "spec", "sql"),
    [
        (
            ["readings"],
            activity.start_sliding_stats,
            activity.SLIDING_STATS,
            streams_sql.STREAM_SLIDING_STATS,
        ),
        (
            ["readings"],
            activity.start_sessions,
            activity.SESSIONS,
            streams_sql.STREAM_ACTIVITY_SESSIONS,
        ),
        (
            ["window_history"],
            dashboard.start_totals,
            dashboard.TOTALS,
            streams_sql.STREAM_ANOMALY_TOTALS,
        ),
        (
            ["window_history"],
            alerts.start_transitions,
            alerts.TRANSITIONS,
            streams_sql.STREAM_ALERT_TRANSITIONS,
        ),
        (
            ["window_history", "downsampled_history"],
            alerts.start_flagged_seconds,
            alerts.FLAGGED_SECONDS,
            streams_sql.STREAM_FLAGGED_SECONDS,
        ),
    ],
    ids=["sliding_stats", "sessions", "totals", "transitions", "flagged_seconds"],
)
def test_table_streams_survive_restarts(feed, odd_dir, inputs, start, spec, sql):
    run_incrementally_with_crash(feed, odd_dir, inputs, start)
    assert_same_rows(feed.written(spec), run_sql(sql, odd_dir))


def test_status_survives_restarts(spark, feed, odd_dir):
    nodes_df = read_input(spark, odd_dir, "nodes")
    run_incrementally_with_crash(
        feed,
        odd_dir,
        ["window_history"],
        lambda rows, runner: dashboard.start_status(rows, nodes_df, runner),
    )
    assert_same_rows(
        feed.written(dashboard.STATUS), run_sql(streams_sql.STREAM_LIVE_STATUS, odd_dir)
    )


def test_late_messages_are_quarantined_exactly_once(feed, odd_dir):
    run_incrementally_with_crash(
        feed, odd_dir, ["topic_messages"], downsampler.start_on_time_downsampler
    )
    expected = run_sql(streams_sql.STREAM_DOWNSAMPLE_ON_TIME, odd_dir)
    assert_same_rows(feed.written(downsampler.ON_TIME_SECONDS), expected)
    assert (
        feed.written(downsampler.LATE_MESSAGES).count()
        == sum(expected["n_late"].to_pylist())
        > 0
    )


def test_detector_writes_to_jdbc_sink(spark, feed, odd_dir):
    jdbc_store = TableStore(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    feed.runner = StreamRunner(jdbc_store, feed.runner.checkpoints)
    run_incrementally_with_crash(
        feed, odd_dir, ["topic_messages"], detector.start_detector
    )
    assert_same_rows(
        feed.written(schemas.WINDOWS), run_sql(streams_sql.ANOMALY_STREAM_JOB, odd_dir)
    )


def test_one_second_window_split_across_batches_yields_one_exactly_rounded_row(feed):
    for positive_value, negative_value, large_value in (
        (88.16, -0.0049, 1e300),
        (88.17, -0.0051, 3e300),
    ):
        feed.send(
            payload(1, at(0.999), positive_value),
            payload(2, at(0), negative_value),
            payload(3, at(0), large_value),
        )
        await_all_queries(
            downsampler.start_downsampler(feed.stream("topic_messages"), feed.runner)
        )
    assert collect_sorted_rows(
        feed.written(schemas.DOWNSAMPLED), "id", "downsample_avg"
    ) == [(1, 88.17), (2, -0.01), (3, 2e300)]


def test_windows_with_extreme_timestamps_are_updated(feed):
    timestamps = {
        1: b"0001-01-01T00:00:00",
        2: b"1500-06-01T12:00:00",
        3: b"9999-12-31T23:59:59",
    }
    for value in (30.0, 32.0):
        feed.send(
            *[
                payload(sensor, at(0), value).replace(
                    b"2024-03-10T00:00:00", timestamps[sensor]
                )
                for sensor in timestamps
            ]
        )
        await_all_queries(
            detector.start_detector(feed.stream("topic_messages"), feed.runner)
        )
    assert collect_sorted_rows(feed.written(schemas.WINDOWS), "id", "rol_avg_read") == [
        (sensor, 31.0) for sensor in timestamps
    ]
    windows_table = feed.runner.store.table(schemas.WINDOWS)
    assert [windows_table.read_newest(count).count() for count in (1, 2, 3)] == [
        1,
        2,
        3,
    ]


def test_late_reading_merges_two_sessions(feed):
    separate_sessions = [(-10, -10), (10, 10), (20.001, 20.001)]
    merged_sessions = [(-10, 10), (20.001, 20.001)]
    for event_times, expected in (
        ((-10, 10, 20.001), separate_sessions),
        ((0,), merged_sessions),
    ):
        feed.deliver(
            "readings",
            table(
                schemas.READING_SCHEMA,
                [(0, 1, at(event_time), 1.0) for event_time in event_times],
            ),
        )
        await_all_queries(activity.start_sessions(feed.stream("readings"), feed.runner))
        sessions = collect_sorted_rows(
            feed.written(activity.SESSIONS), "start_ts", "end_ts"
        )
        assert sessions == [tuple(map(at, bounds)) for bounds in expected]


def test_late_window_retracts_alert_raised_days_later(feed):
    for start in (3 * 86_400, 0):
        feed.deliver(
            "window_history",
            table(schemas.WINDOW, [(1, at(start), None, None, None, 2, True)]),
        )
        await_all_queries(
            alerts.start_transitions(feed.stream("window_history"), feed.runner)
        )
        assert collect_sorted_rows(feed.written(alerts.TRANSITIONS)) == [
            (1, at(start), "raised", 2)
        ]


def test_closing_downsampler_accounts_for_all_messages_in_out_of_order_batches(
    feed, data_dirs
):
    messages = pq.read_table(f"{data_dirs['small']}/topic_messages.parquet")
    start_query = downsampler.start_closing_downsampler
    crashing_runner = CrashingRunner(feed.runner.store, feed.runner.checkpoints)
    for run_index in range(3):
        feed.deliver(
            "topic_messages",
            messages.filter(messages["topic_partition"].to_numpy() % 3 == run_index),
        )
        if run_index == 1:
            with pytest.raises(StreamingQueryException, match="power cut"):
                await_all_queries(
                    start_query(feed.stream("topic_messages"), crashing_runner)
                )
        await_all_queries(start_query(feed.stream("topic_messages"), feed.runner))
    expected = run_sql(streams_sql.STREAM_CLOSED_SECONDS, data_dirs["small"])
    assert_same_rows(feed.written(downsampler.CLOSED_SECONDS), expected)
    on_time_sql = f"FROM {streams_sql.VALID_MESSAGES} WHERE abs(epoch_us(broker_ts) - epoch_us(event_ts)) <= 10000000"
    excluded_dfs = [
        feed.written(downsampler.LATE_MESSAGES_TABLE),
        feed.runner.rejects("closing_downsampler").read(),
    ]
    assert (
        run_sql(on_time_sql, data_dirs["small"]).num_rows
        + sum(df.count() for df in excluded_dfs)
        == messages.num_rows
    )


def test_micro_batches_clean_up_temp_directories(spark, feed):
    root = SharedPath(spark, shared_root(spark))
    entries_before = set(root.names())
    for value in (30.0, 31.0):
        feed.send(payload(1, at(0), value))
        await_all_queries(
            detector.start_detector(feed.stream("topic_messages"), feed.runner)
        )
    assert set(root.names()) == entries_before


def test_small_batch_writes_one_file_despite_many_shuffle_partitions(feed, configure):
    configure("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 200)
    feed.send(*[payload(sensor, at(0), 30.0) for sensor in range(500)])
    await_all_queries(
        downsampler.start_downsampler(feed.stream("topic_messages"), feed.runner)
    )
    assert len(feed.written(schemas.DOWNSAMPLED).inputFiles()) == 1


def test_results_can_be_previewed(feed, capsys):
    feed.send(payload(1, at(0), 123.45))
    runner = StreamRunner(feed.runner.store, feed.runner.checkpoints, preview_rows=5)
    await_all_queries(
        downsampler.start_downsampler(feed.stream("topic_messages"), runner)
    )
    assert "123.45" in capsys.readouterr().out


def test_empty_batch_writes_nothing(feed):
    feed.send()
    await_all_queries(
        detector.start_detector(feed.stream("topic_messages"), feed.runner)
    )
    assert not (feed.folder / "tables").exists()


def test_write_failure_does_not_affect_other_streams(feed, monkeypatch):
    original_upsert = PartitionedTable.upsert

    def failing_upsert(self, rows, **options):
        if self.spec == schemas.WINDOWS:
            raise OSError("disk full")
        original_upsert(self, rows, **options)

    feed.send(payload(1, at(0), 30.0))
    messages_df = feed.stream("topic_messages")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(PartitionedTable, "upsert", failing_upsert)
        await_all_queries(
            detector.start_detector(messages_df, feed.runner),
            downsampler.start_downsampler(messages_df, feed.runner),
        )
    assert feed.written(schemas.DOWNSAMPLED).count() == 1
    await_all_queries(detector.start_detector(messages_df, feed.runner))
    assert feed.written(schemas.WINDOWS).count() == 1


def test_failed_stream_restarts_until_retry_limit(feed):
    crashing_runner = CrashingRunner(feed.runner.store, feed.runner.checkpoints)
    batches = []

    def make_query_factory(name, *runners):
        runner_iter = iter(runners)
        return lambda: next(runner_iter).start(
            name, feed.stream("topic_messages"), lambda *_: batches.append(name)
        )

    feed.send(payload(1, at(0), 30.0))
    run_with_restarts(
        make_query_factory("shaky", crashing_runner, crashing_runner, feed.runner),
        make_query_factory("steady", feed.runner),
    )
    assert sorted(batches) == ["shaky"] * 3 + ["steady"]
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_with_restarts(
            make_query_factory(
                "broken", crashing_runner, crashing_runner, crashing_runner
            )
        )


@pytest.mark.parametrize("doomed", ["journal", "detector_rejects"])
def test_side_output_write_failure_fails_stream(feed, monkeypatch, doomed):
    original_append_batch = PartitionedTable.append_batch

    def failing_append_batch(self, rows, batch_id):
        if self.spec.name == doomed:
            raise OSError("disk full")
        original_append_batch(self, rows, batch_id)

    feed.send(payload(1, at(0), 30.0))
    monkeypatch.setattr(PartitionedTable, "append_batch", failing_append_batch)
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all_queries(
            detector.start_detector(feed.stream("topic_messages"), feed.runner)
        )


@pytest.mark.parametrize("revised", [3, 2_500], ids=["few_keys", "many_keys"])
def test_later_batch_updates_only_matching_sensors_among_thousands(feed, revised):
    sensors = [-(2**63), 2**63 - 1, *range(4_321, 0, -1)]
    for batch_sensors, value in ((sensors, 30.0), (sensors[:revised], 32.0)):
        feed.send(*[payload(sensor, at(0), value) for sensor in batch_sensors])
        await_all_queries(
            downsampler.start_downsampler(feed.stream("topic_messages"), feed.runner)
        )
    expected = [
        (sensor, 31.0 if index < revised else 30.0)
        for index, sensor in enumerate(sensors)
    ]
    assert collect_sorted_rows(
        feed.written(schemas.DOWNSAMPLED), "id", "downsample_avg"
    ) == sorted(expected)


def test_follow_mode_writes_messages_as_they_arrive(feed):
    feed.send(payload(1, at(0), 30.0))
    runner = StreamRunner(feed.runner.store, feed.runner.checkpoints, follow=True)
    archive_table = runner.store.table(schemas.ARCHIVE)
    query = runner.start_on_topic(
        "copy", feed.stream("topic_messages"), archive_table.append_batch, 1
    )
    try:
        for count in (1, 2):
            query.processAllAvailable()
            assert feed.written(schemas.ARCHIVE).count() == count
            feed.send(payload(1, at(count), 30.0))
    finally:
        query.stop()


def test_topic_to_global_anomalies_matches_brute_force(spark, data_dir):
    series_sql = f"SELECT id, list(downsample_avg ORDER BY start_ts) FROM ({streams_sql.DOWNSAMPLE_STREAM_JOB}) GROUP BY id"
    expected = [
        (
            sensor,
            len(values),
            len(
                brute_force.find_esd_outliers(
                    brute_force.without_detrended_season(values), hybrid=True
                )
            ),
        )
        for sensor, values in collect_sorted_rows(run_sql(series_sql, data_dir))
    ]
    assert (
        collect_sorted_rows(streams.topic_to_global_anomalies(spark, data_dir))
        == expected
    )
