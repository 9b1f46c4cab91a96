"""Tests for the batch jobs and CLI, including idempotency across scheduled reruns."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kilnwatch import cli, schemas
from kilnwatch.jobs import archive, global_anomalies, locations, repair, retention
from kilnwatch.operators import messages
from kilnwatch.operators.band import ARRIVAL_ORDER
from kilnwatch.operators.esd_settings import EsdConfig
from kilnwatch.operators.lowess import Lowess
from kilnwatch.operators.seasonal import Season
from kilnwatch.plans import dashboard_sql, detector_sql, streams_sql, tables_sql
from kilnwatch.settings import Settings, SettingsError
from kilnwatch.sources.dataset import read_input
from kilnwatch.sources.location_file import read_location_lines
from kilnwatch.sources.store import TableStore
from kilnwatch.sources.topic import ParquetTopic, KafkaTopic
from kilnwatch.streaming import alerts, dashboard
from kilnwatch.streaming.readings import SCORED_READINGS
from tests.builders import at, make_downsampled_df, collect_sorted_rows, write_input
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"), slice_minutes=10)


@pytest.fixture
def run(spark, store, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test SparkSession, with the topic and tables under tmp_path."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'topic.path = "{tmp_path}/topic"\n'
        f'tables.destination = "{store.destination}"\n'
        f'streams.checkpoints = "{tmp_path}/checkpoints"\n'
    )
    return lambda *args: cli.main(["--settings", str(settings_path), *map(str, args)])


def test_daily_job_reads_and_overwrites_only_requested_day(spark, store, odd_dir):
    history_df = read_input(spark, odd_dir, "downsampled_history")
    day = date(2024, 3, 10)
    daily_table = global_anomalies.run_for_days(
        history_df, store, global_anomalies.stored_days(history_df)
    )
    initial_rows = collect_sorted_rows(daily_table.read())
    time_ranges_sql = f"SELECT id, utc_day, min(start_ts), max(end_ts) FROM {tables_sql.VALID_MEANS} GROUP BY ALL"
    assert [row[:4] for row in initial_rows] == collect_sorted_rows(
        run_sql(time_ranges_sql, odd_dir)
    )
    assert (
        collect_sorted_rows(
            global_anomalies.run_for_days(history_df, store, [day]).read()
        )
        == initial_rows
    )
    global_anomalies.run_for_days(history_df.where("id = 1"), store, [day])
    assert collect_sorted_rows(daily_table.read()) == [
        row for row in initial_rows if row[0] == 1 or row[1] != day
    ]


def test_backfills_are_idempotent(spark, store, odd_dir):
    readings_df = read_input(spark, odd_dir, "readings")
    for backfill, spec, source, sql in (
        (
            repair.backfill_windows,
            schemas.WINDOWS,
            "window_history",
            tables_sql.BACKFILL_ANOMALY_WINDOWS,
        ),
        (
            repair.backfill_seconds,
            schemas.DOWNSAMPLED,
            "downsampled_history",
            tables_sql.UPSERT_DOWNSAMPLED,
        ),
    ):
        table = store.table(spec)
        table.write(read_input(spark, odd_dir, source), "error")
        backfill(readings_df, table)
        backfill(readings_df, table)
        assert_same_rows(table.read(), run_sql(sql, odd_dir).select(table.schema.names))


def test_compaction_reconciles_row_counts_and_is_idempotent(
    spark, store, odd_dir, tmp_path
):
    history_df = read_input(spark, odd_dir, "downsampled_history")
    compacted_df = repair.compact_seconds(history_df, store).read()
    quarantined_count = store.table(schemas.DOWNSAMPLED_QUARANTINE).read().count()
    assert (compacted_df.agg(F.sum("n_rows")).first()[0], quarantined_count) == (
        history_df.count() - 4,
        4,
    )
    recompacted_df = repair.compact_seconds(
        compacted_df, TableStore(spark, str(tmp_path / "again"))
    ).read()
    assert collect_sorted_rows(
        recompacted_df.drop("n_rows", "n_values")
    ) == collect_sorted_rows(compacted_df.drop("n_rows", "n_values"))


def test_merge_locations_is_idempotent(spark, store, odd_dir):
    lines_df = read_input(spark, odd_dir, "node_lines")
    for outcome in ("inserted", "kept"):
        merged_df = locations.merge_locations(lines_df, store, "march")
        assert set(collect_sorted_rows(merged_df, "outcome")) == {(outcome,)}
        assert collect_sorted_rows(
            store.table(schemas.LOCATIONS).read()
        ) == collect_sorted_rows(merged_df.drop("outcome"))
    assert collect_sorted_rows(
        store.table(schemas.BAD_LOCATION_LINES).read(), "line_no"
    ) == [(line_no,) for line_no in range(9, 18)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    lines = [f"{sensor},1.5,2.5" if sensor % 50 else "" for sensor in range(1, 500)]
    (tmp_path / "places.csv").write_text("\n".join(lines))
    assert collect_sorted_rows(
        read_location_lines(spark, str(tmp_path / "places.csv"))
    ) == list(enumerate(lines, 1))


def test_publish_to_chart_report_end_to_end(run, store, odd_dir, tmp_path):
    (tmp_path / "places.csv").write_text("id,lat,lon\n1,48.125,16.135\n")
    run("publish", f"{odd_dir}/readings.parquet")
    run("merge-locations", tmp_path / "places.csv", "--label", "first")
    for _ in range(2):
        run("streams", "--once")
        run("global-anomalies", "--label", "march")
    run("daily-anomalies", "2024-03-10")
    run("report", "chart", "--output", tmp_path / "chart")

    windows, downsampled = (
        run_sql(sql, odd_dir)
        for sql in (detector_sql.BAND_WINDOWS, detector_sql.DOWNSAMPLE_SECONDS)
    )
    assert_same_rows(store.table(schemas.WINDOWS).read(), windows)
    assert_same_rows(store.table(schemas.DOWNSAMPLED).read(), downsampled)
    assert collect_sorted_rows(
        store.table(schemas.GLOBAL_ANOMALIES).read(), "id"
    ) == sorted(set(collect_sorted_rows(downsampled, "id")))
    assert set(
        collect_sorted_rows(store.table(schemas.DAILY_ANOMALIES).read(), "utc_day")
    ) == {(date(2024, 3, 10),)}
    write_input(tmp_path, "window_history", windows)
    write_input(tmp_path, "nodes", [(1, 48.125, 16.135)])
    assert_same_rows(
        pq.read_table(tmp_path / "chart"),
        run_sql(dashboard_sql.TOP_ANOMALOUS_REPORT, tmp_path),
    )


def test_maintenance_commands(run, store, odd_dir, capsys):
    for command in ("publish", "backfill", "roll-up"):
        run(command, f"{odd_dir}/readings.parquet")
    run("archive", "--label", "all")
    run("compact", "--source", f"{odd_dir}/downsampled_history.parquet")
    run("sql", "SELECT concat('seconds: ', count(*)) FROM downsampled_table")
    assert (
        f"seconds: {run_sql(detector_sql.DOWNSAMPLE_SECONDS, odd_dir).num_rows} "
        in capsys.readouterr().out
    )
    assert (
        store.table(schemas.ARCHIVE).read().count()
        == run_sql(detector_sql.ROLLING_MEAN, odd_dir).num_rows
    )
    assert_same_rows(
        store.table(schemas.ROLLUPS).read(),
        run_sql(tables_sql.DOWNSAMPLE_ROLLUPS, odd_dir),
    )
    assert_same_rows(
        store.table(schemas.COMPACTED).read(),
        run_sql(tables_sql.COMPACT_DOWNSAMPLED, odd_dir),
    )


def test_backfills_single_day_from_archive(spark, run, store, odd_dir):
    archive.archive_messages(read_input(spark, odd_dir, "topic_messages"), store, "all")
    run("backfill", "--day", "2024-03-10")
    expected_sql = f"FROM ({streams_sql.ANOMALY_STREAM_JOB}) WHERE start_ts >= TIMESTAMPTZ '2024-03-10 00:00:00Z'"
    assert_same_rows(
        store.table(schemas.WINDOWS).read(), run_sql(expected_sql, odd_dir)
    )


def test_archive_replay_assigns_offsets_in_arrival_order(
    spark, run, store, odd_dir, tmp_path
):
    archived_df = archive.archive_messages(
        read_input(spark, odd_dir, "topic_messages"), store, "all"
    ).read()
    run("publish", f"{store.destination}/{schemas.ARCHIVE.name}")
    published_rows = collect_sorted_rows(
        messages.decode(ParquetTopic(f"{tmp_path}/topic").read(spark)),
        "topic_offset",
        "id",
        "val",
    )
    assert (
        len({offset for offset, *_ in published_rows} - {None}) == archived_df.count()
    )
    assert [row[1:] for row in published_rows] == [
        row[3:] for row in collect_sorted_rows(archived_df, *ARRIVAL_ORDER, "id", "val")
    ]


def test_dashboard_settle_and_expire_commands(spark, run, store, odd_dir):
    for _ in range(2):
        run("publish", f"{odd_dir}/readings.parquet")
        run("dashboard", "--once", "--compact")
    windows_table = store.table(schemas.WINDOWS)
    revised_rows = collect_sorted_rows(windows_table.read())
    run("settle", "--everything")
    assert collect_sorted_rows(windows_table.settled.read()) == revised_rows
    assert store.table(dashboard.LIVE_TOTALS).read().agg(F.sum("n_windows")).first()[
        0
    ] == len(revised_rows)
    store.table(schemas.DOWNSAMPLED).write(
        make_downsampled_df(spark, {1: [31.0] * 90}), "error"
    )
    run("expire", "--as-of", "2024-03-11T06:00", "--keep-hours", 6)
    assert collect_sorted_rows(
        retention.read_retained_history(store), "grain", "n_points"
    ) == [("minute", 30), ("minute", 60)]


def test_streaming_alerts_match_batch_query_on_final_windows(
    run, store, odd_dir, tmp_path
):
    run("publish", f"{odd_dir}/readings.parquet")
    run("dashboard", "--once", "--alerts")
    pq.write_table(
        store.table(schemas.WINDOWS).read().toArrow(),
        tmp_path / "window_history.parquet",
    )
    expected = run_sql(streams_sql.STREAM_ALERT_TRANSITIONS, tmp_path)
    assert expected.num_rows
    assert_same_rows(store.table(alerts.LIVE_TRANSITIONS).read(), expected)


def test_global_anomalies_command_respects_as_of_timestamp(spark, run, store):
    store.table(schemas.DOWNSAMPLED).write(
        make_downsampled_df(spark, {1: [31.0] * 30}), "error"
    )
    run("global-anomalies", "--label", "night", "--as-of", "2024-03-11T00:00:10")
    assert collect_sorted_rows(store.table(schemas.GLOBAL_ANOMALIES).read()) == [
        (1, at(10), at(30), 0)
    ]


def test_follow_command_streams_from_data_directory(run, store, odd_dir):
    run("follow", "status", odd_dir, "--once")
    assert_same_rows(
        store.table(dashboard.STATUS).read(),
        run_sql(streams_sql.STREAM_LIVE_STATUS, odd_dir),
    )


def test_score_command_scores_topic_readings(spark, run, store, odd_dir, tmp_path):
    read_input(spark, odd_dir, "topic_messages").write.parquet(str(tmp_path / "topic"))
    run("score", f"{odd_dir}/readings.parquet", "--once")
    assert_same_rows(
        store.table(SCORED_READINGS).read(),
        run_sql(streams_sql.STREAM_BASELINE_SCORES, odd_dir),
    )


def test_map_report_reads_stored_tables(spark, run, store, odd_dir, tmp_path):
    for spec, name in (
        (schemas.WINDOWS, "window_history"),
        (schemas.LOCATIONS, "nodes"),
    ):
        store.table(spec).write(read_input(spark, odd_dir, name), "error")
    run("report", "map", "--output", tmp_path / "map")
    assert_same_rows(
        pq.read_table(tmp_path / "map"), run_sql(dashboard_sql.LIVE_MAP_REPORT, odd_dir)
    )


def test_report_accepts_locations_csv_with_extra_and_reordered_columns(
    spark, run, store, odd_dir, tmp_path
):
    store.table(schemas.WINDOWS).write(
        read_input(spark, odd_dir, "window_history").where("id IN (1, 2)"), "error"
    )
    (tmp_path / "places.csv").write_text(
        'address, lon, lat, id\n"Hall ""B"", east",16.5,48.25,1\nYard,?,47,2\n'
    )
    run(
        "report",
        "chart",
        "--locations",
        tmp_path / "places.csv",
        "--output",
        tmp_path / "chart",
    )
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "chart"), "id", "lat", "lon"
    ) == [(1, 48.25, 16.5), (2, 47.0, None)]


def test_learn_command_does_not_overwrite_saved_model(run, odd_dir, tmp_path):
    run("learn", "unusual-windows", odd_dir, tmp_path / "learned")
    model_files = set((tmp_path / "learned" / "model").glob("*.parquet"))
    with pytest.raises(AnalysisException, match="already exists"):
        run("learn", "unusual-windows", odd_dir, tmp_path / "learned")
    assert model_files and all(file.exists() for file in model_files)


def test_query_command_runs_named_query(run, odd_dir, tmp_path):
    run("query", "topic_to_top_sensors", odd_dir, "--output", tmp_path / "top")
    assert_same_rows(
        pq.read_table(tmp_path / "top"),
        run_sql(streams_sql.TOPIC_TO_TOP_SENSORS, odd_dir),
    )


def test_loads_example_settings(spark, pytestconfig):
    settings = Settings.load(spark, pytestconfig.rootpath / "kilnwatch.example.toml")
    assert isinstance(settings.topic(), KafkaTopic)
    assert settings.topic().reader_options()["minPartitions"] == "36"
    assert settings.runner(follow=True).store.slice_minutes == 10
    assert settings.outlier_test() == global_anomalies.SEASONAL_HYBRID_ESD


def test_outlier_test_settings_are_applied_and_validated(spark):
    settings = Settings(spark, {"outlier_test": {"season_points": 20, "alpha": 0.01}})
    assert settings.outlier_test() == EsdConfig(
        hybrid=True, season=Season(20, Lowess()), alpha=0.01
    )
    for invalid_options in ({"alpha": 5}, {"alfa": 0.01}):
        with pytest.raises(SettingsError, match="outlier_test"):
            Settings(spark, {"outlier_test": invalid_options}).outlier_test()


def test_secrets_are_read_from_environment_and_excluded_from_repr(spark, monkeypatch):
    settings = Settings(
        spark,
        {
            "tables": {
                "destination": "jdbc:x",
                "jdbc_options": {"password": "${TEST_SECRET}"},
            }
        },
    )
    with pytest.raises(SettingsError, match="TEST_SECRET"):
        settings.store()
    # Dummy password for testing.
    monkeypatch.setenv("TEST_SECRET", "not-a-real-password")
    assert settings.store().jdbc_options == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(settings.runner(follow=False))
    with pytest.raises(SettingsError, match="servers"):
        settings.topic()
