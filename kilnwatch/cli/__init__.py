"""Run the streams, the batch jobs and the reports from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from kilnwatch import schemas
from kilnwatch.cli import commands
from kilnwatch.plans.catalog import discover_queries
from kilnwatch.session import build_session
from kilnwatch.settings import Settings, SettingsError

Command = Callable[[Settings, Namespace], DataFrame | None]
AddCommand = Callable[[str, Command], ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with a non-zero status on any failure, so a scheduler can retry it."""
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("kilnwatch").setLevel(logging.INFO)
    spark = build_session()
    try:
        settings = (
            Settings.load(spark, options.settings)
            if options.settings
            else Settings(spark, {})
        )
        result = options.run(settings, options)
    except SettingsError as error:
        parser.error(str(error))
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kilnwatch", description=__doc__)
    parser.add_argument(
        "--settings",
        metavar="FILE",
        help="TOML file that names the topic and the destination",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    for add_group in (
        _add_stream_commands,
        _add_outlier_commands,
        _add_maintenance_commands,
        _add_report_commands,
    ):
        add_group(add_command)
    return parser


def _add_stream_commands(add_command: AddCommand) -> None:
    streams = add_command("streams", commands.run_streams)
    streams.add_argument("names", nargs="*", choices=commands.TOPIC_STREAMS)
    streams.add_argument(
        "--preview",
        type=int,
        default=0,
        metavar="ROWS",
        help="print some results of every batch",
    )
    score = add_command("score", commands.score_topic)
    _add_readings_argument(score)
    follow = add_command("follow", commands.follow_folder)
    follow.add_argument("name", choices=commands.FOLDER_STREAMS)
    follow.add_argument("data_dir")
    dashboard = add_command("dashboard", commands.run_dashboard)
    dashboard.add_argument(
        "--alerts",
        action="store_true",
        help="also record when each sensor turns red or green",
    )
    for subparser in (streams, dashboard, score, follow):
        subparser.add_argument(
            "--once",
            action="store_true",
            help="stop when the present input is processed",
        )
        subparser.add_argument(
            "--compact",
            action="store_true",
            help="first merge the small folders of the journals",
        )


def _add_outlier_commands(add_command: AddCommand) -> None:
    daily_anomalies = add_command("daily-anomalies", commands.count_daily_anomalies)
    daily_anomalies.add_argument(
        "days", nargs="*", type=date.fromisoformat, metavar="DAY"
    )
    global_anomalies = add_command("global-anomalies", commands.count_global_anomalies)
    _add_label_argument(global_anomalies)
    scope = global_anomalies.add_mutually_exclusive_group()
    scope.add_argument(
        "--as-of",
        type=_parse_timestamp,
        metavar="TIME",
        help="take only the 24 hours before this time",
    )
    scope.add_argument(
        "--source",
        metavar="PARQUET",
        help="read this instead of the stored downsampled table",
    )


def _add_maintenance_commands(add_command: AddCommand) -> None:
    compact = add_command("compact", commands.compact)
    compact.add_argument(
        "--source",
        metavar="PARQUET",
        help="read this instead of the stored downsampled table",
    )
    settle = add_command("settle", commands.settle)
    settle.add_argument(
        "--everything",
        action="store_true",
        help="the latest revisions too; stop the streams first",
    )
    expire = add_command("expire", commands.expire)
    expire.add_argument(
        "--as-of",
        type=_parse_timestamp,
        metavar="TIME",
        help="count back from this time instead of now",
    )
    expire.add_argument(
        "--keep-hours",
        type=float,
        default=24,
        help="keep the days that ended more recently",
    )
    _add_label_argument(add_command("archive", commands.archive_topic))
    _add_readings_argument(add_command("publish", commands.publish))
    _add_readings_argument(add_command("roll-up", commands.roll_up))
    source = add_command("backfill", commands.backfill).add_mutually_exclusive_group(
        required=True
    )
    source.add_argument(
        "readings",
        nargs="?",
        metavar="PARQUET",
        help=f"a table of {schemas.READING_SCHEMA}",
    )
    source.add_argument(
        "--day", type=date.fromisoformat, help="take this UTC day of the stored archive"
    )
    merge = add_command("merge-locations", commands.merge_locations)
    merge.add_argument("file")
    _add_label_argument(merge)
    _add_output_arguments(merge)


def _add_report_commands(add_command: AddCommand) -> None:
    report = add_command("report", commands.report)
    report.add_argument("name", choices=("map", "chart"))
    report.add_argument(
        "--locations",
        metavar="CSV",
        help="place sensors by this file instead of the location table",
    )
    sql = add_command("sql", commands.run_sql)
    sql.add_argument("statement")
    learn = add_command("learn", commands.learn)
    learn.add_argument("name", choices=commands.MODELS)
    learn.add_argument("data_dir")
    learn.add_argument(
        "model_dir", help="a new folder for the model and its quality report"
    )
    query = add_command("query", commands.run_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    for subparser in (report, sql, learn, query):
        _add_output_arguments(subparser)


def _add_label_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--label",
        required=True,
        help="names this run; a retry with the same label doubles nothing",
    )


def _add_readings_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "readings",
        metavar="PARQUET",
        help=f"the archive, or a table of {schemas.READING_SCHEMA}",
    )


def _add_output_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet instead of printing it",
    )
    parser.add_argument("--rows", type=int, default=100, help="how many rows to print")


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
