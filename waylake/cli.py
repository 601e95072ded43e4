"""Run the telemetry jobs from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from waylake.analytics import jobs as analytics_jobs
from waylake.feeds import DEVICE_STATUS, FEEDS, Feed
from waylake.learning import jobs as learning_jobs
from waylake.plans import (
    erasure,
    events,
    history_import,
    lake,
    track,
    track_table,
    weather,
)
from waylake.plans import jobs as plan_jobs
from waylake.quality import jobs as quality_jobs
from waylake.session import build_session
from waylake.sources.bus import Bus, KafkaBus, ParquetBus
from waylake.sources.tables import read_table, read_tables, table_path, write_folder
from waylake.sources.versioned import unused_folders
from waylake.streaming import jobs as streaming_jobs
from waylake.streaming import landing

_KAFKA_SCHEME = "kafka://"
_BUS_HELP = f"a folder of Parquet messages, or {_KAFKA_SCHEME}HOST:PORT"
_INPUT_HELP = (
    "the folder that holds the input tables as <name>.parquet, or a landing's root"
)
_EVERY_HELP = "keep running, with a batch this often (such as '30 seconds')"
_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
# Job-specific parameters and their help text.
_JOB_OPTIONS = {
    "every": f"streams: {_EVERY_HELP}",
    "source": f"streams of messages: {_BUS_HELP}",
    "cutoff": "models: the date on which training ends and scoring begins",
    "opening_time": "track_build: the UTC time HH:mm:ss at which exports open, or '' for none",
}


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all entry points that take a SparkSession and a data directory, keyed by name."""
    return {
        name: job
        for module in (
            plan_jobs,
            streaming_jobs,
            quality_jobs,
            analytics_jobs,
            learning_jobs,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(job).parameters
    }


def _to_cli_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _open_bus(
    spark: SparkSession, address: str, kafka_journal: str | None = None
) -> Bus:
    if address.startswith(_KAFKA_SCHEME):
        return KafkaBus(
            spark, address.removeprefix(_KAFKA_SCHEME), journal=kafka_journal
        )
    return ParquetBus(spark, address)


def _renamed_feed(text: str) -> Feed:
    name, _, topic = text.partition("=")
    if name not in _FEEDS_BY_NAME or not topic:
        raise argparse.ArgumentTypeError(
            f"give FEED=TOPIC, with a feed of {list(_FEEDS_BY_NAME)}"
        )
    return replace(_FEEDS_BY_NAME[name], topic=topic)


def _resolve_feeds(args: argparse.Namespace) -> list[Feed]:
    return list((_FEEDS_BY_NAME | {feed.name: feed for feed in args.topic}).values())


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job over a folder of input tables."""
    job = all_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: vars(args)[name] for name in _JOB_OPTIONS if vars(args)[name] is not None
    }
    if unsupported := sorted(options.keys() - job_params):
        raise SystemExit(f"{args.job} takes no {_to_cli_flag(unsupported[0])}.")
    if "source" in options:
        options["source"] = _open_bus(spark, args.source)
    if "output" in job_params:
        options["output"] = args.output
    result_df = job(spark, args.input, **options)
    if args.output and "output" not in job_params:
        result_df = write_folder(result_df, f"{args.output}/{args.job}")
    result_df.show(truncate=40)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish five JSON events per track point."""
    lookups = read_tables(spark, args.input, *events.LOOKUPS)
    bus = _open_bus(spark, args.destination, f"{args.output}/journal")
    if args.track_csv:
        points_df = track.to_publishable_points(
            track.read_exported_csv(spark, args.track_csv)
        )
        events.publish(points_df, *lookups, bus, _resolve_feeds(args))
    else:
        points_df = read_table(spark, args.input, "track_points")
        quarantine_path = f"{args.output}/point_quarantine"
        events.publish_track_points(
            points_df, *lookups, bus, quarantine_path, _resolve_feeds(args)
        )


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the five topics as Parquet folders, resuming from the checkpoints."""
    feeds = [feed.widened(*args.added_fields) for feed in _resolve_feeds(args)]
    landing.land(_open_bus(spark, args.source), args.output, feeds, args.every)
    if args.record:
        landing.record_run(spark, args.output, feeds)
        landing.read_run_log(spark, args.output).orderBy(
            "run_no", ascending=False
        ).show()


def _land_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land one feed's topic and register its table, without affecting the other topics."""
    feed = next(feed for feed in _resolve_feeds(args) if feed.name == args.feed)
    bus = _open_bus(spark, args.source)
    database = plan_jobs.open_database(spark, "lake", args.output)
    landing.land_as_table(bus, database, feed.widened(*args.added_fields), args.every)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase additional devices from the tables written by device_erasure."""
    tables = erasure.open_tables(spark, args.output)
    erasure.erase(tables, spark.read.parquet(args.devices)).filter("erased").show()
    for folder in erasure.list_folders_to_purge(tables):
        print(f"Delete to complete the erasure: {folder}")


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the superseded folders of a live or merged table, for a retention job to delete."""
    for folder in unused_folders(spark, args.table):
        print(folder)


def _import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import CSV exports that already include IDs into a typed history table."""
    history_import.import_exports(spark, args.csv, args.output, args.line_end)


def _collect_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw timeline exports (one folder per device) into a location_history table."""
    exports_df = history_import.read_device_exports(
        spark, args.csv, args.first_file_id, args.line_end
    )
    exports_df.write.parquet(table_path(args.output, "location_history"))


def _collect_tracks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load five-column track CSVs (one folder per device) into a track_points table."""
    points_df = history_import.read_device_tracks(spark, args.csv, args.line_end)
    points_df.write.parquet(table_path(args.output, "track_points"))


def _merge_track(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of exports, including corrections, into the track table."""
    table = track_table.open_table(spark, f"{args.output}/track_table")
    track_table.load_exports(table, read_table(spark, args.input, "location_history"))


def _load_weather_codes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Union the published weather code lists into one dimension table."""
    database = plan_jobs.open_database(spark, "warehouse", args.output)
    weather.store_code_dimension(weather.read_code_lists(spark, args.lists), database)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a feed's small landed files into a few large files per date."""
    feed = _FEEDS_BY_NAME[args.feed]
    lake.compact(
        args.landed,
        feed,
        lake.open_compacted(spark, f"{args.output}/{feed.table}", feed),
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waylake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the jobs that 'run' takes.")

    def add_command(
        name: str, action: Callable, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--output", required=needs_output, help="the folder to write under"
        )
        return subparser

    run = add_command("run", _run, needs_output=False)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--input", required=True, help=_INPUT_HELP)
    for name, help_text in _JOB_OPTIONS.items():
        run.add_argument(_to_cli_flag(name), help=help_text)

    publish = add_command("publish", _publish)
    publish.add_argument("--input", required=True, help=_INPUT_HELP)
    publish.add_argument("--destination", required=True, help=_BUS_HELP)
    publish.add_argument(
        "--track-csv", help="publish this exported track, not track_points"
    )

    land = add_command("land", _land)
    land_topic = add_command("land-topic", _land_topic)
    land_topic.add_argument("feed", choices=_FEEDS_BY_NAME)
    for landing_command in (land, land_topic):
        landing_command.add_argument("--source", required=True, help=_BUS_HELP)
        landing_command.add_argument("--every", help=_EVERY_HELP)
        landing_command.add_argument(
            "--device-status",
            dest="added_fields",
            action="store_const",
            const=DEVICE_STATUS,
            default=(),
            help="also land firmware, roaming and battery",
        )
    land.add_argument(
        "--record", action="store_true", help="count and log the landed rows"
    )

    for topic_command in (publish, land, land_topic):
        topic_command.add_argument(
            "--topic",
            action="append",
            default=[],
            type=_renamed_feed,
            metavar="FEED=TOPIC",
            help="put a feed on another topic than <feed>_data",
        )

    collect_exports = add_command("collect-exports", _collect_exports)
    collect_exports.add_argument(
        "--first-file-id", type=int, default=1, help="above all earlier file ids"
    )
    collect_tracks = add_command("collect-tracks", _collect_tracks)
    for csv_command in (
        collect_exports,
        collect_tracks,
        add_command("import-history", _import_history),
    ):
        csv_command.add_argument("--csv", required=True, help="the folder of CSV files")
        csv_command.add_argument(
            "--crlf",
            dest="line_end",
            action="store_const",
            const="\r\n",
            default="\n",
            help="the files have Windows line ends",
        )

    add_command("merge-track", _merge_track).add_argument(
        "--input", required=True, help=_INPUT_HELP
    )
    load_codes = add_command("load-weather-codes", _load_weather_codes)
    load_codes.add_argument(
        "lists", nargs="+", help="one Parquet file or folder per list"
    )

    compact = add_command("compact", _compact)
    compact.add_argument("feed", choices=_FEEDS_BY_NAME)
    compact.add_argument("--landed", required=True, help="the feed's landed folder")

    erase = add_command("erase", _erase)
    erase.add_argument(
        "--devices", required=True, help="Parquet with a column device_id"
    )
    list_unused = commands.add_parser("list-unused", help=_list_unused.__doc__)
    list_unused.set_defaults(action=_list_unused)
    list_unused.add_argument("table", help="the table's folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    else:
        args.action(SparkSession.getActiveSession() or build_session(), args)
