"""Product popularity metrics from e-commerce clickstream data, computed with Spark.

A TOPIC is kafka://host:port/name, or a directory of Parquet records that emulates a Kafka topic.
"""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from threading import Event

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfpulse import schemas
from shelfpulse.jobs import ingest, maintenance
from shelfpulse.jobs.chain import count_and_report, run_pipeline
from shelfpulse.jobs.dashboard import Dashboard, load_report
from shelfpulse.jobs.export import DetailExport
from shelfpulse.jobs.price_history import store_price_history
from shelfpulse.jobs.publish import publish_views
from shelfpulse.jobs.reach import DailyReach
from shelfpulse.jobs.reader_lists import LIST_BUILDERS, ReaderLists, reader_list
from shelfpulse.jobs.report_set import REFRESH_SECONDS, TOP_N_RANGE
from shelfpulse.operators import snapshots
from shelfpulse.operators.audits import LATENESS_SECONDS
from shelfpulse.operators.ranking import TOP_N
from shelfpulse.operators.scope import ALL_WINDOWS, Scope, utc_time
from shelfpulse.plans.directory import discover_queries
from shelfpulse.session import build_session
from shelfpulse.sources.paths import SharedPath
from shelfpulse.sources.store import STORE_ENV_VAR, Store
from shelfpulse.sources.topics import (
    EARLIEST,
    LATEST,
    StartPosition,
    is_kafka,
    open_topic,
)
from shelfpulse.sources.versions import RETAINED_VERSIONS, VersionedFolder
from shelfpulse.streaming import live_tables
from shelfpulse.streaming.alerts import ALERT_THRESHOLD, ViewAlerts
from shelfpulse.streaming.folder_counts import FolderCounts
from shelfpulse.streaming.leaderboard import Leaderboard
from shelfpulse.streaming.progress import ProgressLog
from shelfpulse.streaming.runs import StreamOptions
from shelfpulse.streaming.snapshot import MODES, start_count_stream

Argument = Callable[[ArgumentParser], object]
Command = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[Command, Sequence[Argument]] = {}

_LIVE_TABLE_TYPES = {
    "ranking": live_tables.ConsoleRanking,
    "leaderboard": Leaderboard,
    "alerts": ViewAlerts,
    "sliding": live_tables.SlidingCounts,
    "distinct": live_tables.DistinctCounts,
    "viewers": live_tables.ViewerEstimates,
    "visits": live_tables.UserVisits,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfpulse").setLevel(logging.INFO)
    try:
        with suppress(KeyboardInterrupt):
            args.run(
                build_session(args.command, is_kafka(getattr(args, "topic", ""))), args
            )
    except (AnalysisException, OSError, ValueError) as error:
        print(f"shelfpulse {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_argument in arguments:
            add_argument(subparser)
    return parser


def _register_command(*arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


def _argument(name: str, help_text: str, **kwargs: object) -> Argument:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def _start_position(text: str) -> StartPosition:
    if text in (EARLIEST, LATEST):
        return text
    return {
        int(partition): int(offset)
        for partition, offset in dict(json.loads(text)).items()
    }


def _build_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(getattr(args, "start", EARLIEST), args.drain, args.every)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _show_or_save(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


_KIND_ARG = _argument("kind", "which live table", choices=_LIVE_TABLE_TYPES)
_FILES_ARG = _argument("files", "CSV event files: a folder or a wildcard pattern")
_TOPIC_ARG = _argument("topic", "kafka://host:port/name or a folder")
_LOG_ARG = _argument("log", "the raw event log in Parquet")
_BATCHES_ARG = _argument(
    "batches", "a stream's full results in Parquet, by run and batch"
)
_OUTPUT_ARG = _argument("output", "the folder that keeps the result")
_STORE_ARG = _argument("--store", f"the store's folder (default: ${STORE_ENV_VAR})")
_TOP_ARG = _argument(
    "--top", "3 to 15", type=int, choices=TOP_N_RANGE, default=TOP_N, metavar="N"
)
_SCOPE_ARG = _argument(
    "--scope",
    "all, newest, newest-day, a date, an hour's start, or a label like '08:00 - 09:00'",
    type=Scope,
    default=ALL_WINDOWS,
)
_MODE_ARG = _argument("--mode", "what each batch writes", choices=MODES, default="add")
_START_ARG = _argument(
    "--start",
    'where to begin the first time: earliest, latest, or offsets like {"0": 120, "1": 95}',
    type=_start_position,
    default=EARLIEST,
)
_TRIGGER_ARGS = (
    _argument("--drain", "stop after catching up", action="store_true"),
    _argument(
        "--every", "seconds between batches", type=int, default=0, metavar="SECONDS"
    ),
)
_RESULT_ARGS = (
    _argument("--rows", "how many rows to print", type=int, default=20),
    _argument(
        "--save", "write all rows to this new Parquet folder instead", metavar="FOLDER"
    ),
)


@_register_command(
    _FILES_ARG, _TOPIC_ARG, _argument("rejects", "the folder that keeps unusable lines")
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish view events from CSV files as JSON messages."""
    publish_views(args.files, open_topic(spark, args.topic), args.rejects)


@_register_command(
    _TOPIC_ARG,
    _STORE_ARG,
    _MODE_ARG,
    _argument(
        "--lateness",
        "seconds that an hour stays open",
        type=int,
        default=LATENESS_SECONDS,
    ),
    _argument(
        "--keep",
        "snapshot versions kept for readers",
        type=int,
        default=RETAINED_VERSIONS,
    ),
    _argument("--progress-log", "keep figures on every batch here", metavar="FOLDER"),
    _START_ARG,
    *_TRIGGER_ARGS,
)
def count(spark: SparkSession, args: Namespace) -> None:
    """Stream hourly view counts per product from a topic into the store's snapshot."""
    topic = open_topic(spark, args.topic)
    store = Store(spark, args.store, args.keep)
    progress_log = args.progress_log and ProgressLog(
        SharedPath(spark, args.progress_log), topic
    )
    stream = start_count_stream(
        topic,
        store,
        args.mode,
        _build_stream_options(args),
        args.lateness,
        progress_log,
    )
    stream.awaitTermination()
    if progress_log:
        progress_log.close(stream)


@_register_command(
    _TOPIC_ARG, _OUTPUT_ARG, _STORE_ARG, _TOP_ARG, _MODE_ARG, _START_ARG, *_TRIGGER_ARGS
)
def live(spark: SparkSession, args: Namespace) -> None:
    """Stream view counts into the store and refresh the six reader lists in an output directory."""
    topic = open_topic(spark, args.topic)
    store = Store(spark, args.store)
    reports = ReaderLists(store, args.output, args.top)
    for version in count_and_report(
        topic, store, reports, args.mode, _build_stream_options(args)
    ):
        reports.read("ranking", version).show(truncate=False)


@_register_command(
    _KIND_ARG,
    _TOPIC_ARG,
    _OUTPUT_ARG,
    _argument("--catalog", "leaderboard: the store with the names", metavar="STORE"),
    _argument(
        "--threshold", "alerts: views within an hour", type=int, default=ALERT_THRESHOLD
    ),
    _argument("--lateness", "seconds after which late views are given up on", type=int),
    _TOP_ARG,
    _START_ARG,
    *_TRIGGER_ARGS,
    *_RESULT_ARGS,
)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into a live table. The ranking table is also printed after each batch."""
    load_catalog = Store(spark, args.catalog).names if args.catalog else lambda: None
    kwargs_by_kind = {
        "ranking": {"shown": args.rows},
        "leaderboard": {"catalog": load_catalog, "n": args.top},
        "alerts": {"threshold": args.threshold},
    }
    table = _LIVE_TABLE_TYPES[args.kind](
        spark, args.output, **kwargs_by_kind.get(args.kind, {})
    )
    stream = table.start(
        open_topic(spark, args.topic), _build_stream_options(args), args.lateness
    )
    stream.awaitTermination()
    _show_or_save(table.read(), args)


@_register_command(_KIND_ARG, _OUTPUT_ARG, *_RESULT_ARGS)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show the contents of a live table, whether or not its stream is running."""
    _show_or_save(_LIVE_TABLE_TYPES[args.kind](spark, args.output).read(), args)


@_register_command(_FILES_ARG, _OUTPUT_ARG, *_TRIGGER_ARGS, *_RESULT_ARGS)
def count_files(spark: SparkSession, args: Namespace) -> None:
    """Count hourly views from valid and malformed CSV files as they arrive in a directory."""
    counts = FolderCounts(spark, args.output)
    counts.start(args.files, _build_stream_options(args)).awaitTermination()
    _show_or_save(counts.read(), args)


@_register_command(_FILES_ARG, _TOPIC_ARG, _STORE_ARG, _TOP_ARG, *_RESULT_ARGS)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV event files, aggregate the topic into the store, and show the top products."""
    topic = open_topic(spark, args.topic)
    store = Store(spark, args.store)
    _show_or_save(run_pipeline(args.files, topic, store, n=args.top), args)


@_register_command(
    _argument("list", "which list", choices=LIST_BUILDERS, nargs="?"),
    _STORE_ARG,
    _SCOPE_ARG,
    _TOP_ARG,
    *_RESULT_ARGS,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Show the stored counts with product names and window labels, or a list derived from them."""
    store = Store(spark, args.store)
    if args.list:
        report_df = reader_list(
            args.list, store.counts(scope=args.scope), store.names(), args.top
        )
    else:
        report_df = load_report(store, args.scope)
    _show_or_save(report_df, args)


@_register_command(
    _OUTPUT_ARG,
    _STORE_ARG,
    _SCOPE_ARG,
    _TOP_ARG,
    _argument("--trend", "names for the trend", nargs="+", default=(), metavar="NAME"),
    _argument("--follow", "keep refreshing as the store changes", action="store_true"),
    _argument("--every", "seconds between looks", type=float, default=REFRESH_SECONDS),
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the KPI, ranking, trend, heatmap and detail tables."""
    reports = Dashboard(
        Store(spark, args.store), args.output, args.scope, args.top, args.trend
    )
    for version in (
        reports.follow(Event(), args.every) if args.follow else [reports.refresh()]
    ):
        reports.read("kpis", version).show(truncate=False)
        reports.read("ranking", version).orderBy("rank").show(truncate=False)


@_register_command(_OUTPUT_ARG, _STORE_ARG, _SCOPE_ARG)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the detail table as spreadsheet-compatible CSV and print the output path."""
    print(DetailExport(spark, args.output).write(Store(spark, args.store), args.scope))


@_register_command(
    _FILES_ARG,
    _OUTPUT_ARG,
    _argument("--damaged", "repair the lines first", action="store_true"),
)
def load_events(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV event files into a typed table, quarantining lines that violate the schema."""
    ingest.EventTable(spark, args.output).load(args.files, args.damaged)


@_register_command(_LOG_ARG, _OUTPUT_ARG)
def clean_views(spark: SparkSession, args: Namespace) -> None:
    """Write valid views from the event log to a table, overwriting the affected date partitions."""
    events_df = _read(spark, args.log, schemas.SHOP_EVENT)
    ingest.store_views(events_df, ingest.view_table(spark, args.output))


@_register_command(_LOG_ARG, _OUTPUT_ARG, *_RESULT_ARGS)
def reach(spark: SparkSession, args: Namespace) -> None:
    """Build daily sketches from the log and estimate distinct products and viewers per stored day."""
    daily_reach = DailyReach(spark, args.output)
    daily_reach.add(_read(spark, args.log, schemas.SHOP_EVENT))
    _show_or_save(daily_reach.estimates().orderBy("view_date", ascending=False), args)


@_register_command(
    _argument("records", "topic records in Parquet"), _OUTPUT_ARG, *_RESULT_ARGS
)
def check_messages(spark: SparkSession, args: Namespace) -> None:
    """Show daily counts of dropped messages by reason, and quarantine invalid messages."""
    records_df = _read(spark, args.records, schemas.TOPIC_RECORD)
    _show_or_save(
        ingest.validate_messages(
            records_df, ingest.message_quarantine(spark, args.output)
        ),
        args,
    )


@_register_command(
    _argument("updates", "update_id, product_id and product_name in Parquet"),
    _STORE_ARG,
)
def update_catalog(spark: SparkSession, args: Namespace) -> None:
    """Merge new and changed product names into the store's catalog."""
    updates_df = _read(spark, args.updates, schemas.CATALOG_UPDATE)
    maintenance.update_catalog(Store(spark, args.store), updates_df)


@_register_command(_BATCHES_ARG, _STORE_ARG)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert streaming results into the snapshot, keeping the latest write for each key."""
    batches_df = _read(spark, args.batches, schemas.SINK_BATCH)
    maintenance.upsert_batches(Store(spark, args.store), batches_df)


@_register_command(_BATCHES_ARG, _STORE_ARG, *_RESULT_ARGS)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Sum and store the counts from multiple stream runs that each started with empty state."""
    batches_df = _read(spark, args.batches, schemas.SINK_BATCH)
    _show_or_save(
        maintenance.recover_counts(Store(spark, args.store), batches_df), args
    )


@_register_command(
    _LOG_ARG,
    _STORE_ARG,
    _argument("--since", "the first hour to recount, in UTC", type=utc_time),
    _argument("--until", "the first hour not to recount, in UTC", type=utc_time),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the snapshot with hourly counts recomputed from the event log."""
    events_df = _read(spark, args.log, schemas.SHOP_EVENT)
    maintenance.backfill(Store(spark, args.store), events_df, args.since, args.until)


@_register_command(_LOG_ARG, _STORE_ARG, *_RESULT_ARGS)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare the stored counts with the event log for the hours present in both."""
    events_df = _read(spark, args.log, schemas.SHOP_EVENT)
    _show_or_save(
        snapshots.reconcile(Store(spark, args.store).counts(), events_df), args
    )


@_register_command(
    _TOPIC_ARG,
    _STORE_ARG,
    _argument(
        "--until", "when the stream paused, in UTC", type=utc_time, required=True
    ),
    _argument(
        "--check-only", "find the differences but leave the counts", action="store_true"
    ),
    *_RESULT_ARGS,
)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Recompute a topic's counts up to when its stream paused and add missed views to the store."""
    job = (
        maintenance.check_against_topic
        if args.check_only
        else maintenance.repair_from_topic
    )
    records_df = open_topic(spark, args.topic).records()
    _show_or_save(job(Store(spark, args.store), records_df, args.until), args)


@_register_command(_LOG_ARG, _OUTPUT_ARG, *_RESULT_ARGS)
def price_history(spark: SparkSession, args: Namespace) -> None:
    """Store each product's price and category history, with view counts for each period."""
    _show_or_save(
        store_price_history(_read(spark, args.log, schemas.SHOP_EVENT), args.output),
        args,
    )


@_register_command(
    _STORE_ARG,
    _argument("--hourly-days", "how many days stay hourly", type=int, default=2),
)
def fold(spark: SparkSession, args: Namespace) -> None:
    """Roll up the snapshot's old hourly rows into daily rows."""
    maintenance.roll_up_old_hours(Store(spark, args.store), args.hourly_days)


@_register_command(
    _argument(
        "folder", "an output folder, or a table of the store such as STORE/snapshot"
    )
)
def leftovers(spark: SparkSession, args: Namespace) -> None:
    """List obsolete files from earlier runs that are safe to delete."""
    for path in VersionedFolder(SharedPath(spark, args.folder)).leftovers():
        print(path)


@_register_command(
    _argument(
        "name", "one of: %(choices)s", choices=discover_queries(), metavar="name"
    ),
    _argument("tables", "the folder with the source tables"),
    *_RESULT_ARGS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over the source tables."""
    _show_or_save(discover_queries()[args.name](spark, args.tables), args)
