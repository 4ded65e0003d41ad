"""Streaming pipelines that replay the recorded messages until all are processed."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfpulse.functions.columns import coalesce_zero
from shelfpulse.functions.times import parse_time_prefix, time_literal
from shelfpulse.jobs.chain import count_and_report
from shelfpulse.jobs.dashboard import Dashboard
from shelfpulse.jobs.maintenance import roll_up_old_hours, repair_from_topic
from shelfpulse.jobs.reader_lists import ReaderLists
from shelfpulse.operators.series import build_grain_heatmap
from shelfpulse.plans import inputs
from shelfpulse.schemas import COUNT_COLUMNS, COUNT_KEY
from shelfpulse.scratch import materialize, scratch_path
from shelfpulse.sources.topics import get_next_offsets
from shelfpulse.sources.warehouse import read_table
from shelfpulse.streaming import live_tables
from shelfpulse.streaming.alerts import ALERT_THRESHOLD, ViewAlerts
from shelfpulse.streaming.folder_counts import FolderCounts
from shelfpulse.streaming.leaderboard import Leaderboard
from shelfpulse.streaming.live_tables import LiveTable
from shelfpulse.streaming.progress import ProgressLog
from shelfpulse.streaming.replay import (
    replay_by_day,
    replay_by_cutoffs,
    replay_files,
    replay_in_periods,
)
from shelfpulse.streaming.runs import UNTIL_DRAINED, StreamOptions
from shelfpulse.streaming.snapshot import save_batch, start_count_stream

# Simulated job stop and deployment times within the recorded traffic.
STOPPED_AT = datetime(2024, 10, 30, 20, 30)
DEPLOYED_AT = datetime(2024, 10, 31, 12, 30)

# Time of the first daily rollup, then the late start and pause times for the repair scenario.
FOLDED_AT = datetime(2024, 11, 5, 1)
STARTED_LATE_AT = datetime(2024, 11, 2, 20, 20)
PAUSED_AT = datetime(2024, 11, 2, 20, 40)


def stream_snapshot_store(spark: SparkSession, tables: str) -> DataFrame:
    """Run the main job: count streamed views and overwrite the snapshot after each micro-batch.

    Late views are never dropped. updated_at is the UTC time of the last write.
    """
    replay = replay_in_periods(inputs.records(spark, tables))
    store = inputs.create_empty_store(spark)
    replay.play(start_count_stream(replay.topic, store))
    return store.counts().select(
        *COUNT_COLUMNS, parse_time_prefix("updated_at").alias("updated_at")
    )


def stream_restart_resume(
    spark: SparkSession, tables: str, at: datetime = STOPPED_AT
) -> DataFrame:
    """Stop and restart the main job without losing or double-counting views.

    The first run's last batch is written twice to simulate a failure between writing a batch and
    committing it.
    """
    replay = replay_by_cutoffs(inputs.records(spark, tables), [at])
    store = inputs.create_empty_store(spark)
    replay.deliver()
    start_count_stream(replay.topic, store, options=UNTIL_DRAINED).awaitTermination()
    counts_at_stop = store.counts()
    if last_batch := store.snapshot.last_batch():
        save_batch(store, "complete", counts_at_stop, last_batch)

    replay.deliver()
    start_count_stream(replay.topic, store, options=UNTIL_DRAINED).awaitTermination()
    previous_counts = counts_at_stop.select(
        *COUNT_KEY, col("view_count").alias("before")
    )
    joined_counts = store.counts().join(previous_counts, COUNT_KEY, "left")
    return joined_counts.select(
        *COUNT_COLUMNS, coalesce_zero("before").alias("views_at_stop")
    )


def stream_start_latest(
    spark: SparkSession, tables: str, at: datetime = DEPLOYED_AT
) -> DataFrame:
    """Count views from the topic's latest offsets at deployment time, skipping the backlog.

    The cutoff is offset-based, so a view from an earlier hour counts if it arrived after the start.
    """
    backlog = inputs.records(spark, tables).filter(
        col("received_at") < time_literal(at)
    )
    options = StreamOptions(start=get_next_offsets(backlog), drain=True)
    store = inputs.create_empty_store(spark)
    start_count_stream(
        inputs.load_recorded_topic(spark, tables), store, options=options
    ).awaitTermination()
    return store.counts().select(COUNT_COLUMNS)


def stream_closed_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Append each hourly window's counts once, when the ten-minute watermark passes its end.

    Windows that are still open at the end of the input are not emitted.
    """
    topic = inputs.load_recorded_topic(spark, tables)
    store = inputs.create_empty_store(spark)
    start_count_stream(topic, store, "append", UNTIL_DRAINED).awaitTermination()
    return store.counts().select(COUNT_COLUMNS)


def stream_late_drop_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert changed counts, evicting state for expired windows and dropping their late views.

    Each arrival date is one batch. A view is dropped if its window closed two or more batches ago.
    """
    replay = replay_by_day(inputs.records(spark, tables))
    store = inputs.create_empty_store(spark)
    replay.play(start_count_stream(replay.topic, store, "update"))
    return store.counts().select(COUNT_COLUMNS)


def stream_progress_log(
    spark: SparkSession, tables: str, batches: int = 7
) -> DataFrame:
    """Return messages read, rows written, late views dropped, backlog and duration per batch."""
    replay = replay_in_periods(inputs.records(spark, tables), batches)
    store = inputs.create_empty_store(spark)
    progress = ProgressLog(
        store.root / "progress_log", inputs.load_recorded_topic(spark, tables)
    )
    query = start_count_stream(replay.topic, store, "update", progress=progress)
    try:
        replay.play(query)
    finally:
        progress.close(query)
    return progress.read()


def stream_live_report_refresh(
    spark: SparkSession, tables: str, batches: int = 3
) -> DataFrame:
    """Refresh the dashboard every five seconds while the stream overwrites the snapshot.

    Returns one row per refresh and report, with the single snapshot version it was built from.
    """
    replay = replay_in_periods(inputs.records(spark, tables), batches)
    store = inputs.create_store_with_catalog(spark, tables)
    dashboard = Dashboard(store, scratch_path(spark, "dashboard"))
    history_path = str(scratch_path(spark, "refreshes"))

    replay.deliver()
    query = start_count_stream(replay.topic, store)
    query.processAllAvailable()
    replay_done = Event()
    with ThreadPoolExecutor(1) as pool:
        replay_future = pool.submit(replay.play, query)
        replay_future.add_done_callback(lambda _: replay_done.set())
        for version in dashboard.follow(replay_done):
            dashboard.summary(version).select(
                lit(version.number).cast("long").alias("refresh"),
                lit(version.notes["snapshot_version"])
                .cast("long")
                .alias("snapshot_version"),
                "*",
            ).write.mode("append").parquet(history_path)
        replay_future.result()
    return spark.read.parquet(history_path)


def stream_ranking_console(spark: SparkSession, tables: str) -> DataFrame:
    """Count views per hour and product, printing the top-ranked rows after each micro-batch.

    The ranking spans all hours; ties are broken by earliest hour, then lowest product ID.
    """
    return _run_until_drained(spark, tables, live_tables.ConsoleRanking)


def stream_named_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the top eight products per hour, enriched with catalog names.

    window_views is the hour's total across all products, not just the top eight.
    """
    return _run_replay(
        spark, tables, Leaderboard, catalog=lambda: inputs.catalog(spark, tables)
    )


def stream_dedup_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count hourly views after deduplicating messages.

    The deduplication key is event time, product and user, with no limit on the gap between arrivals.
    """
    return _run_replay(spark, tables, live_tables.DistinctCounts)


def stream_view_alerts(
    spark: SparkSession, tables: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Emit one alert when a product reaches ``threshold`` views (default five) in an hourly window.

    reached_at is the topic arrival time of the view that met the threshold.
    """
    return _run_replay(spark, tables, ViewAlerts, threshold=threshold)


def stream_sliding_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count views per product in one-hour windows that slide every ten minutes.

    Each view falls in six windows, so a burst that crosses an hour boundary is captured in one.
    """
    return _run_until_drained(spark, tables, live_tables.SlidingCounts)


def stream_user_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each user's views into visits, since messages have no session ID.

    An inactivity gap of more than 30 minutes ends a visit. Open visits are included.
    """
    return _run_until_drained(spark, tables, live_tables.UserVisits)


def stream_approx_viewers(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain an approximate distinct viewer count alongside each hourly view count."""
    return _run_until_drained(spark, tables, live_tables.ViewerEstimates)


def stream_csv_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Count hourly views from a CSV file stream, replaying valid files and then malformed ones."""
    archives = (
        read_table(spark, tables, name) for name in ("export_lines", "damaged_lines")
    )
    replay = replay_files(*archives)
    counts = FolderCounts(spark, scratch_path(spark, "counts"))
    replay.play(counts.start(replay.inbox))
    return counts.read()


def live_store_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the messages into a store and return its six reports, each with its own ordering.

    The reports are windows, names, ranking, shares, trend and detail. Columns that do not apply to
    a report are null.
    """
    store = inputs.create_store_with_catalog(spark, tables)
    reports = ReaderLists(store, scratch_path(spark, "lists"))
    topic = inputs.load_recorded_topic(spark, tables)
    *_, latest_version = count_and_report(
        topic, store, reports, "complete", UNTIL_DRAINED
    )
    return reports.combined(latest_version)


def folded_store_reports(
    spark: SparkSession, tables: str, at: datetime = FOLDED_AT
) -> DataFrame:
    """Build a heatmap after two streaming runs, each followed by a daily rollup of old hours.

    Late views still count toward rolled-up days. Views for those days are reported in folded_views
    and excluded from the hourly cells.
    """
    replay = replay_by_cutoffs(inputs.records(spark, tables), [at])
    store = inputs.create_store_with_catalog(spark, tables)
    for _ in range(2):
        replay.deliver()
        start_count_stream(replay.topic, store, "add", UNTIL_DRAINED).awaitTermination()
        roll_up_old_hours(store)
    return build_grain_heatmap(store.counts(), store.names())


def live_store_repair(
    spark: SparkSession,
    tables: str,
    start: datetime = STARTED_LATE_AT,
    pause: datetime = PAUSED_AT,
) -> DataFrame:
    """Start a stream late, repair its store from the topic, then resume the stream.

    Returns each stored count before the repair, immediately after it and at the end of the run.
    """
    records = inputs.records(spark, tables)
    store = inputs.create_empty_store(spark)
    replay = replay_by_cutoffs(
        records.filter(col("received_at") >= time_literal(start)), [pause]
    )

    def process_next_delivery() -> None:
        replay.deliver()
        start_count_stream(replay.topic, store, "add", UNTIL_DRAINED).awaitTermination()

    def materialize_counts(alias: str) -> DataFrame:
        return materialize(
            store.counts().select(*COUNT_KEY, col("view_count").alias(alias))
        )

    process_next_delivery()
    previous_counts = materialize_counts("views_before")
    repair_from_topic(store, records, pause)
    repaired_counts = materialize_counts("views_repaired")
    process_next_delivery()
    joined_counts = (
        store.counts()
        .join(previous_counts, COUNT_KEY, "left")
        .join(repaired_counts, COUNT_KEY, "left")
    )
    return joined_counts.select(
        *COUNT_KEY, "views_before", "views_repaired", "view_count"
    ).fillna(0)


def _run_replay(
    spark: SparkSession, tables: str, kind: type[LiveTable], **settings
) -> DataFrame:
    """Replay the messages into a live table in several batches and return the result."""
    live_table = kind(spark, scratch_path(spark, "live"), **settings)
    replay = replay_in_periods(inputs.records(spark, tables))
    replay.play(live_table.start(replay.topic))
    return live_table.read()


def _run_until_drained(
    spark: SparkSession, tables: str, kind: type[LiveTable]
) -> DataFrame:
    """Process the topic's full backlog into a live table and return the result."""
    live_table = kind(spark, scratch_path(spark, "live"))
    live_table.start(
        inputs.load_recorded_topic(spark, tables), UNTIL_DRAINED
    ).awaitTermination()
    return live_table.read()
