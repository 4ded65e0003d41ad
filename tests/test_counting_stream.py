"""Tests for the count stream: late data per mode, restarts, starting offsets and the progress log.

All messages, including the malformed ones, are synthetic.
"""

import logging
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse.jobs.maintenance import roll_up_old_hours, repair_from_topic
from shelfpulse.plans import inputs, streams
from shelfpulse.streaming import live_tables
from shelfpulse.streaming.alerts import ViewAlerts
from shelfpulse.streaming.leaderboard import Leaderboard
from shelfpulse.streaming.progress import ProgressLog
from shelfpulse.streaming.runs import UNTIL_DRAINED, StreamOptions
from shelfpulse.streaming.snapshot import MODES, start_count_stream
from tests.support import (
    at,
    read_store_counts,
    crash_after,
    populate_store,
    message,
    rows,
    query_streamed_views,
)

# Views on the minimum and maximum dates, just before the epoch, and with text after the JSON object.
EXTREME_TIMES = ["0001-01-01 01:00:00", "1969-12-31 23:59:59", "9999-12-31 23:59:59"]
EDGE_CASE_MESSAGES = [
    *(message(time, 1) for time in EXTREME_TIMES),
    message("08:00", 1) + b",{}] junk",
]


def drain(producer, store, mode="complete", options=UNTIL_DRAINED):
    query = start_count_stream(producer.topic, store, mode, options)
    query.awaitTermination()
    return query


@pytest.mark.parametrize(
    ("mode", "expected", "state_rows"),
    [
        ("complete", [("00:00", "1", 1), ("00:00", "2", 1), ("05:00", "1", 2)], 3),
        ("update", [("00:00", "1", 1), ("05:00", "1", 2)], 1),
        ("append", [("00:00", "1", 1)], 1),
    ],
)
def test_late_view_handling_by_output_mode(inbox, store, mode, expected, state_rows):
    query = start_count_stream(inbox.topic, store, mode)
    views = [("00:05", 1), ("05:00", 1), ("05:10", 1), ("00:20", 2)]
    inbox.play(query, *([message(*view)] for view in views))
    assert read_store_counts(store) == expected
    assert query.lastProgress.stateOperators[0].numRowsTotal == state_rows


def test_window_closes_only_when_view_advances_watermark_to_window_end(inbox, store):
    inbox.send(
        message("08:00", 1),
        message("09:09:59", 1),
        message("12:00", 1, event_type="cart"),
    )
    drain(inbox, store, "append")
    assert read_store_counts(store) == []

    inbox.send(message("09:10", 1))
    drain(inbox, store, "append")
    version_after_close = store.snapshot.create()
    drain(inbox, store, "append")
    assert read_store_counts(store) == [("08:00", "1", 1)]
    assert store.snapshot.create() == version_after_close


def test_update_mode_writes_only_changed_rows_and_preserves_history(
    inbox, store, caplog
):
    populate_store(store, ("2024-09-30 08:00", "1", 5))
    inbox.send(
        message("08:00", 1), message("08:00", 2), message("08:00", None), b"{", None
    )
    drain(inbox, store, "update")
    inbox.send(message("08:30", 2))
    with caplog.at_level(logging.INFO, "shelfpulse"):
        query = drain(inbox, store, "update")

    assert read_store_counts(store) == [
        ("2024-09-30 08:00", "1", 5),
        ("08:00", "1", 1),
        ("08:00", "2", 2),
    ]
    assert "batch 1: wrote 1 rows" in caplog.text
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1


def test_update_mode_preserves_daily_rollups(inbox, store):
    populate_store(
        store, ("00:00", "1", 2), ("08:00", "1", 3), ("2024-10-03 08:00", "1", 1)
    )
    roll_up_old_hours(store)
    inbox.send(message("00:10", 1), message("2024-10-03 09:00", 1))
    drain(inbox, store, "update")
    assert [view_count for _, _, view_count in read_store_counts(store)] == [5, 1, 1]


@pytest.mark.parametrize(
    ("mode", "write"),
    [("complete", "replace"), ("update", "upsert"), ("add", "upsert")],
)
def test_crash_between_write_and_commit_loses_no_data(inbox, store, mode, write):
    inbox.send(message("08:00", 1), message("08:10", 1))
    with crash_after(store.snapshot, write), pytest.raises(StreamingQueryException):
        drain(inbox, store, mode)
    assert read_store_counts(store) == [("08:00", "1", 2)]

    inbox.send(message("08:20", 1), message("09:00", 2))
    drain(inbox, store, mode)
    assert read_store_counts(store) == [("08:00", "1", 3), ("09:00", "2", 1)]


def test_checkpoint_overrides_starting_offsets(inbox, store):
    inbox.send(message("08:00", 1))
    drain(inbox, store, options=StreamOptions("latest", drain=True))
    inbox.send(message("07:00", 2))
    drain(inbox, store, options=StreamOptions("latest", drain=True))
    inbox.send(message("07:00", 2))
    drain(inbox, store, options=StreamOptions({0: 99}, drain=True))
    assert read_store_counts(store) == [("07:00", "2", 2)]


def test_stream_start_preserves_session_conf_and_validates_mode(spark, inbox, store):
    original_conf = spark.conf.getAll
    drain(inbox, store)
    assert spark.conf.getAll == original_conf
    with pytest.raises(ValueError, match="mode"):
        drain(inbox, store, "overwrite")


def test_progress_log_counts_dropped_views_across_restart(inbox, store):
    late_messages = [message("00:20", 2)] * 3
    runs = [
        [[message("00:05", 1), b"{"], [message("05:00", 1)]],
        [[message("05:10", 1)], late_messages],
    ]
    for batches in runs:
        log = ProgressLog(store.root / "log", inbox.topic)
        query = start_count_stream(inbox.topic, store, "update", progress=log)
        inbox.play(query, *batches)
        log.close(query)

    columns = (
        "batch_id",
        "messages_read",
        "views_read",
        "late_views_dropped",
        "rows_written",
    )
    assert rows(log.read(), *columns) == [
        (0, 2, 1, 0, 1),
        (1, 1, 1, 0, 1),
        (2, 1, 1, 0, 1),
        (3, 3, 3, 3, 0),
    ]


def test_progress_log_accounts_for_all_recorded_messages(spark, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    entries = sorted(streams.stream_progress_log(spark, tables_dir).collect())
    expected_backlog = inputs.records(spark, tables_dir).count()
    assert len(entries) > 1
    assert sum(entry.views_read for entry in entries) == len(
        query_streamed_views(tables_dir)
    )
    for entry in entries:
        expected_backlog -= entry.messages_read
        assert entry.backlog == expected_backlog
        assert 0 < entry.rows_written <= entry.views_read - entry.late_views_dropped
        assert entry.duration_ms > 0
    assert expected_backlog == 0


@pytest.mark.parametrize("mode", ["update", "append"])
def test_progress_log_counts_late_views_exactly_across_many_windows(inbox, store, mode):
    late_count = 20_000
    populate_store(store, ("05:00", "2", 70))
    late_messages = [
        message(at("00:00") - timedelta(hours=hours), 1) for hours in range(late_count)
    ]
    on_time_messages = [message("05:20", 1), message("05:20", 2), message("07:00", 1)]
    log = ProgressLog(store.root / "log", inbox.topic)
    query = start_count_stream(inbox.topic, store, mode, progress=log)
    inbox.play(
        query,
        [message("05:00", 1)],
        [message("05:10", 1)],
        late_messages + on_time_messages,
    )
    log.close(query)

    entries = rows(log.read(), "late_views_dropped", "views_read", "watermark")
    assert [entry for entry in entries if entry[0]] == [
        (late_count, late_count + 3, at("05:00"))
    ]


@pytest.mark.parametrize("mode", MODES)
def test_all_modes_handle_extreme_timestamps(inbox, store, mode):
    inbox.send(*EDGE_CASE_MESSAGES)
    drain(inbox, store, mode)
    expected_times = EXTREME_TIMES[:-1] if mode == "append" else EXTREME_TIMES
    counts_df = store.counts().selectExpr("string(window_start)", "view_count")
    assert rows(counts_df) == [(f"{time[:13]}:00:00", 1) for time in expected_times]


@pytest.mark.parametrize(
    ("kind", "row_count"),
    [
        (live_tables.ConsoleRanking, 3),
        (live_tables.DistinctCounts, 3),
        (live_tables.SlidingCounts, 18),
        (live_tables.UserVisits, 3),
        (live_tables.ViewerEstimates, 3),
        (Leaderboard, 3),
        (ViewAlerts, 3),
    ],
)
def test_live_tables_handle_extreme_timestamps(spark, inbox, tmp_path, kind, row_count):
    inbox.send(*EDGE_CASE_MESSAGES * 5)
    live_table = kind(spark, tmp_path / "live")
    live_table.start(
        inbox.topic, UNTIL_DRAINED, 600 if kind.has_state else None
    ).awaitTermination()
    assert live_table.read().count() == row_count


def test_add_mode_rejects_store_written_by_another_mode(inbox, store):
    drain(inbox, store, "complete")
    with pytest.raises(ValueError, match="twice"):
        drain(inbox, store, "add")


def test_hourly_and_daily_repairs_persist_after_crash_recovery(inbox, store):
    latest_hour = "2024-10-03 08:00"
    populate_store(store, ("2024-09-01 08:00", "9", 4))
    inbox.send(message("08:00", 1), message(latest_hour, 2), received="10:00")
    drain(inbox, store, "add", StreamOptions("latest", drain=True))
    inbox.send(message("15:00", 1), message(latest_hour, 3), received="11:00")
    with crash_after(store.snapshot, "upsert"), pytest.raises(StreamingQueryException):
        drain(inbox, store, "add")
    roll_up_old_hours(store)
    inbox.send(message("16:00", 1), message(latest_hour, 2), received="12:00")

    mismatches_df = repair_from_topic(store, inbox.topic.records(), until=at("12:00"))
    assert rows(
        mismatches_df, "product_id", "grain", "stored_views", "recounted_views"
    ) == [
        ("1", "day", 1, 2),
        ("2", "hour", 0, 1),
        ("9", "day", 4, 0),
    ]
    repaired_version = store.snapshot.create()
    repair_from_topic(store, inbox.topic.records(), until=at("12:00"))
    assert store.snapshot.create() == repaired_version
    drain(inbox, store, "add")
    assert read_store_counts(store)[1:] == [
        ("00:00", "1", 3),
        (latest_hour, "2", 2),
        (latest_hour, "3", 1),
    ]
