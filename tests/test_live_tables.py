"""Tests for streams that maintain their own tables, across batch boundaries and restarts.

All messages and files, including the malformed ones, are synthetic.
"""

import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse.schemas import CATALOG, FILE_LINE
from shelfpulse.sources.event_files import restore_files
from shelfpulse.sources.table import Table
from shelfpulse.streaming.alerts import ViewAlerts
from shelfpulse.streaming.folder_counts import FolderCounts
from shelfpulse.streaming.leaderboard import Leaderboard
from shelfpulse.streaming.live_tables import (
    ConsoleRanking,
    DistinctCounts,
    SlidingCounts,
    UserVisits,
    ViewerEstimates,
)
from shelfpulse.streaming.runs import UNTIL_DRAINED
from tests.support import (
    CSV_HEADER,
    at,
    crash_after,
    make_csv_line,
    write_malformed_csv,
    create_df,
    message,
    rows,
    write_valid_csv,
)


def test_console_prints_complete_ranking_after_every_batch(
    spark, inbox, tmp_path, capsys
):
    long_id = "9" * 60
    runs = [
        [[message("08:00", long_id)] * 2 + [message("08:00", 5), message("09:00", 4)]],
        [[message("10:00", 6)], [message("09:00", 4)] * 2],
    ]
    for batches in runs:
        ranking = ConsoleRanking(spark, tmp_path / "ranking", shown=2)
        inbox.play(ranking.start(inbox.topic), *batches)

    outputs = capsys.readouterr().out.split("Ranking after batch ")[1:]
    top_ids = [
        [line.split()[-1] for line in output.splitlines()[1:]] for output in outputs
    ]
    assert top_ids == [[long_id, "5"], [long_id, "5"], ["4", long_id]]
    assert "2024-10-01 09:00:00 to 2024-10-01 10:00:00" in outputs[-1]


def test_product_reenters_leaderboard_with_cumulative_count(spark, inbox, tmp_path):
    catalog_df = create_df(spark, [("1", "mug")], CATALOG)
    leaderboard = Leaderboard(spark, tmp_path / "board", lambda: catalog_df, n=1)
    product_1_view = message("08:00", 1)
    product_2_view = message("08:00", 2)
    inbox.play(
        leaderboard.start(inbox.topic),
        [product_1_view, message("09:00", 3)],
        [product_2_view] * 2,
        [product_1_view] * 2,
    )
    assert rows(leaderboard.read()) == [
        (at("08:00"), 1, "1", "mug", 3, 5),
        (at("09:00"), 1, "3", "3", 1, 1),
    ]


def test_messages_are_deduplicated_regardless_of_lateness(spark, inbox, tmp_path):
    counts = DistinctCounts(spark, tmp_path / "counts")
    originals = [
        message("08:00", 1, None),
        message("08:00", 1, 2),
        message("08:00:01", 1, 2),
    ]
    duplicates = [
        message("08:00", "1", None),
        message("08:00", 1, "2").replace(b": ", b":"),
    ] * 20
    inbox.play(
        counts.start(inbox.topic),
        [*originals, message("2024-12-01 08:00", 1)],
        duplicates,
    )
    assert rows(counts.read(), "view_count") == [(1,), (3,)]


def test_deduplication_state_survives_crash(spark, inbox, tmp_path):
    def run_stream() -> list[tuple]:
        counts = DistinctCounts(spark, tmp_path / "counts")
        counts.start(inbox.topic, UNTIL_DRAINED).awaitTermination()
        return rows(counts.read(), "view_count")

    first, second, third = (message("08:00", 1, user) for user in range(3))
    inbox.send(first)
    assert run_stream() == [(1,)]
    inbox.send(first, second, second)
    with crash_after(Table, "upsert"), pytest.raises(StreamingQueryException):
        run_stream()
    inbox.send(first, second, third)
    assert run_stream() == [(3,)]


def test_each_distinct_view_is_stored_once(spark, inbox, tmp_path):
    views = [message("08:00", product) for product in range(10)]
    query = DistinctCounts(spark, tmp_path / "counts").start(inbox.topic)
    inbox.play(query, views[:6] * 3, views)
    assert not query.lastProgress.stateOperators
    assert spark.read.parquet(f"{tmp_path}/counts/seen/data/*").count() == 10


def test_leaderboard_writes_only_changed_windows(spark, inbox, tmp_path):
    leaderboard = Leaderboard(spark, tmp_path / "board", n=2)
    first_batch = [message("08:00", 1), message("09:00", 1)]
    inbox.play(leaderboard.start(inbox.topic), first_batch, [message("09:00", 2)] * 2)
    assert rows(
        leaderboard.table.last_written(), "window_start", "rank", "product_id"
    ) == [
        (at("09:00"), 1, "2"),
        (at("09:00"), 2, "1"),
    ]
    assert leaderboard.read().count() == 3


@pytest.mark.parametrize("kind", [DistinctCounts, ViewAlerts])
def test_watermark_is_rejected_when_it_has_no_effect(spark, inbox, tmp_path, kind):
    with pytest.raises(ValueError, match="lateness"):
        kind(spark, tmp_path / "live").start(inbox.topic, lateness_seconds=600)


@pytest.mark.parametrize(
    "kind", [Leaderboard, SlidingCounts, UserVisits, ViewerEstimates]
)
def test_watermark_evicts_old_state(spark, inbox, tmp_path, kind):
    watermarked, baseline = (
        kind(spark, tmp_path / name) for name in ("limited", "reread")
    )
    early_views = [message("08:00", product) for product in range(20)]
    query = watermarked.start(inbox.topic, lateness_seconds=600)
    inbox.play(
        query, [*early_views, message("20:00", 1)], [message("20:01", 1, user_id=2)]
    )
    baseline.start(inbox.topic, UNTIL_DRAINED).awaitTermination()

    assert rows(watermarked.read()) == rows(baseline.read())
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) <= 5


def test_late_view_merges_two_sessions(spark, inbox, tmp_path):
    visits = UserVisits(spark, tmp_path / "visits")
    inbox.send(message("08:00", 1), message("09:00", 1), message("09:30:01", 2))
    inbox.send(message("08:00", 1, user_id=None))
    visits.start(inbox.topic, UNTIL_DRAINED).awaitTermination()
    assert visits.read().count() == 3

    inbox.send(message("08:30", 2))
    visits.start(inbox.topic, UNTIL_DRAINED).awaitTermination()
    assert rows(visits.read()) == [
        ("1", at("08:00"), at("09:00"), 3, 2),
        ("1", at("09:30:01"), at("09:30:01"), 1, 1),
    ]


def test_alert_fires_once_in_batch_that_reaches_threshold(spark, inbox, tmp_path):
    def run_stream() -> list[tuple]:
        alerts = ViewAlerts(spark, tmp_path / "alerts", threshold=3)
        alerts.start(inbox.topic, UNTIL_DRAINED).awaitTermination()
        return rows(alerts.table.last_written())

    view = message("08:00", 1)
    inbox.send(view, view, received="08:01")
    assert run_stream() == []

    inbox.send(view, message("08:00", 2), message("08:00", 2), received="08:02")
    inbox.send(view, received="08:03")
    with crash_after(Table, "upsert"), pytest.raises(StreamingQueryException):
        run_stream()
    assert run_stream() == [(at("08:00"), "1", at("08:02"))]

    inbox.send(view, view, view, received="08:04")
    assert run_stream() == []


def test_files_are_classified_by_content_and_read_once(spark, tmp_path):
    def run_stream() -> list[tuple]:
        counts = FolderCounts(spark, tmp_path / "counts")
        counts.start(input_dir, UNTIL_DRAINED).awaitTermination()
        return rows(counts.read(), "window_start", "product_id", "view_count")

    input_dir = tmp_path / "files"
    input_dir.mkdir()
    day_first_line = "1/10/24\t08:05:00\tUTC,view,1,2,,,,3,s"
    write_valid_csv(
        input_dir / "damaged.csv",
        make_csv_line("08:00", 1),
        f'"{day_first_line}"',
        day_first_line,
    )
    with crash_after(Table, "upsert"), pytest.raises(StreamingQueryException):
        run_stream()
    assert run_stream() == [(at("08:00"), 1, 1)]

    write_malformed_csv(
        input_dir / "sound.csv",
        day_first_line,
        day_first_line,
        make_csv_line("08:00", 1),
    )
    assert run_stream() == [(at("08:00"), 1, 3)]


def test_header_determines_format_of_all_part_files(spark, like_a_cluster, tmp_path):
    wrapped_line = '"1/10/24\t08:05:00\tUTC,view,1,2,,,,3,s"\r'
    valid_line = make_csv_line("09:00", 2)
    lines_by_file = {
        "cut.csv": [
            f'"{CSV_HEADER.replace("_t", "_\tt")}"\r',
            *[wrapped_line[:-3]] * 200,
            valid_line,
            wrapped_line,
        ],
        "sound.csv": [CSV_HEADER, *[wrapped_line] * 200, valid_line],
    }
    archive_rows = [
        (name, *line)
        for name in lines_by_file
        for line in enumerate(lines_by_file[name], 1)
    ]
    restore_files(create_df(spark, archive_rows[::-1], FILE_LINE), tmp_path / "files")
    counts = FolderCounts(spark, tmp_path / "counts")
    assert counts.quarantine().isEmpty()
    counts.start(tmp_path / "files", UNTIL_DRAINED).awaitTermination()

    assert len(list(tmp_path.glob("files/file_name=cut.csv/part-*"))) > 2
    assert rows(counts.read(), "product_id", "view_count") == [(1, 1), (2, 1)]
    assert rows(counts.quarantine(), "file_name", "reason", "lines") == [
        ("cut.csv", "not_wrapped", 1),
        ("cut.csv", "not_wrapped", 200),
        ("sound.csv", "field_count", 200),
    ]
