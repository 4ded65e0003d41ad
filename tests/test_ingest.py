"""Tests for loading and publishing CSV event files. All malformed input is synthetic."""

import gzip
import json
import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse.jobs.chain import run_pipeline
from shelfpulse.jobs.ingest import EventTable, store_views, view_table
from shelfpulse.jobs.publish import publish_views
from shelfpulse.sources.topics import FolderTopic
from tests.support import (
    CSV_HEADER,
    at,
    crash_after,
    make_csv_line,
    write_malformed_csv,
    make_event,
    create_events_df,
    rows,
    write_valid_csv,
)


@pytest.fixture
def files(tmp_path):
    (tmp_path / "files").mkdir()
    return tmp_path / "files"


def test_every_line_is_skipped_accepted_or_quarantined(spark, files, tmp_path):
    reason_by_line = {
        make_csv_line("08:00", "x"): "bad_product_id",
        make_csv_line("08:00", 1, price="NaN"): "bad_price",
        make_csv_line("08:00", 1, user_id=2**63): "bad_user_id",
        make_csv_line("08:00", 1) + ",extra": "field_count",
        make_csv_line("08:00", 1)[:30]: "field_count",
        make_csv_line("08:00", 1, user_session='"cut off'): "quoting",
    }
    quoted_line = make_csv_line(
        "08:00", 1, brand='" a, ""b"" "', category_id=2**63 - 1, price="2.5"
    )
    bad_timestamp_line = "yesterday,cart,,,,,,,"
    write_valid_csv(
        files / "a b%.csv",
        quoted_line,
        quoted_line,
        "",
        CSV_HEADER,
        bad_timestamp_line,
        *reason_by_line,
    )

    table = EventTable(spark, tmp_path / "events")
    table.load(files)
    assert rows(table.events()) == [
        (None, "cart", *[None] * 7),
        *[(at("08:00"), "view", 1, 2**63 - 1, None, ' a, "b" ', 2.5, 3, "s")] * 2,
    ]
    assert rows(table.quarantine()) == sorted(
        ("a b%.csv", *item) for item in reason_by_line.items()
    )


def test_incremental_load_ingests_only_new_files(spark, files, tmp_path):
    write_valid_csv(files / "first.csv", make_csv_line("08:00", 1), "junk")
    for _ in range(2):
        EventTable(spark, tmp_path / "events").load(files)
    text = f"\N{BYTE ORDER MARK}{CSV_HEADER}\r\n{make_csv_line('09:00', 2)}\r\n"
    (files / "second.csv.gz").write_bytes(gzip.compress(text.encode()))

    table = EventTable(spark, tmp_path / "events")
    table.load(files)
    assert rows(table.events(), "product_id", "user_session") == [(1, "s"), (2, "s")]
    assert rows(table.quarantine(), "line_text") == [("junk",)]


def test_malformed_files_are_repaired(spark, files, tmp_path):
    write_malformed_csv(
        files / "export.csv",
        '2/11/24\t08:05:00\tUTC,view,1,2,,"a, ""b""",2.5,3,s',
        "31/11/24\t08:05:00\tUTC,cart,4,,,,,,",
        "2/11/24\t08:05:00\tUTC,view,one,2,,,2.5,3,s",
    )
    (files / "cut.csv").write_bytes(b'"2/11/24\t08:05:00\tUTC,view,1,2,,,2.5,3,s')

    table = EventTable(spark, tmp_path / "events")
    table.load(files, damaged=True)
    assert rows(table.events(), "event_time", "product_id", "brand") == [
        (None, 4, None),
        (at("2024-11-02 08:05"), 1, 'a, "b"'),
    ]
    assert rows(table.quarantine(), "file_name", "reason") == [
        ("cut.csv", "not_wrapped"),
        ("export.csv", "bad_product_id"),
    ]


def test_publish_returns_sent_and_rejected_counts(spark, files, tmp_path):
    unvalidated_line = make_csv_line("08:00", 2, price="free", event_time="soon")
    missing_user_line = make_csv_line("08:00", 3, user_id="")
    cart_line = make_csv_line("08:00", 4, event_type="cart")
    write_valid_csv(
        files / "a.csv",
        make_csv_line("08:00", 1),
        unvalidated_line,
        missing_user_line,
        cart_line,
        "",
        "junk",
    )
    topic = FolderTopic(spark, tmp_path / "topic")
    rejects_path = str(tmp_path / "rejects")

    assert publish_views(files / "*.csv", topic, rejects_path) == (2, 2)
    sent = [json.loads(value) for (value,) in rows(topic.records(), "msg_value")]
    assert [message["product_id"] for message in sent] == [1, 2]
    assert sent[1]["event_time"] == "soon"
    assert rows(spark.read.parquet(rejects_path).drop("delivery")) == [
        ("a.csv", missing_user_line, "unusable_views"),
        ("a.csv", "junk", "malformed_lines"),
    ]


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no event files at .*nowhere"):
        publish_views(
            tmp_path / "nowhere", FolderTopic(spark, tmp_path / "topic"), tmp_path / "r"
        )
    assert not list(tmp_path.iterdir())


def test_pipeline_accumulates_counts_across_runs(spark, files, store, tmp_path):
    topic = FolderTopic(spark, tmp_path / "topic")
    write_valid_csv(
        files / "early.csv", make_csv_line("08:00", 9), make_csv_line("08:10", 10)
    )
    write_valid_csv(files / "late.csv", make_csv_line("09:00", 9))
    columns = ("rank", "product_id", "total_views", "num_windows")

    first_run_df = run_pipeline(files / "early.csv", topic, store)
    assert rows(first_run_df, *columns) == [(1, "10", 1, 1), (2, "9", 1, 1)]
    second_run_df = run_pipeline(files / "late.csv", topic, store)
    assert rows(second_run_df, *columns) == [(1, "9", 2, 2), (2, "10", 1, 1)]


def test_store_views_drops_invalid_rows_and_overwrites_by_day(spark, tmp_path):
    table = view_table(spark, tmp_path)
    invalid_events = [
        make_event("08:00", 1, "View"),
        make_event("08:00", None),
        make_event("08:00", 1, event_time="x"),
    ]
    events = [
        make_event("08:00", 1),
        make_event("08:00", 1),
        make_event("2024-10-02 00:00", 2),
        *invalid_events,
    ]
    assert store_views(create_events_df(spark, events), table) == (6, 3)
    assert store_views(
        create_events_df(spark, [make_event("2024-10-02 09:00", 3)]), table
    ) == (1, 1)

    assert rows(table.read(), "product_id") == [(1,), (1,), (3,)]
    single_day_df = table.read(days=[date(2024, 10, 2)])
    assert rows(single_day_df, "product_id") == [(3,)]
    assert all("2024-10-02" in path for path in single_day_df.inputFiles())


def test_pipeline_counts_each_file_once_across_crashes_and_reruns(
    spark, files, store, tmp_path
):
    topic = FolderTopic(spark, tmp_path / "topic")
    write_valid_csv(files / "first.csv", make_csv_line("08:00", 1), "junk")
    with crash_after(FolderTopic, "publish"), pytest.raises(StreamingQueryException):
        run_pipeline(files, topic, store)
    for _ in range(2):
        assert rows(run_pipeline(files, topic, store), "total_views") == [(1,)]

    write_valid_csv(files / "ancient.csv", make_csv_line("09:00", 1))
    os.utime(files / "ancient.csv", (1e9, 1e9))
    assert rows(run_pipeline(files, topic, store), "total_views") == [(2,)]
    assert spark.read.parquet(str(store.root / "rejected_lines")).count() == 1
