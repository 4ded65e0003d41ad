"""Tests for every report on a store written by a stream, before and after the daily rollup.

All messages are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfpulse.jobs.dashboard import Dashboard
from shelfpulse.jobs.maintenance import roll_up_old_hours
from shelfpulse.jobs.reader_lists import ReaderLists
from shelfpulse.operators.scope import Scope
from shelfpulse.plans import reports, snapshots, traffic
from shelfpulse.plans.directory import discover_queries
from shelfpulse.streaming.runs import UNTIL_DRAINED
from shelfpulse.streaming.snapshot import start_count_stream
from tests.support import at, make_event, message, rows, write_tables

# kpis_before_first_write is excluded because it sets up its own empty store.
REPORTS = [
    *(
        query
        for query in discover_queries().values()
        if query.__module__ == reports.__name__
        and query is not reports.kpis_before_first_write
    ),
    traffic.rising_falling_products,
]
LATEST_TIME = "2024-10-03 00:00"


@pytest.fixture
def live(inbox, store):
    view_counts = {
        ("08:00", 1): 30,
        ("15:00", 1): 20,
        (LATEST_TIME, 1): 2,
        (LATEST_TIME, 2): 3,
    }
    inbox.send(
        *(message(*view) for view, count in view_counts.items() for _ in range(count))
    )
    start_count_stream(inbox.topic, store, "add", UNTIL_DRAINED).awaitTermination()
    return store


def test_rollup_preserves_totals_and_never_reports_days_as_hours(spark, live):
    def run_all_reports() -> dict:
        with ThreadPoolExecutor(5) as pool:
            results = pool.map(
                lambda query: query(spark, str(live.root)).collect(), REPORTS
            )
            return dict(zip(REPORTS, map(sorted, results)))

    before = run_all_reports()
    roll_up_old_hours(live)
    after = run_all_reports()

    totals_queries = (
        reports.top_products,
        reports.top_share_by_name,
        reports.product_totals,
    )
    assert all(
        before[query] == after[query] != []
        for query in (*totals_queries, reports.name_totals)
    )
    assert before[reports.report_kpis][0][:3] == (55, 2, 3)
    assert after[reports.report_kpis][0][:3] == (55, 2, 2)
    assert [row.h00 for row in after[reports.heatmap_hour_of_day]] == [2, 3]
    for row in (row.asDict() for result in after.values() for row in result):
        if row.get("window_start") == at("00:00") or 50 in row.values():
            assert row["window_label"] == "whole day"


def test_hourly_scope_excludes_daily_rollups(spark, live, tmp_path):
    roll_up_old_hours(live)
    expected = {
        "2024-10-01 00:00": 0,
        "00:00 - 01:00": 5,
        "2024-10-01": 50,
        "whole day": 50,
    }
    for selector, expected_views in expected.items():
        assert (
            sum(row.view_count for row in live.counts(scope=Scope(selector)).collect())
            == expected_views
        )

    tables = write_tables(
        tmp_path / "tables",
        shop_events=[make_event("00:30", 1), make_event(LATEST_TIME, 1)],
    )
    reconciled_df = snapshots.snapshot_reconcile(spark, tables, store=str(live.root))
    assert rows(reconciled_df, "window_start", "difference") == [
        (at(LATEST_TIME), 1),
        (at(LATEST_TIME), 3),
    ]


def test_materialized_reports_label_daily_rollups(live, tmp_path):
    roll_up_old_hours(live)
    for job in (
        Dashboard(live, tmp_path / "dashboard"),
        ReaderLists(live, tmp_path / "lists"),
    ):
        job.refresh()
        for report in ("windows", "trend", "detail"):
            first, second = job.read(report).take(2)
            assert (first.window_label, second.window_label) == (
                "whole day",
                "00:00 - 01:00",
            )
