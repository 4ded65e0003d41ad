"""Tests for the dashboard job, report scopes, live refreshes and the CSV export."""

import csv
from pathlib import Path
from threading import Event
from unittest.mock import patch

import pytest

from shelfpulse.jobs.dashboard import REPORT_VIEW_COLUMNS, Dashboard
from shelfpulse.jobs.export import DetailExport
from shelfpulse.operators.scope import Scope
from shelfpulse.operators.series import build_selected_name_series, build_label_heatmap
from shelfpulse.plans import reports, reports_sql, streams
from shelfpulse.schemas import CATALOG
from tests.support import (
    at,
    connect_duckdb,
    populate_store,
    create_df,
    rows,
    query_streamed_views,
)

COUNTS = [
    ("08:00", "1", 6),
    ("08:00", "2", 2),
    ("23:00", "3", 1),
    ("2024-10-02 07:00", "2", 10),
    ("2024-10-02 08:00", "3", 4),
]


@pytest.fixture
def filled(spark, store):
    populate_store(store, *COUNTS)
    store.catalog.replace(create_df(spark, [("1", "mug"), ("2", "mug")], CATALOG))
    return store


def test_scopes_filter_counts(filled):
    expected = {
        "all": 23,
        "newest": 4,
        "newest-day": 14,
        "08:00 - 09:00": 12,
        "23:00 - 00:00": 1,
        "2024-10-01 08:00": 8,
        "2024-10-01T10:00+02:00": 8,
        "2024-10-01 09:00": 0,
    }
    for scope_spec, expected_views in expected.items():
        scope = Scope(scope_spec)
        for scoped_df in (scope.apply(filled.counts()), filled.counts(scope=scope)):
            assert sum(row.view_count for row in scoped_df.collect()) == expected_views
    assert all(
        "2024-10-02" in path
        for path in filled.counts(scope=Scope("newest")).inputFiles()
    )
    with pytest.raises(ValueError, match="A scope is"):
        Scope("yesterday")


def test_scope_filters_and_labels_only_kpis_ranking_and_detail(filled, tmp_path):
    dashboard = Dashboard(filled, tmp_path / "out", Scope("2024-10-01 08:00"), n=3)
    dashboard.refresh()

    scope_label = "window 2024-10-01 08:00"
    last_updated = "2024-10-02T09:00:00+00:00"
    assert rows(dashboard.read("kpis")) == [
        (8, 2, 1, "mug", 6, last_updated, scope_label)
    ]
    assert rows(dashboard.read("ranking"), "rank", "product_id", "share", "scope") == [
        (1, "1", 0.75, scope_label),
        (2, "2", 0.25, scope_label),
    ]
    assert rows(dashboard.read("detail"), "view_count", "scope") == [
        (2, scope_label),
        (6, scope_label),
    ]
    assert rows(dashboard.read("trend"), "name_rank") == [(1,)] * 3 + [(2,)] * 2
    assert rows(dashboard.read("heatmap")) == [
        ("3", 5, [0, 1, 0, 4], "all windows"),
        ("mug", 18, [8, 0, 10, 0], "all windows"),
    ]
    windows = sorted({at(time) for time, _, _ in COUNTS})
    assert rows(dashboard.read("windows"), "position", "window_start") == [
        *enumerate(windows, 1)
    ]


def test_trend_filters_by_selected_product_names(filled, tmp_path):
    dashboard = Dashboard(filled, tmp_path / "out", trend_names=["unknown", "3"])
    trend_df = dashboard.read("trend", dashboard.refresh())
    assert rows(trend_df, "product_name", "view_count") == [("3", 1), ("3", 4)]


@pytest.mark.parametrize("n", [2, 16])
def test_rejects_out_of_range_top_n(store, tmp_path, n):
    with pytest.raises(ValueError, match="from 3 to 15"):
        Dashboard(store, tmp_path / "out", n=n)


def test_follow_refreshes_on_count_and_catalog_changes(spark, store, tmp_path):
    dashboard = Dashboard(store, tmp_path / "out")
    stop_event = Event()
    refreshes = dashboard.follow(stop_event, every_seconds=0)

    def get_next_row_counts() -> dict[str, int]:
        return dict(rows(dashboard.summary(next(refreshes)), "report", "row_count"))

    populate_store(store, ("08:00", "1", 6))
    assert get_next_row_counts() == {
        "kpis": 1,
        "ranking": 1,
        "detail": 1,
        "trend": 0,
        "heatmap": 0,
    }
    populate_store(store, ("08:00", "2", 1), ("09:00", "2", 1))
    assert get_next_row_counts() == {
        "kpis": 1,
        "ranking": 1,
        "detail": 2,
        "trend": 2,
        "heatmap": 1,
    }
    store.catalog.replace(create_df(spark, [("2", "lamp")], CATALOG))
    next(refreshes)
    stop_event.set()

    assert list(refreshes) == []
    assert rows(dashboard.read("kpis"), "top_product") == [("lamp",)]
    assert len(list((tmp_path / "out" / "data").iterdir())) == 2


def test_each_live_refresh_reads_a_consistent_snapshot(spark, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    history = streams.stream_live_report_refresh(spark, tables_dir).toPandas()
    views = history.pivot(
        index=["refresh", "snapshot_version"], columns="report", values="views"
    )

    assert len(views) > 1 and set(views) == set(REPORT_VIEW_COLUMNS)
    assert (
        list(views.kpis)
        == list(views.detail)
        == list(views.heatmap)
        == sorted(set(views.kpis))
    )
    assert views.kpis.max() == len(query_streamed_views(tables_dir))


def test_named_product_cannot_be_selected_by_id(filled):
    series_df = build_selected_name_series(
        filled.counts(), filled.names(), ["1", "3", "3", "MUG"]
    )
    windows = sorted({at(time) for time, _, _ in COUNTS})
    assert rows(series_df) == [("3", *point) for point in zip(windows, [0, 1, 0, 4])]
    assert build_selected_name_series(filled.counts(), None, []).isEmpty()


def test_heatmap_aggregates_across_days_and_orders_labels_by_first_occurrence(filled):
    heatmap_df = build_label_heatmap(filled.counts(), filled.names())
    assert heatmap_df.columns == [
        "product_name",
        "08:00 - 09:00",
        "23:00 - 00:00",
        "07:00 - 08:00",
    ]
    assert rows(heatmap_df) == [("3", 4, 1, 0), ("mug", 8, 0, 10)]


def test_latest_day_heatmap_matches_pandas(spark, tables):
    report = connect_duckdb(tables).sql(reports_sql.REPORT_LOAD).df()
    latest_day_rows = report[
        report.window_start >= report.window_start.max().normalize()
    ]
    view_counts = latest_day_rows.groupby(
        ["product_name", "window_label"]
    ).view_count.sum()
    expected = view_counts.unstack(fill_value=0)

    heatmap_df = reports.heatmap_newest_day(spark, tables)
    assert heatmap_df.columns[1:] == list(expected)
    assert rows(heatmap_df) == sorted(expected.itertuples(name=None))


def test_exported_files_are_spreadsheet_compatible(
    spark, like_a_cluster, store, tmp_path
):
    names = [
        'a,"b"',
        "back\\slash\\",
        "two\r\nlines",
        " padded ",
        "",
        "é😀",
        "#1",
        "null",
        "\t",
    ]
    counts = [
        (f"{hour:02}:00", f"0{n}", 50 - n) for hour in (8, 9) for n in range(len(names))
    ]
    populate_store(store, *counts)
    store.catalog.replace(
        create_df(spark, [(f"0{n}", name) for n, name in enumerate(names)], CATALOG)
    )
    export = DetailExport(spark, tmp_path / "export")
    files = sorted(Path(export.write(store)).glob("*.csv"))

    records = []
    for path in files:
        assert path.read_bytes().startswith(
            b"\xef\xbb\xbfWindow,Product ID,Product name,Views\n"
        )
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            records += list(csv.reader(csv_file))[1:]
    assert len(files) > 1
    assert [(label[:5], *rest) for label, *rest in records] == [
        (time, product_id, names[int(product_id)], str(views))
        for time, product_id, views in counts
    ]
    assert rows(export.read()) == sorted(
        (*text_fields, int(views)) for *text_fields, views in records
    )


def test_export_overwrites_previous_export(spark, filled, tmp_path):
    export = DetailExport(spark, tmp_path / "export")
    previous_files = list(Path(export.write(filled)).glob("*.csv"))
    export.write(filled, Scope("newest"))
    assert rows(export.read()) == [("08:00 - 09:00", "3", "3", 4)]
    assert previous_files and not any(
        any(tmp_path.rglob(path.name)) for path in previous_files
    )


def test_export_path_is_stable_across_runs(spark, filled, tmp_path):
    for scope, row_count in (("all", 5), ("newest", 1), ("newest-day", 2)):
        # Clear this process's record of its own writes to simulate a new run.
        with patch.dict("shelfpulse.sources.versions._OWN_WORK", clear=True):
            export = DetailExport(spark, tmp_path / "export")
            assert export.write(filled, Scope(scope)) == str(
                tmp_path / "export" / "current"
            )
            assert export.read().count() == row_count


def test_trend_and_detail_preserve_sort_order_on_read(like_a_cluster, filled, tmp_path):
    dashboard = Dashboard(filled, tmp_path / "out")
    dashboard.refresh()
    for report in ("trend", "detail"):
        assert [row.view_count for row in dashboard.read(report).collect()] == [
            6,
            2,
            1,
            10,
            4,
        ]


def test_refresh_is_isolated_from_concurrent_snapshot_writes(filled, tmp_path):
    def write_new_versions() -> None:
        for _ in range(5):
            filled.snapshot.replace(filled.counts().limit(1))

    dashboard = Dashboard(filled, tmp_path / "out")
    with patch.object(filled, "names", write_new_versions):
        summary_df = dashboard.summary(dashboard.refresh())
    assert rows(summary_df, "views") == [(23,)] * 5
