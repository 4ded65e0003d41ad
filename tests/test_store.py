"""Tests for store initialization and maintenance jobs."""

from datetime import UTC, datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError

from shelfpulse.jobs import maintenance
from shelfpulse.jobs.dashboard import load_report
from shelfpulse.operators.reports import REPORT_COLUMNS
from shelfpulse.schemas import CATALOG_UPDATE, SINK_BATCH
from shelfpulse.sources.store import STORE_ENV_VAR, Store
from tests.support import (
    at,
    read_store_counts,
    make_event,
    populate_store,
    create_df,
    create_events_df,
    rows,
    stored,
    write_tables,
)


def create_batches_df(spark, *records):
    """Create a sink batch DataFrame from (run, batch, window start, product, count) tuples."""
    hour = timedelta(hours=1)
    batch_rows = [
        (*batch, at(time), at(time) + hour, product, count)
        for *batch, time, product, count in records
    ]
    return create_df(spark, batch_rows, SINK_BATCH)


def test_store_path_defaults_to_env_var(spark, tmp_path, monkeypatch):
    monkeypatch.setenv(STORE_ENV_VAR, str(tmp_path))
    assert str(Store(spark).root) == str(tmp_path)
    monkeypatch.delenv(STORE_ENV_VAR)
    with pytest.raises(ValueError, match=STORE_ENV_VAR):
        Store(spark)


def test_missing_empty_and_populated_stores_have_same_report_schema(store):
    missing_df = load_report(store)
    assert not store.root.exists()
    store.create_snapshot()
    empty_df = load_report(store)
    populate_store(store, ("09:00", "1", 1), ("08:00", "2", 1), ("08:00", "3", 5))
    populated_df = load_report(store)

    assert missing_df.isEmpty() and empty_df.isEmpty()
    assert missing_df.dtypes == empty_df.dtypes == populated_df.dtypes
    assert populated_df.columns == REPORT_COLUMNS
    assert [row.product_name for row in populated_df.collect()] == ["3", "2", "1"]


def test_unreadable_store_raises_instead_of_returning_empty(spark, store, tmp_path):
    populate_store(store, ("08:00", "1", 1))
    # Simulate a corrupt Parquet file.
    [data_file] = tmp_path.rglob("*.parquet")
    data_file.write_bytes(b"not parquet")
    with pytest.raises(Py4JJavaError):
        store.counts().collect()
    with pytest.raises(NotADirectoryError):
        Store(spark, data_file)


def test_first_write_imports_dump_without_modifying_it(spark, tmp_path):
    counts = [stored("08:00", "1", "3.7")]
    write_tables(tmp_path, view_snapshot=counts, product_catalog=[("1", "mug")])
    dump_contents = {path: path.read_bytes() for path in tmp_path.glob("*.parquet")}
    store = Store(spark, tmp_path)
    maintenance.upsert_batches(store, create_batches_df(spark, (1, 0, "09:00", "2", 4)))

    assert rows(load_report(store), "product_name", "view_count") == [
        ("2", 4),
        ("mug", 3),
    ]
    assert all(path.read_bytes() == content for path, content in dump_contents.items())


def test_catalog_updates_create_catalog_and_are_idempotent(spark, store):
    updates = [(3, "1", None), (2, "1", "mug"), (1, "2", "lamp"), (4, None, "lost")]
    assert store.names() is None
    for _ in range(2):
        maintenance.update_catalog(store, create_df(spark, updates, CATALOG_UPDATE))
        assert rows(store.names()) == [("1", None, 3), ("2", "lamp", 1)]
        assert rows(store.rejected_updates.read()) == [(4, None, "lost")]


def test_stale_update_does_not_overwrite_newer_name(spark, store):
    for update in [(5, "1", "new"), (6, "2", "other"), (4, "1", "old")]:
        maintenance.update_catalog(store, create_df(spark, [update], CATALOG_UPDATE))
    assert rows(store.catalog.read()) == [
        ("1", "new", 5, "kept"),
        ("2", "other", 6, "kept"),
    ]


def test_upsert_sets_updated_at_only_on_written_rows(spark, store):
    populate_store(store, ("08:00", "1", 9), ("08:00", "2", 9))
    batches_df = create_batches_df(
        spark,
        (9, 5, "08:00", "1", 7),
        (10, 0, "08:00", "1", 2),
        (10, 0, "08:00", None, 1),
    )
    start_time = datetime.now(UTC).replace(microsecond=0)
    for _ in range(2):
        maintenance.upsert_batches(store, batches_df)
        assert read_store_counts(store) == [("08:00", "1", 2), ("08:00", "2", 9)]
        assert rows(store.rejected_counts.read(), "run_id", "view_count") == [(10, 1)]

    updated_at = dict(rows(store.counts(), "product_id", "updated_at"))
    assert (
        datetime.fromisoformat(updated_at["2"])
        < start_time
        <= datetime.fromisoformat(updated_at["1"])
    )


def test_recovery_sums_all_runs_and_preserves_other_hours(spark, store):
    batches_df = create_batches_df(
        spark, (1, 0, "08:00", "1", 1), (1, 1, "08:00", "1", 4), (2, 0, "08:00", "1", 2)
    )
    populate_store(store, ("07:00", "1", 9), ("08:00", "1", 2))
    losses_df = maintenance.recover_counts(store, batches_df)
    assert rows(losses_df, "surviving_views", "lost_views") == [(2, 4)]
    assert read_store_counts(store) == [("07:00", "1", 9), ("08:00", "1", 6)]


def test_backfill_overwrites_whole_hours_within_range(spark, store):
    populate_store(store, ("2024-09-30 08:00", "1", 5))
    populate_store(store, ("08:00", "1", 5), ("08:00", "2", 5), ("09:00", "1", 5))
    unaffected_partition = store.snapshot.create().parts["2024-09-30"]
    views = [("07:59:59", 1), ("08:00", 1), ("08:59:59", 3), ("09:00", 1)]
    events_df = create_events_df(spark, [make_event(*view) for view in views])
    for _ in range(2):
        maintenance.backfill(store, events_df, at("08:00"), at("09:00"))
        assert read_store_counts(store) == [
            ("2024-09-30 08:00", "1", 5),
            ("08:00", "1", 1),
            ("08:00", "3", 1),
            ("09:00", "1", 5),
        ]
    assert store.snapshot.create().parts["2024-09-30"] == unaffected_partition
    with pytest.raises(ValueError, match="full hour"):
        maintenance.backfill(store, events_df, at("08:30"))


def test_rollup_is_idempotent_and_rolled_up_days_reject_writes(spark, store):
    populate_store(store, ("00:00", "1", 2), ("23:00", "1", 3))
    populate_store(store, ("2024-10-02 00:00", "1", 4), ("2024-10-03 05:00", "1", 1))
    maintenance.roll_up_old_hours(store)
    rollup_version = store.snapshot.create()
    maintenance.roll_up_old_hours(store)

    assert store.snapshot.create() == rollup_version
    grain_counts = rows(store.snapshot.read(), "grain", "view_count")
    assert grain_counts == [("day", 5), ("hour", 1), ("hour", 4)]
    with pytest.raises(ValueError, match="folded"):
        maintenance.backfill(store, create_events_df(spark, [make_event("00:10", 1)]))
    with pytest.raises(ValueError, match="folded"):
        maintenance.upsert_batches(
            store, create_batches_df(spark, (1, 0, "00:00", "1", 1))
        )
