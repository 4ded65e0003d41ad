"""Batch maintenance jobs for a store. Each job commits atomically as one new version."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfpulse.functions.times import time_literal
from shelfpulse.operators.catalog import merge_updates
from shelfpulse.operators.messages import extract_message_views
from shelfpulse.operators.snapshots import (
    reconcile_counts,
    roll_up_to_daily,
    get_latest_per_key,
    drop_null_products,
    sum_counts_across_runs,
)
from shelfpulse.operators.views import (
    filter_by_time_range,
    extract_logged_views,
    window_counts,
)
from shelfpulse.schemas import BATCH_KEY
from shelfpulse.scratch import materialize
from shelfpulse.sources.store import Store, to_snapshot_rows
from shelfpulse.sources.table import MicroBatch


def update_catalog(store: Store, updates: DataFrame) -> None:
    """Merge updates into the catalog, creating it if needed. Null-id updates are quarantined."""
    store.rejected_updates.upsert(updates.filter(col("product_id").isNull()))
    current = store.names()
    if current is None:
        current = store.catalog.read(store.catalog.create())
    store.catalog.replace(merge_updates(current, updates))


def replace_with_batch(store: Store, batch_df: DataFrame, batch: MicroBatch) -> None:
    """Overwrite the snapshot with one complete result, dropping duplicates and null products."""
    store.create_snapshot()
    store.snapshot.replace(
        to_snapshot_rows(drop_null_products(batch_df).distinct(), "streamed"), batch
    )


def replace_with_batches(store: Store, batches: DataFrame, last_n: int = 2) -> None:
    """Overwrite the snapshot with each of the ``last_n`` complete results, oldest first."""
    latest_batch_keys = (
        batches.select(BATCH_KEY)
        .distinct()
        .orderBy(*map(desc, BATCH_KEY))
        .limit(last_n)
    )
    for run_id, batch_id in reversed(latest_batch_keys.collect()):
        batch_df = batches.filter(
            (col("run_id") == run_id) & (col("batch_id") == batch_id)
        )
        replace_with_batch(store, batch_df, MicroBatch(run_id, batch_id))


def upsert_batches(store: Store, batches: DataFrame) -> None:
    """Upsert the latest streamed record for each key, preserving the rest of the history.

    Rows with a null product_id are quarantined.
    """
    _ensure_compatible_snapshot(store, batches)
    store.rejected_counts.upsert(batches.filter(col("product_id").isNull()).distinct())
    store.snapshot.upsert(to_snapshot_rows(get_latest_per_key(batches), "streamed"))


def recover_counts(store: Store, batches: DataFrame) -> DataFrame:
    """Upsert the sum of all runs' final counts into the snapshot and return the recovered rows."""
    recovered = materialize(sum_counts_across_runs(batches))
    _ensure_compatible_snapshot(store, recovered)
    store.snapshot.upsert(to_snapshot_rows(recovered, "recovered"))
    return recovered.drop("window_end")


def backfill(
    store: Store,
    event_log: DataFrame,
    since: datetime | None = None,
    until: datetime | None = None,
) -> None:
    """Recompute every hour that has a view in the log, overwriting all stored rows for that hour.

    ``since`` and ``until`` bound the backfill and must fall on hour boundaries. Only the day
    partitions that contain recomputed hours are rewritten.
    """
    for bound in (since, until):
        if bound and (bound.minute or bound.second or bound.microsecond):
            raise ValueError(
                f"{bound} is not a full hour, and half an hour cannot be recounted."
            )
    counts = window_counts(
        extract_logged_views(filter_by_time_range(event_log, since, until))
    )
    recounted = materialize(
        counts.withColumn("product_id", col("product_id").cast("string"))
    )
    _ensure_compatible_snapshot(store, recounted)
    table = store.snapshot
    affected_hours = materialize(recounted.select("window_start").distinct())
    existing_df = table.read(table.compact(), table.days_of(affected_hours))
    unchanged_df = existing_df.join(affected_hours, "window_start", "left_anti")
    table.replace_days(
        unchanged_df.unionByName(
            to_snapshot_rows(recounted, "recounted"), allowMissingColumns=True
        )
    )


def check_against_topic(
    store: Store, records: DataFrame, until: datetime | None
) -> DataFrame:
    """Reconcile counts with records received before ``until``; store and return the differences.

    ``until`` must be the time the stream paused, or None if it has consumed all ``records``.
    """
    if until:
        records = records.filter(col("received_at") < time_literal(until))
    recounted = store.at_stored_grain(window_counts(extract_message_views(records)))
    version = store.differences.replace(reconcile_counts(store.counts(), recounted))
    return store.differences.read(version)


def repair_from_topic(
    store: Store, records: DataFrame, until: datetime | None
) -> DataFrame:
    """Run ``check_against_topic``, then upsert corrections for undercounted rows.

    Overcounts are reported but not changed, since old messages may have expired from the topic. A
    stream in add mode resumes from the repaired counts; other modes overwrite them from state.
    """
    differences = check_against_topic(store, records, until)
    undercounted = differences.filter(col("stored_views") < col("recounted_views"))
    if not undercounted.isEmpty():
        repaired = undercounted.withColumnRenamed("recounted_views", "view_count")
        store.snapshot.upsert(to_snapshot_rows(repaired, "recounted", col("grain")))
    return differences


def roll_up_old_hours(store: Store, hourly_retention_days: int = 2) -> None:
    """Roll up hourly rows older than the retention period to daily grain.

    The last ``hourly_retention_days`` calendar days, up to and including the latest stored date,
    stay hourly. Days that are already rolled up are skipped.
    """
    if hourly_retention_days < 1:
        raise ValueError("At least the newest day has to stay hourly.")
    previous_cutoff = store.folded_before() or date.min
    table = store.snapshot
    version = table.compact()
    days = table.days(version)
    if not days:
        return
    cutoff = date.fromordinal(max(max(days).toordinal() - hourly_retention_days + 1, 1))
    pending_days = [day for day in days if previous_cutoff <= day < cutoff]
    if pending_days:
        daily_df = to_snapshot_rows(
            roll_up_to_daily(table.read(version, pending_days)), "folded", grain="day"
        )
        table.replace_days(daily_df, folded_before=cutoff.isoformat())


def _ensure_compatible_snapshot(store: Store, hourly_df: DataFrame) -> None:
    """Create the snapshot if needed, and raise if any hourly row falls on a rolled-up day."""
    store.create_snapshot()
    # Daily rows have no hourly breakdown, so their individual hours cannot be overwritten.
    cutoff = store.folded_before()
    if cutoff and not hourly_df.filter(~store.is_hourly()).isEmpty():
        raise ValueError(
            f"Hours before {cutoff} are folded into days and cannot be written any more."
        )
