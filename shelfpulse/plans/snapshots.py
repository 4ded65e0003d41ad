"""Store maintenance: overwrite, upsert, repair and audit the snapshot and the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.functions.times import parse_time_prefix, format_time
from shelfpulse.jobs import maintenance
from shelfpulse.operators import snapshots
from shelfpulse.operators.stored_values import find_invalid_values
from shelfpulse.plans import inputs
from shelfpulse.schemas import BATCH_KEY, COUNT_COLUMNS
from shelfpulse.sources.warehouse import read_table


def snapshot_replace(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite the snapshot with each complete-mode batch in order and return the latest version.

    Rows are deduplicated, and rows with a null product_id are dropped.
    """
    store = inputs.create_empty_store(spark)
    maintenance.replace_with_batches(store, inputs.batches(spark, tables))
    updated_at = parse_time_prefix("updated_at").alias("updated_at")
    return store.snapshot.read().select(*COUNT_COLUMNS, *BATCH_KEY, updated_at)


def snapshot_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert streaming batches into the stored history, recording the last batch to write each key.

    The last write wins, even with a smaller count. Untouched rows have a null run_id and batch_id.
    """
    store = inputs.create_store_with_history(spark, tables)
    maintenance.upsert_batches(store, inputs.batches(spark, tables))
    formatted_bounds = {
        name: format_time(col(name)) for name in ("window_start", "window_end")
    }
    return (
        store.snapshot.read()
        .withColumns(formatted_bounds)
        .select(*COUNT_COLUMNS, *BATCH_KEY)
    )


def catalog_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert pending product name updates into the catalog; the last write wins.

    action indicates whether a product was 'inserted', 'replaced' or 'kept'.
    """
    store = inputs.create_empty_store(spark)
    store.catalog.replace(inputs.catalog(spark, tables))
    maintenance.update_catalog(store, read_table(spark, tables, "catalog_updates"))
    return store.catalog.read()


def snapshot_rollback_log(spark: SparkSession, tables: str) -> DataFrame:
    """Report which batches a NOT NULL key rejects and which snapshot is visible after each batch.

    A single null product_id rejects the whole batch, and the last committed batch stays visible.
    """
    return snapshots.build_strict_write_log(inputs.batches(spark, tables))


def snapshot_version_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Diff consecutive snapshots into a change feed of added, changed and removed rows."""
    return snapshots.build_change_feed(inputs.batches(spark, tables))


def restart_count_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Recover counts that were overwritten when a stream restarted with empty state.

    Sums the final batch of every run. surviving_views is the count from the last run alone.
    """
    return maintenance.recover_counts(
        inputs.create_empty_store(spark), inputs.batches(spark, tables)
    )


def snapshot_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the snapshot with hours recomputed from the event log, leaving the rest unchanged.

    All stored rows for a recomputed hour are replaced. origin is 'recounted' or 'stored'.
    """
    store = inputs.create_store_with_history(spark, tables)
    maintenance.backfill(store, inputs.event_log(spark, tables))
    return store.snapshot.read().select(*COUNT_COLUMNS, "origin")


def snapshot_reconcile(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Reconcile the stored counts with counts recomputed from the event log.

    Only hours present in both sources are compared. difference is stored minus logged views.
    ``store`` is the path to the store, if it is not located with the event log in ``tables``.
    """
    stored_counts = inputs.counts(spark, store or tables)
    return snapshots.reconcile(stored_counts, inputs.event_log(spark, tables))


def snapshot_value_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find stored rows that would be dropped or silently coerced on load.

    The first three columns hold the raw strings; loaded_count is the count a report would use.
    """
    return find_invalid_values(read_table(spark, tables, "view_snapshot"))


def snapshot_retention_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up all but the last two days into daily rows to limit the snapshot size.

    Per-product totals are preserved. grain is 'hour' or 'day'.
    """
    store = inputs.create_store_with_history(spark, tables)
    maintenance.roll_up_old_hours(store)
    return store.snapshot.read().select(*COUNT_COLUMNS, "grain")
