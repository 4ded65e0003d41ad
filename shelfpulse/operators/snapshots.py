"""Reconcile and transform stored counts and the full snapshots that a stream writes to its sink.

``batches`` follows ``schemas.SINK_BATCH``. Delivery is at-least-once, so a batch may contain
duplicate rows. Tables with one row per batch or per hour grow with time and not with traffic
volume; only those are broadcast or used in an unpartitioned window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    last,
    lead,
    lit,
    stack,
    struct,
    when,
)

from shelfpulse.functions.columns import coalesce_zero
from shelfpulse.functions.times import HOURS_PER_DAY, day_start, add_hours
from shelfpulse.operators.scope import filter_hourly_counts
from shelfpulse.operators.series import get_window_axis
from shelfpulse.operators.views import (
    filter_by_time_range,
    extract_logged_views,
    window_counts,
)
from shelfpulse.schemas import BATCH_KEY, COUNT_KEY
from shelfpulse.scratch import materialize


def drop_null_products(df: DataFrame) -> DataFrame:
    """Drop rows with a null product_id, which the snapshot key does not allow."""
    return df.filter(col("product_id").isNotNull())


def get_latest_per_key(batches: DataFrame) -> DataFrame:
    """Return the row for each window and product from the latest batch that contains it."""
    latest_record = F.max(struct(*BATCH_KEY, "window_end", "view_count"))
    return (
        drop_null_products(batches)
        .groupBy(COUNT_KEY)
        .agg(latest_record.alias("last"))
        .select(*COUNT_KEY, "last.*")
    )


def build_strict_write_log(batches: DataFrame) -> DataFrame:
    """Return each batch's write status and visible snapshot for a store rejecting null products."""
    per_batch = (
        batches.select(*BATCH_KEY, *COUNT_KEY, "view_count")
        .distinct()
        .groupBy(BATCH_KEY)
        .agg(
            F.count("*").alias("batch_rows"),
            F.sum("view_count").alias("views"),
            bool_and(col("product_id").isNotNull()).alias("written"),
        )
    )
    written_batch = when(col("written"), struct(*BATCH_KEY, "batch_rows", "views"))
    visible_batch = last(written_batch, ignorenulls=True).over(
        Window.orderBy(BATCH_KEY)
    )
    return per_batch.withColumn("visible", visible_batch).select(
        *BATCH_KEY,
        "batch_rows",
        when(col("written"), "written").otherwise("refused").alias("status"),
        col("visible.run_id").alias("visible_run_id"),
        col("visible.batch_id").alias("visible_batch_id"),
        coalesce_zero("visible.batch_rows").alias("visible_rows"),
        coalesce_zero("visible.views").alias("visible_views"),
    )


def build_change_feed(batches: DataFrame) -> DataFrame:
    """Return the keys that each batch added, changed or removed relative to the previous batch."""
    current_batch = struct(*BATCH_KEY)
    next_batches = materialize(
        batches.select(BATCH_KEY)
        .distinct()
        .withColumn("next", lead(current_batch).over(Window.orderBy(BATCH_KEY)))
    )
    count = col("view_count")
    null_long = lit(None).cast("long")
    old, new = col("old_count"), col("new_count")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    # Emit each row twice: as new_count for its own batch and as old_count for the next. A single
    # aggregation then pairs the two and deduplicates replayed rows.
    stacked = stack(
        lit(2), current_batch, null_long, count, col("next"), count, null_long
    )
    return (
        drop_null_products(batches)
        .join(broadcast(next_batches), BATCH_KEY)
        .select(*COUNT_KEY, stacked.alias("batch", "old_count", "new_count"))
        .filter(col("batch").isNotNull())
        .groupBy("batch.run_id", "batch.batch_id", *COUNT_KEY)
        .agg(F.max(old).alias("old_count"), F.max(new).alias("new_count"))
        .filter(~old.eqNullSafe(new))
        .select(*BATCH_KEY, *COUNT_KEY, change_type.alias("change_type"), old, new)
    )


def sum_counts_across_runs(batches: DataFrame) -> DataFrame:
    """Sum the final batch of every run and report how many views are missing from the last run.

    A run that starts without a checkpoint counts from zero, so no view is counted in two runs.
    """
    final_batches = materialize(
        batches.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    )
    is_last_run = col("run_id") == final_batches.agg(F.max("run_id")).scalar()
    return (
        drop_null_products(batches)
        .join(final_batches, BATCH_KEY, "left_semi")
        .distinct()
        .withColumn("surviving", when(is_last_run, col("view_count")).otherwise(0))
        .groupBy(COUNT_KEY)
        .agg(
            F.max("window_end").alias("window_end"),
            F.sum("view_count").alias("view_count"),
            F.count("*").alias("runs"),
            F.sum("surviving").alias("surviving_views"),
        )
        .withColumn("lost_views", col("view_count") - col("surviving_views"))
    )


def reconcile(stored: DataFrame, event_log: DataFrame) -> DataFrame:
    """Compare stored views with a recount of the log, per product, for hours present in both."""
    stored = filter_hourly_counts(stored)
    stored_hours = materialize(get_window_axis(stored))
    first_hour, last_hour = stored_hours.agg(
        F.min("window_start"), F.max("window_start")
    ).first()
    events_in_range = filter_by_time_range(
        event_log, first_hour, last_hour and last_hour + timedelta(hours=1)
    )
    recounted = materialize(window_counts(extract_logged_views(events_in_range)))
    common_hours = stored_hours.join(
        get_window_axis(recounted), "window_start", "left_semi"
    )

    def prepare_join_side(counts: DataFrame, count_alias: str) -> DataFrame:
        return counts.join(broadcast(common_hours), "window_start", "left_semi").select(
            "window_start",
            col("product_id").cast("string"),
            col("view_count").alias(count_alias),
        )

    stored_views = col("stored_views")
    log_views = col("log_views")
    status = (
        when(log_views.isNull(), "only_stored")
        .when(stored_views.isNull(), "only_log")
        .when(stored_views == log_views, "equal")
        .otherwise("different")
    )
    return (
        prepare_join_side(stored, "stored_views")
        .join(prepare_join_side(recounted, "log_views"), COUNT_KEY, "full")
        .withColumns(
            {
                "difference": coalesce_zero(stored_views) - coalesce_zero(log_views),
                "status": status,
            }
        )
    )


def reconcile_counts(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """Return rows where stored_views and recounted_views differ, treating missing counts as 0."""
    join_keys = ["window_start", "window_end", "grain", "product_id"]
    sources = {"stored_views": stored, "recounted_views": recounted}
    left, right = (
        df.select(*join_keys, col("view_count").alias(name))
        for name, df in sources.items()
    )
    joined = left.join(right, join_keys, "full").fillna(0, list(sources))
    return joined.filter(col("stored_views") != col("recounted_views"))


def roll_up_to_daily(counts: DataFrame) -> DataFrame:
    """Sum the counts into one midnight-to-midnight window per date and product."""
    start = col("window_start")
    return (
        counts.groupBy(day_start(start).alias("window_start"), "product_id")
        .agg(F.sum("view_count").alias("view_count"))
        .withColumn("window_end", add_hours(start, HOURS_PER_DAY))
    )
