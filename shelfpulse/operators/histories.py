"""Time-ordered analyses of the event log: purchase attribution, price history and cohort retention.

A hot product or a crawler has too many events for one task, so raw events are never windowed by
product or user. They are sorted globally into balanced partitions (see ``operators.ordered``).
Plain windows are used only for time-bounded groups, such as a product's per-second rows in a day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    last,
    lead,
    struct,
    when,
)

from shelfpulse.functions.columns import coalesce_zero, safe_divide
from shelfpulse.functions.times import from_epoch_hours, to_epoch_hours, seconds_between
from shelfpulse.operators.groups import with_group_totals
from shelfpulse.operators.ordered import with_previous_row, with_running_aggregates
from shelfpulse.operators.views import (
    PURCHASE,
    VIEW,
    extract_logged_views,
    extract_product_events,
    with_view_date,
)
from shelfpulse.partitions import partitions_for
from shelfpulse.scratch import materialize


def attribute_purchases(events: DataFrame) -> DataFrame:
    """Aggregate purchases, revenue and mean_wait_seconds by product and attributed view hour.

    Uses last-touch attribution: the buyer's latest view of the product at or before the purchase.
    If there is no such view, window_start and mean_wait_seconds are null. A null, negative or
    non-finite price adds no revenue.
    """
    join_key = ["user_id", "product_id"]
    event_key = [*join_key, "event_time"]
    revenue = when(_is_valid_price(), col("price")).otherwise(0.0)
    purchases = materialize(
        extract_product_events(events, PURCHASE)
        .groupBy(event_key)
        .agg(count("*").alias("purchases"), F.sum(revenue).alias("revenue"))
    )
    views = (
        extract_logged_views(events)
        .select(event_key)
        .distinct()
        .join(purchases, join_key, "left_semi")
    )
    is_purchase = col("purchases").isNotNull()
    events_with_last_view = with_running_aggregates(
        purchases.unionByName(materialize(views), allowMissingColumns=True),
        [*event_key, is_purchase],
        maxima={"seen": when(~is_purchase, struct(*event_key))},
    )
    is_same_key = expr("seen.user_id = user_id AND seen.product_id = product_id")
    view_time = when(is_same_key, col("seen.event_time"))
    total_wait_seconds = seconds_between(view_time, col("event_time")).cast(
        "double"
    ) * col("purchases")
    return (
        events_with_last_view.filter(is_purchase)
        .groupBy(
            from_epoch_hours(to_epoch_hours(view_time)).alias("window_start"),
            "product_id",
        )
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").alias("revenue"),
            safe_divide(F.sum(total_wait_seconds), F.sum("purchases")).alias(
                "mean_wait_seconds"
            ),
        )
    )


def build_price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's price and category, with views per version.

    Any event with a category and a valid price counts as an observation. Timestamp ties are broken
    by highest price, then category. Versions are numbered from 1 and valid until the next begins.
    """
    event_key = ["product_id", "event_time"]
    offer = col("offer")
    has_valid_offer = _is_valid_price() & col("category_id").isNotNull()
    per_second_stats = (
        extract_product_events(events)
        .groupBy(event_key)
        .agg(
            F.max(when(has_valid_offer, struct("price", "category_id"))).alias("offer"),
            count_if(col("event_type") == VIEW).alias("views"),
        )
    )
    # count() is cheap on Parquet because it does not read any columns.
    with partitions_for(events.sparkSession, events.count()):
        change_points = materialize(_get_daily_change_points(per_second_stats))
    is_unchanged = expr(
        "previous.product_id <=> product_id AND previous.offer <=> offer"
    )
    with partitions_for(events.sparkSession, change_points.count()):
        observations = with_previous_row(
            change_points.filter(offer.isNotNull()), [*event_key, "offer"]
        )
        # From here on, offer is non-null only on rows that start a version.
        changes = observations.withColumn("offer", when(~is_unchanged, offer)).drop(
            "previous"
        )
        versioned_rows = with_running_aggregates(
            changes.unionByName(change_points.filter(offer.isNull())),
            event_key,
            sums={"version": offer.isNotNull().cast("long")},
            maxima={"priced": when(offer.isNotNull(), col("product_id"))},
        )
        versions = materialize(
            versioned_rows.filter(col("priced") == col("product_id"))
            .groupBy("product_id", "version")
            .agg(
                F.min("event_time").alias("valid_from"),
                F.max(offer).alias("offer"),
                F.sum("views").alias("views"),
            )
        )
    end_times = versions.selectExpr(
        "product_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return (
        with_group_totals(
            versions, "product_id", "version", minima={"first": "version"}
        )
        .join(end_times, ["product_id", "version"], "left")
        .select(
            "product_id",
            (col("version") - col("first") + 1).alias("version_no"),
            "valid_from",
            "valid_to",
            "offer.*",
            "views",
        )
    )


def compute_cohort_retention(views: DataFrame) -> DataFrame:
    """Compute daily active users and retention for cohorts defined by first view date."""
    # This leaves at most one row per user and day, so the per-user window stays small.
    daily_user_views = (
        with_view_date(views.filter(col("user_id").isNotNull()))
        .groupBy("user_id", "view_date")
        .agg(count("*").alias("views"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        daily_user_views.withColumn(
            "cohort_date", F.min("view_date").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", "view_date")
        .agg(count("*").alias("active_users"), F.sum("views").alias("views"))
        .select(
            "cohort_date",
            "view_date",
            datediff("view_date", "cohort_date").cast("long").alias("days_later"),
            cohort_size.alias("cohort_users"),
            "active_users",
            "views",
            safe_divide("active_users", cohort_size).alias("retention"),
        )
    )


def _get_daily_change_points(per_second_stats: DataFrame) -> DataFrame:
    """Keep each product's first row per day and its offer changes, summing views up to the next.

    All other rows have a repeated or null offer, so they cannot start a version. Each window
    partition has at most 86,400 rows (one per second), even for a hot product.
    """
    day_window = Window.partitionBy("product_id", "view_date").orderBy("event_time")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "offer_before": last("offer", ignorenulls=True).over(preceding_window),
        "views_before": F.sum("views").over(preceding_window),
        "day_views": F.sum("views").over(full_day_window),
    }
    is_first_of_day = col("views_before").isNull()
    is_new_offer = expr("offer IS NOT NULL AND NOT offer <=> offer_before")
    views = coalesce(
        lead("views_before").over(day_window), "day_views"
    ) - coalesce_zero("views_before")
    return (
        with_view_date(per_second_stats)
        .withColumns(window_cols)
        .filter(is_first_of_day | is_new_offer)
        .select("product_id", "event_time", "offer", views.alias("views"))
    )


def _is_valid_price() -> Column:
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return (col("price") >= 0) & (col("price") < float("inf"))
