"""Engagement metrics: distinct viewers, carts, purchases and sessionization into visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    when,
    window,
)

from shelfpulse.functions.columns import safe_divide
from shelfpulse.functions.times import hour_start, seconds_between
from shelfpulse.operators.ranking import (
    TOP_N,
    ranking_order,
    rank_selected_products,
    top_n_per_group,
)
from shelfpulse.operators.views import (
    CART,
    PURCHASE,
    REMOVAL,
    VIEW,
    extract_product_events,
)
from shelfpulse.schemas import COUNT_KEY
from shelfpulse.scratch import materialize

VISIT_GAP_SECONDS = 1800


def top_products_by_viewers(views: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each hour's top ``n`` products by distinct viewers, with their rank by view count."""
    hourly_counts = materialize(
        views.groupBy(hour_start("event_time"), "product_id").agg(
            count_distinct("user_id").alias("viewers"), count("*").alias("view_count")
        )
    )
    top_products = materialize(
        top_n_per_group(hourly_counts, ["window_start"], ranking_order("viewers"), n)
    )
    view_ranks = rank_selected_products(
        top_products, hourly_counts, "window_start", "view_count"
    )
    return top_products.join(view_ranks, COUNT_KEY).select(
        "window_start",
        "rank",
        "product_id",
        "viewers",
        "view_count",
        col("place").alias("rank_by_views"),
    )


def aggregate_hourly_events(events: DataFrame) -> DataFrame:
    """Aggregate views, carts, removals, purchases and revenue per hour and product.

    A purchase with a null, negative or non-finite price is counted but adds no revenue.
    """
    event_types = {
        "views": VIEW,
        "carts": CART,
        "removals": REMOVAL,
        "purchases": PURCHASE,
    }
    event_type = col("event_type")
    price = col("price")
    # Spark orders NaN above infinity, so the upper bound excludes both.
    has_revenue = (event_type == PURCHASE) & (price > 0) & (price < float("inf"))
    return (
        extract_product_events(events, *event_types.values())
        .groupBy(hour_start("event_time"), "product_id")
        .agg(
            *(
                count_if(event_type == value).alias(name)
                for name, value in event_types.items()
            ),
            F.sum(when(has_revenue, price).otherwise(0.0)).alias("revenue"),
        )
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions at each stage of the view, cart, purchase funnel for each product.

    Each session is aggregated to a few timestamps, which avoids sorting its events.
    """
    key_cols = ["product_id", "user_session"]
    event_time = col("event_time")
    events = events.filter(col("user_session").isNotNull())

    def event_time_for(event_type: str) -> Column:
        return when(col("event_type") == event_type, event_time)

    session_bounds = (
        extract_product_events(events, VIEW, PURCHASE)
        .groupBy(key_cols)
        .agg(
            F.min(event_time_for(VIEW)).alias("first_view"),
            F.max(event_time_for(PURCHASE)).alias("last_buy"),
        )
        .filter(col("first_view").isNotNull())
    )
    carts = (
        extract_product_events(events, CART).select(*key_cols, event_time).distinct()
    )
    sessions = (
        session_bounds.join(carts, key_cols, "left")
        .groupBy(*key_cols, "last_buy")
        .agg(
            F.min(when(event_time >= col("first_view"), event_time)).alias("first_cart")
        )
    )
    return (
        sessions.groupBy("product_id")
        .agg(
            count("*").alias("viewed_sessions"),
            count("first_cart").alias("carted_sessions"),
            count_if(col("last_buy") >= col("first_cart")).alias("purchased_sessions"),
        )
        .withColumn("conversion", safe_divide("purchased_sessions", "viewed_sessions"))
    )


def user_activity(views: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Aggregate first view, last view and view count per user, product and time slot.

    Slots are tumbling windows as long as the inactivity gap, so a slot never spans two visits.
    Unlike session windows, they can be partially aggregated before the shuffle and merged in any
    order. Supports batch and streaming input.
    """
    return (
        views.filter(col("user_id").isNotNull())
        .groupBy(
            "user_id", window("event_time", f"{gap_seconds} seconds"), "product_id"
        )
        .agg(
            F.min("event_time").alias("first_view"),
            F.max("event_time").alias("last_view"),
            count("*").alias("views"),
        )
        .withColumn("slot", col("window.start"))
        .drop("window")
    )


def visits(activity: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sessionize ``user_activity`` slots into visits, split at gaps longer than ``gap_seconds``.

    The window sorts only one row per user and slot, so high-volume crawlers do not skew it.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap = seconds_between(lag("closes").over(user_window), col("opens"))
    slots = (
        activity.groupBy("user_id", "slot")
        .agg(F.min("first_view").alias("opens"), F.max("last_view").alias("closes"))
        .withColumn("start", when(gap.isNull() | (gap > gap_seconds), col("opens")))
        .select(
            "user_id", "slot", F.max("start").over(user_window).alias("visit_start")
        )
    )
    return (
        activity.join(slots, ["user_id", "slot"])
        .groupBy("user_id", "visit_start")
        .agg(
            F.max("last_view").alias("last_view"),
            F.sum("views").alias("views"),
            count_distinct("product_id").alias("products"),
        )
    )
