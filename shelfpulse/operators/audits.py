"""Data quality audits for the hourly counts: duplicates, invalid rows, late data and crawlers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, regexp_replace, trim, when

from shelfpulse.functions.columns import (
    leader,
    evaluate_once,
    coalesce_zero,
    safe_divide,
    struct_of,
    sum_if,
)
from shelfpulse.functions.times import (
    SECONDS_PER_HOUR,
    hour_start,
    parse_event_time,
    seconds_between,
)
from shelfpulse.operators.ordered import with_running_aggregates
from shelfpulse.operators.views import VIEW

LATENESS_SECONDS = 600
HEAVY_VIEWER_MIN_VIEWS = 20


def find_counts_with_duplicates(views: DataFrame) -> DataFrame:
    """Return the hourly product counts that include duplicates (rows equal in every column)."""
    return (
        views.groupBy(views.columns)
        .agg(count("*").alias("copies"))
        .groupBy(hour_start("event_time"), "product_id")
        .agg(
            F.sum("copies").alias("view_count"),
            count("*").alias("distinct_views"),
            (F.sum("copies") - count("*")).alias("extra_views"),
            F.max("copies").alias("max_copies"),
        )
        .filter(col("extra_views") > 0)
    )


def compute_arrival_lag(views: DataFrame) -> DataFrame:
    """Count views by received_at and event_time, and measure how late they arrived.

    ``front`` is the maximum event_time seen so far, in arrival order. ``lag`` is the seconds from
    event_time to ``front``. ``overdue`` is the seconds from the end of the views' hourly window to
    ``front``, and is negative while that window is open.
    """
    arrivals = views.groupBy("received_at", "event_time").agg(count("*").alias("views"))
    # With this ordering, the running maximum includes views with the same received_at only if they
    # are no newer than the current row, so simultaneous arrivals cannot make it late.
    running_max = with_running_aggregates(
        arrivals, ["received_at", "event_time"], maxima={"front": "event_time"}
    )
    max_event_time = col("front")
    return running_max.select("*", hour_start("event_time")).withColumns(
        {
            "lag": seconds_between(col("event_time"), max_event_time),
            "overdue": seconds_between(col("window_start"), max_event_time)
            - SECONDS_PER_HOUR,
        }
    )


def lateness_per_hour(
    views: DataFrame, limit_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Count total, late and potentially dropped views per event-time hour for a watermark delay."""
    return (
        compute_arrival_lag(views)
        .groupBy("window_start")
        .agg(
            F.sum("views").alias("views"),
            sum_if(f"lag > {limit_seconds}", "views").alias("late_views"),
            sum_if(f"overdue >= {limit_seconds}", "views").alias("after_close"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def estimate_late_drops(views: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the number and share of views that each watermark delay (in seconds) could drop."""
    drop_counts = {
        str(limit): coalesce_zero(sum_if(f"overdue >= {limit}", "views"))
        for limit in limits
    }
    return (
        compute_arrival_lag(views)
        .agg(
            coalesce_zero(F.sum("views")).alias("views"),
            struct_of(drop_counts).alias("losses"),
        )
        .select("views", "losses.*")
        .unpivot("views", None, "limit_seconds", "lost_views")
        .select(col("limit_seconds").cast("long"), "views", "lost_views")
        .withColumn("lost_share", safe_divide("lost_views", "views"))
    )


def summarize_invalid_views(events: DataFrame) -> DataFrame:
    """Count rejected view events by reason and by the format of the invalid value.

    A timestamp's format is its text with digits masked as 9, which usually identifies the faulty
    exporter.
    """
    event_type = col("event_type")
    event_time = col("event_time")
    reason = (
        when(event_type != VIEW, "misspelt_type")
        .when(col("product_id").isNull(), "no_product")
        .when(parse_event_time("event_time").isNull(), "bad_time")
    )
    value = when(event_type != VIEW, event_type).when(
        col("product_id").isNotNull(), event_time
    )
    return (
        events.filter(lower(trim(event_type)) == VIEW)
        .select(evaluate_once(reason).alias("reason"), value.alias("value"))
        .dropna(subset="reason")
        .groupBy("reason", regexp_replace("value", r"\d", "9").alias("form"))
        .agg(count("*").alias("lost_views"), F.min("value").alias("example"))
    )


def find_heavy_viewers(
    views: DataFrame, min_views: int = HEAVY_VIEWER_MIN_VIEWS
) -> DataFrame:
    """Find users reaching ``min_views`` in an hour, and their share of their top product's views."""
    heavy_viewers = (
        views.filter(col("user_id").isNotNull())
        .groupBy(hour_start("event_time"), "user_id", "product_id")
        .agg(count("*").alias("own_views"))
        .groupBy("window_start", "user_id")
        .agg(
            F.sum("own_views").alias("views"),
            count("*").alias("products"),
            leader(col("product_id"), "own_views", "product_id").alias("product_id"),
            F.max("own_views").alias("top_product_views"),
        )
        .filter(col("views") >= min_views)
    )
    product_totals = views.groupBy(hour_start("event_time"), "product_id").count()
    return heavy_viewers.join(product_totals, ["window_start", "product_id"]).select(
        "window_start",
        "user_id",
        "views",
        "products",
        col("product_id").alias("top_product_id"),
        "top_product_views",
        safe_divide("top_product_views", "count").alias("share_of_product"),
    )
