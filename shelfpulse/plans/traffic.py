"""Traffic analytics: view counts, data quality audits, trends and breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.price_history import store_price_history
from shelfpulse.operators import (
    audits,
    breakdowns,
    engagement,
    histories,
    movement,
    series,
)
from shelfpulse.operators.catalog import classify_catalog_coverage
from shelfpulse.operators.messages import extract_message_views
from shelfpulse.operators.ranking import top
from shelfpulse.operators.reports import global_ranking_order
from shelfpulse.operators.views import window_counts
from shelfpulse.plans import inputs
from shelfpulse.scratch import scratch_path

SHOP_ZONE = "America/New_York"

# Watermark delays in seconds: 0, 1 minute, 10 minutes, 1 hour, 6 hours, 1 day and 3 days.
LIMITS_TO_COMPARE = (0, 60, 600, 3600, 21_600, 86_400, 259_200)


def hourly_view_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count views per product and hourly window over the full event log."""
    return window_counts(inputs.views(spark, tables))


def busiest_product_hours(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` hourly counts in the full event log, ranked across all windows."""
    return top(hourly_view_counts(spark, tables), global_ranking_order(), n)


def lost_view_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize invalid view events excluded from the counts, grouped by rejection reason."""
    return audits.summarize_invalid_views(inputs.event_log(spark, tables))


def repeated_event_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report which hourly counts are inflated by duplicate log rows, and by how much.

    Rows are duplicates if all nine columns match. max_copies is the largest duplicate group's size.
    """
    return audits.find_counts_with_duplicates(inputs.views(spark, tables))


def late_view_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count late views per hour, and how many a ten-minute watermark could drop.

    A view's lag is measured against the maximum event time seen before it arrived. after_close
    counts views whose window was already closed by the watermark at that point.
    """
    return audits.lateness_per_hour(
        extract_message_views(inputs.records(spark, tables))
    )


def lateness_limit_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate dropped views for watermark delays from zero to three days, to help choose one."""
    return audits.estimate_late_drops(
        extract_message_views(inputs.records(spark, tables)), LIMITS_TO_COMPARE
    )


def heavy_viewer_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find likely crawlers and frequent reloaders, with their share of a product's hourly views.

    Each row is a user with at least 20 views in an hourly window, and their most viewed product.
    """
    return audits.find_heavy_viewers(inputs.views(spark, tables))


def local_time_windows(
    spark: SparkSession, tables: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Report hourly traffic in local time, keeping both occurrences of an hour repeated by DST."""
    return breakdowns.traffic_by_local_hour(inputs.views(spark, tables), zone)


def rising_falling_products(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each product's hour-over-hour change in views from the stored counts.

    A product missing from one of the two hours is treated as having 0 views in that hour.
    """
    return series.compute_hourly_changes(
        inputs.counts(spark, tables), inputs.names(spark, tables)
    )


def daily_rank_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily top eight products with their day-over-day rank changes.

    previous_rank is the prior day's rank among all products, or null if the product had no views.
    """
    return movement.compute_rank_changes(inputs.views(spark, tables))


def hot_spots(spark: SparkSession, tables: str) -> DataFrame:
    """Detect hours in which a product's views spike relative to the previous 24 hours.

    A spike needs at least five views and a lift (count / prior hourly mean) of at least four.
    """
    return movement.detect_bursts(inputs.views(spark, tables))


def trailing_day_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Return the eight most viewed products over the trailing 24 hours, as of each hour."""
    return movement.get_rolling_top_products(inputs.views(spark, tables))


def product_momentum(spark: SparkSession, tables: str) -> DataFrame:
    """Compute recency-weighted views and daily slope to distinguish current from past popularity.

    Weights decay exponentially with a one-day half-life, relative to the latest view overall.
    """
    return movement.compute_momentum(inputs.views(spark, tables))


def leaderboard_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find each product's streaks of consecutive hours in the hourly top eight."""
    return movement.find_top_n_streaks(inputs.views(spark, tables))


def catalog_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Classify catalog coverage, flagging viewed products with no name and entries with no views."""
    return classify_catalog_coverage(
        inputs.views(spark, tables), inputs.catalog(spark, tables)
    )


def category_leaders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three most viewed products per category and day, with names and view shares."""
    catalog = inputs.catalog(spark, tables)
    return breakdowns.top_products_per_category(inputs.views(spark, tables), catalog)


def category_tree_views(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up views through the dot-separated category hierarchy, from the leaves to the root.

    A view of 'a.b' counts toward 'a.b', 'a' and the root, whose path is empty.
    """
    return breakdowns.category_rollup(inputs.views(spark, tables))


def brand_daily_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each brand's share of daily views.

    Brands are trimmed and lowercased. Views without a brand are grouped under null.
    """
    return breakdowns.brand_shares(inputs.views(spark, tables))


def unique_viewer_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Return the hourly top eight products by distinct viewers, so reloads do not affect rank."""
    return engagement.top_products_by_viewers(inputs.views(spark, tables))


def hourly_event_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate views, cart additions, removals, purchases and revenue per hour and product."""
    return engagement.aggregate_hourly_events(inputs.event_log(spark, tables))


def product_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count sessions per product at each funnel step: view, cart and purchase.

    Steps must occur in that order; equal timestamps count as in order.
    """
    return engagement.session_funnel(inputs.event_log(spark, tables))


def purchase_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Attribute purchases and revenue to the hour of the buyer's last view of the product.

    The lookback is unbounded. A product's unattributed purchases form one row with a null
    window_start.
    """
    return histories.attribute_purchases(inputs.event_log(spark, tables))


def product_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build an SCD Type 2 history of product prices and categories, with views per version."""
    return store_price_history(
        inputs.event_log(spark, tables), scratch_path(spark, "prices")
    )


def viewer_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily retention for viewer cohorts defined by first view date."""
    return histories.compute_cohort_retention(inputs.views(spark, tables))
