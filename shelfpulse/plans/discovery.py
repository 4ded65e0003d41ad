"""Discovery queries over product views: sketch-based estimates, product graphs and ML models."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.reach import DailyReach
from shelfpulse.models import forecast, rhythms, suggestions
from shelfpulse.operators import browsing, sketches
from shelfpulse.operators.messages import extract_message_views
from shelfpulse.plans import inputs
from shelfpulse.scratch import scratch_path

HELD_OUT_HOURS = 72


def approx_daily_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct products and viewers per day and trailing week from daily sketches."""
    reach = DailyReach(spark, scratch_path(spark, "daily-sketches"))
    reach.add(inputs.event_log(spark, tables))
    return reach.estimates()


def approx_heavy_hitters(spark: SparkSession, tables: str) -> DataFrame:
    """Find products with at least 1% of a day's views, without counting every product."""
    return sketches.find_heavy_hitters(inputs.views(spark, tables))


def approx_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate view arrival delay quantiles to check whether a 10-minute watermark is enough."""
    return sketches.compute_delay_quantiles(
        extract_message_views(inputs.records(spark, tables))
    )


def co_viewed_products(spark: SparkSession, tables: str) -> DataFrame:
    """Return the eight products most often viewed in the same session as each product.

    A pair must share at least two sessions. overlap is the Jaccard similarity of their sessions.
    """
    return browsing.top_partners(inputs.views(spark, tables))


def co_view_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the co-view graph and the total views of each.

    Two products have an edge if they share at least three sessions and have a Jaccard similarity
    of at least 0.1. Each component is identified by its smallest product id.
    """
    return browsing.product_families(inputs.views(spark, tables))


def browse_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute product PageRank over the transitions between consecutive views.

    Runs ten iterations with a damping factor of 0.85. The scores sum to 1.
    """
    return browsing.compute_product_pagerank(inputs.views(spark, tables))


def forecast_next_hour_views(spark: SparkSession, tables: str) -> DataFrame:
    """Return predicted and actual hourly views per product for the last day of the event log.

    The model is trained on earlier days only, so the backtest reflects live performance.
    """
    return forecast.backtest(inputs.views(spark, tables))


def forecast_running_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each product's views for the current, incomplete hour."""
    return forecast.forecast_current_hour(inputs.views(spark, tables))


def daily_rhythm_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster products by their time-of-day view profile to help schedule promotions.

    Only products with at least 20 views are included. distance is measured to the cluster centroid.
    """
    return rhythms.cluster_daily_profiles(inputs.views(spark, tables))


def recommend_products(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend eight products per user, excluding the overall top eight.

    The last three days of views are held out from training for evaluation.
    """
    training_views = suggestions.select_training_views(
        inputs.views(spark, tables), HELD_OUT_HOURS
    )
    return suggestions.suggest(training_views)
