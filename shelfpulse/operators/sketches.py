"""Approximate daily metrics from mergeable sketches whose size is bounded regardless of traffic."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from shelfpulse.functions.times import milliseconds_between
from shelfpulse.operators.audits import LATENESS_SECONDS
from shelfpulse.operators.views import with_view_date

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that many distinct values and has
# about 0.8% error beyond that. Input order and duplicates do not affect the estimate.
_LG_SKETCH_ENTRIES = 14

# The error of a frequent-items sketch with k counters is less than 3 / k of the total count.
_COUNTERS_PER_HITTER = 40

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

DAYS_PER_WEEK = 7


def daily_sketches(views: DataFrame) -> DataFrame:
    """Compute the view count and theta sketches of products and viewers for each view_date."""
    return (
        with_view_date(views)
        .groupBy("view_date")
        .agg(
            count("*").alias("views"),
            theta_sketch_agg("product_id", _LG_SKETCH_ENTRIES).alias("product_sketch"),
            theta_sketch_agg("user_id", _LG_SKETCH_ENTRIES).alias("viewer_sketch"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct products and viewers from ``daily_sketches``."""
    sketch_cols = {"products": "product_sketch", "viewers": "viewer_sketch"}
    window_end_dates = array(
        *(date_add("view_date", offset) for offset in range(DAYS_PER_WEEK))
    )
    weekly = (
        sketches.withColumn("view_date", explode(window_end_dates))
        .groupBy("view_date")
        .agg(
            *(
                theta_sketch_estimate(
                    theta_union_agg(sketch, _LG_SKETCH_ENTRIES)
                ).alias(f"{name}_7d")
                for name, sketch in sketch_cols.items()
            )
        )
    )
    daily = [
        theta_sketch_estimate(sketch).alias(name)
        for name, sketch in sketch_cols.items()
    ]
    return sketches.select("view_date", "views", *daily).join(weekly, "view_date")


def find_heavy_hitters(views: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the products with at least ``min_share`` of each day's views.

    The estimation error is within a tenth of ``min_share`` of the day's views. The reporting
    threshold is 75% of ``min_share``, so no true heavy hitter is missed, but products slightly
    below ``min_share`` may be included.
    """
    share_threshold = 0.75 * min_share
    top_products = call_function(
        "approx_top_k",
        col("product_id"),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(_COUNTERS_PER_HITTER / min_share)),
    )
    return (
        with_view_date(views)
        .groupBy("view_date")
        .agg(top_products.alias("leaders"), count("*").alias("day_views"))
        .select("view_date", inline("leaders"), "day_views")
        .toDF("view_date", "product_id", "estimated_views", "day_views")
        .filter(col("estimated_views") >= col("day_views") * share_threshold)
    )


def compute_delay_quantiles(
    views: DataFrame, limit_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute the view count, late view count and approximate delay quantiles per arrival date."""
    delay = milliseconds_between(col("event_time"), col("received_at"))
    quantiles = percentile_approx(
        "delay_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        views.withColumn("delay_ms", delay)
        .groupBy(col("received_at").cast("date").alias("received_date"))
        .agg(
            count("*").alias("views"),
            count_if(col("delay_ms") > limit_seconds * 1000).alias("over_limit"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
