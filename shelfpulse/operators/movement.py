"""Product view trends: rank changes, bursts, rolling top N, momentum and streaks.

Every operator first aggregates views per product and hour or day. That leaves at most one row per
product and hour, so per-product windows stay small even for hot products.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    unix_date,
)

from shelfpulse.functions.columns import coalesce_zero, safe_divide
from shelfpulse.functions.times import (
    HOURS_PER_DAY,
    SECONDS_PER_DAY,
    from_epoch_hours,
    to_epoch_hours,
    seconds_between,
)
from shelfpulse.operators.ranking import (
    TOP_N,
    ranking_order,
    rank_selected_products,
    top_n_per_group,
)
from shelfpulse.operators.views import with_view_date
from shelfpulse.scratch import materialize


def count_views_by_epoch_hour(views: DataFrame) -> DataFrame:
    """Count views per epoch hour and product_id, omitting combinations with no views."""
    hour = to_epoch_hours(col("event_time")).alias("hour")
    return views.groupBy(hour, "product_id").agg(count("*").alias("views"))


def compute_rank_changes(views: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each day's top ``n`` products with their previous-day rank, even if beyond ``n``."""
    daily_counts = materialize(
        with_view_date(views)
        .groupBy("view_date", "product_id")
        .agg(count("*").alias("views"))
    )
    join_key = ["view_date", "product_id"]
    top_products = materialize(
        top_n_per_group(daily_counts, ["view_date"], ranking_order("views"), n)
    )
    previous_counts = daily_counts.withColumn("view_date", date_add("view_date", 1))
    matched_counts = previous_counts.join(top_products, join_key, "left_semi")
    previous_ranks = rank_selected_products(
        matched_counts, previous_counts, "view_date", "views"
    )
    previous_rank = col("place")
    return top_products.join(previous_ranks, join_key, "left").select(
        "view_date",
        "rank",
        "product_id",
        "views",
        previous_rank.alias("previous_rank"),
        (previous_rank - col("rank")).alias("places_gained"),
        (previous_rank.isNull() | (previous_rank > n)).alias("new_entry"),
    )


def detect_bursts(views: DataFrame, min_views: int = 5, min_lift: int = 4) -> DataFrame:
    """Find hours in which a product's views reach ``min_lift`` times its prior 24-hour mean.

    The first 24 hours of the log are excluded because their lookback window is incomplete.
    """
    hourly_counts = materialize(count_views_by_epoch_hour(views))
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy("hour")
        .rangeBetween(-HOURS_PER_DAY, -1)
    )
    projected_daily_views = col("views") * HOURS_PER_DAY
    prior_views = col("prior_views")
    return (
        hourly_counts.withColumn(
            "prior_views", coalesce_zero(F.sum("views").over(lookback_window))
        )
        .filter(
            (col("views") >= min_views)
            & (projected_daily_views >= prior_views * min_lift)
        )
        .filter(
            col("hour") >= hourly_counts.agg(F.min("hour")).scalar() + HOURS_PER_DAY
        )
        .select(
            from_epoch_hours(col("hour")).alias("window_start"),
            "product_id",
            col("views").alias("view_count"),
            prior_views,
            safe_divide(projected_daily_views, prior_views).alias("lift"),
        )
    )


def get_rolling_top_products(
    views: DataFrame, window_hours: int = HOURS_PER_DAY, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` products by views in the trailing ``window_hours`` at each hour's end.

    Avoids exploding each count into every sliding window that contains it. A product's rolling
    total changes only when an hour enters or leaves the window, and is constant in between. Among
    products that are constant over the same interval, only the top ``n`` can reach the result, so
    only those are exploded into hourly rows.
    """
    hourly_counts = materialize(count_views_by_epoch_hour(views))
    hour, view_count = col("hour"), col("views")
    deltas = hourly_counts.select(
        "product_id",
        stack(lit(2), hour, view_count, hour + window_hours, -view_count).alias(
            "since", "step"
        ),
    )
    product_window = Window.partitionBy("product_id").orderBy("since")
    intervals = deltas.select(
        "product_id",
        "since",
        (lead("since").over(product_window) - 1).alias("through"),
        F.sum("step").over(product_window).alias("views"),
    ).filter((view_count > 0) & (col("through") >= col("since")))
    candidates = (
        top_n_per_group(intervals, ["since", "through"], ranking_order("views"), n)
        .select(
            explode(sequence("since", "through")).alias("hour"), "product_id", "views"
        )
        .filter(hour <= hourly_counts.agg(F.max("hour")).scalar())
    )
    return top_n_per_group(candidates, ["hour"], ranking_order("views"), n).select(
        from_epoch_hours(hour + 1).alias("as_of"), "rank", "product_id", "views"
    )


def compute_momentum(
    views: DataFrame, half_life_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute total views, exponentially decayed views and the slope of daily views per product.

    Decay is relative to the latest view in the log. The slope is a least-squares fit over the log's
    full date range, with days that have no views counted as 0.
    """
    day_end = date_add("view_date", 1).cast("timestamp_ntz")

    def decay_factor(start: Column, end: Column) -> Column:
        return F.pow(lit(0.5), seconds_between(start, end) / half_life_seconds)

    # Compute weights relative to the end of each day and rescale them later to avoid a second scan.
    daily_stats = materialize(
        with_view_date(views)
        .groupBy("product_id", "view_date")
        .agg(
            count("*").alias("views"),
            F.sum(decay_factor(col("event_time"), day_end)).alias("weight"),
            F.max("event_time").alias("newest"),
        )
    )
    epoch_day = unix_date("view_date").cast("long")
    span = col("span")
    bounds = struct(
        F.min(epoch_day).alias("first"),
        F.max(epoch_day).alias("last"),
        F.max("newest").alias("newest"),
    )
    num_days = (span["last"] - span["first"] + 1).cast("double")
    centered_day = epoch_day - (span["first"] + span["last"]) / 2
    return (
        daily_stats.withColumn("span", daily_stats.agg(bounds).scalar())
        .groupBy("product_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum(col("weight") * decay_factor(day_end, span["newest"])).alias(
                "decayed_views"
            ),
            safe_divide(
                F.sum(col("views") * centered_day),
                F.max(num_days * (num_days * num_days - 1) / 12),
            ).alias("daily_slope"),
        )
    )


def find_top_n_streaks(views: DataFrame, n: int = TOP_N) -> DataFrame:
    """Find each streak of consecutive hours in which a product ranks in the top ``n`` by views."""
    top_products = top_n_per_group(
        count_views_by_epoch_hour(views), ["hour"], ranking_order("views"), n
    )
    # Gaps and islands: hour minus row number is constant within a streak.
    streak_id = col("hour") - row_number().over(
        Window.partitionBy("product_id").orderBy("hour")
    )
    return (
        top_products.withColumn("run", streak_id)
        .groupBy("product_id", "run")
        .agg(
            from_epoch_hours(F.min("hour")).alias("streak_start"),
            from_epoch_hours(F.max("hour") + 1).alias("streak_end"),
            count("*").alias("hours"),
            F.sum("views").alias("views"),
            F.min("rank").alias("best_rank"),
        )
        .drop("run")
    )
