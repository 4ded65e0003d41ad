"""Extract view events from the raw event log and aggregate them into windowed counts."""

from datetime import datetime
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lead,
    posexplode,
    sequence,
)

from shelfpulse.functions.columns import evaluate_once
from shelfpulse.functions.times import (
    SECONDS_PER_DAY,
    duration_seconds,
    from_epoch_seconds,
    parse_event_time,
    to_epoch_seconds,
)

VIEW = "view"
CART = "cart"
REMOVAL = "remove_from_cart"
PURCHASE = "purchase"


def extract_product_events(event_log: DataFrame, *event_types: str) -> DataFrame:
    """Return events with a product and a valid, parsed time, limited to ``event_types`` if given."""
    if event_types:
        event_log = event_log.filter(col("event_type").isin(*event_types))
    return (
        event_log.filter("product_id IS NOT NULL")
        .withColumn("event_time", evaluate_once(parse_event_time("event_time")))
        .filter("event_time IS NOT NULL")
    )


def extract_logged_views(event_log: DataFrame) -> DataFrame:
    """Return the valid view events in the log, without deduplicating them."""
    return extract_product_events(event_log, VIEW)


def filter_by_time_range(
    event_log: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter events to the half-open range [``since``, ``until``); either bound may be None.

    Valid timestamp strings sort chronologically, so the predicates are pushed down to the scan and
    can skip whole files.
    """
    if since:
        event_log = event_log.filter(
            col("event_time") >= since.isoformat(" ", "seconds")
        )
    if until:
        event_log = event_log.filter(
            col("event_time") < until.isoformat(" ", "seconds")
        )
    return event_log


def window_counts(views: DataFrame, width: str = "1 hour") -> DataFrame:
    """Count views per tumbling window and product.

    Returns window_start, window_end, product_id and view_count for pairs with at least one view.
    Partial aggregation runs before the shuffle, so a hot product does not cause skew.
    """
    return _aggregate_per_window(views, F.window("event_time", width), count("*"))


def sum_sliding_windows(counts: DataFrame, width: str, slide: str) -> DataFrame:
    """Sum ``window_counts`` of duration ``slide`` into sliding windows of duration ``width``.

    Counts are shuffled before being exploded into windows. They are partitioned by product and
    window start day, so partitions stay small even for a hot product, and a count is shuffled more
    than once only if its windows start on different days.
    """
    width_seconds = duration_seconds(width)
    slide_seconds = duration_seconds(slide)
    # Window bounds align with slot bounds. A slot is identified by its start in epoch seconds.
    slot_seconds = gcd(width_seconds, slide_seconds)
    slot = col("slot")
    start_days = sequence(
        _epoch_day(slot + slot_seconds - width_seconds), _epoch_day(slot)
    )
    slot_counts = (
        counts.filter("window_start IS NOT NULL")
        .withColumn(
            "slot",
            floor(to_epoch_seconds(col("window_start")) / slot_seconds) * slot_seconds,
        )
        .select("product_id", explode(start_days).alias("day"), "slot", "view_count")
    )

    # Each slot gets a running sum for every window containing it; the last slot holds the total.
    window_spec = Window.partitionBy("product_id", "day").orderBy(slot)
    running_sums = [
        F.sum("view_count").over(window_spec.rangeBetween(-lookback, 0))
        for lookback in range(0, width_seconds, slot_seconds)
    ]
    start = slot - col("slots_back") * slot_seconds
    end = start + width_seconds
    return (
        slot_counts.withColumns(
            {"sums": array(*running_sums), "next_slot": lead(slot).over(window_spec)}
        )
        .select("*", posexplode("sums").alias("slots_back", "so_far"))
        .filter((start % slide_seconds == 0) & (_epoch_day(start) == col("day")))
        .filter(col("next_slot").isNull() | (col("next_slot") >= end))
        .select(
            from_epoch_seconds(start).alias("window_start"),
            from_epoch_seconds(end).alias("window_end"),
            "product_id",
            col("so_far").alias("view_count"),
        )
    )


def with_view_date(views: DataFrame) -> DataFrame:
    """Add view_date, the UTC date of each view."""
    return views.withColumn("view_date", col("event_time").cast("date"))


def _epoch_day(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / SECONDS_PER_DAY)


def _aggregate_per_window(df: DataFrame, window: Column, views: Column) -> DataFrame:
    return (
        df.groupBy(window, "product_id")
        .agg(views.alias("view_count"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "product_id",
            "view_count",
        )
    )
