"""Time series over stored counts: trend lines, heatmaps and hour-over-hour changes.

Charts display names, so products that share a name are aggregated together. ``named_counts`` are
counts that already have product_name. The time axis has one entry per hour, so its size depends on
the time range and not on traffic volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    dense_rank,
    element_at,
    explode,
    expr,
    flatten,
    get,
    lit,
    map_from_entries,
    sort_array,
    stack,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfpulse.functions.columns import coalesce_zero, safe_divide, sum_if
from shelfpulse.functions.times import HOURS_PER_DAY, add_hours, window_label
from shelfpulse.operators.catalog import filter_catalog_by_names, with_product_names
from shelfpulse.operators.ranking import TOP_N, ranking_order
from shelfpulse.operators.reports import aggregate_by_name
from shelfpulse.operators.scope import filter_hourly_counts
from shelfpulse.schemas import COUNT_KEY
from shelfpulse.scratch import materialize


def get_window_axis(counts: DataFrame) -> DataFrame:
    """Return the distinct values of window_start."""
    return counts.select("window_start").distinct()


def get_numbered_axis(counts: DataFrame) -> DataFrame:
    """Return the time axis with each window's label and 1-based chronological position."""
    windows = counts.select("window_start", window_label()).distinct()
    return windows.withColumn(
        "position", dense_rank().over(Window.orderBy("window_start"))
    )


def get_top_names(
    counts: DataFrame, catalog: DataFrame | None, n: int = TOP_N
) -> list[str]:
    """Return the ``n`` most viewed product names in rank order."""
    order = ranking_order("total_views", "product_name")
    return [
        row.product_name
        for row in aggregate_by_name(counts, catalog).orderBy(order).take(n)
    ]


def build_ranked_series(named_counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the rows for ``names`` in time order; name_rank is the 1-based index in ``names``."""
    name_rank = array_position(_string_array_literal(names), col("product_name")).alias(
        "name_rank"
    )
    selected_counts = named_counts.filter(col("product_name").isin(list(names))).select(
        name_rank,
        "product_name",
        "window_start",
        "product_id",
        "view_count",
        window_label(),
    )
    # A global sort reads its input twice, so shuffle the few selected rows first to avoid a rescan.
    return selected_counts.hint("rebalance", *COUNT_KEY).orderBy(COUNT_KEY)


def build_top_name_series(
    counts: DataFrame, catalog: DataFrame | None, n: int = TOP_N
) -> DataFrame:
    """Build the series for the ``n`` most viewed names; empty with fewer than two windows."""
    observation = Observation()
    has_multiple_windows = F.min("window_start") < F.max("window_start")
    projected = counts.drop("window_end", "updated_at", "grain")
    names = get_top_names(
        projected.observe(observation, has_multiple_windows.alias("is_long")),
        catalog,
        n,
    )
    if names and not observation.get["is_long"]:
        names = []
    return build_ranked_series(
        with_product_names(counts, filter_catalog_by_names(catalog, names)), names
    )


def build_selected_name_series(
    counts: DataFrame, catalog: DataFrame | None, names: Sequence[str]
) -> DataFrame:
    """Build a zero-filled series of views per window for each of ``names`` found in the data."""
    name = col("product_name")
    # Group all other names under null to keep their windows on the axis without a second scan.
    selected_name = when(name.isin(list(names)), name).alias("product_name")
    entries = collect_list(when(name.isNotNull(), struct(name, "views")))
    return (
        with_product_names(counts, filter_catalog_by_names(catalog, names))
        .groupBy("window_start", selected_name)
        .agg(F.sum("view_count").alias("views"))
        .groupBy("window_start")
        .agg(map_from_entries(entries).alias("known"))
        .withColumn(
            "product_name", explode(array_distinct(_string_array_literal(names)))
        )
        .withColumn("views", try_element_at("known", name))
        .withColumn("occurrences", F.count("views").over(Window.partitionBy(name)))
        .filter("occurrences > 0")
        .select(name, "window_start", coalesce_zero("views").alias("views"))
    )


def build_hour_of_day_heatmap(
    counts: DataFrame, catalog: DataFrame | None
) -> DataFrame:
    """Pivot views per name into h00 to h23 across all days; daily rollups go in folded_views."""
    hour_cols = {hour: f"h{hour:02d}" for hour in range(HOURS_PER_DAY)} | {
        -1: "folded_views"
    }
    per_product = (
        counts.withColumn("hour", expr("if(grain = 'day', -1, hour(window_start))"))
        .groupBy("product_id")
        .agg(
            *(
                expr(f"sum(if(hour = {h}, view_count, 0)) AS {hour_cols[h]}")
                for h in hour_cols
            )
        )
    )
    per_name = (
        with_product_names(per_product, catalog)
        .groupBy("product_name")
        .sum(*hour_cols.values())
    )
    return per_name.toDF("product_name", *hour_cols.values())


def build_grain_heatmap(counts: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Compute total and rolled-up views, window counts by grain and 24 hourly cells per name."""
    is_daily = col("grain") == "day"
    hour_conditions = (
        f"grain = 'hour' AND hour(window_start) = {hour}"
        for hour in range(HOURS_PER_DAY)
    )
    return (
        with_product_names(counts, catalog)
        .groupBy("product_name", "window_start", "grain")
        .agg(F.sum("view_count").alias("views"))
        .groupBy("product_name")
        .agg(
            F.sum("views").alias("total_views"),
            sum_if("grain = 'day'", "views").alias("folded_views"),
            count_if(is_daily).alias("day_windows"),
            count_if(~is_daily).alias("hour_windows"),
            array(*(sum_if(condition, "views") for condition in hour_conditions)).alias(
                "cells"
            ),
        )
    )


def build_label_heatmap(counts: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Pivot views per name into a zero-filled column per observed window label, in time order.

    Labels have no date, so views are summed across days and the number of columns is bounded by
    the number of windows in a day.
    """
    labelled = counts.withColumn("window_label", window_label())
    first_seen = labelled.groupBy("window_label").agg(
        F.min("window_start").alias("first")
    )
    labels = [
        label
        for _, label in sorted(first_seen.select("first", "window_label").collect())
    ]
    grouped = with_product_names(labelled, catalog).groupBy("product_name")
    if not labels:
        return grouped.count().drop("count")
    return grouped.pivot("window_label", labels).sum("view_count").fillna(0)


def build_window_heatmap(named_counts: DataFrame) -> DataFrame:
    """Build one row per name with total_views and cells, an array of views for each window."""
    width = F.max("position").over(Window.partitionBy())
    axis = get_numbered_axis(named_counts).withColumn("width", width)
    # Each output row is as long as the axis, which also bounds the broadcast and collected lists.
    sparse = (
        named_counts.groupBy("product_name", "window_start")
        .agg(F.sum("view_count").alias("views"))
        .join(broadcast(axis), "window_start")
        .groupBy("product_name", "width")
        .agg(
            F.sum("views").alias("total_views"),
            sort_array(collect_list(struct("position", "views"))).alias("known"),
        )
    )
    cells = _fill_gaps(col("known"), col("width"))
    return sparse.select("product_name", "total_views", cells.alias("cells"))


def compute_hourly_changes(counts: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Compute each product's hour-over-hour change in views where both windows are stored."""
    start = col("window_start")
    count = col("view_count")
    zero = lit(0).cast("long")
    counts = filter_hourly_counts(counts)
    axis = broadcast(materialize(get_window_axis(counts)))
    # Emit each count twice: as view_count for its own hour and as previous_count for the next.
    stacked = stack(lit(2), start, count, zero, add_hours(start, 1), zero, count)
    paired = (
        counts.select(
            "product_id", stacked.alias("window_start", "view_count", "previous_count")
        )
        .join(axis, "window_start", "left_semi")
        .join(
            axis.select(add_hours(start, 1).alias("window_start")),
            "window_start",
            "left_semi",
        )
        .groupBy("window_start", "product_id")
        .agg(
            F.sum(count).alias("view_count"),
            F.sum("previous_count").alias("previous_count"),
        )
    )
    previous = col("previous_count")
    change = count - previous
    direction = when(change > 0, "rising").when(change < 0, "falling").otherwise("flat")
    return with_product_names(paired, catalog).select(
        "window_start",
        "product_id",
        "product_name",
        "view_count",
        "previous_count",
        change.alias("view_change"),
        direction.alias("direction"),
        when(previous > 0, safe_divide(change, previous)).alias("growth"),
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def _fill_gaps(entries: Column, width: Column) -> Column:
    """Expand sorted (position, views) entries into a dense, zero-filled array in O(width) time."""

    def zeros(n: Column) -> Column:
        return array_repeat(lit(0).cast("long"), n)

    def left_pad_entry(entry: Column, index: Column) -> Column:
        gap = entry["position"] - coalesce_zero(get(entries, index - 1)["position"]) - 1
        return concat(zeros(gap), array(entry["views"]))

    trailing_gap = width - element_at(entries, -1)["position"]
    return concat(flatten(transform(entries, left_pad_entry)), zeros(trailing_gap))
