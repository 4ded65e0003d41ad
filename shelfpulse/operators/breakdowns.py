"""Views broken down by category, brand and local time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    convert_timezone,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    sequence,
    split,
    struct,
    trim,
    when,
)

from shelfpulse.functions.columns import safe_divide
from shelfpulse.functions.times import seconds_between, format_time
from shelfpulse.operators.catalog import with_product_names
from shelfpulse.operators.ranking import ranking_order, top_n_per_group
from shelfpulse.operators.views import window_counts, with_view_date
from shelfpulse.scratch import materialize


def top_products_per_category(
    views: DataFrame, catalog: DataFrame | None, n: int = 3
) -> DataFrame:
    """Return the top ``n`` products by views per day and category_id (even null), with shares."""
    group_cols = ["view_date", "category_id"]
    counts = materialize(
        with_view_date(views)
        .groupBy(*group_cols, "product_id")
        .agg(count("*").alias("views"))
    )
    # A struct join key is null-safe: structs match even when a field is null.
    join_key = struct(*group_cols).alias("shelf")
    totals = (
        counts.groupBy(group_cols)
        .agg(F.sum("views").alias("total"))
        .select(join_key, "total")
    )
    top_products = top_n_per_group(
        counts, group_cols, ranking_order("views"), n
    ).select("*", join_key)
    shares = top_products.join(totals, "shelf").withColumn(
        "share", safe_divide("views", "total")
    )
    return with_product_names(shares, catalog).select(
        *group_cols, "rank", "product_id", "product_name", "views", "share"
    )


def category_rollup(views: DataFrame) -> DataFrame:
    """Count views, distinct products and distinct viewers at each level of the category hierarchy.

    A dotted path is truncated at its first empty segment, and the root is ''. Views are
    pre-aggregated to distinct products and users per category code before being rolled up.
    """
    code = col("code")
    id_cols = ["product_id", "user_id"]
    per_code = (
        views.withColumn("code", coalesce("category_code", lit("")))
        .groupingSets([["code", id_col] for id_col in id_cols], "code", *id_cols)
        .agg(count("*").alias("views"))
    )
    max_depth = array_position(split(concat(code, lit(".")), r"\."), "") - 1
    path = call_function("substring_index", code, lit("."), col("depth").cast("int"))
    return (
        per_code.withColumn("depth", explode(sequence(lit(0), max_depth)))
        .groupBy(path.alias("category_path"), "depth", *id_cols)
        .agg(F.sum("views").alias("views"))
        .groupBy("category_path", "depth")
        .agg(
            F.sum(when(col("product_id").isNotNull(), col("views"))).alias("views"),
            count("product_id").alias("products"),
            count("user_id").alias("viewers"),
        )
    )


def brand_shares(views: DataFrame) -> DataFrame:
    """Return daily views, distinct products and view share per trimmed, lowercased brand."""
    brand = nullif(lower(trim("brand")), lit(""))
    daily = materialize(
        with_view_date(views)
        .groupBy("view_date", brand.alias("brand"))
        .agg(count("*").alias("views"), count_distinct("product_id").alias("products"))
    )
    # Safe to broadcast: one row per date, regardless of traffic volume.
    totals = broadcast(daily.groupBy("view_date").agg(F.sum("views").alias("total")))
    return daily.join(totals, "view_date").select(
        *daily.columns, safe_divide("views", "total").alias("share")
    )


def traffic_by_local_hour(views: DataFrame, timezone: str) -> DataFrame:
    """Return traffic per UTC hour, with the local time in ``timezone``.

    Hours stay keyed by UTC, so a local hour repeated by a DST transition produces two rows.
    """
    utc_start = col("window_start")
    local_start = convert_timezone(lit("UTC"), lit(timezone), utc_start)
    return (
        window_counts(views)
        .groupBy(utc_start)
        .agg(F.sum("view_count").alias("views"), count("*").alias("num_products"))
        .select(
            utc_start,
            format_time(local_start).alias("local_start"),
            (seconds_between(utc_start, local_start) / 60)
            .cast("long")
            .alias("utc_offset_minutes"),
            "views",
            "num_products",
            F.sum("views")
            .over(Window.partitionBy(local_start.cast("date")))
            .alias("local_day_views"),
        )
    )
