"""KPIs, rankings and report tables built from stored hourly counts.

``counts`` has window_start, window_end, product_id, view_count, updated_at and grain, with one row
per window and product. ``catalog`` may be None, and is ignored if the counts already have
product_name. Ties are broken by ascending product_id, compared as a string.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from shelfpulse.functions.columns import leader, coalesce_zero, safe_divide
from shelfpulse.functions.times import window_label
from shelfpulse.operators.catalog import (
    with_product_names_broadcast,
    with_product_names,
)
from shelfpulse.operators.ordered import with_row_number, with_running_aggregates
from shelfpulse.operators.ranking import TOP_N, ranking_order, top, top_n_per_group
from shelfpulse.scratch import materialize

# Displayed for missing text values in an empty report.
EMPTY_PLACEHOLDER = "—"

REPORT_COLUMNS = [
    "window_start",
    "window_end",
    "product_id",
    "product_name",
    "view_count",
    "updated_at",
    "window_label",
]
DETAIL_COLUMNS = ["window_label", "product_id", "product_name", "view_count"]


def build_report_rows(counts: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Enrich the counts with product names and window labels."""
    return (
        with_product_names(counts, catalog)
        .select("*", window_label())
        .select(REPORT_COLUMNS)
    )


def report_order() -> list[Column]:
    """Return the display order of report rows: by window, then most viewed first."""
    return [asc("window_start"), *ranking_order("view_count")]


def global_ranking_order() -> list[Column]:
    """Return the sort order for ranking rows across all windows."""
    return [desc("view_count"), asc("window_start"), asc("product_id")]


def aggregate_by_product(
    counts: DataFrame, *extra_group_cols: Column | str
) -> DataFrame:
    """Compute total_views and num_windows for each product."""
    return counts.groupBy(*extra_group_cols, *_product_columns(counts)).agg(
        F.sum("view_count").alias("total_views"), count("*").alias("num_windows")
    )


def aggregate_by_name(counts: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Count products and sum views per display name, combining products that share a name."""
    return (
        with_product_names(aggregate_by_product(counts), catalog)
        .groupBy("product_name")
        .agg(count("*").alias("products"), F.sum("total_views").alias("total_views"))
    )


def compute_kpis(counts: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Compute total views, product and window counts, and the top product.

    Returns one row, even for empty input. Grouping sets aggregate by product and by window in a
    single scan.
    """
    product_cols = _product_columns(counts)
    totals = counts.groupingSets(
        [product_cols, ["window_start"]], *product_cols, "window_start"
    ).agg(F.sum("view_count").alias("views"))
    is_product = col("product_id").isNotNull()
    top_product = F.min(
        when(is_product, struct(bitwise_not("views"), *product_cols, "views"))
    )
    kpis = totals.agg(
        coalesce_zero(F.sum(when(is_product, col("views")))).alias("total_views"),
        count("product_id").alias("num_products"),
        count("window_start").alias("num_windows"),
        *(top_product[name].alias(name) for name in product_cols),
        coalesce_zero(top_product["views"]).alias("top_product_views"),
    )
    return with_product_names_broadcast(
        kpis if catalog is None else materialize(kpis), catalog
    ).select(
        "total_views",
        "num_products",
        "num_windows",
        coalesce("product_name", lit(EMPTY_PLACEHOLDER)).alias("top_product"),
        "top_product_views",
    )


def last_updated(counts: DataFrame) -> Column:
    """Return the latest updated_at as a scalar subquery column, usable in any DataFrame."""
    max_updated_at = counts.agg(F.max("updated_at")).scalar()
    return coalesce(max_updated_at, lit(EMPTY_PLACEHOLDER)).alias("last_updated")


def compute_kpis_per_window(counts: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Compute total views, product count and the top product for each window."""
    kpis = counts.groupBy("window_start").agg(
        F.sum("view_count").alias("total_views"),
        count("*").alias("num_products"),
        leader(col("product_id"), "view_count", "product_id").alias("product_id"),
        F.max("view_count").alias("top_product_views"),
    )
    return with_product_names_broadcast(materialize(kpis), catalog).select(
        "window_start",
        "total_views",
        "num_products",
        col("product_id").alias("top_product_id"),
        col("product_name").alias("top_product"),
        "top_product_views",
    )


def get_top_products(
    counts: DataFrame, catalog: DataFrame | None, n: int = TOP_N
) -> DataFrame:
    """Return the ``n`` most viewed products, with shares of the top-N total for a pie chart."""
    # num_windows never breaks a tie. Sorting on it makes the name lookup require the same
    # aggregates, so they are computed only once.
    top_products = top(
        aggregate_by_product(counts),
        [*ranking_order("total_views"), asc("num_windows")],
        n,
    )
    share = safe_divide("total_views", F.sum("total_views").over(Window.partitionBy()))
    return with_product_names_broadcast(
        top_products.withColumn("share", share), catalog
    ).select(
        "rank", "product_id", "product_name", "total_views", "num_windows", "share"
    )


def aggregate_shares_by_name(top_products: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_top_products`` into one share per product name."""
    name_totals = top_products.groupBy("product_name").agg(
        count("*").alias("products"), F.sum("total_views").alias("views")
    )
    return name_totals.withColumn(
        "share", safe_divide("views", F.sum("views").over(Window.partitionBy()))
    )


def get_top_products_per_window(
    counts: DataFrame, catalog: DataFrame | None, n: int = TOP_N
) -> DataFrame:
    """Return the ``n`` most viewed products per window, with shares of its top-N total."""
    top_products = top_n_per_group(
        counts, ["window_start"], ranking_order("view_count"), n
    )
    share = safe_divide(
        "view_count", F.sum("view_count").over(Window.partitionBy("window_start"))
    )
    return with_product_names_broadcast(
        top_products.withColumn("share", share), catalog
    ).select(
        "window_start", "rank", "product_id", "product_name", "view_count", "share"
    )


def get_top_products_per_label(
    counts: DataFrame, catalog: DataFrame | None, n: int = TOP_N
) -> DataFrame:
    """Return the ``n`` most viewed products for each time of day, aggregated across all days."""
    totals = aggregate_by_product(counts, window_label())
    top_products = top_n_per_group(
        totals, ["window_label"], ranking_order("total_views"), n
    )
    return with_product_names_broadcast(top_products, catalog).select(
        "window_label",
        "rank",
        "product_id",
        "product_name",
        "total_views",
        "num_windows",
    )


def compute_cumulative_shares(
    counts: DataFrame, catalog: DataFrame | None
) -> DataFrame:
    """Rank all products and compute each one's share and cumulative share of total views."""
    totals = with_product_names(
        aggregate_by_product(counts).drop("num_windows"), catalog
    )
    ranked = with_running_aggregates(
        totals,
        ranking_order("total_views"),
        sums={"rank": lit(1), "views_so_far": "total_views"},
    )
    grand_total = ranked.agg(F.sum("total_views")).scalar()
    return ranked.select(
        "rank",
        "product_id",
        "product_name",
        "total_views",
        safe_divide("total_views", grand_total).alias("share"),
        safe_divide("views_so_far", grand_total).alias("cumulative_share"),
    )


def get_name_options(counts: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Return the selectable product names, numbered in code point order."""
    names = with_row_number(
        aggregate_by_name(counts, catalog), ["product_name"], "list_position"
    )
    return names.select("list_position", "product_name", "products", "total_views")


def get_window_options(counts: DataFrame) -> DataFrame:
    """Return the selectable windows, numbered chronologically, with views and update times."""
    windows = counts.groupBy("window_start", window_label()).agg(
        F.sum("view_count").alias("total_views"),
        F.max("updated_at").alias("window_updated"),
    )
    # There is one row per hour regardless of traffic, so an unpartitioned window is safe.
    position = row_number().over(Window.orderBy("window_start", "window_label"))
    return windows.select(
        position.cast("long").alias("list_position"),
        "*",
        F.max("window_updated").over(Window.partitionBy()).alias("last_updated"),
    )


def build_detail_table(counts: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Build the detail table, with rows numbered in display order."""
    details = build_report_rows(counts, catalog).select("window_start", *DETAIL_COLUMNS)
    return with_row_number(details, report_order(), "row_no").select(
        "row_no", *details.columns
    )


def _product_columns(counts: DataFrame) -> list[str]:
    return [name for name in ("product_id", "product_name") if name in counts.columns]
