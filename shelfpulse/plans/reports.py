"""Dashboard reports built from the stored view counts and the product catalog.

``tables`` may also point to a live store. If it contains daily rollups, per-window queries with no
window_label to distinguish daily from hourly rows cover only the hourly windows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfpulse.jobs.dashboard import Dashboard, load_report
from shelfpulse.jobs.export import DetailExport
from shelfpulse.operators import reports, series
from shelfpulse.operators.catalog import with_product_names
from shelfpulse.operators.scope import (
    ALL_WINDOWS,
    NEWEST_DAY,
    NEWEST_WINDOW,
    Scope,
    filter_hourly_counts,
)
from shelfpulse.plans import inputs
from shelfpulse.scratch import scratch_path
from shelfpulse.sources.store import Store
from shelfpulse.sources.warehouse import read_table

# Default product names to compare. Products without a name fall back to their id.
WATCHED_NAMES = (
    "Velmuri steel kettle 1.7 l",
    "Oskavo linen throw",
    "quolira desk lamp",
    "7650118",
    "No such product",
)


def report_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the snapshot as typed report rows with product names and window labels.

    Rows with an invalid window are dropped. Counts are truncated; non-numeric counts become 0.
    """
    return load_report(Store(spark, tables))


def report_without_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Load report rows from a store with no catalog, using product ids as names."""
    return load_report(
        Store(spark, tables, catalog_location=scratch_path(spark, "catalog"))
    )


def dashboard_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Write the five dashboard reports from one snapshot and return a summary of the output."""
    dashboard = Dashboard(Store(spark, tables), scratch_path(spark, "dashboard"))
    return dashboard.summary(dashboard.refresh())


def dashboard_newest_window(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard with the newest window selected: trend and heatmap still cover all windows."""
    dashboard = Dashboard(
        Store(spark, tables), scratch_path(spark, "dashboard"), NEWEST_WINDOW
    )
    return dashboard.summary(dashboard.refresh())


def report_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the detail table as CSV for spreadsheets, and read the files back."""
    export = DetailExport(spark, scratch_path(spark, "export"))
    export.write(Store(spark, tables))
    return export.read()


def kpis_before_first_write(spark: SparkSession, tables: str) -> DataFrame:
    """Compute KPIs at each stage of a new deployment: missing, empty and populated store."""
    store = inputs.create_empty_store(spark)

    def compute_stage_kpis(stage: str) -> DataFrame:
        counts = store.counts()
        return reports.compute_kpis(counts, store.names()).select(
            lit(stage).alias("stage"), "*", reports.last_updated(counts)
        )

    missing_store_kpis = compute_stage_kpis("missing")
    store.create_snapshot()
    empty_store_kpis = compute_stage_kpis("empty")
    store.import_counts(read_table(spark, tables, "view_snapshot"))
    return missing_store_kpis.union(empty_store_kpis).union(
        compute_stage_kpis("filled")
    )


def report_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute total views, product and window counts, and the top product across all windows."""
    return reports.compute_kpis(*_load_counts_and_catalog(spark, tables))


def kpis_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Precompute KPIs for each hourly window a user can select."""
    return reports.compute_kpis_per_window(
        *_load_hourly_counts_and_catalog(spark, tables)
    )


def top_products(spark: SparkSession, tables: str) -> DataFrame:
    """Return the eight most viewed products across all windows.

    Products with the same name are ranked separately.
    """
    leaderboard = reports.get_top_products(*_load_counts_and_catalog(spark, tables))
    return leaderboard.select("rank", "product_id", "product_name", "total_views")


def top_share_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each display name's share of the top eight products' views."""
    return reports.aggregate_shares_by_name(
        reports.get_top_products(*_load_counts_and_catalog(spark, tables))
    )


def top_products_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top eight products per window with their view shares.

    Shares are relative to the top eight's combined views, not the window total.
    """
    return reports.get_top_products_per_window(
        *_load_hourly_counts_and_catalog(spark, tables)
    )


def top_products_per_label(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top eight products for each time of day, aggregated across all days."""
    return reports.get_top_products_per_label(*_load_counts_and_catalog(spark, tables))


def product_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all products with their share and cumulative share to show view concentration."""
    return reports.compute_cumulative_shares(*_load_counts_and_catalog(spark, tables))


def name_totals(spark: SparkSession, tables: str) -> DataFrame:
    """List the selectable product names in sorted order, with total views for each."""
    return reports.get_name_options(*_load_counts_and_catalog(spark, tables))


def window_options(spark: SparkSession, tables: str) -> DataFrame:
    """List the selectable windows in chronological order, with their last update times."""
    return reports.get_window_options(inputs.counts(spark, tables)).drop("total_views")


def window_detail(
    spark: SparkSession, tables: str, scope: Scope = NEWEST_WINDOW
) -> DataFrame:
    """The numbered detail table of a scope, by default the newest window."""
    return reports.build_detail_table(*_load_counts_and_catalog(spark, tables, scope))


def trend_series_top(spark: SparkSession, tables: str) -> DataFrame:
    """Build the trend chart's hourly time series for the eight most viewed product names.

    Products with the same name are summed for ranking but keep separate rows. Gaps are not filled.
    """
    return series.build_top_name_series(
        *_load_hourly_counts_and_catalog(spark, tables)
    ).drop("window_label")


def trend_series_chosen(
    spark: SparkSession, tables: str, names: Sequence[str] = WATCHED_NAMES
) -> DataFrame:
    """Build the hourly view time series for the selected product names, filling gaps with 0."""
    return series.build_selected_name_series(
        *_load_hourly_counts_and_catalog(spark, tables), names
    )


def heatmap_hour_of_day(spark: SparkSession, tables: str) -> DataFrame:
    """Build a heatmap of views by product name and hour of day, aggregated across all days."""
    return series.build_hour_of_day_heatmap(
        *_load_counts_and_catalog(spark, tables)
    ).drop("folded_views")


def heatmap_all_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Build a dense, zero-filled matrix of views by product name and window start.

    cells has one element per stored hourly window, in chronological order.
    """
    return series.build_window_heatmap(
        with_product_names(*_load_hourly_counts_and_catalog(spark, tables))
    )


def heatmap_newest_day(spark: SparkSession, tables: str) -> DataFrame:
    """Build the latest day's heatmap, pivoted on window label with one column per window so far."""
    return series.build_label_heatmap(
        *_load_counts_and_catalog(spark, tables, NEWEST_DAY)
    )


def _load_counts_and_catalog(
    spark: SparkSession, tables: str, scope: Scope = ALL_WINDOWS
) -> tuple[DataFrame, DataFrame | None]:
    return inputs.counts(spark, tables, scope), inputs.names(spark, tables)


def _load_hourly_counts_and_catalog(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame | None]:
    return filter_hourly_counts(inputs.counts(spark, tables)), inputs.names(
        spark, tables
    )
