"""Dashboard tables: KPIs, ranking, trend, heatmap and detail."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from shelfpulse.jobs.report_set import ReportBuilders, ReportSet
from shelfpulse.operators import reports, series
from shelfpulse.operators.catalog import with_product_names
from shelfpulse.operators.ranking import TOP_N
from shelfpulse.operators.scope import ALL_WINDOWS, Scope
from shelfpulse.schemas import COUNT_KEY
from shelfpulse.scratch import cached
from shelfpulse.sources.paths import Location
from shelfpulse.sources.store import Store
from shelfpulse.sources.versions import Version

# Maps each report to the column that sums to its total view count.
REPORT_VIEW_COLUMNS = {
    "kpis": "total_views",
    "ranking": "total_views",
    "trend": "view_count",
    "heatmap": "total_views",
    "detail": "view_count",
}
_SCOPED_REPORTS = ("kpis", "ranking", "detail")


class Dashboard(ReportSet):
    """Five reports built from one snapshot version and replaced atomically in an output directory.

    ``scope`` filters the KPI, ranking and detail reports. The trend and heatmap are time series, so
    they cover all windows and are empty if there are fewer than two. The trend tracks
    ``trend_names``, defaulting to the ``n`` most viewed product names. A sixth table, 'windows',
    provides the time axis for the heatmap's cells.
    """

    def __init__(
        self,
        store: Store,
        output: Location,
        scope: Scope = ALL_WINDOWS,
        n: int = TOP_N,
        trend_names: Sequence[str] = (),
    ):
        super().__init__(store, output, n)
        self._scope = scope
        self._trend_names = trend_names

    def summary(self, version: Version | None = None) -> DataFrame:
        """Return row_count, views and last_updated for each report, based on its written files."""
        version = version or self._latest()
        summary_dfs = [
            self.read(report, version).selectExpr(
                f"'{report}' AS report",
                "count(*) AS row_count",
                f"coalesce(sum({views_column}), 0) AS views",
            )
            for report, views_column in REPORT_VIEW_COLUMNS.items()
        ]
        last_updated = lit(version.notes["last_updated"])
        return reduce(DataFrame.union, summary_dfs).withColumn(
            "last_updated", last_updated
        )

    def _order(self, report: str) -> Sequence[Column | str]:
        return {
            "kpis": ["scope"],
            "ranking": ["rank"],
            "detail": reports.report_order(),
            "trend": COUNT_KEY,
            "heatmap": ["product_name"],
            "windows": ["position"],
        }[report]

    def _write_reports(self, counts: DataFrame, folder: str) -> dict:
        with cached(with_product_names(counts, self._store.names())) as df:
            last_updated, has_history = df.agg(
                coalesce(F.max("updated_at"), lit(reports.EMPTY_PLACEHOLDER)),
                F.min("window_start") < F.max("window_start"),
            ).first()
            builders = self._recipes(
                df, df if has_history else df.limit(0), last_updated
            )
            captioned_builders = {
                name: partial(self._with_caption, builders, name) for name in builders
            }
            return {
                "last_updated": last_updated,
                "schemas": self._write_all(captioned_builders, folder),
            }

    def _with_caption(self, builders: ReportBuilders, name: str) -> DataFrame:
        scope = self._scope if name in _SCOPED_REPORTS else ALL_WINDOWS
        return builders[name]().withColumn("scope", lit(scope.caption))

    def _recipes(
        self, df: DataFrame, history_df: DataFrame, last_updated: str
    ) -> ReportBuilders:
        """Return the report builders. Inputs include product names, so no catalog join is needed."""
        scoped_df = self._scope.apply(df)
        updated_col = lit(last_updated)
        n = self._n
        return {
            "kpis": lambda: reports.compute_kpis(scoped_df, None).withColumn(
                "last_updated", updated_col
            ),
            "ranking": lambda: reports.get_top_products(scoped_df, None, n),
            "detail": lambda: reports.build_report_rows(scoped_df, None).orderBy(
                reports.report_order()
            ),
            "trend": lambda: series.build_ranked_series(
                history_df,
                self._trend_names or series.get_top_names(history_df, None, n),
            ),
            "heatmap": lambda: series.build_window_heatmap(history_df),
            "windows": lambda: series.get_numbered_axis(df),
        }


def load_report(store: Store, scope: Scope = ALL_WINDOWS) -> DataFrame:
    """Load counts with product names and window labels, sorted by window, then views descending."""
    report_df = reports.build_report_rows(store.counts(scope=scope), store.names())
    return report_df.orderBy(reports.report_order())
