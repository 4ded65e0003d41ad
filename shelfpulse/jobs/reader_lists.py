"""Report lists for pagination, with rows numbered from 1 in display order."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfpulse.jobs.report_set import ReportSet
from shelfpulse.operators import reports, series
from shelfpulse.operators.catalog import with_product_names
from shelfpulse.operators.ordered import with_row_number
from shelfpulse.operators.ranking import TOP_N, ranking_order, top
from shelfpulse.schemas import COUNT_KEY
from shelfpulse.scratch import cached
from shelfpulse.sources.versions import Version

_COLUMNS = (
    "row_no",
    "window_start",
    "window_label",
    "product_id",
    "product_name",
    "views",
    "share",
)
_COLUMN_RENAMES = {
    "list_position": "row_no",
    "rank": "row_no",
    "total_views": "views",
    "view_count": "views",
}


def _build_window_list(
    counts: DataFrame, catalog: DataFrame | None, n: int
) -> DataFrame:
    return reports.get_window_options(counts)


def _build_name_list(counts: DataFrame, catalog: DataFrame | None, n: int) -> DataFrame:
    return reports.get_name_options(counts, catalog)


def _build_shares(counts: DataFrame, catalog: DataFrame | None, n: int) -> DataFrame:
    shares = reports.aggregate_shares_by_name(
        reports.get_top_products(counts, catalog, n)
    )
    return top(shares, ranking_order("views", "product_name"), n)


def _build_ranking(counts: DataFrame, catalog: DataFrame | None, n: int) -> DataFrame:
    return reports.get_top_products(counts, catalog, n).drop("share")


def _build_trend(counts: DataFrame, catalog: DataFrame | None, n: int) -> DataFrame:
    return with_row_number(
        series.build_top_name_series(counts, catalog, n), COUNT_KEY, "row_no"
    )


def _build_detail(counts: DataFrame, catalog: DataFrame | None, n: int) -> DataFrame:
    return reports.build_detail_table(counts, catalog)


LIST_BUILDERS: dict[str, Callable[[DataFrame, DataFrame | None, int], DataFrame]] = {
    "windows": _build_window_list,
    "names": _build_name_list,
    "ranking": _build_ranking,
    "shares": _build_shares,
    "trend": _build_trend,
    "detail": _build_detail,
}


def reader_list(
    name: str, counts: DataFrame, catalog: DataFrame | None, n: int = TOP_N
) -> DataFrame:
    """Build the named list, sorted by row_no, with views and any other applicable columns."""
    list_df = LIST_BUILDERS[name](counts, catalog, n).withColumnsRenamed(
        _COLUMN_RENAMES
    )
    return list_df.select(
        [column for column in _COLUMNS if column in list_df.columns]
    ).orderBy("row_no")


class ReaderLists(ReportSet):
    """A report set of every list in ``LIST_BUILDERS``, built from a single store version."""

    def combined(self, version: Version | None = None) -> DataFrame:
        """Union the written lists, with each list's name in the report column."""
        version = version or self._latest()
        list_dfs = (
            self.read(name, version).withColumn("report", lit(name))
            for name in LIST_BUILDERS
        )
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union_by_name, list_dfs).select("report", *_COLUMNS)

    def _order(self, report: str) -> Sequence[str]:
        return ["row_no"]

    def _write_reports(self, counts: DataFrame, folder: str) -> dict:
        with cached(with_product_names(counts, self._store.names())) as named_counts:
            builders = {
                name: partial(reader_list, name, named_counts, None, self._n)
                for name in LIST_BUILDERS
            }
            return {"schemas": self._write_all(builders, folder)}
