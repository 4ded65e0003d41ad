"""A streaming top-N product ranking per hour, enriched with catalog names."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from shelfpulse.operators.catalog import with_product_names_broadcast
from shelfpulse.operators.ranking import TOP_N, ranking_order, top_n_per_group
from shelfpulse.operators.views import window_counts
from shelfpulse.schemas import COUNT_KEY, LONG, STRING, TIMESTAMP, schema
from shelfpulse.scratch import cached
from shelfpulse.sources.paths import Location
from shelfpulse.sources.table import MicroBatch
from shelfpulse.streaming.live_tables import LiveTable


class Leaderboard(LiveTable):
    """The ``n`` most viewed products of each hour. ``catalog`` is called again for every batch.

    Counts only increase, so the new top N comes from the previous top N and the products updated
    in the batch. The streaming state has every product's full count; the table stores only the
    top N. Each batch ranks, enriches and writes only the hours for which it has views.
    """

    columns = schema(
        window_start=TIMESTAMP,
        rank=LONG,
        product_id=STRING,
        product_name=STRING,
        view_count=LONG,
        window_views=LONG,
    )
    key = ["window_start", "rank"]

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        catalog: Callable[[], DataFrame | None] = lambda: None,
        n: int = TOP_N,
    ):
        super().__init__(spark, location)
        self._catalog = catalog
        self._n = n

    def compute(self, views_df: DataFrame) -> DataFrame:
        # Also count each view under a null product_id, which accumulates the hourly total.
        product_and_total_keys = explode(array("product_id", lit(None)))
        return window_counts(views_df.withColumn("product_id", product_and_total_keys))

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        hour_key = ["window_start"]
        order_by = ranking_order("view_count")
        with cached(
            top_n_per_group(batch_df, hour_key, order_by, self._n + 1)
        ) as batch_top_df:
            candidates_df = (
                self.table.read(days=self.table.days_of(batch_top_df))
                .join(batch_top_df, hour_key, "left_semi")
                .select(*COUNT_KEY, "view_count", "window_views")
                .union(batch_top_df.select(*COUNT_KEY, "view_count", "view_count"))
                .withColumn(
                    "window_views",
                    F.max("window_views").over(Window.partitionBy(hour_key)),
                )
                .filter(col("product_id").isNotNull())
                .groupBy(*COUNT_KEY, "window_views")
                .agg(F.max("view_count").alias("view_count"))
            )
            top_n_df = top_n_per_group(candidates_df, hour_key, order_by, self._n)
            self.table.upsert(
                with_product_names_broadcast(top_n_df, self._catalog()), batch
            )
