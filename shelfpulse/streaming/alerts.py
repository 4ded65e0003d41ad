"""Emit one alert as soon as a product reaches a view threshold within a clock hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    collect_list,
    concat,
    size,
    sort_array,
)
from pyspark.sql.types import ArrayType

from shelfpulse.functions.times import hour_start
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.schemas import COUNT_KEY, STRING, TIMESTAMP, schema
from shelfpulse.scratch import cached
from shelfpulse.sources.paths import Location
from shelfpulse.sources.table import MicroBatch, Table
from shelfpulse.streaming.live_tables import LiveTable
from shelfpulse.streaming.sums import read_matching_rows

ALERT_THRESHOLD = 5

_ARRIVALS_SCHEMA = schema(
    window_start=TIMESTAMP, product_id=STRING, arrivals=ArrayType(TIMESTAMP)
)


class ViewAlerts(LiveTable):
    """One row per hour and product that reached ``threshold`` views, with the time it did so.

    A custom stateful operator would receive every view of a hot key in a single task. Instead,
    each task emits only its earliest arrival times, which are persisted in a separate state table.
    """

    columns = schema(window_start=TIMESTAMP, product_id=STRING, reached_at=TIMESTAMP)
    has_state = False

    def __init__(
        self, spark: SparkSession, location: Location, threshold: int = ALERT_THRESHOLD
    ):
        if threshold < 1:
            raise ValueError("The threshold has to be at least 1.")
        super().__init__(spark, location)
        self._threshold = threshold
        self._memory = Table(
            self.table.root / "arrivals", _ARRIVALS_SCHEMA, COUNT_KEY, "window_start"
        )

    def compute(self, views_df: DataFrame) -> DataFrame:
        return views_df.select(hour_start("event_time"), "product_id", "received_at")

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Write the state table first and derive the alerts from that write, so a failure between
        # the two neither loses an alert nor double-counts a view.
        if self._memory.last_batch() != batch:
            self._remember(batch_df, batch)
        alerts_df = self._memory.last_written().filter(
            size("arrivals") == self._threshold
        )
        self.table.upsert(
            alerts_df.withColumn("reached_at", array_max("arrivals")), batch
        )

    def _remember(self, views_df: DataFrame, batch: MicroBatch) -> None:
        """Upsert the earliest arrival times for each key that has new views and no alert yet."""
        earliest_df = (
            top_n_per_group(views_df, COUNT_KEY, ["received_at"], self._threshold)
            .groupBy(COUNT_KEY)
            .agg(collect_list("received_at").alias("new"))
        )
        with cached(earliest_df):
            stored_arrivals = coalesce("arrivals", array())
            merged = F.slice(
                sort_array(concat(stored_arrivals, "new")), 1, self._threshold
            )
            self._memory.upsert(
                read_matching_rows(self._memory, earliest_df)
                .join(earliest_df, COUNT_KEY, "right")
                .filter(size(stored_arrivals) < self._threshold)
                .withColumn("arrivals", merged),
                batch,
            )
