"""Streaming queries that each maintain their own table.

All of them avoid sending every view of a hot key to one task, and upsert only a batch's changed rows.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.times import hour_start
from shelfpulse.operators.engagement import user_activity, visits
from shelfpulse.operators.ordered import with_row_number
from shelfpulse.operators.reports import global_ranking_order
from shelfpulse.operators.views import sum_sliding_windows, window_counts
from shelfpulse.schemas import COUNT_KEY, LONG, STRING, TIMESTAMP, schema
from shelfpulse.scratch import cached
from shelfpulse.sources.paths import Location, SharedPath
from shelfpulse.sources.table import MicroBatch, Table
from shelfpulse.sources.topics import Topic
from shelfpulse.streaming.lateness import compute_with_watermark
from shelfpulse.streaming.runs import UNTIL_STOPPED, StreamOptions, StreamRun
from shelfpulse.streaming.sums import add_stored_counts


class LiveTable:
    """A streaming table of hourly view counts. Subclasses override compute, write or read.

    ``columns`` is the table schema and ``key`` its primary key, led by the partitioning timestamp.
    ``has_state`` is false for subclasses that keep state in tables, where a watermark has no effect.
    """

    columns = schema(
        window_start=TIMESTAMP, window_end=TIMESTAMP, product_id=STRING, view_count=LONG
    )
    key = COUNT_KEY
    has_state = True

    def __init__(self, spark: SparkSession, location: Location):
        self.table = Table(
            SharedPath(spark, location), self.columns, self.key, self.key[0]
        )

    def start(
        self,
        topic: Topic,
        options: StreamOptions = UNTIL_STOPPED,
        lateness_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        Without ``lateness_seconds``, late views are never dropped and the state grows unbounded.
        """
        if lateness_seconds is not None and not self.has_state:
            raise ValueError(
                "This live table keeps no stream state for a lateness limit to bound."
            )
        run = StreamRun(self.table, options)
        result_df = compute_with_watermark(
            run.views(topic), self.compute, lateness_seconds
        )
        return run.start(result_df, "update", self.write)

    def compute(self, views: DataFrame) -> DataFrame:
        """Transform the stream of views into the streaming result."""
        return window_counts(views)

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Upsert the rows changed by one micro-batch."""
        self.table.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        """Return the current result, whether or not the stream is running."""
        return self.table.read()


class ConsoleRanking(LiveTable):
    """Hourly counts ranked across all windows, with the top rows printed after every batch."""

    def __init__(self, spark: SparkSession, location: Location, shown: int = 20):
        super().__init__(spark, location)
        self._shown = shown
        self._head: list[Row] = []

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        super().write(batch_df, batch)
        # Counts only increase, so the new top N is a subset of the previous top N and the changed rows.
        updates_df = self.table.last_written() if self._head else self.table.read()
        # Collect timestamps as strings: the end of the last hour of 9999 overflows Python's datetime.
        string_casts = {
            name: col(name).cast("string") for name in ("window_start", "window_end")
        }
        top_updates_df = (
            updates_df.orderBy(global_ranking_order())
            .limit(self._shown)
            .withColumns(string_casts)
        )
        candidates = [*self._head, *top_updates_df.collect()]
        latest_by_key = {(row.window_start, row.product_id): row for row in candidates}
        ranked_keys = sorted(
            latest_by_key, key=lambda key: (-latest_by_key[key].view_count, key)
        )
        self._head = [latest_by_key[key] for key in ranked_keys[: self._shown]]

        print(f"Ranking after batch {batch.batch_id}")
        for rank, (start, end, product, views) in enumerate(self._head, 1):
            print(
                f"{rank:>4}  {start} to {end}  {views:>10} views  product {product}",
                flush=True,
            )

    def read(self) -> DataFrame:
        return with_row_number(self.table.read(), global_ranking_order(), "rank")


class SlidingCounts(LiveTable):
    """View counts in one-hour windows sliding every ten minutes, to catch bursts that span two hours.

    Streaming sliding windows would add every view to the state and to each write six times.
    Instead, the stream counts ten-minute tumbling windows, and reads sum six of them per window.
    """

    _WIDTH, _STEP = "1 hour", "10 minutes"

    def compute(self, views: DataFrame) -> DataFrame:
        return window_counts(views, self._STEP)

    def read(self) -> DataFrame:
        return sum_sliding_windows(self.table.read(), self._WIDTH, self._STEP)


class DistinctCounts(LiveTable):
    """Hourly counts of views deduplicated by event time, product and user.

    Streaming deduplication would shuffle every duplicate. Here duplicates are dropped map-side, and
    distinct views are stored in a second table, of which a batch reads only the affected days.
    """

    has_state = False

    _IDENTITY = ("event_time", "product_id", "user_id")

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location)
        seen_schema = schema(
            event_time=TIMESTAMP,
            product_id=STRING,
            user_id=STRING,
            window_start=TIMESTAMP,
        )
        self._seen = Table(
            self.table.root / "seen", seen_schema, self._IDENTITY, "window_start"
        )

    def compute(self, views: DataFrame) -> DataFrame:
        return views.select(*self._IDENTITY, hour_start("event_time"))

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Counts derive from the last write to the seen table, so a failure between the writes is safe.
        if self._seen.last_batch() != batch:
            with cached(batch_df.distinct()) as views:
                seen_df = self._seen.read(days=self._seen.days_of(views))
                join_condition = [
                    views[name].eqNullSafe(seen_df[name]) for name in self._IDENTITY
                ]
                self._seen.upsert(
                    views.join(seen_df, join_condition, "left_anti"), batch
                )
        with cached(window_counts(self._seen.last_written())) as new_counts:
            self.table.upsert(add_stored_counts(self.table, new_counts), batch)


class ViewerEstimates(LiveTable):
    """Exact hourly view counts with an approximate count of distinct viewers."""

    columns = schema(
        window_start=TIMESTAMP, product_id=STRING, view_count=LONG, viewers=LONG
    )

    # HyperLogLog sketch with 2^12 buckets: a few bytes at low cardinality, 4 KB at most, 1.6% error.
    _LG_BUCKETS = 12

    def compute(self, views: DataFrame) -> DataFrame:
        # Prefix every id because the sketch ignores empty strings, which are valid ids here.
        sketch = hll_sketch_agg(concat(lit("user "), "user_id"), self._LG_BUCKETS)
        return (
            views.groupBy(window("event_time", "1 hour"), "product_id")
            .agg(
                count("*").alias("view_count"),
                hll_sketch_estimate(sketch).alias("viewers"),
            )
            .withColumn("window_start", col("window.start"))
        )


class UserVisits(LiveTable):
    """Each user's views sessionized into visits, including visits that are still open.

    Session windows would send all of a crawler's views to one task and do not support update mode.
    Instead, the stream aggregates activity per half hour and sessionization happens on read, which
    also lets a late view merge two visits.
    """

    columns = schema(
        slot=TIMESTAMP,
        user_id=STRING,
        product_id=STRING,
        first_view=TIMESTAMP,
        last_view=TIMESTAMP,
        views=LONG,
    )
    key = ["slot", "user_id", "product_id"]

    def compute(self, views: DataFrame) -> DataFrame:
        return user_activity(views)

    def read(self) -> DataFrame:
        return visits(self.table.read())
