"""A durable log of per-batch metrics for the counting stream."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from shelfpulse.functions.columns import coalesce_zero
from shelfpulse.schemas import LONG, STRING, schema
from shelfpulse.scratch import cached
from shelfpulse.sources.paths import SharedPath
from shelfpulse.sources.table import MicroBatch
from shelfpulse.sources.topics import Topic
from shelfpulse.streaming.lateness import unshift_timestamp
from shelfpulse.streaming.runs import StreamRun
from shelfpulse.streaming.sums import read_matching_rows

_ENTRY_SCHEMA = schema(
    batch_id=LONG,
    messages_read=LONG,
    views_read=LONG,
    late_views_dropped=LONG,
    rows_written=LONG,
    state_rows=LONG,
    messages_so_far=LONG,
    backlog=LONG,
    watermark=STRING,
    duration_ms=LONG,
)

_FLUSH_SECONDS = 120


class ProgressLog(StreamingQueryListener):
    """A listener that writes one JSON file per micro-batch of the monitored stream.

    Spark's late-data metric counts partially aggregated rows, not views. This log computes the exact
    number of dropped views as the views read minus the increase in the stream's counts.
    """

    def __init__(self, log_dir: SharedPath, topic: Topic):
        self._folder = log_dir
        self._topic = topic
        self._views_metric = uuid4().hex
        self._ended: set[str] = set()
        self._news = Condition()
        self._failure: Exception | None = None
        log_dir.make_folder()
        file_names = log_dir.names()
        self._last = (log_dir / file_names[-1]).read_json() if file_names else {}
        log_dir.spark.streams.addListener(self)

    def measure_views(self, views: DataFrame) -> DataFrame:
        return views.observe(self._views_metric, count("*").alias("views"))

    @contextmanager
    def measuring(
        self, counts: DataFrame, batch: MicroBatch, mode: str, run: StreamRun
    ) -> Iterator[None]:
        """Save batch statistics before the block writes the counts, so they are available on replay."""
        with cached(counts):
            row_count, view_count = counts.agg(
                count("*"), coalesce_zero(F.sum("view_count"))
            ).first()
            stats = {
                "rows": row_count,
                "views": None if mode == "complete" else view_count,
            }
            if mode == "update":
                stored_df = read_matching_rows(run.table, counts)
                stats["views"] -= _sum_column(
                    stored_df.filter(col("run_id") == batch.run_id)
                )
            elif mode == "append":
                stats["state"] = str(run.checkpoint)
            if not self._note(batch.batch_id).exists():
                self._note(batch.batch_id).create_json(stats)
            yield

    def close(self, query: StreamingQuery) -> None:
        """Wait until every batch of a terminated query is logged, then remove the listener."""
        with self._news:
            flushed = self._news.wait_for(
                lambda: query.runId in self._ended, _FLUSH_SECONDS
            )
        self._folder.spark.streams.removeListener(self)
        if self._failure or not flushed:
            raise RuntimeError(
                f"The progress log {self._folder} is incomplete"
            ) from self._failure

    def read(self) -> DataFrame:
        """Return all log entries, each with the watermark in effect for its batch, if any."""
        entries = self._folder.spark.read.schema(_ENTRY_SCHEMA).json(str(self._folder))
        raw_watermark = col("watermark").cast("timestamp")
        watermark = when(
            unix_micros(raw_watermark) > 0, unshift_timestamp(raw_watermark)
        )
        return entries.withColumn("watermark", watermark)

    def onQueryStarted(self, event) -> None:
        """Nothing is logged before the first batch."""

    def onQueryProgress(self, event) -> None:
        if self._views_metric not in event.progress.observedMetrics:
            return
        try:
            self._last = self._entry(event.progress)
            (self._folder / f"{event.progress.batchId:010d}.json").create_json(
                self._last
            )
        except Exception as error:
            # Spark only logs a listener's errors, so close() has to report this one.
            self._failure = error
            raise

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def _note(self, batch_id: int) -> SharedPath:
        return self._folder / "_results" / f"{batch_id:010d}.json"

    def _entry(self, progress: StreamingQueryProgress) -> dict:
        views_read = progress.observedMetrics[self._views_metric].views
        total_messages = self._last.get("messages_so_far", 0) + progress.numInputRows
        stats = self._note(progress.batchId).read_json()
        pending_views = 0
        views_counted = views_read if stats["views"] is None else stats["views"]
        if "state" in stats:
            # In append mode, the counts of open windows exist only in the state store.
            reader = self._folder.spark.read.option("batchId", progress.batchId)
            pending_views = _sum_column(
                reader.load(stats["state"], "statestore"), "value.count"
            )
            views_counted += pending_views - self._last.get("views_held_back", 0)
        return {
            "batch_id": progress.batchId,
            "messages_read": progress.numInputRows,
            "views_read": views_read,
            "late_views_dropped": views_read - views_counted,
            "views_held_back": pending_views,
            "rows_written": stats["rows"],
            "state_rows": sum(
                operator.numRowsTotal for operator in progress.stateOperators
            ),
            "messages_so_far": total_messages,
            "backlog": self._topic.backlog(progress.sources[0], total_messages),
            "watermark": progress.eventTime.get("watermark"),
            "duration_ms": progress.batchDuration,
        }


def _sum_column(df: DataFrame, column: str = "view_count") -> int:
    return df.agg(coalesce_zero(F.sum(column))).first()[0]
