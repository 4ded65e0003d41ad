"""Hourly counts computed directly from CSV files as they land in a directory, without a broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.times import from_epoch_hours, to_epoch_hours, add_hours
from shelfpulse.operators.event_lines import (
    find_damaged_files,
    is_accepted_view,
    parse_events,
)
from shelfpulse.schemas import COUNT_KEY, LONG, STRING, TIMESTAMP, schema
from shelfpulse.scratch import cached
from shelfpulse.sources.deliveries import append_idempotent, read_deliveries
from shelfpulse.sources.event_files import file_name, stream_lines, with_line_positions
from shelfpulse.sources.paths import Location, SharedPath
from shelfpulse.sources.table import MicroBatch, Table
from shelfpulse.streaming.runs import UNTIL_STOPPED, StreamOptions, StreamRun
from shelfpulse.streaming.sums import add_stored_counts

_COUNTS_SCHEMA = schema(
    window_start=TIMESTAMP, window_end=TIMESTAMP, product_id=LONG, view_count=LONG
)
_REJECTED_SCHEMA = schema(file_name=STRING, line_text=STRING, reason=STRING, lines=LONG)


class FolderCounts:
    """View counts from both well-formed and damaged files, which are distinguished by header.

    The table is the only state: each batch adds its views to the stored counts of the affected
    days, exactly once.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.table = Table(
            SharedPath(spark, location), _COUNTS_SCHEMA, COUNT_KEY, "window_start"
        )
        self._rejected = self.table.root / "quarantine"

    def start(
        self, input_dir: Location, options: StreamOptions = UNTIL_STOPPED
    ) -> StreamingQuery:
        """Watch a directory. Files must land atomically; each is read once, even after restarts."""
        lines_df = stream_lines(self.table.root.spark, input_dir)
        return StreamRun(self.table, options).start(lines_df, "update", self._add)

    def read(self) -> DataFrame:
        """Read the current counts."""
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Read the rejected lines: file_name, line_text, reason and the number of occurrences."""
        return read_deliveries(self._rejected, _REJECTED_SCHEMA)

    def _add(self, lines_df: DataFrame, batch: MicroBatch) -> None:
        lines_df = with_line_positions(lines_df)
        window_start = from_epoch_hours(col("hour"))
        # A batch has at most event_files.FILES_PER_BATCH files, which bounds the broadcast size.
        flagged_df = lines_df.drop("place").join(
            broadcast(find_damaged_files(lines_df)), "whole_file", "left"
        )
        with cached(
            _count_views_and_rejects(
                parse_events(flagged_df, col("is_damaged").isNotNull())
            )
        ) as counts_df:
            rejected_df = counts_df.filter(col("reject").isNotNull()).select(
                "reject.*", "lines"
            )
            append_idempotent(
                rejected_df, self._rejected, f"{batch.run_id}-{batch.batch_id}"
            )
            increments_df = counts_df.filter(col("reject").isNull()).select(
                window_start.alias("window_start"),
                add_hours(window_start, 1).alias("window_end"),
                "product_id",
                col("lines").alias("view_count"),
            )
            self.table.upsert(add_stored_counts(self.table, increments_df), batch)


def _count_views_and_rejects(events_df: DataFrame) -> DataFrame:
    """Count views by hour and product, and rejected lines by text, in a single parsing pass."""
    is_rejected = col("reason").isNotNull()
    reject = struct(
        file_name(col("file_path")).alias("file_name"), "line_text", "reason"
    )
    return (
        events_df.filter(is_rejected | is_accepted_view())
        .groupBy(
            to_epoch_hours(col("event_time")).alias("hour"),
            "product_id",
            when(is_rejected, reject).alias("reject"),
        )
        .agg(count("*").alias("lines"))
    )
