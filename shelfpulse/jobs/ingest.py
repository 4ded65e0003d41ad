"""Ingest raw input into typed tables, quarantining invalid records for inspection."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import DateType

from shelfpulse.operators.event_lines import parse_events
from shelfpulse.operators.messages import (
    pivot_daily_message_counts,
    faulty_messages,
    count_messages_by_class,
)
from shelfpulse.operators.views import extract_logged_views
from shelfpulse.schemas import (
    LONG,
    SHOP_EVENT,
    STRING,
    TIMESTAMP,
    TOPIC_RECORD,
    extend_schema,
    schema,
)
from shelfpulse.scratch import materialize
from shelfpulse.sources.event_files import file_name, stream_lines
from shelfpulse.sources.paths import Location, SharedPath
from shelfpulse.sources.table import Table

log = logging.getLogger(__name__)

_LOADED_LINE_SCHEMA = extend_schema(
    SHOP_EVENT,
    event_time=TIMESTAMP,
    file_name=STRING,
    line_text=STRING,
    reason=STRING,
    outcome=STRING,
)
_VIEW_SCHEMA = schema(
    event_date=DateType(),
    event_time=TIMESTAMP,
    product_id=LONG,
    category_id=LONG,
    user_id=LONG,
)


class EventTable:
    """Typed events loaded from CSV files, with a quarantine for lines that violate the schema.

    Both are partitions of one Parquet dataset, written in a single pass by a file stream. The
    checkpoint tracks processed files, so reloading them is a no-op, and partial output from a
    failed load is not visible to readers.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self._root = SharedPath(spark, location)
        self._rows = self._root / "rows"

    def load(self, input_path: Location, damaged: bool = False) -> None:
        """Load new files from a directory, repairing malformed lines first if ``damaged`` is set."""
        is_valid = col("reason").isNull()
        parsed_df = parse_events(
            stream_lines(self._root.spark, input_path), damaged
        ).select(
            *(when(is_valid, col(name)).alias(name) for name in SHOP_EVENT.names),
            when(~is_valid, file_name(col("file_path"))).alias("file_name"),
            when(~is_valid, col("line_text")).alias("line_text"),
            "reason",
            when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
        )
        (
            parsed_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .trigger(availableNow=True)
            .start(str(self._rows), checkpointLocation=str(self._root / "progress"))
            .awaitTermination()
        )

    def events(self) -> DataFrame:
        """Return the accepted events."""
        return self._with_outcome("accepted").select(SHOP_EVENT.names)

    def quarantine(self) -> DataFrame:
        """Return file_name, line_text and reason for each rejected line."""
        return self._with_outcome("quarantined").select(
            "file_name", "line_text", "reason"
        )

    def _with_outcome(self, outcome: str) -> DataFrame:
        df = self._root.spark.read.schema(_LOADED_LINE_SCHEMA).parquet(str(self._rows))
        return df.filter(col("outcome") == outcome)


class CleaningStats(NamedTuple):
    """Input and output row counts for one ``store_views`` run."""

    rows_read: int
    rows_kept: int


def view_table(spark: SparkSession, location: Location) -> Table:
    """Return the table of valid views. ``read(days=[...])`` scans only those date partitions."""
    return Table(SharedPath(spark, location), _VIEW_SCHEMA, time_column="event_date")


def store_views(events_df: DataFrame, table: Table) -> CleaningStats:
    """Write valid view events to a ``view_table``, overwriting the affected date partitions."""
    input_metrics = Observation()
    output_metrics = Observation()
    row_count = count("*").alias("rows")
    projected_df = events_df.select(
        "event_time", "event_type", "product_id", "category_id", "user_id"
    )
    views_df = extract_logged_views(
        projected_df.observe(input_metrics, row_count)
    ).observe(output_metrics, row_count)
    output_df = views_df.withColumn("event_date", col("event_time").cast("date"))
    # The log is ordered by time, so each task writes few date partitions and no shuffle is needed.
    table.replace_days(output_df, gather=False)
    stats = CleaningStats(input_metrics.get["rows"], output_metrics.get["rows"])
    log.info("read %d rows and kept %d views", *stats)
    return stats


def message_quarantine(spark: SparkSession, location: Location) -> Table:
    """Return the table of invalid topic records, with partition, offset, raw bytes and reason."""
    table_schema = extend_schema(TOPIC_RECORD, reason=STRING)
    key_columns = ["msg_partition", "msg_offset"]
    return Table(SharedPath(spark, location), table_schema, key_columns, "received_at")


def validate_messages(records_df: DataFrame, quarantine: Table) -> DataFrame:
    """Upsert invalid records into a ``message_quarantine`` and return daily counts by class."""
    counts_df = materialize(count_messages_by_class(records_df))
    quarantine.upsert(faulty_messages(counts_df))
    return pivot_daily_message_counts(counts_df)
