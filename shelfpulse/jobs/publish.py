"""Publish view events from CSV files to a topic."""

import logging
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct, when

from shelfpulse.operators.event_lines import classify_lines
from shelfpulse.operators.messages import encode_messages
from shelfpulse.schemas import PUBLISHED_MESSAGE
from shelfpulse.scratch import cached
from shelfpulse.sources.deliveries import append_idempotent
from shelfpulse.sources.event_files import file_name, stream_lines
from shelfpulse.sources.paths import Location, SharedPath
from shelfpulse.sources.topics import Topic

log = logging.getLogger(__name__)


class PublishStats(NamedTuple):
    """Counts of published messages and rejected lines for one publisher run."""

    messages: int
    lines_set_aside: int


def publish_views(
    input_path: Location, topic: Topic, rejects: Location
) -> PublishStats:
    """Publish one JSON message for each view that has a product, a category and a user.

    Malformed lines and views with an invalid id are appended to the Parquet folder ``rejects`` as
    file_name, line_text and reason. Headers, empty lines and other events are skipped. That folder
    also holds a checkpoint for each topic, so a rerun or a restart after a crash publishes only
    what is missing. Raises FileNotFoundError if nothing exists at ``input_path``.
    """
    lines = stream_lines(topic.spark, input_path)
    rejects_path = SharedPath(topic.spark, rejects)
    checkpoint_path = (
        rejects_path / "_progress" / sha256(topic.address.encode()).hexdigest()[:16]
    )
    batch_stats = [PublishStats(0, 0)]
    topic.create()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_id = f"{(checkpoint_path / 'metadata').read_json()['id']}-{batch_id}"
        batch_stats.append(_publish_batch(batch_df, topic, rejects_path, delivery_id))

    writer = lines.writeStream.foreachBatch(publish_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=str(checkpoint_path)).awaitTermination()
    total_stats = PublishStats(*map(sum, zip(*batch_stats)))
    log.info("published %d messages and set %d lines aside", *total_stats)
    return total_stats


def _publish_batch(
    batch_df: DataFrame, topic: Topic, rejects: SharedPath, delivery_id: str
) -> PublishStats:
    line_class = col("line_class")
    is_valid = line_class == "kept_views"
    reject_record = struct(
        file_name(col("file_path")).alias("file_name"),
        "line_text",
        line_class.alias("reason"),
    )
    lines = (
        classify_lines(batch_df)
        .filter(line_class.isin("kept_views", "malformed_lines", "unusable_views"))
        .select(
            *PUBLISHED_MESSAGE.names,
            line_class,
            when(~is_valid, reject_record).alias("reject"),
        )
    )
    with cached(lines):
        append_idempotent(
            lines.filter(~is_valid).select("reject.*"),
            rejects,
            f"delivery={delivery_id}",
        )
        topic.publish(encode_messages(lines.filter(is_valid)), delivery_id)
        return PublishStats(*lines.agg(count_if(is_valid), count_if(~is_valid)).first())
