"""Message topics backed by Kafka, or by a directory of Parquet files when there is no broker.

Both return records with the ``schemas.TOPIC_RECORD`` columns.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise
from operator import or_
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming.listener import SourceProgress

from shelfpulse.functions.times import from_instant
from shelfpulse.schemas import TOPIC_RECORD
from shelfpulse.sources.deliveries import append_idempotent
from shelfpulse.sources.paths import Location, SharedPath

EARLIEST = "earliest"
LATEST = "latest"

# EARLIEST, LATEST, or the first offset to read in each partition.
StartPosition = str | Mapping[int, int]

# monotonically_increasing_id stores the row number within a task in the lower 33 bits.
_ROWS_PER_TASK = 1 << 33

_DELIVERY_PATTERN = re.compile(r"(?P<number>\d{9})-(?P<label>.+)")

# By default the connector reads each topic partition in a single task, even in a skewed batch.
_KAFKA_DEFAULTS = {"maxRecordsPerPartition": "1000000"}


def get_next_offsets(records_df: DataFrame) -> dict[int, int]:
    """Return the offset after the last record of each topic partition."""
    max_offsets_df = records_df.groupBy("msg_partition").agg(F.max("msg_offset"))
    return {
        partition: max_offset + 1 for partition, max_offset in max_offsets_df.collect()
    }


class FolderTopic:
    """A topic stored as Parquet files, read recursively. ``options`` go to the file source."""

    def __init__(self, spark: SparkSession, location: Location, **options: str):
        self.spark = spark
        self.address = str(location)
        self._path = SharedPath(spark, location)
        self._options = {"recursiveFileLookup": "true", **options}

    def create(self) -> None:
        """Create the directory so that consumers can start before the first message arrives."""
        self._path.make_folder()

    def records(self) -> DataFrame:
        """Read all records currently in the topic."""
        reader = self.spark.read.schema(TOPIC_RECORD).options(**self._options)
        return reader.parquet(str(self._path))

    def resolve(self, start: StartPosition) -> StartPosition:
        """Resolve LATEST to explicit offsets so that the start position is stable over time."""
        return get_next_offsets(self.records()) if start == LATEST else start

    def stream(self, start: StartPosition = EARLIEST) -> DataFrame:
        """Stream records from ``start``. Unlisted partitions are read from the beginning."""
        reader = self.spark.readStream.schema(TOPIC_RECORD).options(**self._options)
        records_df = reader.parquet(str(self._path))
        if start == EARLIEST:
            return records_df
        return records_df.filter(_build_offset_filter(self.resolve(start)))

    def publish(self, messages_df: DataFrame, label: str) -> None:
        """Append msg_value idempotently by label. Each task writes its own topic partition.

        Each delivery gets its own offset range, above those of all earlier deliveries.
        """
        deliveries = filter(None, map(_DELIVERY_PATTERN.fullmatch, self._path.names()))
        numbers_by_label = {
            delivery["label"]: int(delivery["number"]) for delivery in deliveries
        }
        delivery_number = numbers_by_label.get(
            label, max(numbers_by_label.values(), default=0) + 1
        )
        base_offset = delivery_number * _ROWS_PER_TASK
        records_df = messages_df.select(
            (monotonically_increasing_id() % _ROWS_PER_TASK + base_offset).alias(
                "msg_offset"
            ),
            spark_partition_id().cast("long").alias("msg_partition"),
            from_instant(current_timestamp()).alias("received_at"),
            "msg_value",
        )
        append_idempotent(records_df, self._path, f"{delivery_number:09d}-{label}")

    def backlog(self, progress: SourceProgress, records_read: int) -> int:
        """Return the number of unread records. Only Parquet footers are read."""
        return self.records().count() - records_read


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Needs Spark's ``spark-sql-kafka`` package; ``options`` go to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str]

    @property
    def address(self) -> str:
        return f"kafka://{self.servers}/{self.name}"

    def create(self) -> None:
        """Do nothing; topic creation is left to the broker."""

    def records(self) -> DataFrame:
        """Read all records that the broker still retains."""
        reader = self.spark.read.format("kafka").options(
            **self.source_options(EARLIEST)
        )
        return to_topic_records(reader.load())

    def resolve(self, start: StartPosition) -> StartPosition:
        """Return ``start`` unchanged, as the connector checkpoints its own starting offsets."""
        return start

    def source_options(self, start: StartPosition) -> dict[str, str]:
        """Build the Kafka source options. Explicit offsets must cover every partition."""
        offsets = (
            start if isinstance(start, str) else json.dumps({self.name: dict(start)})
        )
        subscription_options = {"subscribe": self.name, "startingOffsets": offsets}
        return _KAFKA_DEFAULTS | self._connection() | subscription_options

    def stream(self, start: StartPosition = EARLIEST) -> DataFrame:
        """Stream records from ``start``."""
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(start)
        )
        return to_topic_records(reader.load())

    def publish(self, messages_df: DataFrame, label: str) -> None:
        """Publish msg_value without a message key, to avoid partition skew from popular products.

        The connector is not transactional, so a batch replayed after a crash is sent again.
        """
        writer = messages_df.select(col("msg_value").alias("value")).write.format(
            "kafka"
        )
        writer.options(**self._connection(), topic=self.name).save()

    def backlog(self, progress: SourceProgress, records_read: int) -> int:
        """Return the consumer lag at the end of a batch, as of when the batch was planned."""
        end_offsets = json.loads(progress.endOffset)[self.name]
        latest_offsets = json.loads(progress.latestOffset)[self.name]
        return sum(
            offset - end_offsets.get(partition, 0)
            for partition, offset in latest_offsets.items()
        )

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


Topic = FolderTopic | KafkaTopic


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("msg_partition"),
        from_instant(col("timestamp")).alias("received_at"),
        col("value").alias("msg_value"),
    )


def is_kafka(address: str) -> bool:
    """Return whether a topic address points to a Kafka broker rather than a directory."""
    return urlsplit(address).scheme == "kafka"


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name`` or at a directory path.

    Either may end in ``?option=value&...`` to set Spark source options, such as a per-batch limit.
    """
    location, _, query_string = address.partition("?")
    url = urlsplit(location)
    options = dict(parse_qsl(query_string))
    if not is_kafka(location):
        return FolderTopic(spark, location, **options)
    topic_name = url.path.strip("/")
    if not url.netloc or not topic_name:
        raise ValueError(f"Expected kafka://host:port/name, not {address}")
    return KafkaTopic(spark, url.netloc, topic_name, options)


def _build_offset_filter(start_offsets: Mapping[int, int]) -> Column:
    """Build a balanced OR tree of simple offset comparisons for Parquet predicate pushdown."""
    # Partition IDs become strings after a JSON round trip.
    start_offsets = {
        int(partition_id): start for partition_id, start in start_offsets.items()
    }
    partition = col("msg_partition")
    offset = col("msg_offset")
    predicates = [
        (partition == partition_id) & (offset >= start)
        for partition_id, start in start_offsets.items()
    ]
    # Parquet cannot skip data on NOT IN, so match the remaining partitions with ranges.
    bounds = [-(2**63), *sorted(start_offsets), 2**63 - 1]
    predicates += [
        partition.between(a + 1, b - 1) for a, b in pairwise(bounds) if b - a > 1
    ]
    while len(predicates) > 1:
        predicates = [reduce(or_, pair) for pair in batched(predicates, 2)]
    return predicates[0]
