"""Encode, decode and classify JSON event messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    octet_length,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from shelfpulse.functions.columns import count_by_value, evaluate_once, coalesce_zero
from shelfpulse.functions.times import parse_event_time
from shelfpulse.operators.views import VIEW
from shelfpulse.schemas import CONSUMED_MESSAGE, PUBLISHED_MESSAGE

MESSAGE_CLASSES = ("bad_json", "not_view", "bad_time", "null_key", "counted")
ERROR_CLASSES = ("bad_json", "bad_time", "null_key")

# Placeholder that consumers of the topic expect for a missing event_time.
MISSING_TIME = "nan"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark ignores trailing content after a top-level value, so a message is parsed as the first of two
# array elements. The second is a sentinel with the message's hash, which trailing text cannot forge.
_SENTINEL_EXPR = "string(xxhash64(msg_value))"
_UTF8_TEXT_EXPR = "try_validate_utf8(string(msg_value))"
_WRAPPED_JSON_EXPR = (
    f"""concat('[', {_UTF8_TEXT_EXPR}, ',{{"user_id":"', {_SENTINEL_EXPR}, '"}}]')"""
)
_VALID_OBJECT_EXPR = f"if(size(elements) = 2 AND get(elements, 1).user_id = {_SENTINEL_EXPR}, elements[0], NULL)"

_MESSAGE_CLASS_EXPR = f"""CASE
    WHEN event_type IS NULL THEN 'bad_json'
    WHEN event_type != '{VIEW}' THEN 'not_view'
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN product_id IS NULL THEN 'null_key'
    ELSE 'counted'
END"""


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize each event to msg_value, a UTF-8 JSON object of two strings and three integers."""
    payloads = events.fillna({"event_time": MISSING_TIME}).to(PUBLISHED_MESSAGE)
    return payloads.select(to_json(struct("*")).cast("binary").alias("msg_value"))


def decode_messages(records: DataFrame) -> DataFrame:
    """Add event_time, event_type, product_id and user_id to batch or streaming records.

    All four are null unless msg_value is exactly one JSON object. An invalid timestamp nulls only
    event_time.
    """
    elements = from_json(
        expr(_WRAPPED_JSON_EXPR), ArrayType(CONSUMED_MESSAGE), _STRICT_JSON_OPTIONS
    )
    return (
        records.withColumn("elements", evaluate_once(elements))
        .withColumn("message", expr(_VALID_OBJECT_EXPR))
        .select(*records.columns, "message.*")
        .withColumn("event_time", evaluate_once(parse_event_time("event_time")))
    )


def classify_messages(records: DataFrame) -> DataFrame:
    """Decode the records and add message_class, the first match in ``MESSAGE_CLASSES``."""
    return decode_messages(records).withColumn(
        "message_class", expr(_MESSAGE_CLASS_EXPR)
    )


def extract_message_views(records: DataFrame) -> DataFrame:
    """Decode the records and return only the valid view events."""
    return (
        classify_messages(records)
        .filter("message_class = 'counted'")
        .drop("msg_value", "event_type", "message_class")
    )


def count_messages_by_class(records: DataFrame) -> DataFrame:
    """Count messages by received_date and message_class, with a separate row per invalid record.

    Those rows carry the original record in the fault column, so a single pass over the topic
    produces both the daily counts and the records to quarantine.
    """
    invalid_record = when(
        col("message_class").isin(*ERROR_CLASSES), struct(*records.columns)
    )
    return (
        classify_messages(records)
        .groupBy(
            col("received_at").cast("date").alias("received_date"),
            "message_class",
            invalid_record.alias("fault"),
        )
        .agg(count("*").alias("messages"))
    )


def pivot_daily_message_counts(class_counts: DataFrame) -> DataFrame:
    """Pivot to one row per received_date, with the total message count and a column per class."""
    return class_counts.groupBy("received_date").agg(
        F.sum("messages").alias("messages"),
        *count_by_value("message_class", MESSAGE_CLASSES, weight="messages"),
    )


def faulty_messages(class_counts: DataFrame) -> DataFrame:
    """Return the raw invalid records with a rejection reason. Non-view events are not included."""
    return class_counts.filter(col("fault").isNotNull()).select(
        "fault.*", col("message_class").alias("reason")
    )


def compute_partition_stats(records: DataFrame) -> DataFrame:
    """Compute the message count, bytes, offset range and missing offsets per topic partition."""
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return records.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        coalesce_zero(F.sum(octet_length("msg_value"))).alias("bytes"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count("*")).alias("missing_offsets"),
        F.max("received_at").alias("last_received"),
    )
