"""Explicit schemas for all input and stored datasets.

Timestamps are UTC and stored as ``timestamp_ntz``, so results do not depend on the session or
system time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``base``, overriding the types of existing columns and appending new ones."""
    return schema(**{field.name: field.dataType for field in base} | columns)


SHOP_EVENT = schema(
    event_time=STRING,
    event_type=STRING,
    product_id=LONG,
    category_id=LONG,
    category_code=STRING,
    brand=STRING,
    price=DoubleType(),
    user_id=LONG,
    user_session=STRING,
)

# One line of an archived CSV file.
FILE_LINE = schema(file_name=STRING, line_no=LONG, line_text=STRING)

# One topic record; msg_value holds the message payload as UTF-8 JSON.
TOPIC_RECORD = schema(
    msg_offset=LONG, msg_partition=LONG, received_at=TIMESTAMP, msg_value=BinaryType()
)

PUBLISHED_MESSAGE = schema(
    event_time=STRING,
    event_type=STRING,
    product_id=LONG,
    category_id=LONG,
    user_id=LONG,
)

# Consumers read IDs as strings because other producers send them that way.
CONSUMED_MESSAGE = schema(
    event_time=STRING, event_type=STRING, product_id=STRING, user_id=STRING
)

# Counts from a store that does not enforce column types.
UNTYPED_SNAPSHOT = schema(
    window_start=STRING,
    window_end=STRING,
    product_id=STRING,
    view_count=STRING,
    updated_at=STRING,
)

# grain is 'hour' or 'day'; origin, run_id and batch_id identify the job that wrote the row.
SNAPSHOT = schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    product_id=STRING,
    view_count=LONG,
    updated_at=STRING,
    grain=STRING,
    origin=STRING,
    run_id=LONG,
    batch_id=LONG,
)

# Mismatches between the snapshot and recomputed counts.
COUNT_DIFFERENCE = schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    grain=STRING,
    product_id=STRING,
    stored_views=LONG,
    recounted_views=LONG,
)

# The complete result that one micro-batch of a count stream wrote to its sink.
SINK_BATCH = schema(
    run_id=LONG,
    batch_id=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    product_id=STRING,
    view_count=LONG,
)

CATALOG = schema(product_id=STRING, product_name=STRING)
CATALOG_UPDATE = schema(update_id=LONG, product_id=STRING, product_name=STRING)

# update_id identifies the update that set the name; action is the row's latest merge action.
MERGED_CATALOG = extend_schema(CATALOG, update_id=LONG, action=STRING)

COUNT_KEY = ["window_start", "product_id"]
COUNT_COLUMNS = ["window_start", "window_end", "product_id", "view_count"]
BATCH_KEY = ["run_id", "batch_id"]
