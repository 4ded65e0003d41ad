"""Watermarking that bounds streaming state by dropping late views."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfpulse.functions.times import (
    HOURS_PER_DAY,
    from_instant,
    add_hours,
    to_instant,
)

# Spark's watermark starts at the Unix epoch. Shift times by whole days so year 1 falls after it.
_SHIFT_HOURS = 720_000 * HOURS_PER_DAY


def compute_with_watermark(
    views_df: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    delay_seconds: int | None,
) -> DataFrame:
    """Apply ``compute`` with a watermark ``delay_seconds`` behind the latest event time.

    If ``delay_seconds`` is None, no watermark is set and state is never evicted.
    """
    if delay_seconds is None:
        return compute(views_df)
    shifted_time = to_instant(add_hours(col("event_time"), _SHIFT_HOURS))
    shifted_df = views_df.withColumn("event_time", shifted_time)
    result_df = compute(
        shifted_df.withWatermark("event_time", f"{delay_seconds} seconds")
    )
    return result_df.withColumns(
        {
            name: unshift_timestamp(col(name))
            for name, dtype in result_df.dtypes
            if dtype == "timestamp"
        }
    )


def unshift_timestamp(instant: Column) -> Column:
    """Convert a shifted instant, such as the stream's watermark, back to its original UTC time."""
    return add_hours(from_instant(instant), -_SHIFT_HOURS)
