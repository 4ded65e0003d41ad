"""Parsing and arithmetic for UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and casts to ``timestamp`` are deliberately avoided: they use the
session time zone and shift timestamps that fall within a daylight saving time transition.
"""

from datetime import date, datetime, timedelta
from itertools import batched

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    make_dt_interval,
    rlike,
    substring,
    timestamp_seconds,
    unix_micros,
    when,
    window,
)

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR

WHOLE_DAY = "whole day"

_EPOCH = datetime(1970, 1, 1)
_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_DAY_FIRST_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d\d)\t(\d\d:\d\d:\d\d)\tUTC\z"


def parse_event_time(column: str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss UTC`` timestamp, returning null if invalid."""
    return when(
        _matches(column, rf"\A{_TIME_PATTERN} UTC\z"), parse_time_prefix(column)
    )


def parse_window_time(column: str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    return when(_matches(column, rf"\A{_TIME_PATTERN}\z"), parse_time_prefix(column))


def parse_day_first_time(column: str) -> Column:
    """Parse ``d/M/yy<tab>HH:mm:ss<tab>UTC`` (years 2000 to 2099), returning null if invalid."""
    year_first = f"regexp_replace({column}, r'{_DAY_FIRST_PATTERN}', '20$3-$2-$1 $4')"
    return when(_matches(column, _DAY_FIRST_PATTERN), parse_time_prefix(year_first))


def parse_time_prefix(column: str) -> Column:
    """Parse the leading date and time of an ISO string, ignoring anything after the seconds."""
    return expr(f"try_cast(left({column}, {_TIME_LENGTH}) AS timestamp_ntz)")


def time_literal(value: date | datetime) -> Column:
    """Build a UTC literal. ``lit`` would interpret a naive datetime in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring(timestamp.cast("string"), 1, _TIME_LENGTH)


def window_label() -> Column:
    """Format window_start and window_end as ``HH:mm - HH:mm``, or ``WHOLE_DAY`` if grain is 'day'.

    The label does not include the date.
    """
    start, end = (
        f"concat(lpad(hour({bound}), 2, '0'), ':', lpad(minute({bound}), 2, '0'))"
        for bound in ("window_start", "window_end")
    )
    label = f"if(grain = 'day', '{WHOLE_DAY}', concat({start}, ' - ', {end}))"
    return expr(f"{label} AS window_label")


def duration_seconds(duration: str) -> int:
    """The whole seconds in a duration such as ``1 hour 30 minutes``."""
    terms = batched(duration.lower().split(), 2)
    amounts_by_unit = {
        f"{unit.removesuffix('s')}s": int(amount) for amount, unit in terms
    }
    return timedelta(**amounts_by_unit) // timedelta(seconds=1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(18,6)") * 1000).cast("long")


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return timestamp + make_dt_interval(hours=lit(hours).cast("int"))


def day_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the hour, aliased as window_start. Rows with a null timestamp are dropped."""
    return window(timestamp, "1 hour").getField("start").alias("window_start")


def to_epoch_hours(timestamp: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, for counting and ranges."""
    return floor(seconds_between(time_literal(_EPOCH), timestamp) / SECONDS_PER_HOUR)


def from_epoch_hours(epoch_hours: Column) -> Column:
    """Convert a ``to_epoch_hours`` value to the timestamp at the start of that hour."""
    return add_hours(time_literal(_EPOCH), epoch_hours)


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a second-precision timestamp to seconds since the Unix epoch."""
    return seconds_between(time_literal(_EPOCH), timestamp)


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert a ``to_epoch_seconds`` value back to a timestamp."""
    return from_instant(timestamp_seconds(epoch_seconds))


def to_instant(timestamp: Column) -> Column:
    """Convert a second-precision UTC value to the ``timestamp`` type that watermarks require."""
    return timestamp_seconds(seconds_between(time_literal(_EPOCH), timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return time_literal(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        instant
    )


def _matches(column: str, pattern: str) -> Column:
    return rlike(column, lit(pattern))
