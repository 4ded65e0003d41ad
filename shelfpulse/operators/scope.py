"""Filters that select the time windows a report covers."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfpulse.functions.times import WHOLE_DAY, day_start, time_literal, window_label

_CAPTIONS = {
    "all": "all windows",
    "newest": "newest window",
    "newest-day": "newest day",
}
_LABEL_PATTERN = re.compile(rf"\d\d:\d\d - \d\d:\d\d|{WHOLE_DAY}")
_DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\d")


def filter_hourly_counts(counts: DataFrame) -> DataFrame:
    """Return only the hourly counts, excluding daily rollups."""
    return counts.filter(col("grain") == "hour")


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


@dataclass(frozen=True)
class Scope:
    """The time windows to include in a report.

    ``choice`` is 'all', 'newest' (the latest window), 'newest-day', an ISO date, an ISO timestamp
    (the hour starting then), or a label like '08:00 - 09:00' (that window on every day). Selecting
    an hour never matches a daily rollup.
    """

    choice: str = "all"

    def __post_init__(self):
        if self.choice in _CAPTIONS or _LABEL_PATTERN.fullmatch(self.choice):
            return
        try:
            utc_time(self.choice)
        except ValueError:
            raise ValueError(
                f"A scope is {', '.join(_CAPTIONS)}, a date, a time or a label, not {self.choice!r}"
            ) from None

    @property
    def caption(self) -> str:
        """The display text for this scope in a report."""
        return _CAPTIONS.get(self.choice, f"window {self.choice}")

    def day(self, get_latest_date: Callable[[], date | None]) -> date | None:
        """Return the date that contains the whole scope, or None if it is not limited to one."""
        if self.choice == "all" or _LABEL_PATTERN.fullmatch(self.choice):
            return None
        return (
            get_latest_date()
            if self.choice in _CAPTIONS
            else utc_time(self.choice).date()
        )

    def apply(self, counts: DataFrame) -> DataFrame:
        """Filter the counts to this scope."""
        start = col("window_start")
        if self.choice == "all":
            return counts
        if self.choice == "newest":
            return counts.filter(start == counts.agg(F.max(start)).scalar())
        if self.choice == "newest-day":
            return counts.filter(start >= counts.agg(day_start(F.max(start))).scalar())
        if _LABEL_PATTERN.fullmatch(self.choice):
            return counts.filter(window_label() == self.choice)
        selected_start = time_literal(utc_time(self.choice))
        if _DATE_PATTERN.fullmatch(self.choice):
            return counts.filter(day_start(start) == selected_start)
        return filter_hourly_counts(counts).filter(start == selected_start)


ALL_WINDOWS = Scope("all")
NEWEST_WINDOW = Scope("newest")
NEWEST_DAY = Scope("newest-day")
