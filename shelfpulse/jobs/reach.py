"""Incrementally estimate daily and weekly distinct products and viewers from the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DateType

from shelfpulse.operators.sketches import daily_sketches, estimate_distinct_counts
from shelfpulse.operators.views import extract_logged_views
from shelfpulse.schemas import LONG, schema
from shelfpulse.sources.paths import Location, SharedPath
from shelfpulse.sources.table import Table

_DAILY_SKETCH_SCHEMA = schema(
    view_date=DateType(),
    views=LONG,
    product_sketch=BinaryType(),
    viewer_sketch=BinaryType(),
)


class DailyReach:
    """A table of daily sketches: one row of at most 256 KB per day, regardless of traffic."""

    def __init__(self, spark: SparkSession, location: Location):
        self._table = Table(
            SharedPath(spark, location), _DAILY_SKETCH_SCHEMA, ["view_date"]
        )

    def add(self, event_log: DataFrame) -> None:
        """Build sketches for each day in the event log and upsert them by date."""
        self._table.upsert(daily_sketches(extract_logged_views(event_log)))

    def estimates(self) -> DataFrame:
        """Return distinct-count estimates for each stored day and the week ending on it."""
        return estimate_distinct_counts(self._table.read())
