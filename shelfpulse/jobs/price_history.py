"""Persist each product's price and category history as a table."""

from pyspark.sql import DataFrame

from shelfpulse.operators.histories import build_price_history
from shelfpulse.sources.paths import Location, SharedPath
from shelfpulse.sources.table import Table


def store_price_history(event_log: DataFrame, location: Location) -> DataFrame:
    """Build the price history from the event log, overwrite the table, and read it back."""
    history_df = build_price_history(event_log)
    table = Table(SharedPath(event_log.sparkSession, location), history_df.schema)
    return table.read(table.replace(history_df))
