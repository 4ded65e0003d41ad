"""Incremental aggregation with a table as the only state: each batch adds to the stored counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfpulse.functions.columns import coalesce_zero
from shelfpulse.schemas import COUNT_KEY
from shelfpulse.sources.table import Table


def read_matching_rows(table: Table, counts: DataFrame) -> DataFrame:
    """Return the stored rows whose keys appear in ``counts``.

    Only the matching day partitions are scanned. ``counts`` is evaluated twice.
    """
    return table.read(days=table.days_of(counts)).join(counts, COUNT_KEY, "left_semi")


def add_stored_counts(table: Table, counts: DataFrame) -> DataFrame:
    """Add each key's stored view_count to ``counts``, which the caller should cache."""
    stored_df = read_matching_rows(table, counts).select(
        *COUNT_KEY, col("view_count").alias("before")
    )
    return (
        counts.join(stored_df, COUNT_KEY, "left")
        .withColumn("view_count", col("view_count") + coalesce_zero("before"))
        .drop("before")
    )
