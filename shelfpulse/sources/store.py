"""The store: hourly counts that jobs write and reports read, and an optional product catalog."""

import os
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfpulse import schemas
from shelfpulse.functions.times import HOURS_PER_DAY, day_start, add_hours, time_literal
from shelfpulse.operators.scope import ALL_WINDOWS, Scope
from shelfpulse.operators.stored_values import parse_counts, parse_counts_in_scope
from shelfpulse.sources.paths import Location, SharedPath
from shelfpulse.sources.table import Table
from shelfpulse.sources.versions import RETAINED_VERSIONS, Version
from shelfpulse.sources.warehouse import read_table

STORE_ENV_VAR = "SHELFPULSE_STORE"


class Store:
    """The tables under one location, which defaults to ``$SHELFPULSE_STORE``.

    A location may instead hold the legacy dumps ``view_snapshot.parquet`` and
    ``product_catalog.parquet``. They are read in place, migrated on the first write and never
    modified. Set ``catalog_location`` to use the catalog of another store.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location | None = None,
        keep: int = RETAINED_VERSIONS,
        catalog_location: Location | None = None,
    ):
        location = location or os.environ.get(STORE_ENV_VAR)
        if not location:
            raise ValueError(
                f"No store location was given and {STORE_ENV_VAR} is not set."
            )
        self.root = SharedPath(spark, location)
        if self.root.is_file():
            raise NotADirectoryError(f"The store {self.root} is a file, not a folder.")
        self.snapshot = Table(
            self.root / "snapshot",
            schemas.SNAPSHOT,
            schemas.COUNT_KEY,
            "window_start",
            keep,
        )
        self._catalog_root = SharedPath(spark, catalog_location or location)
        self.catalog = Table(
            self._catalog_root / "catalog", schemas.MERGED_CATALOG, keep=keep
        )
        self.differences = Table(self.root / "differences", schemas.COUNT_DIFFERENCE)
        self.rejected_counts = Table(
            self.root / "rejected_counts",
            schemas.SINK_BATCH,
            [*schemas.BATCH_KEY, "window_start"],
        )
        self.rejected_updates = Table(
            self.root / "rejected_updates", schemas.CATALOG_UPDATE, ["update_id"]
        )

    def create_snapshot(self) -> Version:
        """Create the snapshot table if it does not exist, importing any legacy dump."""
        version = self.snapshot.versions.latest()
        if not version and (dump_df := _read_dump(self.root, "view_snapshot")):
            return self.import_counts(dump_df)
        return version or self.snapshot.create()

    def import_counts(self, untyped_df: DataFrame) -> Version:
        """Import an untyped snapshot's valid rows, overwriting their days. Preserves updated_at."""
        counts_df = parse_counts(untyped_df).withColumn("origin", lit("stored"))
        return self.snapshot.replace_days(counts_df)

    def counts(
        self, version: Version | None = None, scope: Scope = ALL_WINDOWS
    ) -> DataFrame:
        """Read the stored counts. A missing store returns no rows; an unreadable one raises.

        The grain column is 'hour' for hourly rows and 'day' for daily rollups. Day partitions
        outside ``scope`` are pruned.
        """
        version = version or self.snapshot.versions.latest()
        if not version and (dump_df := _read_dump(self.root, "view_snapshot")):
            return parse_counts_in_scope(dump_df, scope)
        version = version or Version(0)
        day = scope.day(lambda: max(self.snapshot.days(version), default=None))
        snapshot_df = self.snapshot.read(version, [day] if day else None)
        return scope.apply(
            snapshot_df.select(*schemas.COUNT_COLUMNS, "updated_at", "grain")
        )

    def folded_before(self) -> date | None:
        """Return the date before which hourly rows have been rolled up to daily rows, if any."""
        cutoff = self.create_snapshot().notes.get("folded_before")
        return date.fromisoformat(cutoff) if cutoff else None

    def is_hourly(self) -> Column:
        """Return a predicate for rows whose window_start is still stored at hourly grain."""
        cutoff = self.folded_before()
        return col("window_start") >= time_literal(cutoff) if cutoff else lit(True)

    def at_stored_grain(self, hourly_df: DataFrame) -> DataFrame:
        """Roll up hourly counts to match the snapshot's grain and add the grain column."""
        if not self.folded_before():
            return hourly_df.withColumn("grain", lit("hour"))
        start = col("window_start")
        is_hourly = self.is_hourly()
        return (
            hourly_df.withColumn(
                "window_start", when(is_hourly, start).otherwise(day_start(start))
            )
            .groupBy(schemas.COUNT_KEY)
            .agg(F.sum("view_count").alias("view_count"))
            .withColumn(
                "window_end",
                add_hours(start, when(is_hourly, 1).otherwise(HOURS_PER_DAY)),
            )
            .withColumn("grain", when(is_hourly, "hour").otherwise("day"))
        )

    def names(self) -> DataFrame | None:
        """Return the catalog's product_id, product_name and update_id, or None if it is missing."""
        if version := self.catalog.versions.latest():
            return self.catalog.read(version).drop("action")
        if dump_df := _read_dump(self._catalog_root, "product_catalog"):
            return dump_df.selectExpr(
                *schemas.CATALOG.names, "bigint(NULL) AS update_id"
            )
        return None


def to_snapshot_rows(
    counts_df: DataFrame, origin: str, grain: Column | str = "hour"
) -> DataFrame:
    """Add grain, origin and a shared updated_at (the current UTC time, in whole seconds)."""
    now = datetime.now(UTC).isoformat(timespec="seconds")
    return counts_df.withColumns(
        {"updated_at": lit(now), "grain": lit(grain), "origin": lit(origin)}
    )


def _read_dump(directory: SharedPath, table_name: str) -> DataFrame | None:
    dump_exists = (directory / f"{table_name}.parquet").exists()
    return (
        read_table(directory.spark, str(directory), table_name) if dump_exists else None
    )
