"""Input loaders and store factories shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators.scope import ALL_WINDOWS, Scope
from shelfpulse.operators.views import extract_logged_views
from shelfpulse.scratch import scratch_path
from shelfpulse.sources.event_files import restore_files
from shelfpulse.sources.paths import SharedPath
from shelfpulse.sources.store import Store
from shelfpulse.sources.topics import FolderTopic
from shelfpulse.sources.warehouse import read_table, table_path


def event_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "shop_events")


def views(spark: SparkSession, tables: str) -> DataFrame:
    return extract_logged_views(event_log(spark, tables))


def records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "event_messages")


def load_recorded_topic(spark: SparkSession, tables: str) -> FolderTopic:
    """Return a topic with all recorded messages available to consume."""
    return FolderTopic(spark, table_path(tables, "event_messages"))


def counts(spark: SparkSession, tables: str, scope: Scope = ALL_WINDOWS) -> DataFrame:
    """Read view counts from ``tables``, which may hold a live store or a snapshot dump."""
    return Store(spark, tables).counts(scope=scope)


def catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "product_catalog")


def names(spark: SparkSession, tables: str) -> DataFrame | None:
    """Return the product catalog of the store at ``tables``, or None if it has no catalog."""
    return Store(spark, tables).names()


def batches(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sink_batches")


def restore_csv_files(spark: SparkSession, tables: str, table_name: str) -> SharedPath:
    """Restore CSV files from a table of raw lines and return the output directory."""
    csv_dir = scratch_path(spark, "files")
    restore_files(read_table(spark, tables, table_name), csv_dir)
    return csv_dir


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_path(spark, "store"))


def create_store_with_catalog(spark: SparkSession, tables: str) -> Store:
    """Create a store that reads its catalog directly from ``tables``."""
    return Store(spark, scratch_path(spark, "store"), catalog_location=tables)


def create_store_with_history(spark: SparkSession, tables: str) -> Store:
    """Create a store seeded with the historical view counts and no catalog."""
    store = create_empty_store(spark)
    store.import_counts(read_table(spark, tables, "view_snapshot"))
    return store
