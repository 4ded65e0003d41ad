"""The shop's source tables: ``<table>.parquet`` files or directories under one directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse import schemas

TABLE_SCHEMAS = {
    "shop_events": schemas.SHOP_EVENT,
    "event_messages": schemas.TOPIC_RECORD,
    "export_lines": schemas.FILE_LINE,
    "damaged_lines": schemas.FILE_LINE,
    "view_snapshot": schemas.UNTYPED_SNAPSHOT,
    "sink_batches": schemas.SINK_BATCH,
    "product_catalog": schemas.CATALOG,
    "catalog_updates": schemas.CATALOG_UPDATE,
}


def table_path(warehouse_dir: str, table_name: str) -> str:
    """Return the path of a source table."""
    return f"{str(warehouse_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, warehouse_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(warehouse_dir, table_name)
    )
