"""Append-only Parquet directories, with one labelled subdirectory per delivery."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfpulse.sources.paths import SharedPath


def append_idempotent(df: DataFrame, base_dir: SharedPath, label: str) -> None:
    """Atomically write ``df`` to the ``label`` subdirectory, unless it already exists."""
    if not (base_dir / label).exists():
        staging_dir = base_dir / f"_{uuid4().hex}"
        df.write.parquet(str(staging_dir))
        staging_dir.move_to(base_dir / label)


def read_deliveries(base_dir: SharedPath, schema: StructType) -> DataFrame:
    """Read all deliveries, returning an empty DataFrame if the directory does not exist."""
    if not base_dir.exists():
        return base_dir.spark.createDataFrame([], schema)
    return base_dir.spark.read.schema(schema).parquet(
        str(base_dir), recursiveFileLookup=True
    )
