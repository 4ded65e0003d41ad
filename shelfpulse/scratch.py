"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.session import is_local
from shelfpulse.sources.paths import SharedPath

_RUN_DIR = f"shelfpulse-{uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique path in this run's scratch directory, which is deleted on application exit."""
    run_dir = SharedPath(spark, _get_checkpoint_dir(spark)) / _RUN_DIR
    if not run_dir.exists():
        run_dir.make_folder()
        run_dir.remove_on_exit()
    return run_dir / f"{prefix}-{uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    The copy survives executor loss and truncates the lineage. It also gives the planner actual size
    statistics, so a later join broadcasts it only if it is small and can otherwise split skewed keys.
    """
    spark = frame.sparkSession
    path = str(scratch_path(spark, "step"))
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit, so looping jobs do not leak cached data."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfpulse-"))
    return sc.getCheckpointDir()
