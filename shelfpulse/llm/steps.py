"""Parquet checkpoints for jobs whose intermediate results are about as large as the corpus.

Checkpoints are written to the shared directory in ``spark.checkpoint.dir``, so losing an executor
requires recomputing at most the current step. Data is deleted as soon as a finished step no longer
needs it, which keeps peak disk usage near that of the largest step instead of the sum of all steps.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.scratch import scratch_path
from shelfpulse.sources.paths import SharedPath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

CheckpointFn = Callable[[DataFrame], DataFrame]


def checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files persist until the application ends."""
    return _write_checkpoint(scratch_path(frame.sparkSession, "result"), frame)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like ``checkpoint_to_parquet`` whose checkpoints are deleted on exit."""
    folder = scratch_path(spark, "workspace")
    try:
        yield partial(_write_checkpoint, folder)
    finally:
        folder.remove()


def _write_checkpoint(folder: SharedPath, frame: DataFrame) -> DataFrame:
    spark = frame.sparkSession
    path = str(folder / uuid4().hex[:12])
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)
