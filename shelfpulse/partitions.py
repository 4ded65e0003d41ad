"""Size shuffle partitions by row count, for stages where size in bytes is a poor estimate."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

# This many narrow rows take about 50 MB in a task's hash table or sort buffer.
ROWS_PER_TASK = 500_000

_PARTITIONS = "spark.sql.shuffle.partitions"
_FEWEST_AFTER_MERGING = "spark.sql.adaptive.coalescePartitions.minPartitionNum"


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily ensure at least one shuffle partition per ``ROWS_PER_TASK`` rows.

    ``repartition`` would do the same, but ahead of an aggregation it prevents partial aggregation
    of hot keys before the shuffle. The overrides are session-wide, so other threads also see them
    until the block exits.
    """
    default_conf = {
        _PARTITIONS: spark.conf.get(_PARTITIONS),
        _FEWEST_AFTER_MERGING: spark.sparkContext.defaultParallelism,
    }
    original_conf = {key: spark.conf.get(key, None) for key in default_conf}
    min_partitions = ceil(rows / ROWS_PER_TASK)
    keys_to_override = [
        key
        for key in default_conf
        if int(original_conf[key] or default_conf[key]) < min_partitions
    ]
    for key in keys_to_override:
        spark.conf.set(key, min_partitions)
    try:
        yield
    finally:
        for key in keys_to_override:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])
