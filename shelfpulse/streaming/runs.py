"""Shared streaming infrastructure: checkpoints, triggers, state store settings and idempotent writes."""

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.operators.messages import extract_message_views
from shelfpulse.session import is_local
from shelfpulse.sources.table import MicroBatch, Table
from shelfpulse.sources.topics import EARLIEST, StartPosition, Topic

_CHECKPOINT_DIR = "progress"

# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """A stream's initial start position and trigger. With ``drain``, it stops once caught up."""

    start: StartPosition = EARLIEST
    drain: bool = False
    interval_seconds: int = 0

    @property
    def trigger(self) -> dict:
        if self.drain:
            return {"availableNow": True}
        return {"processingTime": f"{self.interval_seconds} seconds"}


UNTIL_STOPPED = StreamOptions()
UNTIL_DRAINED = StreamOptions(drain=True)


class StreamRun:
    """A stream that writes to a table and checkpoints in its directory, so it resumes on restart."""

    def __init__(self, table: Table, options: StreamOptions, name: str = "stream"):
        self.table = table
        self._options = options
        self.checkpoint = table.root / _CHECKPOINT_DIR / name
        self._run_id = self._remembered("run_id", lambda: time.time_ns() // 1_000_000)

    def views(self, topic: Topic) -> DataFrame:
        """Stream the views from a topic. The start position applies only on the first start."""
        start = self._remembered("start", lambda: topic.resolve(self._options.start))
        return extract_message_views(topic.stream(start))

    def start(
        self,
        result_df: DataFrame,
        mode: str,
        write_batch: Callable[[DataFrame, MicroBatch], object],
    ) -> StreamingQuery:
        """Start the query, calling ``write_batch`` for each batch not yet committed to the table."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(self._run_id, batch_id)
            if self.table.last_batch() == batch:
                # Already committed before a restart, but the state only advances if the rows are consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch)

        self.table.create()
        spark = result_df.sparkSession
        with _apply_default_settings(spark, _get_stream_settings(spark, mode)):
            return (
                result_df.writeStream.outputMode(mode)
                .foreachBatch(process_batch)
                .trigger(**self._options.trigger)
                .start(checkpointLocation=str(self.checkpoint))
            )

    def _remembered(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return a value persisted on the first start. Resetting the checkpoint also resets it."""
        path = self.checkpoint / f"{name}.json"
        if not path.exists():
            path.create_json(default_factory())
        return path.read_json()


def list_checkpointed_streams(table: Table) -> list[str]:
    """Return the names of the streams that have a checkpoint in the table's directory."""
    return (table.root / _CHECKPOINT_DIR).names()


def _get_stream_settings(spark: SparkSession, mode: str) -> dict[str, str]:
    # Only append mode emits rows when the watermark advances without new data.
    no_data_batches = str(mode == "append").lower()
    settings = {
        **_STATE_SETTINGS,
        "spark.sql.streaming.noDataMicroBatches.enabled": no_data_batches,
    }
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A stream copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
