"""Replay recorded traffic through a stream, to rebuild its result or test it before deployment."""

from collections import deque
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.times import time_literal
from shelfpulse.scratch import scratch_path
from shelfpulse.sources.event_files import restore_files
from shelfpulse.sources.paths import SharedPath
from shelfpulse.sources.topics import FolderTopic


class Replay:
    """Moves all recorded input, unmodified, from staging to an inbox directory one delivery at a time."""

    def __init__(self, staging_dir: SharedPath, deliveries: Iterable[str]):
        self._waiting = staging_dir
        self._deliveries = deque(deliveries)
        self.inbox = scratch_path(staging_dir.spark, "inbox")
        self.inbox.make_folder()

    @property
    def topic(self) -> FolderTopic:
        """A topic backed by the inbox directory."""
        return FolderTopic(self.inbox.spark, self.inbox)

    def deliver(self) -> None:
        """Move the next delivery, which may be empty, into the inbox."""
        name = self._deliveries.popleft()
        if (self._waiting / name).exists():
            (self._waiting / name).move_to(self.inbox / name)

    def play(self, query: StreamingQuery) -> None:
        """Feed all remaining deliveries to a running query, one per micro-batch, then stop it."""
        try:
            query.processAllAvailable()
            while self._deliveries:
                self.deliver()
                process_all_available(query)
        finally:
            query.stop()


def process_all_available(query: StreamingQuery) -> None:
    """Block until a running query has processed all input delivered so far."""
    # The first call may return on a directory listing that started before the last delivery.
    query.processAllAvailable()
    query.processAllAvailable()


def replay_by_day(records: DataFrame) -> Replay:
    """Build a replay of topic records with one delivery per arrival date."""
    staging_dir = _stage_deliveries(records, col("received_at").cast("date"))
    return Replay(staging_dir, staging_dir.names())


def replay_by_cutoffs(records: DataFrame, cutoffs: Sequence[datetime]) -> Replay:
    """Build a replay of topic records in arrival order, starting a new delivery at each cutoff."""
    cutoff_flags = [
        (col("received_at") >= time_literal(cutoff)).cast("int") for cutoff in cutoffs
    ]
    staging_dir = _stage_deliveries(records, sum(cutoff_flags, lit(0)))
    return Replay(
        staging_dir, (f"delivery={index}" for index in range(len(cutoffs) + 1))
    )


def replay_in_periods(records: DataFrame, periods: int = 2) -> Replay:
    """Build a replay of topic records in arrival order, split into periods of equal length."""
    start, end = records.agg(F.min("received_at"), F.max("received_at")).first()
    if start is None:
        return replay_by_cutoffs(records, [])
    return replay_by_cutoffs(
        records, [start + (end - start) * n / periods for n in range(1, periods)]
    )


def replay_files(*archives: DataFrame) -> Replay:
    """Build a replay of archived CSV files with one delivery per archive."""
    staging_dir = scratch_path(archives[0].sparkSession, "recorded")
    names = [f"archive-{index}" for index in range(len(archives))]
    for name, archive in zip(names, archives):
        restore_files(archive, staging_dir / name)
    return Replay(staging_dir, names)


def _stage_deliveries(records: DataFrame, delivery_key: Column) -> SharedPath:
    staging_dir = scratch_path(records.sparkSession, "recorded")
    records.withColumn("delivery", delivery_key).write.partitionBy("delivery").parquet(
        str(staging_dir)
    )
    return staging_dir
