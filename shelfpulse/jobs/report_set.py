"""Reports built from a single store version and replaced together atomically."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from shelfpulse.operators.ranking import TOP_N
from shelfpulse.sources.paths import Location, SharedPath
from shelfpulse.sources.store import Store
from shelfpulse.sources.versions import Version, VersionedFolder, VersionExpiredError

log = logging.getLogger(__name__)

TOP_N_RANGE = range(3, 16)
REFRESH_SECONDS = 5

ReportBuilders = Mapping[str, Callable[[], DataFrame]]


class ReportSet(ABC):
    """Base class for a versioned folder of reports whose top-N lists have ``n`` entries."""

    def __init__(self, store: Store, output: Location, n: int = TOP_N):
        if n not in TOP_N_RANGE:
            raise ValueError(
                f"n must be from {TOP_N_RANGE[0]} to {TOP_N_RANGE[-1]}, not {n}"
            )
        self._store = store
        self._spark = store.root.spark
        self._output = VersionedFolder(SharedPath(self._spark, output))
        self._n = n

    def refresh(self, snapshot: Version | None = None) -> Version:
        """Write all reports from one snapshot version, by default the latest."""
        snapshots = self._store.snapshot.versions
        snapshot = snapshot or snapshots.latest()
        version_number = self._output.next_number()
        with self._output.draft(version_number) as folder:
            with snapshots.reading(snapshot, self._store.counts) as counts:
                metadata = self._write_reports(counts, folder)
        metadata["snapshot_version"] = snapshot and snapshot.number
        report_paths = {name: f"{folder}/{name}" for name in metadata["schemas"]}
        log.info("wrote reports to %s", self._output.data / folder)
        return self._output.commit(
            Version(version_number, report_paths, notes=metadata)
        )

    def follow(
        self, stop_event: Event, every_seconds: float = REFRESH_SECONDS
    ) -> Iterator[Version]:
        """Poll the store at a fixed interval and refresh when the snapshot or catalog changes.

        Yields each new version of the reports. Polls one last time after ``stop_event`` is set.
        """
        last_state = None
        while True:
            is_final_poll = stop_event.is_set()
            next_poll_at = time.monotonic() + every_seconds
            snapshot = self._store.snapshot.versions.latest()
            state = (snapshot, self._store.catalog.versions.latest())
            if state != last_state:
                try:
                    yield self.refresh(snapshot)
                except VersionExpiredError as error:
                    log.warning("%s; starting over from the newest", error)
                    continue
                last_state = state
            if is_final_poll:
                return
            stop_event.wait(max(next_poll_at - time.monotonic(), 0))

    def read(self, report: str, version: Version | None = None) -> DataFrame:
        """Read a written report, sorted in display order."""
        version = version or self._latest()
        reader = self._spark.read.schema(
            StructType.fromJson(version.notes["schemas"][report])
        )
        report_df = reader.parquet(str(self._output.data / version.parts[report]))
        return report_df.orderBy(*self._order(report))

    @abstractmethod
    def _write_reports(self, counts: DataFrame, folder: str) -> dict:
        """Call ``_write_all`` and return version metadata with its result under 'schemas'."""

    @abstractmethod
    def _order(self, report: str) -> Sequence[Column | str]:
        """Return the sort columns for a report."""

    def _write_all(self, builders: ReportBuilders, folder: str) -> dict[str, dict]:
        @inheritable_thread_target(self._spark)
        def write_report(name: str) -> dict:
            report_df = builders[name]()
            report_df.write.parquet(str(self._output.data / folder / name))
            return report_df.schema.jsonValue()

        # The reports are independent, so run their Spark jobs concurrently.
        with ThreadPoolExecutor(len(builders)) as pool:
            return dict(zip(builders, pool.map(write_report, builders)))

    def _latest(self) -> Version:
        version = self._output.latest()
        if not version:
            raise FileNotFoundError("The reports have not been written yet.")
        return version
