"""A Parquet table with atomic writes.

Only this module depends on the storage layout of tables. A deployment with a transactional table
format can implement the same five methods: create, read, replace, upsert and replace_days.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, collect_set, expr
from pyspark.sql.types import StructType

from shelfpulse.schemas import LONG, extend_schema
from shelfpulse.sources.paths import SharedPath
from shelfpulse.sources.versions import RETAINED_VERSIONS, Version, VersionedFolder

log = logging.getLogger(__name__)

# Maximum number of upserts merged on read; the next upsert triggers compaction.
MAX_PENDING_UPSERTS = 16

_WRITE_VERSION_COLUMN = "written_in"
_DAY_COLUMN = "day"

# Override the session config so a missing or corrupt file fails the read instead of dropping rows.
_STRICT_READ_OPTIONS = {"ignoreMissingFiles": "false", "ignoreCorruptFiles": "false"}


class MicroBatch(NamedTuple):
    """Identifies a micro-batch within a stream run."""

    run_id: int
    batch_id: int


class Table:
    """A table partitioned by the day of ``time_column``, with merge-on-read upserts by ``key``.

    Writes are incremental: ``upsert`` writes only the given rows and ``replace_days`` only their
    partitions. Missing columns are filled with nulls. A write with the same ``batch`` as the
    previous one is skipped, which makes replays idempotent.
    """

    def __init__(
        self,
        root: SharedPath,
        schema: StructType,
        key: Sequence[str] = (),
        time_column: str | None = None,
        keep: int = RETAINED_VERSIONS,
    ):
        self.root = root
        self.schema = schema
        self.versions = VersionedFolder(root, keep)
        self._key = list(key)
        self._time_column = time_column

    def create(self) -> Version:
        """Create an empty table if none exists, and return the current version."""
        return self.versions.latest() or self.versions.commit(Version(0))

    def last_batch(self) -> MicroBatch | None:
        """Return the last committed micro-batch, even if other writes have followed it."""
        return _get_batch(self.versions.latest())

    def days(self, version: Version) -> list[date]:
        """Return the days that have rows in a version, using only metadata."""
        return sorted(
            map(date.fromisoformat, version.parts.keys() | _get_changed_days(version))
        )

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition days in ``df``, sorted."""
        return sorted(day for (day,) in df.select(self._day()).distinct().collect())

    def read(
        self, version: Version | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read a version (default: the latest), optionally restricted to the given days."""
        version = version or self.versions.latest() or Version(0)
        base_days = (
            set(version.parts)
            if days is None
            else version.parts.keys() & map(str, days)
        )
        if not version.changes:
            return self._scan_days(version, base_days)

        changes_df = self._scan(
            version.changes, extend_schema(self.schema, **{_WRITE_VERSION_COLUMN: LONG})
        )
        if days is not None:
            changes_df = changes_df.filter(
                self._day().isin([expr(f"DATE '{day}'") for day in days])
            )
        df = (
            changes_df.drop(_WRITE_VERSION_COLUMN)
            if len(version.changes) == 1
            else self._newest(changes_df)
        )
        # Only partitions with pending upserts need the anti join; the rest are scanned directly.
        if changed_days := base_days & _get_changed_days(version):
            unmatched_df = self._scan_days(version, changed_days).join(
                changes_df, self._key, "left_anti"
            )
            df = df.unionByName(unmatched_df)
        if unchanged_days := base_days - changed_days:
            df = df.unionByName(self._scan_days(version, unchanged_days))
        return df

    def last_written(self) -> DataFrame:
        """Return the rows of the latest ``upsert`` or ``replace``, unless already compacted."""
        version = self.create()
        return self._scan(
            version.changes[-1:] if version.notes.get("rows") else [], self.schema
        )

    def replace(self, df: DataFrame, batch: MicroBatch | None = None) -> Version:
        """Overwrite the table with ``df``, keeping its partitioning to avoid a shuffle."""
        base = self.versions.latest()
        if batch and batch == _get_batch(base):
            return base
        return self._add(Version(base.number if base else 0), df, batch)

    def upsert(self, df: DataFrame, batch: MicroBatch | None = None) -> Version:
        """Insert or replace rows by key. ``df`` must not contain duplicate keys."""
        base = self.create()
        if batch and batch == _get_batch(base):
            return base
        if len(base.changes) >= MAX_PENDING_UPSERTS:
            base = self.compact()
        return self._add(base, df, batch)

    def replace_days(self, df: DataFrame, gather: bool = True, **notes: str) -> Version:
        """Overwrite the day partitions present in ``df``, leaving all others untouched.

        If the rows are already in time order, pass ``gather=False`` to skip the shuffle by day.
        """
        return self._write_days(self.compact(), df, gather, notes)

    def compact(self) -> Version:
        """Merge pending upserts into the affected day partitions."""
        base = self.versions.latest() or Version(0)
        if not base.changes:
            return base
        if self._time_column is None:
            return self._add(Version(base.number), self.read(base), _get_batch(base))
        days = [date.fromisoformat(day) for day in _get_changed_days(base)]
        return self._write_days(base, self.read(base, days), gather=True, notes={})

    def _add(self, base: Version, df: DataFrame, batch: MicroBatch | None) -> Version:
        version_number = base.number + 1
        observation = Observation()
        days = collect_set(self._day()) if self._time_column else array()
        df = self._conform(
            df, f"bigint({version_number}) AS {_WRITE_VERSION_COLUMN}"
        ).observe(
            observation,
            expr("count(*) AS rows"),
            days.cast("array<string>").alias("days"),
        )
        with self.versions.draft(version_number) as draft_dir:
            df.write.parquet(self._path(draft_dir))
        metrics = observation.get
        notes = base.notes | {
            "batch": list(batch) if batch else base.notes.get("batch"),
            "rows": metrics["rows"],
            "changed_days": sorted(_get_changed_days(base).union(metrics["days"])),
        }
        change_dirs = [*base.changes, draft_dir]
        if not notes["rows"]:
            self.versions.discard(change_dirs.pop())
        version = self.versions.commit(
            Version(version_number, base.parts, change_dirs, notes)
        )
        log_prefix = f"batch {batch.batch_id}" if batch else f"version {version_number}"
        log.info("%s: wrote %d rows to %s", log_prefix, notes["rows"], self.root)
        return version

    def _write_days(
        self, base: Version, df: DataFrame, gather: bool, notes: dict
    ) -> Version:
        df = self._conform(df).withColumn(_DAY_COLUMN, self._day())
        if gather:
            # Unlike a repartition, a rebalance splits a skewed day across multiple tasks.
            df = df.hint("rebalance", _DAY_COLUMN)
        with self.versions.draft(base.number + 1) as draft_dir:
            df.write.partitionBy(_DAY_COLUMN).parquet(self._path(draft_dir))
        new_parts = {
            name.removeprefix(f"{_DAY_COLUMN}="): f"{draft_dir}/{name}"
            for name in (self.versions.data / draft_dir).names()
        }
        notes = base.notes | notes | {"changed_days": []}
        version = self.versions.commit(
            Version(base.number + 1, base.parts | new_parts, [], notes)
        )
        log.info(
            "version %d: wrote %d days to %s", version.number, len(new_parts), self.root
        )
        return version

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self._key]
        return (
            changes_df.groupBy(self._key)
            .agg(
                *(
                    expr(f"max_by({name}, {_WRITE_VERSION_COLUMN}) AS {name}")
                    for name in value_columns
                )
            )
            .select(self.schema.names)
        )

    def _conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        return df.selectExpr(*_build_cast_exprs(self.schema, df.columns), *extra_exprs)

    def _scan_days(self, version: Version, days: Collection[str]) -> DataFrame:
        return self._scan([version.parts[day] for day in sorted(days)], self.schema)

    def _scan(self, data_dirs: Sequence[str], schema: StructType) -> DataFrame:
        if not data_dirs:
            return (
                self.root.spark.range(0).selectExpr(_build_cast_exprs(schema)).limit(0)
            )
        reader = self.root.spark.read.schema(schema).options(**_STRICT_READ_OPTIONS)
        return reader.parquet(*map(self._path, data_dirs))

    def _path(self, data_dir: str) -> str:
        return str(self.versions.data / data_dir)

    def _day(self) -> Column:
        return expr(f"date({self._time_column})")


def _get_batch(version: Version | None) -> MicroBatch | None:
    batch_fields = version and version.notes.get("batch")
    return MicroBatch(*batch_fields) if batch_fields else None


def _get_changed_days(version: Version) -> set[str]:
    return set(version.notes.get("changed_days", ()))


def _build_cast_exprs(
    schema: StructType, input_columns: Collection[str] = ()
) -> list[str]:
    return [
        f"CAST({c.name if c.name in input_columns else 'NULL'} AS {c.dataType.simpleString()}) AS {c.name}"
        for c in schema
    ]
