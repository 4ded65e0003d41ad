"""Atomic replacement of a directory's contents.

Spark's overwrite mode clears its target first, so a reader can see partial results and a failed
write loses the old data. Here every write goes to a new directory, and a small numbered manifest,
written last, lists the current directories::

    <root>/data/0000000007-1f3a9c0e/...
    <root>/versions/0000000007.json

Supports one writer at a time and any number of readers. A run deletes only the superseded
directories that it created; ``leftovers`` lists those left by earlier runs.
"""

import logging
import time
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from shelfpulse.sources.paths import SharedPath

log = logging.getLogger(__name__)

RETAINED_VERSIONS = 2

# A pin expires after this long, on the assumption that its reader has crashed.
PIN_SECONDS = 6 * 3600


@dataclass(frozen=True)
class Version:
    """A version manifest: named directories, change directories in write order, and metadata."""

    number: int
    parts: dict[str, str] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    @property
    def folders(self) -> set[str]:
        return {*self.parts.values(), *self.changes}


class VersionExpiredError(RuntimeError):
    """A version was removed while it was being read, before the reader could pin it."""


@dataclass
class _RunArtifacts:
    """The draft directories and versions that this run has created under one root."""

    drafts: set[str] = field(default_factory=set)
    versions: list[Version] = field(default_factory=list)


_OWN_WORK: dict[str, _RunArtifacts] = defaultdict(_RunArtifacts)


class VersionedFolder:
    """A versioned directory that retains the latest ``keep`` versions and any pinned by readers."""

    def __init__(self, root: SharedPath, keep: int = RETAINED_VERSIONS):
        if keep < 1:
            raise ValueError("At least the newest version has to be kept.")
        self.data = root / "data"
        self._records = root / "versions"
        self._pins = root / "pins"
        self._keep = keep
        self._own = _OWN_WORK[str(root)]

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there are no commits."""
        manifest_names = self._records.names()
        return self._read(manifest_names[-1]) if manifest_names else None

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    @contextmanager
    def reading(
        self, version: Version | None, scan: Callable[[Version | None], DataFrame]
    ) -> Iterator[DataFrame]:
        """Yield ``scan(version)``; the block sees the full version or raises VersionExpiredError.

        The version is pinned during the block so that later commits do not expire it.
        """
        pin = version and self._pin(version)
        try:
            df = scan(version)
            # A manifest is deleted before its data files, so if it still exists the scan has listed
            # them all. From here on, Spark fails if any listed file is missing.
            self._require(version)
            yield df
        except Exception:
            self._require(version)
            raise
        finally:
            if pin:
                pin.remove()

    @contextmanager
    def draft(self, version_number: int) -> Iterator[str]:
        """Yield the name of a new directory under ``data``, discarding it if the block raises."""
        draft_dir = f"{version_number:010d}-{uuid4().hex[:8]}"
        self._own.drafts.add(draft_dir)
        try:
            yield draft_dir
        except Exception:
            self.discard(draft_dir)
            raise

    def discard(self, draft_dir: str) -> None:
        """Delete a directory allocated by ``draft`` in this run. Any other name raises KeyError."""
        self._own.drafts.remove(draft_dir)
        (self.data / draft_dir).remove()

    def commit(self, version: Version) -> Version:
        """Make a version current. Fails if another writer has already committed its number."""
        self._record(version).create_json(asdict(version))
        self._own.versions.append(version)
        for old_version in self._own.versions[: -self._keep]:
            if not self._is_pinned(old_version):
                self._own.versions.remove(old_version)
                self._retire(old_version)
        return version

    def leftovers(self) -> list[str]:
        """List superseded directories and manifests of earlier runs, for their owner to delete."""
        manifest_names = self._records.names()
        retained = [self._read(name) for name in manifest_names[-self._keep :]]
        if not retained:
            return []
        referenced_dirs = {
            data_dir for version in retained for data_dir in version.folders
        }
        referenced_drafts = {_get_draft_name(data_dir) for data_dir in referenced_dirs}
        next_version_prefix = f"{retained[-1].number + 1:010d}"
        stale_paths = [self._records / name for name in manifest_names[: -self._keep]]
        for draft_dir in self.data.names():
            if draft_dir in referenced_dirs or draft_dir >= next_version_prefix:
                continue
            if draft_dir in referenced_drafts:
                parts = (
                    f"{draft_dir}/{part}" for part in (self.data / draft_dir).names()
                )
                stale_paths += [
                    self.data / part for part in parts if part not in referenced_dirs
                ]
            else:
                stale_paths.append(self.data / draft_dir)
        return [str(path) for path in stale_paths]

    def _pin(self, version: Version) -> SharedPath | None:
        pin = (
            self._pins
            / f"{version.number}-{int(time.time()) + PIN_SECONDS}-{uuid4().hex}"
        )
        try:
            pin.make_folder()
        except (OSError, Py4JJavaError):
            log.warning(
                "cannot write to %s, so the version being read is not pinned",
                self._pins,
            )
            return None
        return pin

    def _is_pinned(self, version: Version) -> bool:
        pins = (map(int, name.split("-")[:2]) for name in self._pins.names())
        return any(
            number == version.number and expiry > time.time() for number, expiry in pins
        )

    def _require(self, version: Version | None) -> None:
        if version and not self._record(version).exists():
            raise VersionExpiredError(
                f"version {version.number} in {self.data} is gone"
            )

    def _retire(self, version: Version) -> None:
        self._record(version).remove()
        referenced_dirs = {
            data_dir for retained in self._own.versions for data_dir in retained.folders
        }
        referenced_drafts = {_get_draft_name(data_dir) for data_dir in referenced_dirs}
        for data_dir in version.folders - referenced_dirs:
            draft_dir = _get_draft_name(data_dir)
            if draft_dir not in self._own.drafts:
                continue
            if draft_dir in referenced_drafts:
                (self.data / data_dir).remove()
            else:
                self.discard(draft_dir)

    def _record(self, version: Version) -> SharedPath:
        return self._records / f"{version.number:010d}.json"

    def _read(self, manifest_name: str) -> Version:
        return Version(**(self._records / manifest_name).read_json())


def _get_draft_name(data_dir: str) -> str:
    return data_dir.partition("/")[0]
