"""Paths on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
from functools import cached_property
from os import PathLike
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A minimal Hadoop FileSystem wrapper for metadata. Row data only goes through DataFrames."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self._location = str(location)

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def matches_anything(self) -> bool:
        """Like ``exists``, but the location may be a glob pattern."""
        return bool(self._file_system.globStatus(self._path))

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark hides. A missing directory has none."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"Cannot create the folder {self}")

    def move_to(self, target: SharedPath) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def read_json(self) -> Any:
        stream = self._file_system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create a small JSON file atomically."""
        temp_path = (
            SharedPath(self.spark, self._path.getParent().toString())
            / f".{uuid4().hex}"
        )
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def remove(self) -> None:
        """Delete a file or directory recursively. Use only on paths created by this run."""
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._path)


Location = str | PathLike | SharedPath
