"""Executor-side access to folders on a shared mount, HDFS or an object store.

Relative paths are bytes, because source file names may not be valid in any text encoding.
"""

from __future__ import annotations

import os
import stat
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO, NamedTuple

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

from fundwright.session import distribute_library


class FolderEntry(NamedTuple):
    """A file or subfolder. `modified_nanos` is None unless the listing already includes it."""

    path: bytes
    is_folder: bool
    modified_nanos: int | None


class Folder(ABC):
    """Minimal filesystem interface for Spark tasks. All operations raise `OSError` on failure."""

    @staticmethod
    def at(spark: SparkSession, folder: str) -> Folder:
        """Resolve a path using Spark's Hadoop configuration and return the matching `Folder`."""
        distribute_library(spark)
        uri = _qualify_path(spark, folder).toUri()
        if uri.getScheme() == "file":
            return MountedFolder(uri.getPath().encode())
        return RemoteFolder(uri.toASCIIString().replace("s3a://", "s3://", 1))

    @abstractmethod
    def entries(self, prefix: bytes) -> Iterator[FolderEntry]:
        """List the direct children of a subfolder. `prefix` must be empty or end in a slash."""

    @abstractmethod
    def modified_nanos(self, path: bytes) -> int | None:
        """Return a file's modification time in nanoseconds, or None if unavailable."""

    @abstractmethod
    def open(self, path: bytes) -> BinaryIO:
        """Open a file for reading."""

    @abstractmethod
    def create(self, path: bytes) -> BinaryIO:
        """Open a file for writing, creating parent folders as needed."""


@dataclass
class MountedFolder(Folder):
    """A folder mounted at the same `root` on every node."""

    root: bytes

    def entries(self, prefix: bytes) -> Iterator[FolderEntry]:
        with os.scandir(self._full(prefix)) as dir_entries:
            for entry in dir_entries:
                # Don't follow directory symlinks, as they can form cycles.
                yield FolderEntry(
                    prefix + entry.name, entry.is_dir(follow_symlinks=False), None
                )

    def modified_nanos(self, path: bytes) -> int:
        return os.stat(self._full(path)).st_mtime_ns

    def open(self, path: bytes) -> BinaryIO:
        # Opening a pipe or a device could block indefinitely.
        if not stat.S_ISREG(os.stat(self._full(path)).st_mode):
            raise OSError(f"{path!r} is not a regular file")
        return open(self._full(path), "rb")

    def create(self, path: bytes) -> BinaryIO:
        os.makedirs(os.path.dirname(self._full(path)), exist_ok=True)
        return open(self._full(path), "wb")

    def _full(self, path: bytes) -> bytes:
        return os.path.join(self.root, path)


@dataclass
class RemoteFolder(Folder):
    """A folder at a URI supported by `pyarrow.fs`. These filesystems only allow UTF-8 names."""

    address: str

    def entries(self, prefix: bytes) -> Iterator[FolderEntry]:
        for entry in self._storage[0].get_file_info(FileSelector(self._full(prefix))):
            yield FolderEntry(
                prefix + entry.base_name.encode(), not entry.is_file, entry.mtime_ns
            )

    def modified_nanos(self, path: bytes) -> int | None:
        return self._storage[0].get_file_info(self._full(path)).mtime_ns

    def open(self, path: bytes) -> BinaryIO:
        return self._storage[0].open_input_stream(self._full(path), compression=None)

    def create(self, path: bytes) -> BinaryIO:
        self._storage[0].create_dir(self._full(path).rpartition("/")[0])
        return self._storage[0].open_output_stream(self._full(path), compression=None)

    @cached_property
    def _storage(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.address)

    def _full(self, path: bytes) -> str:
        try:
            return f"{self._storage[1]}/{path.decode()}".rstrip("/")
        except UnicodeDecodeError as error:
            raise OSError(f"{self.address} cannot hold the name {path!r}") from error


def is_within_folder(spark: SparkSession, child: str, parent: str) -> bool:
    """Return whether `child` is `parent` or a descendant of it, comparing fully qualified paths."""
    child, parent = (
        f"{_qualify_path(spark, path).toString().rstrip('/')}/"
        for path in (child, parent)
    )
    return child.startswith(parent)


def _qualify_path(spark: SparkSession, folder: str) -> JavaObject:
    path = spark._jvm.org.apache.hadoop.fs.Path(str(folder))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
