"""File operations on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 2**20


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob, in ascending order."""
        return [
            entry.getPath().getName()
            for entry in self._system.globStatus(self._path(pattern))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, or None."""
        entries = self._system.globStatus(self._path(pattern))
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.unfinished")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def concatenate(self, sources: Iterable[str], target: str) -> None:
        """Concatenate ``sources`` in order into a new file, using a fixed-size buffer."""
        copy_bytes = self._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(self._system.create(self._path(target), False)) as output_stream:
            for source in sources:
                with closing(self._system.open(self._path(source))) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)

    def move(self, source: str, target: str, *, with_checksum: bool = True) -> None:
        """Move a file or folder to ``target``, which must not exist.

        Hadoop keeps a hidden checksum file next to each local file. Pass ``with_checksum=False`` if other
        tools may rewrite the file, because a stale checksum makes it unreadable.
        """
        is_local = self._system.getUri().getScheme() == "file"
        fs = (
            self._system.getRawFileSystem()
            if is_local and not with_checksum
            else self._system
        )
        fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not fs.rename(self._path(source), self._path(target)):
            raise FileExistsError(target)

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Return a uniquely named folder under ``parent`` without creating it."""
        return ManagedFolder(self, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")


class ManagedFolder:
    """A uniquely named folder owned by this run. These are the only paths the library deletes."""

    def __init__(self, fs: FileSystem, path: str):
        self._files = fs
        self.path = path

    def remove(self) -> None:
        self._files._system.delete(self._files._path(self.path), True)
