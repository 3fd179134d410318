"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file system containing ``root``, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(
            statuses[index].getPath().toString() for index in range(len(statuses))
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"Another writer has created {path}.")

    def move(self, source: str, target: str) -> None:
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Cannot move {source} to {target}.")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Return a unique folder path under ``parent``. The folder is created on first write."""
        folder = f"{parent}/{prefix}{uuid4().hex}"
        self._own.add(folder)
        return folder

    def discard_at_exit(self, folder: str) -> None:
        """Like :meth:`discard`, but defer deletion until the application exits."""
        if folder in self._own:
            # deleteOnExit only registers paths that already exist.
            self._system.mkdirs(self._path(folder))
            self._system.deleteOnExit(self._path(folder))

    def discard(self, folder: str) -> None:
        """Delete a folder allocated by this client's :meth:`new_folder`. Ignore other paths."""
        if folder in self._own:
            self._system.delete(self._path(folder), True)
            self._own.remove(folder)
