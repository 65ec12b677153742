"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way Spark resolves paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM.

        Returns None if nothing matches or the directory does not exist.
        """
        statuses = self._matches(pattern)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Atomically rename this file or directory, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on a directory that the caller has just created."""
        self._system.delete(self._path, True)

    def _matches(self, pattern: str) -> Sequence:
        """Return the file statuses that match a glob pattern. Hadoop sorts them by name."""
        escaped_uri = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)
        return (
            self._system.globStatus(
                Location(self._spark, f"{escaped_uri}/{pattern}")._path
            )
            or []
        )
