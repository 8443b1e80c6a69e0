"""Minimal file system operations for publishing tables to any storage Spark is configured for."""

from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``. It exposes no delete operation."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def for_tasks(self, path: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return the equivalent PyArrow file system and the path within it, for use in Python tasks."""
        return pyarrow.fs.FileSystem.from_uri(
            quote(self.qualified(path).replace("s3a://", "s3://", 1), safe=":/@")
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._hadoop.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """List a folder's entries, excluding those Spark treats as hidden. A missing folder gives an empty list."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count_files(self, folder: str) -> int:
        """Count the files in a folder recursively, including empty files."""
        return (
            self._hadoop.getContentSummary(self._path(folder)).getFileCount()
            if self.exists(folder)
            else 0
        )

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if it does not exist."""
        if not self.exists(folder) and not self._hadoop.mkdirs(self._path(folder)):
            raise OSError(f"could not create {folder}")

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target's parent must exist, and the target must not."""
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
