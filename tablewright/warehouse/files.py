"""Hadoop file system operations that Spark SQL does not provide. None of them delete files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return ``path`` qualified with its scheme, in the format used for catalog locations."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(folder))

    def file_sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each file directly in ``folder``, keyed by file name."""
        return {
            e.getPath().getName(): e.getLen()
            for e in self._entries(folder)
            if e.isFile()
        }

    def data_names(self, folder: str) -> list[str]:
        """Return the entry names in ``folder``, excluding hidden entries that Spark ignores."""
        return [name for name in self.names(folder) if not name.startswith(("_", "."))]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, destination: str) -> None:
        if not self._system.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _entries(self, folder: str) -> Sequence:
        return (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
