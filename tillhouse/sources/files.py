"""Basic file operations for any Hadoop-compatible file system."""

import time

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace


def to_arrow_uri(uri: Column) -> Column:
    """Convert a Hadoop URI to Arrow's format, for Python code that opens files inside a task."""
    return regexp_replace(regexp_replace(uri, r"\Afile:", ""), r"\As3a:", "s3:")


class HadoopFileSystem:
    """Wrapper for a directory's file system, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, directory: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(directory).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def modified(self, directory: str) -> dict[str, float]:
        """Map each directory entry's name to its modification time in epoch seconds."""
        entries = self._system.listStatus(self._path(directory))
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def touch(self, path: str) -> None:
        self._system.setTimes(self._path(path), int(time.time() * 1000), -1)

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def remove_folder(self, directory: str) -> None:
        self._system.delete(self._path(directory), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        return self._system.rename(self._path(source), self._path(target))
