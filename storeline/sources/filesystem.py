"""Small-file operations on any storage accessible to Spark."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory. Raise ``FileNotFoundError`` if it is missing."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        return self._files.getFileStatus(self._path(path)).isDirectory()

    def names(self, pattern: str) -> list[str]:
        """List the base names that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """List the full paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last base name in sort order that matches a glob pattern, or None."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 text file with the same guarantees as ``create``."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` rather than overwrite one."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"another writer has created {path}")

    def remove(self, path: str) -> None:
        """Delete a file or directory recursively."""
        self._files.delete(self._path(path), True)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []
