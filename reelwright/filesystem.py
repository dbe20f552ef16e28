"""Lightweight file operations on any file system available through the cluster's Hadoop configuration."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `path`. Intended for metadata files, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path for `path`, or None if it is in HDFS or an object store."""
        uri = self._hadoop.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self._hadoop.exists(self._path(path)):
            raise FileExistsError(path)
        self._hadoop.mkdirs(self._path(path))
        self._hadoop.deleteOnExit(self._path(path))

    def remove(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under `path`."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the file and directory names that match a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._hadoop.globStatus(self._path(pattern)) or []
        ]

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a text file atomically via a temporary file. Raises `FileExistsError` if `path` already exists."""
        temp_path = self._path(f"{path}.draft")
        target_path = self._path(path)
        stream = self._hadoop.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._hadoop.exists(target_path) or not self._hadoop.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)
