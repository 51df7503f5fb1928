"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(hadoop_conf)
        self._own_folders: set[str] = set()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def exists(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._system.globStatus(self._path(pattern)))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.isFile(self._path(path))

    def size(self, directory: str) -> int:
        """Return the total size of all files in a directory, in bytes."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.unfinished")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def new_folder(self, prefix: str) -> str:
        """Create an empty directory at ``prefix`` plus a unique suffix and return its path."""
        directory = self._system.makeQualified(
            self._path(f"{prefix}-{uuid.uuid4().hex}")
        )
        if not self._system.mkdirs(directory):
            raise OSError(f"could not create {directory.toString()}")
        self._own_folders.add(directory.toString())
        return directory.toString()

    def discard(self, directory: str) -> None:
        """Delete a directory created by this instance's ``new_folder``, or its direct child; ignore other paths."""
        if self._own_folders & {directory, posixpath.dirname(directory)}:
            self._own_folders.discard(directory)
            self._system.delete(self._path(directory), True)
