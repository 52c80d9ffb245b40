"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI, with scheme and absolute path."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def names(self, directory: str) -> list[str]:
        fs, path = self._resolve(directory)
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name, in sort order, that matches a glob, or None if nothing matches."""
        fs, path = self._resolve(pattern)
        matches = fs.globStatus(path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, location: str, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` rather than overwrite an existing one."""
        fs, path = self._resolve(location)
        temp_path = self._path(f"{location}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)
