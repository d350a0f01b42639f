"""Small-file I/O and directory listing on any file system configured for Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._file_system.makeQualified(hadoop_path).toString()

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._path(name))

    def list(self, name: str = ".") -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        entries = self._file_system.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def matching_files(self) -> Iterator[tuple[str, int, int]]:
        """Yield the URI, modification time (ms) and size of files the path matches or contains."""
        matches = self._file_system.globStatus(self._path_class(self.uri))
        if not matches:
            raise FileNotFoundError(f"There is nothing at {self.uri}.")
        for match in matches:
            for entry in self._file_system.listStatus(match.getPath()):
                if entry.isFile():
                    yield entry.getPath().toString(), entry.getModificationTime(), entry.getLen()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically via rename. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._path(name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its URI and delete it on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._path(name))
        try:
            yield f"{self.uri}/{name}"
        finally:
            self._file_system.delete(self._path(name), True)

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")
