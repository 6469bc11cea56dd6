"""Helpers for working with small files on any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """List, read, create and move files in a folder through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make(self) -> str:
        """Create the folder if needed and return its fully qualified URI, with mount points resolved."""
        self._files.mkdirs(self._path)
        return self._files.resolvePath(self._path).toUri().toString()

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path_type(self._path, pattern)) or []

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        return [status.getPath().getName() for status in self._matches(pattern)]

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def has_any(self, prefix: str) -> bool:
        """Return whether any entry's name starts with ``prefix``. Listing stops at the first match."""
        if not self.exists:
            return False
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            if statuses.next().getPath().getName().startswith(prefix):
                return True
        return False

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        target = self._path_type(self._path, name)
        temp_path = self._path_type(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not already exist."""
        source, target = (
            self._path_type(self._path, relative_path)
            for relative_path in (name, new_name)
        )
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"Cannot move {source.toString()} to {target.toString()}")


class RunOwnedFolder(Folder):
    """A subfolder with a unique random name. Only these folders, created by the current run, can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self.make()
        self._files.deleteOnExit(self._path)
