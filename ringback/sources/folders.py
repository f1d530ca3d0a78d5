"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """List the names of the entries in this folder."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._entry("."))
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Fails if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            self._entry(temp_name), self._entry(name)
        ):
            self._files.delete(self._entry(temp_name), False)
            raise FileExistsError(self.child(name))

    def create_folder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._entry(name))

    def move(self, name: str, new_name: str) -> None:
        """Move or rename an entry within this folder."""
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"Could not move {self.child(name)} to {self.child(new_name)}"
            )

    @contextmanager
    def new_entry(self, prefix: str, keep: bool = True) -> Iterator[str]:
        """Yield a unique entry name to write to.

        The entry is deleted on exit if the block raises or ``keep`` is false.
        """
        name = f"{prefix}-{uuid.uuid4().hex}"
        should_keep = False
        try:
            yield name
            should_keep = keep
        finally:
            if not should_keep:
                self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))
