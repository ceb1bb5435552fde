"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so paths resolve the same way as in
``spark.read``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's shared file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def with_suffix(self, suffix: str) -> SharedPath:
        """Return a sibling path with ``suffix`` appended to the name."""
        return SharedPath(self._spark, f"{self}{suffix}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory. Intended for small directories."""
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[SharedPath]:
        """Yield a new temporary subdirectory and delete it on exit. Nothing else is deleted."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory, never overwriting an existing target."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            error_cls = FileExistsError if target.exists() else OSError
            raise error_cls(f"Could not move {self} to {target}")
