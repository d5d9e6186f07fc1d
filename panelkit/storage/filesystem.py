"""Lightweight metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/") or "/"

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry in the directory matches the glob pattern."""
        return bool(self._fs.globStatus((self / pattern)._path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> HadoopPath:
        """Create a uniquely named subdirectory that is deleted on application exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        temp_dir.remove_at_exit()
        return temp_dir

    def remove_at_exit(self) -> None:
        """Delete the path on exit. Use only for a directory this application has just created."""
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[HadoopPath]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self.make_temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, failing if it already exists."""
        temp_file = HadoopPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
