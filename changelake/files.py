"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally.

    Hadoop rejects a path that needs escaping and also has a colon in one of its components.
    """
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_last_index(exists: Callable[[int], bool]) -> int:
    """Return the last index of a contiguous 0-based sequence, or -1, using exponential search to avoid a listing."""
    bound = 1
    while exists(bound - 1):
        bound *= 2
    return (
        bisect_left(
            range(bound), True, lo=bound // 2, key=lambda index: not exists(index)
        )
        - 1
    )


class Folder:
    """A directory on the Hadoop file system resolved from its path. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._made: set[str] = set()
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, for use with non-Hadoop libraries."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_folder(self, name: str = "") -> bool:
        return self._fs.isDirectory(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def names(self, name: str = "") -> Iterator[str]:
        """Yield a directory's entry names in arbitrary order, or nothing if it does not exist."""
        if self.exists(name):
            entries = self._fs.listStatusIterator(self._at(name))
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}")

    def create(self, name: str, content: str | bytes = "") -> None:
        """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_name = f"{name.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        with closing(self._fs.create(self._at(temp_name), False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        self.move(temp_name, name)

    def text(self, name: str) -> str | None:
        """Read a small UTF-8 file, returning None if it does not exist."""
        if not self.exists(name):
            return None
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def new_subfolder(self, prefix: str = "") -> str:
        """Create a uniquely named subdirectory and return its name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self.make(name)
        self._made.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete ``name`` only if it is at or under a directory created by this instance's :meth:`new_subfolder`."""
        if name.partition("/")[0] in self._made:
            self._fs.delete(self._at(name), True)
