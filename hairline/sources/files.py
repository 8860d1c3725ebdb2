"""I/O for small files (markers, reports, model weights) on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession

from hairline.runtime import get_jvm_class, get_shared_dir

# Transfer data in chunks, because Py4J holds several copies of each payload in memory.
_BYTES_PER_CALL = 4 << 20


def _get_entry_uris(statuses: JavaArray | None) -> list[str]:
    """Return the URI of each FileStatus. They are concatenated in the JVM to avoid a slow Py4J call per entry."""
    if not statuses:
        return []
    paths = get_jvm_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        get_jvm_class("scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


class Location:
    """A file or directory path. Supports joining with the / operator, like pathlib.Path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Location:
        """Return a unique, unused path in the shared directory."""
        return cls(spark, get_shared_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"

    @classmethod
    def until_exit(cls, spark: SparkSession, prefix: str) -> Location:
        """Create a temporary directory that is deleted when the application exits."""
        temp_dir = cls.scratch(spark, prefix)
        fs, path = temp_dir._hadoop()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_dir

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator[Location]:
        """Create a temporary directory that is deleted when the block exits."""
        temp_dir = cls.scratch(spark, prefix)
        fs, path = temp_dir._hadoop()
        fs.mkdirs(path)
        try:
            yield temp_dir
        finally:
            fs.delete(path, True)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _hadoop(self):
        path = get_jvm_class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._hadoop()
        return fs.isDirectory(path)

    def make_folder(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def address(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        fs, path = self._hadoop()
        statuses = fs.listStatus(path) if fs.exists(path) else None
        return sorted(uri.rpartition("/")[2] for uri in _get_entry_uris(statuses))

    def some_names(self, limit: int) -> Iterator[str]:
        """Iterate over at most `limit` entry names, regardless of the directory's size."""
        fs, path = self._hadoop()
        statuses = fs.listStatusIterator(path)
        return (
            statuses.next().getPath().getName()
            for _ in range(limit)
            if statuses.hasNext()
        )

    def numbered(self, index: int) -> Location:
        return self / f"{index:08d}"

    def count_numbered(self) -> int:
        """Count entries numbered consecutively from 0, using binary search instead of a directory listing."""
        bound = 0
        while self.numbered(bound).exists():
            bound = 2 * bound + 1
        return bisect_left(
            range(bound),
            True,
            (bound + 1) // 2,
            key=lambda index: not self.numbered(index).exists(),
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the URIs under this directory that match a glob pattern."""
        fs, path = (self / pattern)._hadoop()
        return _get_entry_uris(fs.globStatus(path))

    def read_bytes(self) -> bytes:
        fs, path = self._hadoop()
        with closing(fs.open(path)) as stream:
            return b"".join(iter(lambda: stream.readNBytes(_BYTES_PER_CALL), b""))

    def read_text(self) -> str | None:
        """Return the file's text, or None if it doesn't exist."""
        return self.read_bytes().decode(errors="replace") if self.exists() else None

    def write(self, content: bytes | str = b"") -> None:
        """Create or overwrite the file."""
        fs, path = self._hadoop()
        content = content.encode() if isinstance(content, str) else content
        with closing(fs.create(path, True)) as stream:
            for start in range(0, len(content), _BYTES_PER_CALL):
                stream.write(content[start : start + _BYTES_PER_CALL])

    def set_modified(self, epoch_millis: int) -> None:
        fs, path = self._hadoop()
        fs.setTimes(path, epoch_millis, -1)

    def publish(self, content: bytes | str) -> None:
        """Create a new file atomically by renaming a temporary file, so readers never see a partial write."""
        parent, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent}/.{name}.{uuid.uuid4().hex}")
        temp_file.write(content)
        fs, path = self._hadoop()
        if not fs.rename(temp_file._hadoop()[1], path):
            raise OSError(f"Could not publish {self.path}")
