"""Path and marker file operations on any file system Spark writes to. Not used for row data."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from lanelog.errors import AlreadyPublishedError


def unique_name(prefix: str) -> str:
    """Return `prefix` with a random suffix that is unique across runs."""
    return f"{prefix}-{uuid4().hex}"


class Folder:
    """A directory on local disk, HDFS or an object store, accessed through Hadoop's FileSystem."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._hadoop_path(self.path))

    def holds_parquet(self) -> bool:
        """Return whether the path is a Parquet file or a directory that directly contains one."""
        return any(name.endswith(".parquet") for name in self.names())

    def names(self) -> list[str]:
        """List the entry names in the directory, or return an empty list if it does not exist."""
        root = self._hadoop_path(self.path)
        entries = self._fs.listStatus(root) if self._fs.exists(root) else []
        return [entry.getPath().getName() for entry in entries]

    def empty_files(self) -> list[str]:
        """List the non-hidden zero-byte files at the path, which is a file, directory or glob."""
        matches = self._fs.globStatus(self._hadoop_path(self.path)) or []
        entries = (
            entry for match in matches for entry in self._fs.listStatus(match.getPath())
        )
        names = (
            e.getPath().getName() for e in entries if not e.getLen() and e.isFile()
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def create(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        with self.publishing(name) as temp_path:
            stream = self._fs.create(self._hadoop_path(temp_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a temporary path in the directory and delete it recursively on exit."""
        path = self / unique_name(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path that is renamed to `name` only if the block succeeds.

        An existing file or directory called `name` is never overwritten.
        """
        self._require_free(name)
        with self.temporary("_draft") as temp_path:
            yield temp_path
            self._require_free(name)
            if not self._fs.rename(
                self._hadoop_path(temp_path), self._hadoop_path(self / name)
            ):
                raise OSError(f"could not publish {self / name}")

    def _require_free(self, name: str) -> None:
        if self.has(name):
            raise AlreadyPublishedError(f"{self / name} exists already")
