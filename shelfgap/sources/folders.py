"""Lightweight metadata operations on any file system that Spark can write to."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

DRAFT_PREFIX = "_draft-"


def is_path(location: str) -> bool:
    """Return whether ``location`` is a path (contains a slash) rather than a catalog table name."""
    return "/" in location


def literal_path(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat paths as globs."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


class Folder:
    """A directory on HDFS, an object store or a shared disk, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``a=*/b``."""
        statuses = self._files.globStatus(
            self._hadoop_path(f"{literal_path(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in statuses or [])
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves identically in every session."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains the named entry."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        with self.draft_of(name) as staging_path:
            stream = self._files.create(self._hadoop_path(staging_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def draft_of(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and commit it as the new entry ``name`` on success.

        The commit is a single rename, so it is atomic wherever Spark's streaming checkpoints are.
        """
        staging_path = f"{self.path}/{DRAFT_PREFIX}{uuid4().hex}"
        target_path = self._hadoop_path(self._root, name)
        yield staging_path
        if self._files.exists(target_path) or not self._files.rename(
            self._hadoop_path(staging_path), target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted on application exit, if not removed earlier.

    These are the only directories that the package ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)
