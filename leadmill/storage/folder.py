"""Folder operations on any file system Spark supports: local, HDFS or an object store."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """Hadoop FileSystem wrapper for listings and marker files. Data I/O is left to Spark jobs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._new_path(self.uri))

    def size_bytes(self) -> int:
        """Return the total size of all files under the folder."""
        return self._fs.getContentSummary(self._new_path(self.uri)).getLength()

    def has(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return len(self._matches(pattern)) > 0

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob pattern."""
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted(path[len(self.uri) + 1 :] for path in paths)

    def touch(self, name: str) -> None:
        self._fs.create(self._child(name)).close()

    def make_subfolder(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def claim_subfolder(self, name: str) -> "ClaimedFolder":
        """Create a subfolder, raising ``FileExistsError`` if it already exists."""
        child = self._child(name)
        if self._fs.exists(child):
            raise FileExistsError(child.toString())
        self._fs.mkdirs(child)
        return ClaimedFolder(self._fs, child)

    @contextmanager
    def staging(self) -> Iterator["ClaimedFolder"]:
        """Yield a new staging subfolder, hidden from readers, and delete it recursively on exit."""
        folder = self.claim_subfolder(f"_staging-{uuid4().hex}")
        try:
            yield folder
        finally:
            folder.remove()

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not exist."""
        target = self._new_path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._new_path(self.uri), target
        ):
            raise OSError(f"Cannot move {self.uri} to {path}")

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(self._new_path(f"{escape_glob(self.uri)}/{pattern}"))
            or []
        )

    def _child(self, name: str):
        return self._new_path(f"{self.uri}/{name}")


class ClaimedFolder:
    """A folder created by the current run. The library can only delete folders of this type."""

    def __init__(self, file_system, path) -> None:
        self._fs = file_system
        self._path = path
        self.uri: str = path.toString()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
