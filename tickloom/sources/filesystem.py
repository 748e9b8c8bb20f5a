"""Directory and file operations on any Hadoop-compatible file system."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        if set(path) & set("*?[]{}"):
            raise ValueError(
                f"Hadoop would read this folder's name as a pattern: {path}"
            )
        self._jvm = spark._jvm
        hadoop_path = self._hadoop("fs.Path")(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    @property
    def path(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        matches = self._files.globStatus((self / pattern)._path)
        if not matches:
            return []
        # Join the paths in the JVM to avoid one Py4J call per path.
        paths = self._hadoop("fs.FileUtil").stat2Paths(matches)
        joined = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\r\n")
        prefix_length = len(self.path) + 1
        return sorted(path[prefix_length:] for path in joined.split("\r\n"))

    def read_text(self, name: str) -> str | None:
        """Read a small text file in this directory, or return None if it does not exist."""
        if not (self / name).exists():
            return None
        with closing(self._files.open((self / name)._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_file = self.fresh_child("_draft")
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.rename(self / name)

    def rename(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def fresh_child(self, prefix: str) -> "Folder":
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def session_child(self, prefix: str) -> "Folder":
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self.fresh_child(prefix)
        child.create()
        self._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def staging_child(self) -> Iterator["Folder"]:
        """Yield a hidden staging path that is deleted on context exit unless it was renamed."""
        child = self.fresh_child("_staging")
        try:
            yield child
        finally:
            self._files.delete(child._path, True)

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")
