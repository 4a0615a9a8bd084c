"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from quayside.threads import parallel_map


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters in ``uri`` so that Spark's readers treat them literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", uri)


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_uri(self) -> str:
        """Return the fully qualified URI, without percent-encoding or a trailing slash."""
        return self._fs.makeQualified(self._path).toString().rstrip("/")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._fs.exists(self._path)

    def has_file(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` is a regular file under this directory."""
        return self._fs.isFile(self._new_path(f"{self.uri}/{relative_path}"))

    def entries(self) -> dict[str, int]:
        """Map the name of each direct child to its modification time in milliseconds."""
        statuses = self._fs.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes, including subdirectories."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def hand_over(self, subdir: str, destination: str) -> None:
        """Move the files in ``subdir`` to ``destination``, tolerating concurrent moves."""

        def move_file(source: Any) -> None:
            target = self._new_path(f"{destination}/{source.getName()}")
            try:
                self._fs.rename(source, target)
            except Py4JJavaError:
                if not self._fs.exists(target):
                    raise
            if not self._fs.exists(target):
                raise OSError(f"Could not move {source.toString()} to {destination}")

        statuses = self._fs.listStatus(self._new_path(f"{self.uri}/{subdir}"))
        parallel_map(move_file, [status.getPath() for status in statuses])

    @contextmanager
    def marker(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named empty marker file, yield its name, and delete it on exit."""
        name = _generate_unique_name(prefix)
        path = self._new_path(f"{self.uri}/{name}")
        self._fs.create(path, False).close()
        try:
            yield name
        finally:
            self._fs.delete(path, False)


class ManagedFolder(Folder):
    """A uniquely named directory owned by this process, and so the only kind it may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = _generate_unique_name(prefix)
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def write_file(self, name: str, content: bytes) -> str:
        """Create a file in the directory and return its fully qualified URI."""
        with closing(
            self._fs.create(self._new_path(f"{self.uri}/{name}"), False)
        ) as stream:
            stream.write(content)
        return f"{self.full_uri()}/{name}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._fs.deleteOnExit(self._path)
