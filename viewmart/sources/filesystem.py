"""Utilities for listing, renaming, reading and writing files on Hadoop-compatible file systems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(root).toString()

    def path(self, relative_path: str) -> str:
        return f"{self.location}/{relative_path}"

    def exists(self, relative_path: str = "") -> bool:
        return self._fs.exists(self._at(relative_path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths that match a glob pattern."""
        statuses = self._fs.globStatus(
            self._new_path(f"{escape_glob(self.location)}/{pattern}")
        )
        return sorted(status.getPath().getName() for status in statuses or [])

    def uri(self, relative_path: str = "") -> str:
        """Return a PyArrow-compatible URI. PyArrow supports the s3 scheme, but not s3a or s3n."""
        return re.sub("^s3[an]:", "s3:", self._at(relative_path).toUri().toString())

    def read_text(self, relative_path: str) -> str:
        stream = self._fs.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._fs.create(self._at(relative_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make(self, relative_path: str = "") -> None:
        self._fs.mkdirs(self._at(relative_path))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield self.path(name)
        finally:
            self._fs.delete(self._at(name), True)

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._at(src), self._at(dst)):
            raise OSError(f"cannot rename {self.path(src)} to {self.path(dst)}")

    def _at(self, relative_path: str):
        return self._new_path(self.path(relative_path))
