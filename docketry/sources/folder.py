"""Lightweight file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

# By default, a file stream silently skips files more than a week older than its latest file.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


def escape_glob(name: str) -> str:
    """Escape glob metacharacters in ``name``, since Spark treats every path as a glob."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, so the cluster configuration applies."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _child(self, name: str):
        return self._java("org.apache.hadoop.fs.Path")(self._location, name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def names(self, pattern: str) -> list[str]:
        """List the names in this folder that match a glob pattern, in sorted order."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the other names."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode("utf-8"))

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name, which must not already exist."""
        target = self._child(name)
        if self._files.exists(target) or not self._files.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def _create(self) -> None:
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)

    def create_for_this_run(self) -> None:
        """Create this folder, which must not exist yet, and delete it on application exit."""
        self._create()
        self._files.deleteOnExit(self._location)

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Create this folder, which must not exist yet, and delete it on context exit."""
        self._create()
        try:
            yield
        finally:
            self._files.delete(self._location, True)
