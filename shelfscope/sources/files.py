"""File system operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
REPLACED_DIR = "_replaced"


def join_path(base_path: str, *parts: str) -> str:
    """Join path components onto `base_path`."""
    return "/".join([base_path.rstrip("/"), *parts])


def unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, uri: str, file_system: JavaObject, path_class: JavaClass):
        self._uri = uri
        self._fs = file_system
        self._path_class = path_class

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Location:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(path)
        file_system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(
            file_system.makeQualified(hadoop_path).toString(), file_system, path_class
        )

    def __truediv__(self, name: str) -> Location:
        return Location(join_path(self._uri, name), self._fs, self._path_class)

    def __str__(self) -> str:
        return self._uri

    @cached_property
    def _path(self) -> JavaObject:
        return self._path_class(self._uri)

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self._path.getParent().toString(), self._fs, self._path_class)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory contains a `_SUCCESS` marker."""
        return (self / SUCCESS_MARKER).exists()

    def folders(self) -> list[str]:
        """List subdirectory names, excluding those that Spark treats as hidden."""
        return self._names(folders=True)

    def files(self) -> list[str]:
        """List file names, excluding those that Spark treats as hidden."""
        return self._names(folders=False)

    def _names(self, *, folders: bool) -> list[str]:
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (
            entry.getPath().getName()
            for entry in entries
            if entry.isDirectory() == folders
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file, failing if it exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist. Hadoop reports failure only by returning false."""
        target.require_absent()
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def require_absent(self) -> None:
        """Raise `FileExistsError` if this path exists."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def set_aside(self) -> None:
        """Archive this path, if it exists, by moving it to the sibling `_replaced` directory."""
        if self.exists():
            self.move_to(self.parent / REPLACED_DIR / f"{unique_name()}-{self.name}")

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a new hidden staging subdirectory, and delete it and its contents on exit."""
        staging_dir = self / f"_staging-{unique_name()}"
        self._fs.mkdirs(staging_dir._path)
        try:
            yield staging_dir
        finally:
            staging_dir.discard()

    def discard(self) -> None:
        """Delete this directory recursively. Use only on directories created by the current run."""
        self._fs.delete(self._path, True)
