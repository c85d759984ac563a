"""Helpers for marker files, listings and other small operations via the Hadoop FileSystem API."""

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


class SharedPath:
    """A file or directory on storage shared by the cluster. Join path segments with ``/``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in any session."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._path)

    def version(self) -> tuple[int, int] | None:
        """Return the modification time and size for change detection, or ``None`` if missing."""
        if not self.exists():
            return None
        status = self._file_system.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def has_entry(self, pattern: str) -> bool:
        """Return whether this is a directory with an entry matching a glob such as ``part-*``."""
        return not self.is_file() and bool(
            self._file_system.globStatus((self / pattern)._path)
        )

    def write_text(self, text: str = "") -> None:
        """Write a small text file, creating parent directories as needed."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, creating parent directories as needed."""
        stream = self._file_system.create(self._path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        """Rename this file or directory to ``target``."""
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark._jvm, HADOOP_PATH_CLASS)(self._location)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        )


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory that this object creates and can safely delete."""

    def __init__(self, parent: SharedPath) -> None:
        super().__init__(parent._spark, f"{parent}/{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)

    def discard(self) -> None:
        """Delete the directory and its contents recursively."""
        self._file_system.delete(self._path, True)
