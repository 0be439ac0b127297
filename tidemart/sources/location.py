"""Path operations on any file system configured for the Spark session."""

import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the Hadoop FileSystem API with the session's credentials.

    Intended for listings and small control files; table data always goes through Spark.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def absolute(self) -> str:
        """Return the fully qualified path with its scheme, independent of the working directory."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        paths = (match.getPath().toString() for match in matches)
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder recursively. Only `own_folders` should call this."""
        self._file_system.delete(self._hadoop_path, True)

    def listing(self) -> list[str]:
        """List the path, size and mtime of a file or a folder's entries, for change detection."""
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(
            f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in statuses
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically. It must not already exist."""
        temp_file = (
            Location(self.spark, self.path.rpartition("/")[0]) / f"_{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Self) -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
