"""File access from within tasks, for formats that Spark doesn't write natively."""

import os
import re
import uuid

from pyarrow import fs
from pyspark import TaskContext


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a file system and a path within it."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    if "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def make_attempt_file_name() -> str:
    """Return a file name that sorts by partition id and is unique across task attempts."""
    return f"part-{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}"
