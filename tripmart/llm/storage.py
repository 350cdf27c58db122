"""Shared storage access for Python workers."""

import os
import re

from pyarrow.fs import FileSystem, LocalFileSystem

_SCHEME = re.compile(r"([a-z][a-z0-9]+):/")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    scheme = _SCHEME.match(path)
    if not scheme or scheme[1] == "file":
        return LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
