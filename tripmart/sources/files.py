"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._file_system.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}"

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the files and directories that match ``pattern``."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, if any, without fetching the others."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._file_system.exists(self._entry(name))

    def data_files(self, name: str) -> dict[str, int]:
        """Recursively list an entry's non-hidden files, mapping full path to size in bytes."""
        file_sizes = {}
        pending_paths = [self._entry(name)]
        while pending_paths:
            for status in self._file_system.listStatus(pending_paths.pop()):
                path = status.getPath().toString()
                if path.rpartition("/")[2].startswith((".", "_")):
                    continue
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    file_sizes[path] = status.getLen()
        return file_sizes

    def remove(self, name: str) -> None:
        """Recursively delete an entry, if it exists."""
        self._file_system.delete(self._entry(name), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application ends. It must already exist."""
        self._file_system.deleteOnExit(self._path_class(self.path))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. It must not already exist."""
        temp_path = self._entry(f"_{uuid.uuid4().hex}.draft")
        target_path = self._entry(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.child(name))

    def _entry(self, name: str):
        return self._path_class(self.child(name))

    def _matches(self, pattern: str):
        glob = self._path_class(f"{escape_glob(self.path)}/{pattern}")
        return self._file_system.globStatus(glob) or []
