"""Small text file I/O and directory listings on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Write options that skip the `_SUCCESS` marker, for directories with no external readers.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to its root."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(str(path))
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._path(pattern)) or ()
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        target_path = self._path(name)
        temp_path = self._path_class(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within this directory."""
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(
                f"cannot rename {name} to {new_name} in {self._root.toString()}"
            )

    def remove(self) -> None:
        """Delete the directory recursively. Use only on scratch directories created by this run."""
        self._fs.delete(self._root, True)

    def _path(self, name: str):
        return self._path_class(self._root, name)
