"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration. Paths are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._java = spark._jvm
        self._path_class = getattr(self._java, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._file_system.makeQualified(path).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path(name))
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. An existing file is never overwritten."""
        parent_dir, _, _ = name.rpartition("/")
        temp_path = self._path(f"{parent_dir}/.draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._path(name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was created by someone else")
