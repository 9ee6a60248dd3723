"""Direct access to shared storage for small files that are not read or written as DataFrames."""

import uuid
from typing import Any
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of each node's file system defaults."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, name: str, content: bytes) -> None:
        """Write a new file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"another writer created {name} in {self._path.toString()}"
            )

    def _child(self, name: str) -> Any:
        return self._path_type(self._path, name)


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a ``Folder.uri`` to an Arrow file system and path, for Python code running on executors."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@=")
    )
