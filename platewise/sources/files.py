"""Helpers for small marker files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark can write to. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._reserved: set[str] = set()

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, which resolves the same way on every node."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` is a regular file."""
        return self._fs.isFile(self._resolve(name))

    def entries(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file, overwriting it if it exists."""
        stream = self._fs.create(self._resolve(name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        target = self._resolve(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._resolve(temp_name), target
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def reserve(self, parent: str, prefix: str) -> str:
        """Reserve and return a unique name under ``parent`` for the caller to write to."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._reserved.add(f"{parent}/{name}")
        return name

    def remove(self, name: str) -> None:
        """Delete a subdirectory reserved or created by this instance; others raise ``KeyError``."""
        self._reserved.remove(name)
        self._fs.cancelDeleteOnExit(self._resolve(name))
        self._fs.delete(self._resolve(name), True)

    def make_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._reserved.add(name)
        self._fs.mkdirs(self._resolve(name))
        self._fs.deleteOnExit(self._resolve(name))
        return name
