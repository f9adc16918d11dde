"""File operations that the DataFrame API lacks, for any file system Spark is configured to access."""

import uuid
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder with the given name exists."""
        return self._system.exists(self._child(name))

    def contains(self, uri: str) -> bool:
        """Return whether the URI points to a path under this folder."""
        folder_path = (
            self._system.makeQualified(self._hadoop_path(self.path)).toUri().getPath()
        )
        return unquote(urlparse(uri).path).startswith(f"{folder_path}/")

    def modified_at(self, name: str) -> int:
        """Return the modification time of a file or folder, in milliseconds since the epoch."""
        return self._system.getFileStatus(self._child(name)).getModificationTime()

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of a subfolder's immediate children."""
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._child(name))
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder."""
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def finish_rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder idempotently, tolerating the same rename by a concurrent process."""
        try:
            if self.has(name):
                self.rename(name, new_name)
        except (OSError, Py4JJavaError):
            if self.has(name):
                raise

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small text file atomically. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self.has(name) and self._system.rename(temp_path, self._child(name))


class TemporaryFolder(Folder):
    """A randomly named folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/meterbook-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
