"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system available to the session: HDFS, object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._files.exists(self._to_path(self._path, relative_path))

    def touch(self, relative_path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._to_path(self._path, relative_path), False).close()


class TemporaryFolder(Folder):
    """A new, randomly named subdirectory of ``parent``; the only ``Folder`` type ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/quotelens-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
