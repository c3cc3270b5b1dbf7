"""Folder operations on any file system that Spark can write to, using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may or may not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def modified_at(self) -> int | None:
        """Return when an entry was last added or removed, in epoch milliseconds, or ``None`` for a missing folder."""
        return (
            self._files.getFileStatus(self._path).getModificationTime()
            if self.exists()
            else None
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        # Fetch the paths from the JVM as a single "{path,path}" string to avoid one Py4J call per path.
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.uri.rstrip('/')}/")[1:])

    def move_to(self, path: str) -> None:
        """Rename the folder so that all its files appear at ``path`` at once. Fail if the target exists."""
        target = Folder(self._spark, path)._path
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"cannot move {self.uri} to {path}")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark.sparkContext._jvm, class_name)


class OwnFolder(Folder):
    """A folder created with a unique random name. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
