"""File operations for table storage, built on the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists, or the directory itself if no name is given."""
        return self._system.exists(self._path_class(self / name))

    def entries(self, name: str = "") -> list[str]:
        """List a subdirectory, skipping the marker files and temporary output Spark ignores."""
        if not self.exists(name):
            return []
        statuses = self._system.listStatus(self._path_class(self / name))
        names = (status.getPath().getName() for status in statuses)
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path_class(self.path)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path_class(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path_class(self / temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or subdirectory to ``name``, which must not exist yet."""
        source = self._path_class(self / temp_name)
        target = self._path_class(self / name)
        if self.exists(name) or not self._system.rename(source, target):
            raise FileExistsError(f"{self / name} was written by another job")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory written by the caller."""
        self._system.delete(self._path_class(self / name), True)
