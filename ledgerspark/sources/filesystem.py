"""File operations for table storage on any file system that Spark supports."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._system, self._located = locate(spark, self.path)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self._system.exists(self._located):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._located)
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def size_of(self, name: str) -> int:
        """Return the size of a file or folder in bytes."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder within this folder. The destination must not exist."""
        self._system.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"Could not move {self / name} to {self / new_name}.")

    def _child(self, name: str) -> JavaObject:
        return self._located.suffix(f"/{name}")
