"""File system operations not covered by Spark's readers and writers.

They use the Hadoop FileSystem API, so they work on any file system that Spark can access.
"""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a shared file system. Names passed to its methods are relative to that directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._resolve("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Check the directory itself if no name is given."""
        return self._files.exists(self._resolve(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM so that a long listing takes one Py4J call instead of several per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._resolve(""))
        )
        listing = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        # Use a unique temp file per attempt so that one left by an interrupted job does not block a retry.
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the target exists or the rename fails."""
        if self.exists(new_name) or not self._files.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch directories created by this process."""
        self._files.delete(self._resolve(""), True)
