"""Basic file operations on any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class StoragePath:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        # The local ChecksumFileSystem does not support append, so use its raw file system.
        checksum_fs_class = spark._jvm.org.apache.hadoop.fs.ChecksumFileSystem
        is_checksum_fs = is_instance_of(
            spark.sparkContext._gateway, fs, checksum_fs_class
        )
        self._system = fs.getRawFileSystem() if is_checksum_fs else fs

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def rename(self, target: str) -> None:
        """Move this path to ``target``, which must not already exist."""
        destination = StoragePath(self._spark, target)
        if destination.exists() or not self._system.rename(
            self._path, destination._path
        ):
            raise OSError(f"cannot move {self._path} to {target}")

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file."""
        with closing(self._system.create(self._path)) as stream:
            stream.write(text.encode())

    def append_text(self, text: str) -> None:
        """Append text to the file, creating it if it does not exist."""
        opener = self._system.append if self.exists() else self._system.create
        with closing(opener(self._path)) as stream:
            stream.write(text.encode())
