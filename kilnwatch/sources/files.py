"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that are unaware of Hadoop's default file system."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the names of this directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def move_to(self, target: SharedPath) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"{self} could not be moved to {target}.")

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        self._file_system.create(self._path, True).close()


class ManagedDirectory(SharedPath):
    """A directory created and owned by this object, and therefore the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self.make_folder()

    def discard_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)

    def discard(self, first: str | None = None) -> None:
        """Delete the directory, starting with the marker file ``first`` so that a partial delete never looks valid."""
        if first:
            self._file_system.delete(self._path.suffix(f"/{first}"), False)
        self._file_system.delete(self._path, True)
