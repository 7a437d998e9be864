"""Helpers for small control files and directory listings on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_CHECKSUM_FILE_SYSTEM = "org.apache.hadoop.fs.ChecksumFileSystem"


class Location:
    """A path resolved with the session's Hadoop configuration, as in Spark's own readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Bypass local file system checksums, which would make manually edited files unreadable.
        if is_instance_of(
            spark.sparkContext._gateway, self._files, _CHECKSUM_FILE_SYSTEM
        ):
            self._files = self._files.getRawFileSystem()

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves identically in every process."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the file as UTF-8 text. Raises `FileNotFoundError` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(self._path.toString())
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, text: str) -> None:
        """Create or overwrite the file with UTF-8 text."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite the file."""
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(bytearray(content))

    def move_to(self, path: str) -> None:
        """Rename the file or directory. Raises `FileExistsError` if the target already exists."""
        target = Location(self._spark, path)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(path)


class ManagedFolder:
    """A directory with a unique random name. The library can delete only these directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Recursively delete the directory."""
        location = Location(self._spark, self.path)
        location._files.delete(location._path, True)
