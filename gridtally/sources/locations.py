"""Path abstraction over the Hadoop FileSystem API, covering local disks, HDFS and object stores."""

import hashlib
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from gridtally.functions.digests import content_digest


class Location:
    """A file or directory path. Deletion is deliberately unsupported, so jobs cannot destroy the audit trail."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def fingerprint(self) -> str:
        """Return a short hash of the path, size and modification time of this file or all files in this directory."""
        if not self.is_folder():
            return hashlib.sha256(
                f"{self.path} {self.size()} {self.modified_at()}".encode()
            ).hexdigest()[:16]
        files = self.spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )
        return files.agg(
            content_digest(["path", "length", "modificationTime"])
        ).first()[0]

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file with ``text``."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file with ``content``."""
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
