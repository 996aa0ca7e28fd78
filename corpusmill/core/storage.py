"""Lightweight driver-side file operations on any Hadoop-compatible file system configured in Spark."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory path; ``str(location)`` is its fully qualified URI and ``location / name`` is a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def require_new(self) -> "Location":
        """Return this location, or raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        return self

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count the files under the directory recursively."""
        return self._files.getContentSummary(self._path).getFileCount()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in the directory that matches a glob pattern, or None."""
        matches = self._files.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self) -> list[str]:
        """Return the sorted names in the directory, excluding those that Spark treats as hidden."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / generate_unique_name(prefix)
        temp_dir.make_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    def remove(self) -> None:
        """Recursively delete a file or directory created by this run."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def pending(self) -> "Location":
        """Return a unique, hidden sibling path for staging this location's content."""
        return Location(
            self.spark, self._path.getParent().toString()
        ) / generate_unique_name("_pending")

    def rename_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if not self._files.rename(self._path, target.require_new()._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Create a small JSON file."""
        self.write_bytes(json.dumps(value, indent=1).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing to a staging file and renaming it."""
        staging_file = self.pending()
        stream = self._files.create(staging_file._path)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_file.rename_to(self)


def generate_unique_name(prefix: str) -> str:
    """Return a unique file name made of ``prefix`` and a random UUID."""
    return f"{prefix}-{uuid.uuid4().hex}"
