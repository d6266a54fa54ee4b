"""File utilities backed by the Hadoop FileSystem that Spark uses for a path."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._at(relative_path))

    def find(self, *levels: Iterable[str]) -> list[str]:
        """Return the paths that match one of the given names or glob patterns at each level."""
        glob_groups = [",".join(names) for names in levels]
        pattern = "/".join(f"{{{group}}}" for group in glob_groups)
        statuses = (
            self._files.globStatus(self._at(pattern)) if all(glob_groups) else None
        )
        return [statuses[i].getPath().toString() for i in range(len(statuses or ()))]

    def size(self, relative_path: str) -> int:
        """Return the size of a file or directory in bytes."""
        return self._files.getContentSummary(self._at(relative_path)).getLength()

    def mark(self, relative_path: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._at(relative_path), False).close()

    def write(self, relative_path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not self._files.rename(temp_path, self._at(relative_path)):
            raise OSError(f"could not create {self.path}/{relative_path}")

    def _at(self, relative_path: str):
        return self._location(f"{self.path}/{relative_path}")
