"""File utilities for any Hadoop-compatible file system accessible to the Spark session."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, which resolves identically on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def matching_names(self) -> list[str]:
        """Return the names of the files and directories that match this path as a glob pattern."""
        return [status.getPath().getName() for status in self._matches()]

    def hidden_below(self) -> list[str]:
        """Recursively list the paths that Spark skips for a `_` or `.` prefix, relative to this directory."""
        hidden_paths = []
        pattern = escape_glob(self.absolute())
        while HadoopPath(self._spark, f"{pattern}/*")._matches():
            for status in HadoopPath(self._spark, f"{pattern}/[_.]*")._matches():
                name = status.getPath().getName()
                if name.startswith(".") or "=" not in name:
                    hidden_paths.append(
                        status.getPath().toString().removeprefix(f"{self.absolute()}/")
                    )
            pattern += "/*"
        return hidden_paths

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def move_to(self, path: str) -> None:
        """Move a directory written by this process to `path`, which must not already exist."""
        target = HadoopPath(self._spark, path)
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self._path.toString()} to {path}")

    def remove(self) -> None:
        """Recursively delete a directory. Use only on directories that this process created and populated."""
        self._system.delete(self._path, True)

    def _matches(self) -> Sequence:
        return self._system.globStatus(self._path) or ()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
