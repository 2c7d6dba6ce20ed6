"""A wrapper around the Hadoop FileSystem API, since PySpark has no public API for listing or renaming files."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop file system. The path does not have to exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for clients other than Spark."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """List the names of the folder's entries."""
        return [entry.getPath().getName() for entry in self._entries()]

    def modification_times(self) -> dict[str, int]:
        """Map each entry's name to its modification time in epoch milliseconds."""
        return {
            entry.getPath().getName(): entry.getModificationTime()
            for entry in self._entries()
        }

    def first_match(self) -> str | None:
        """Treat the path as a glob and return the first match, or None."""
        fs, path = self._resolve()
        matches = fs.globStatus(path)
        return matches[0].getPath().toString() if matches else None

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def rename(self, target: "Folder") -> None:
        """Move the folder to `target`, which must not already exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in the folder."""
        fs, path = (self / name)._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entries(self) -> Iterable[Any]:
        fs, path = self._resolve()
        return fs.listStatus(path) if fs.exists(path) else ()

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
