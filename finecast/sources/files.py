"""File utilities for any file system that Spark supports (HDFS, object stores, local disk)."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder URI, resolved the same way as in Spark's readers and writers."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the file or folder exists."""
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in filesystem.listStatus(path)
        )

    def stamp(self) -> tuple[int, int]:
        """Return the file's size and modification time."""
        filesystem, path = self._resolve()
        status = filesystem.getFileStatus(path)
        return status.getLen(), status.getModificationTime()

    def read_text(self) -> str:
        """Read a small UTF-8 file, such as a marker or config file."""
        filesystem, path = self._resolve()
        with closing(filesystem.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 file and its parent folders. Fails if the file already exists."""
        filesystem, path = self._resolve()
        with closing(filesystem.create(path, False)) as stream:
            stream.write(text.encode("utf-8"))

    def create_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. Fails if it already exists."""
        filesystem, path = self._resolve()
        if filesystem.exists(path):
            raise FileExistsError(self.uri)
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)

    def keep_temporary_folder(self) -> None:
        """Cancel delete-on-exit for a folder created with ``create_temporary_folder``."""
        filesystem, path = self._resolve()
        filesystem.cancelDeleteOnExit(path)

    def release_temporary_folder(self) -> None:
        """Delete the folder now, but only if this application created it with ``create_temporary_folder``."""
        filesystem, path = self._resolve()
        if filesystem.cancelDeleteOnExit(path):
            filesystem.delete(path, True)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
