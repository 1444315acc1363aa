"""File and directory operations on any Hadoop file system available to the Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path or URI, with the few file operations that the jobs need."""

    def __init__(self, spark: SparkSession, uri: str | PathLike):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file at this path. Fails if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def temporary_child(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir._file_system.mkdirs(temp_dir._path)
        temp_dir._file_system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def lent_child(self, prefix: str) -> Iterator["Location"]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self.temporary_child(prefix)
        try:
            yield temp_dir
        finally:
            temp_dir._file_system.delete(temp_dir._path, True)
            temp_dir._file_system.cancelDeleteOnExit(temp_dir._path)

    @contextmanager
    def staged(self, name: str) -> Iterator["Location"]:
        """Yield a hidden staging path to write to, and rename it to `name` on success.

        The write is therefore atomic for readers. An existing `name` is never overwritten, and
        the staging path is deleted on failure.
        """
        staging = self / f"_draft-{uuid4().hex}"
        target = self / name
        try:
            yield staging
            if target.exists() or not self._file_system.rename(
                staging._path, target._path
            ):
                raise FileExistsError(
                    f"Another run has written {target} in the meantime"
                )
        except Exception:
            self._file_system.delete(staging._path, True)
            raise
