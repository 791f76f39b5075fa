"""File utilities that use the Hadoop FileSystem API to support any file system Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any job."""
        return self._system.makeQualified(self._entry("")).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or [] if it is missing."""
        if not self.has(subfolder):
            return []
        statuses = self._system.listStatus(self._entry(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def usage(self, subfolder: str) -> tuple[int, int]:
        """Return a subfolder's file count and total size in bytes, or (0, 0) if it is missing."""
        if not self.has(subfolder):
            return 0, 0
        summary = self._system.getContentSummary(self._entry(subfolder))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._system.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file exclusively. A second writer gets ``FileExistsError``."""
        try:
            stream = self._system.create(self._entry(name), False)
        except Py4JJavaError as error:
            if self.has(name):
                raise FileExistsError(f"{self.path}/{name}") from error
            raise
        with closing(stream):
            stream.write(text.encode())

    def create_folder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._system.mkdirs(self._entry(name))

    def move(self, source: str, target: str) -> None:
        """Rename an entry. The target must not exist, but its parent folder must."""
        target_path = self._entry(target)
        if self._system.exists(target_path):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._system.rename(self._entry(source), target_path):
            raise OSError(f"Could not rename {source} to {target} in {self.path}")

    def discard(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries they wrote in this run."""
        self._system.delete(self._entry(name), True)

    def discard_at_exit(self, name: str) -> None:
        """Like ``discard``, but defer deletion until the application exits."""
        self._system.deleteOnExit(self._entry(name))

    def _entry(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")


def unique_name(label: str) -> str:
    """Return ``label`` with a random UUID suffix."""
    return f"{label}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    folder = Folder(spark, parent)
    name = unique_name(label)
    folder.create_folder(name)
    folder.discard_at_exit(name)
    return f"{folder.path}/{name}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` that is deleted when the block exits."""
    folder = Folder(spark, parent)
    name = unique_name(label)
    folder.create_folder(name)
    try:
        yield f"{folder.path}/{name}"
    finally:
        folder.discard(name)
