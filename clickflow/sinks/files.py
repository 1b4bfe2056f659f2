"""Minimal file operations for tables on any Hadoop-compatible file system."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop ``FileSystem`` for the path ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the names of non-hidden entries in ``directory``, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        ]

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"cannot create the folder {path}")

    def move(self, source: str, target: str) -> None:
        self.make_folder(target.rpartition("/")[0])
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False and change nothing if the path already exists."""
        temp_path = self._write_draft(path.rpartition("/")[0], text)
        if not self.exists(path) and self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            return True
        self.remove_own(temp_path)
        return False

    def check_writable(self, directory: str) -> None:
        """Raise ``OSError`` if ``directory`` is not writable."""
        try:
            self.remove_own(self._write_draft(directory, ""))
        except Py4JJavaError as exc:
            raise OSError(
                f"cannot write to {directory}: {exc.java_exception.getMessage()}"
            ) from exc

    def remove_own(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths that this run named and created."""
        self._system.delete(self._path(path), True)

    def _write_draft(self, directory: str, text: str) -> str:
        temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path
