"""File operations that Spark has no API for, on any file system it supports."""

import json
import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around a path's Hadoop file system. Supports create and move, but deliberately not delete."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._streams = spark._jvm.org.apache.hadoop.io.IOUtils
        self._hadoop = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a folder. The path must exist."""
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def names(self, folder: str) -> list[str]:
        """List the names of a folder's direct children. Returns an empty list if the folder doesn't exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        ]

    def dated_files(self, folder: str) -> list[tuple[int, str]]:
        """List (modification time, URI) for the files directly inside a folder, skipping those Spark ignores."""
        entries = (
            entry
            for entry in self._hadoop.listStatus(self._path(folder))
            if entry.isFile()
        )
        visible = (
            entry
            for entry in entries
            if not entry.getPath().getName().startswith((".", "_"))
        )
        return [
            (entry.getModificationTime(), entry.getPath().toUri().toString())
            for entry in visible
        ]

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        target_path = self._path(target)
        if self._hadoop.exists(target_path):
            raise FileExistsError(target)
        self._hadoop.mkdirs(target_path.getParent())
        if not self._hadoop.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def read_json(self, path: str) -> dict:
        """Read a small JSON document."""
        stream = self._hadoop.open(self._path(path))
        try:
            return json.loads(bytes(self._streams.readFullyToByteArray(stream)))
        finally:
            stream.close()

    def write_json(self, path: str, document: dict) -> None:
        """Write a small JSON document to a new file."""
        self.write_bytes(path, json.dumps(document).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small byte string to a new file."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
