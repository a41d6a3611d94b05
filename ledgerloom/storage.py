"""File operations on any file system that Spark supports (local, HDFS, object stores)."""

import os
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem for ``root`` that lists, creates and moves files.

    It handles only file names, markers and small commit records; table data is always read and
    written by Spark.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, resolved against the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def has_files(self, folder: str) -> bool:
        """Return whether a directory exists and has any non-hidden entry, even an empty file."""
        return any(self._visible_names(folder))

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted non-hidden entry names, or an empty list if it is missing."""
        return sorted(self._visible_names(folder))

    def data_files(self, folder: str) -> list[str]:
        """Recursively list the non-hidden files in a directory, as relative paths.

        Spark does the listing, on the executors if there are many directories. No file is opened.
        """
        if not self.exists(folder):
            return []
        file_uris = self._spark.read.text(folder, recursiveFileLookup=True).inputFiles()
        base_path = self._fs.makeQualified(self._path(folder)).toUri().getPath()
        return [
            unquote(urlsplit(uri).path).removeprefix(f"{base_path}/")
            for uri in file_uris
        ]

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or directory at ``path``."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, path: str, content: str | bytes = "") -> None:
        """Create a small file and its parent directories; fail if the file exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(
                content.encode("utf-8") if isinstance(content, str) else content
            )
        finally:
            stream.close()

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, creating the target's parent; fail if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def fresh_folder(self, parent: str, prefix: str) -> str:
        """Allocate a unique path under ``parent`` that ``discard`` is allowed to delete."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a unique directory that is deleted recursively when the application exits."""
        folder = self.fresh_folder(parent, prefix)
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def discard(self, folder: str) -> None:
        """Delete a directory allocated by this instance; ignore any other path."""
        if folder in self._own_folders:
            self._own_folders.remove(folder)
            self._fs.delete(self._path(folder), True)

    def _path(self, path: str) -> JavaObject:
        return self._path_class(os.fspath(path))

    def _visible_names(self, folder: str) -> Iterator[str]:
        path = self._path(folder)
        for status in self._fs.listStatus(path) if self._fs.exists(path) else []:
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name
