"""File utilities for any file system that Spark supports. This module does not process table data."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession


@dataclass(frozen=True, order=True)
class FileEntry:
    """File metadata. ``name`` is the path relative to the listed folder."""

    name: str
    size: int
    modified: int


@dataclass(frozen=True)
class TempFolder:
    """A temporary folder created by this application, with a callback to delete it early."""

    path: str
    remove: Callable[[], object]


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """A thin wrapper around the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def list_files(self, folder: str) -> list[FileEntry]:
        """List the files directly inside a folder, sorted by name. Subfolders are excluded."""
        fs, hadoop_path = self._open(folder)
        return sorted(
            FileEntry(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in fs.listStatus(hadoop_path)
            if status.isFile()
        )

    def walk(self, folder: str) -> list[FileEntry]:
        """List the files under a folder recursively, sorted by relative path."""
        fs, hadoop_path = self._open(folder)
        entries = []
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            if status.isFile():
                entries.append(
                    FileEntry(name, status.getLen(), status.getModificationTime())
                )
            else:
                entries += [
                    replace(entry, name=f"{name}/{entry.name}")
                    for entry in self.walk(join_path(folder, name))
                ]
        return sorted(entries)

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under a folder that match a glob pattern."""
        fs, hadoop_path = self._open(join_path(escape_glob(folder), pattern))
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def version(self, path: str) -> str:
        """Return a version identifier built from a table's size in bytes, file count and commit time.

        HDFS returns the content summary in one call. An object store needs a paginated file listing.
        """
        fs, hadoop_path = self._open(path)
        if not fs.exists(hadoop_path):
            return "absent"
        summary = fs.getContentSummary(hadoop_path)
        marker = (
            self._path_class(hadoop_path, "_SUCCESS")
            if fs.getFileStatus(hadoop_path).isDirectory()
            else hadoop_path
        )
        commit_time = (
            fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else 0
        )
        return f"{summary.getLength()}-{summary.getFileCount()}-{commit_time}"

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents."""
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def make_transient_folder(self, parent: str) -> TempFolder:
        """Create a randomly named temporary folder that is deleted on application exit, unless removed earlier."""
        path = join_path(parent, f"firmlake-{uuid.uuid4().hex}")
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return TempFolder(path, lambda: fs.delete(hadoop_path, True))

    def move(self, source: str, target: str) -> None:
        """Move a file, failing if the target exists. On an object store, this copies the data."""
        fs, target_path = self._open(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(
            self._path_class(source), target_path
        ):
            raise OSError(f"cannot move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file through the driver. Only suitable for small files."""
        self._file_util.copy(
            *self._open(source), *self._open(target), False, self._configuration
        )

    def write_line(self, path: str, line: str) -> None:
        """Write one short line of ASCII text to a file, overwriting any existing content."""
        fs, hadoop_path = self._open(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.writeBytes(line + "\n")
        finally:
            stream.close()

    def read_line(self, path: str) -> str | None:
        """Return the line written by ``write_line``, or None if the file is missing or empty."""
        fs, hadoop_path = self._open(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return stream.readLine()
        finally:
            stream.close()
