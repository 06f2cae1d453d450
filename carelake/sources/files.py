"""Utilities for file metadata and small text files on any file system that Spark can access."""

from __future__ import annotations

import time
import uuid
from contextlib import closing
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    path: str
    size: int


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def holds(self, directory: str, pattern: str) -> bool:
        """Return whether any direct child of ``directory`` matches a glob pattern. The listing stays in the JVM."""
        if not self.exists(directory):
            return False
        glob_filter = self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        return len(self._system.listStatus(self._path(directory), glob_filter)) > 0

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def subfolders(self, directory: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``directory``."""
        statuses = self._system.listStatus(self._path(directory))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def data_files(self, path: str) -> list[DataFile]:
        """List the file at ``path`` or the files directly inside it, skipping hidden files and markers like ``_SUCCESS``."""
        statuses = self._system.listStatus(self._path(path))
        files = (
            DataFile(status.getPath().toString(), status.getLen())
            for status in statuses
            if status.isFile()
        )
        return sorted(
            file
            for file in files
            if not file.path.rpartition("/")[2].startswith(("_", "."))
        )

    def first_line(self, path: str) -> str:
        """Return the text before the first line feed of a UTF-8 file, which may be compressed."""
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        with closing(self._system.open(hadoop_path)) as stream:
            scanner = self._java("java.util.Scanner")(
                codec.createInputStream(stream) if codec else stream, "UTF-8"
            )
            with closing(scanner):
                return (scanner.findWithinHorizon(r"[^\n]*", 0) or "").removeprefix(
                    "\N{BYTE ORDER MARK}"
                )

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, path)

    @cached_property
    def _codecs(self):
        return self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._settings
        )

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


def wait_for_files(
    spark: SparkSession, path: str, timeout_seconds: float, poll_seconds: float = 10
) -> None:
    """Poll until ``path`` is a file, or a directory of files that no Spark job is still writing."""
    fs = FileSystem(spark, path)
    deadline = time.monotonic() + timeout_seconds
    while not (
        fs.exists(path)
        and fs.data_files(path)
        and "_temporary" not in fs.subfolders(path)
    ):
        remaining = deadline - time.monotonic()
        if remaining <= 0:
            raise TimeoutError(
                f"Nothing landed at {path} within {timeout_seconds:g} seconds"
            )
        time.sleep(min(poll_seconds, remaining))
