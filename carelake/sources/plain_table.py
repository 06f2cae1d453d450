"""A table stored as an ordinary directory of Parquet, ORC or text files, which any tool can read or write.

An in-place overwrite deletes the old data before the new data is durable, so writes are staged in a sibling
directory, ``_<name>.history``, and swapped in by renaming. The table location never contains a mix of versions.
This module never deletes data: ``retired_folders`` lists what a retention job can remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.sources.files import FileSystem

# Self-describing formats, which embed the schema in each file.
PLAIN_FORMATS = ("parquet", "orc")

Audit = Callable[[DataFrame], None]


class PlainTable:
    """A single-writer table that is always fully overwritten. ``file_format`` is inferred from its files by default.

    ``partition_by`` names a low-cardinality string column; each value is written to its own directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._file_format = file_format
        self._partition_by = partition_by
        self._files = FileSystem(spark, location)
        self._written_schema: StructType | None = None
        parent, separator, name = self.location.rpartition("/")
        self._history = f"{parent}{separator}_{name}.history"
        self._outgoing = f"{self._history}/outgoing"

    def exists(self) -> bool:
        folder = self._current()
        return self._files.is_file(folder) or self._files.holds(
            folder, "{_SUCCESS,*.parquet,*.orc,*=*}"
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions. File names and column order do not matter."""
        if not (self.exists() or self._files.holds(self.location, "[!_.]*")):
            raise FileNotFoundError(f"No table at {self.location}")
        rows = self.spark.read.load(
            self._current(), self._format(), self._written_schema
        )
        return (
            rows
            if partitions is None
            else rows.where(rows[self._partition_by].isin(list(partitions)))
        )

    def replace(self, rows: DataFrame, audit: Audit | None = None) -> PlainTable:
        """Overwrite the table. ``audit`` validates the staged rows before they are visible and raises to reject them."""
        if self._files.holds(self.location, "*") and not self.exists():
            raise ValueError(
                f"{self.location} holds something other than a plain table, so it is left alone"
            )
        staging_dir = f"{self._history}/{uuid.uuid4()}"
        file_format = self._format()
        rows.write.save(staging_dir, file_format, partitionBy=self._partition_by)
        if self._partition_by and not self._files.holds(staging_dir, "*=*"):
            # An empty DataFrame produces no partitions, so write an empty file to let readers detect the format.
            rows.drop(self._partition_by).limit(0).write.save(
                staging_dir, file_format, "append"
            )
        if audit:
            audit(self.spark.read.load(staging_dir, file_format, rows.schema))
        self._settle()
        try:
            if self._files.exists(self.location):
                self._files.rename(self.location, self._outgoing)
            self._files.rename(staging_dir, self.location)
        finally:
            self._settle()
        self._written_schema = rows.schema
        return self

    def register(self, name: str) -> None:
        """Register the table as a persistent catalog view, replacing any view with the same name.

        The view points to the table location and is resolved on each query, so all sessions see every overwrite.
        """
        catalog = self.spark.catalog
        catalog.dropTempView(name)
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "VIEW":
            raise ValueError(f"{name} exists and is not a view, so it is left alone")
        quoted_name = ".".join(map(_quote_identifier, name.split(".")))
        source = f"{self._format()}.{_quote_identifier(self._files.qualified(self.location))}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT * FROM {source}"
        )

    def retired_folders(self) -> list[str]:
        """List directories left by previous versions and failed writes. Do not call during a write."""
        names = (
            self._files.subfolders(self._history)
            if self._files.exists(self._history)
            else []
        )
        return [
            folder
            for name in names
            if (folder := f"{self._history}/{name}") != self._current()
        ]

    def _format(self) -> str:
        if self._file_format:
            return self._file_format
        folder = self._current()
        if self._files.holds(folder, "*=*"):
            folder = next(
                (
                    f"{folder}/{name}"
                    for name in self._files.subfolders(folder)
                    if "=" in name
                ),
                folder,
            )
        if self._files.holds(folder, "part-*.txt"):
            return "text"
        return "orc" if self._files.holds(folder, "*.orc") else "parquet"

    def _current(self) -> str:
        """Return the table location, or the backup directory if a writer crashed mid-swap."""
        swap_interrupted = not self._files.exists(self.location) and self._files.exists(
            self._outgoing
        )
        return self._outgoing if swap_interrupted else self.location

    def _settle(self) -> None:
        """Archive the backup directory if the swap completed; otherwise restore it."""
        if self._files.exists(self._outgoing):
            swap_completed = self._files.exists(self.location)
            self._files.rename(
                self._outgoing,
                f"{self._history}/{uuid.uuid4()}" if swap_completed else self.location,
            )


def _quote_identifier(identifier: str) -> str:
    return "`{}`".format(identifier.replace("`", "``"))
