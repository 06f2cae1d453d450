"""Read and write lake tables.

A ``PlainTable`` is an ordinary directory that is always fully overwritten. A ``LakeTable`` supports incremental
writes from streams and merges. Each write goes to a new directory and is then committed by a small version
file that lists the table's data directories::

    readings/_versions/00000002.json
    readings/_data/write=<unique>/[<partition column>=<value>/]part-*.parquet

Spark handles all data I/O; this is only a substitute for a table format when no connector is installed.
Failed writes are never visible, and all paths are relative, so the table can be moved. Plain file readers skip
underscore-prefixed names, so they fail instead of mixing versions. Concurrent writers are not supported.
This module never deletes data: ``retired_folders`` lists what a retention job can remove.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.sources.files import FileSystem
from carelake.sources.plain_table import PLAIN_FORMATS, Audit, PlainTable
from carelake.workspace import new_scratch_path, run_concurrently

# Formats whose Spark connectors keep their own transaction log.
CONNECTOR_FORMATS = ("iceberg", "delta")


class Batch(NamedTuple):
    """Idempotency key that lets a table skip replayed writes. Batch numbers must increase within a source."""

    source: str
    number: int = 0


class PartitionWriteStats(NamedTuple):
    """File count and total size in bytes that one write added to one partition."""

    name: str
    files: int
    size: int


@dataclass(frozen=True)
class Version:
    """Contents of a version file: table layout, data directories and the last committed batch per source."""

    number: int = 0
    file_format: str = "parquet"
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    oldest_readable: int = 1

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number


class LakeTable:
    """A versioned table identified by its path.

    ``partition_by`` names a non-null, low-cardinality column; if omitted, the existing partitioning is kept.
    Passing a ``batch`` makes a write idempotent. An ``audit`` callback validates the newly written rows
    before they are committed and rejects them by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        file_format: str | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._partition_by = partition_by
        self._file_format = file_format
        self._files = FileSystem(spark, location)

    def exists(self) -> bool:
        return self._has_version(1)

    def create(self, schema_ddl: str) -> LakeTable:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            schema = StructType.fromDDL(schema_ddl).toNullable().jsonValue()
            self._commit(
                Version(
                    1,
                    self._file_format or Version.file_format,
                    schema,
                    self._partition_by,
                )
            )
        return self

    def latest(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed yet."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not self._has_version(n),
        )
        return self._version(first_missing - 1) if first_missing > 1 else Version()

    def read(
        self, version: int | None = None, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the given version (default: latest), optionally pruned to the given partitions."""
        snapshot = self.latest()
        if not snapshot.number:
            raise FileNotFoundError(f"No table at {self.location}")
        if version is not None:
            if not snapshot.oldest_readable <= version <= snapshot.number:
                raise LookupError(
                    f"Version {version} of {self.location} is not readable"
                )
            snapshot = self._version(version)
        return self._scan(
            snapshot,
            (
                snapshot.folders
                if partitions is None
                else _filter_by_partitions(snapshot.folders, partitions)
            ),
        )

    def read_folders(self, folders: Iterable[PartitionWriteStats]) -> DataFrame:
        return self._scan(self.latest(), [folder.name for folder in folders])

    def replace(
        self, rows: DataFrame, batch: Batch | None = None, audit: Audit | None = None
    ) -> LakeTable:
        return self._publish(rows, lambda folders: folders, batch, audit)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> LakeTable:
        return self._publish(rows, lambda folders: [], batch)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable, batch: Batch | None = None
    ) -> LakeTable:
        """Overwrite the given partitions with ``rows``, leaving the files of other partitions untouched."""
        return self._publish(
            rows, lambda folders: _filter_by_partitions(folders, partitions), batch
        )

    def replace_folders(
        self,
        rows: DataFrame,
        old_folders: Iterable[PartitionWriteStats],
        audit: Audit | None = None,
    ) -> LakeTable:
        return self._publish(
            rows, lambda folders: [folder.name for folder in old_folders], None, audit
        )

    def end_history(self) -> None:
        """Expire all versions except the latest, making them unreadable."""
        latest = self.latest()
        if latest.oldest_readable < latest.number:
            self._commit(
                dataclasses.replace(
                    latest, number=latest.number + 1, oldest_readable=latest.number + 1
                )
            )

    def folders_by_partition(self) -> dict[str, list[PartitionWriteStats]]:
        """Group the latest version's directories by partition value (an empty string if unpartitioned)."""
        folders: dict[str, list[PartitionWriteStats]] = {}
        for name in self.latest().folders:
            sizes = [file.size for file in self._files.data_files(self._data(name))]
            folders.setdefault(_partition(name), []).append(
                PartitionWriteStats(name, len(sizes), sum(sizes))
            )
        return folders

    def retired_folders(self) -> list[str]:
        """List data directories not referenced by any readable version. Do not call during a write."""
        latest = self.latest()
        readable_versions = range(latest.oldest_readable, latest.number + 1)
        in_use = {
            folder
            for number in readable_versions
            for folder in self._version(number).folders
        }
        on_disk = [
            folder
            for write_dir in self._files.subfolders(self._data(""))
            for folder in self._partition_folders(write_dir) or [write_dir]
        ]
        return [self._data(folder) for folder in on_disk if folder not in in_use]

    def _publish(
        self,
        rows: DataFrame,
        get_replaced_folders: Callable[[list[str]], list[str]],
        batch: Batch | None,
        audit: Audit | None = None,
    ) -> LakeTable:
        base_version = self.latest()
        if base_version.holds(batch):
            return self
        file_format = self._file_format or base_version.file_format
        partition_by = self._partition_by or base_version.partition_by
        schema = rows.schema.toNullable()
        retained_folders = sorted(
            set(base_version.folders) - set(get_replaced_folders(base_version.folders))
        )
        if retained_folders:
            layout = (
                base_version.file_format,
                base_version.partition_by,
                StructType.fromJson(base_version.schema).simpleString(),
            )
            if layout != (file_format, partition_by, schema.simpleString()):
                raise ValueError(
                    f"The new rows do not have the layout of {self.location}: {layout}"
                )

        write_dir = f"write={uuid.uuid4()}"
        rows.write.save(self._data(write_dir), file_format, partitionBy=partition_by)
        new_folders = (
            self._partition_folders(write_dir) if partition_by else [write_dir]
        )
        new_version = Version(
            number=base_version.number + 1,
            file_format=file_format,
            schema=schema.jsonValue(),
            partition_by=partition_by,
            folders=retained_folders + new_folders,
            batches=base_version.batches | dict([batch] if batch else []),
            oldest_readable=base_version.oldest_readable,
        )
        if audit:
            audit(self._scan(new_version, new_folders))
        self._commit(new_version)
        return self

    def _commit(self, version: Version) -> None:
        self._files.create_text(
            self._version_file(version.number), json.dumps(dataclasses.asdict(version))
        )

    def _scan(self, version: Version, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.format(version.file_format).schema(schema)
        if version.partition_by and folders:
            reader = reader.option("basePath", self._data(""))
        return reader.load([self._data(folder) for folder in folders]).to(schema)

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._files.subfolders(self._data(write_dir))
            if "=" in name
        ]

    def _data(self, folder: str) -> str:
        return f"{self.location}/_data/{folder}"

    def _version_file(self, number: int) -> str:
        return f"{self.location}/_versions/{number:08d}.json"

    def _has_version(self, number: int) -> bool:
        return self._files.exists(self._version_file(number))

    def _version(self, number: int) -> Version:
        return Version(**json.loads(self._files.read_text(self._version_file(number))))


def _partition(folder: str) -> str:
    return unquote(folder.partition("/")[2].partition("=")[2])


def _filter_by_partitions(folders: list[str], partitions: Iterable) -> list[str]:
    partition_values = {str(value) for value in partitions}
    return [folder for folder in folders if _partition(folder) in partition_values]


def open_table(
    spark: SparkSession, location: str, file_format: str | None = None
) -> PlainTable | LakeTable:
    """Open the table at ``location``, detecting its type. New tables are plain if their format is self-describing."""
    lake_table = LakeTable(spark, location, file_format=file_format)
    if lake_table.exists() or file_format not in (None, *PLAIN_FORMATS):
        return lake_table
    return PlainTable(spark, location, file_format)


def find_tables(spark: SparkSession, lake_root: str) -> Iterator[str]:
    """Recursively find tables under ``lake_root`` and yield their relative paths."""
    for name in FileSystem(spark, lake_root).subfolders(lake_root):
        if name.startswith(("_", ".")):
            continue
        if open_table(spark, f"{lake_root}/{name}").exists():
            yield name
        else:
            yield from (
                f"{name}/{subpath}"
                for subpath in find_tables(spark, f"{lake_root}/{name}")
            )


def write_lake(rows: DataFrame, target: str, table_format: str = "parquet") -> None:
    """Overwrite the table at ``target``. Fails if the format's connector is not on the classpath.

    For connector formats, a ``target`` without a slash is a catalog identifier, such as ``lake.patients``.
    """
    if table_format not in CONNECTOR_FORMATS:
        open_table(rows.sparkSession, target, table_format).replace(rows)
    elif "/" in target:
        rows.write.format(table_format).mode("overwrite").save(target)
    else:
        rows.writeTo(target).using(table_format).createOrReplace()


def read_lake(
    spark: SparkSession, location: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a lake table or an externally written Parquet or ORC directory. Fails if neither exists."""
    if table_format not in CONNECTOR_FORMATS:
        return open_table(spark, location).read()
    return (
        spark.read.format(table_format).load(location)
        if "/" in location
        else spark.table(location)
    )


def publish(
    rows: DataFrame, target: str | None, label: str, audit: Audit | None = None
) -> DataFrame:
    """Overwrite the table at ``target`` (default: a new scratch path named after ``label``) and read it back."""
    spark = rows.sparkSession
    return (
        open_table(spark, target or new_scratch_path(spark, label))
        .replace(rows, audit=audit)
        .read()
    )


def publish_all(
    tables: Mapping[str, DataFrame], lake_root: str
) -> dict[str, DataFrame]:
    """Overwrite the tables at ``<lake_root>/<name>`` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    published_dfs = run_concurrently(
        spark, lambda name: publish(tables[name], f"{lake_root}/{name}", name), tables
    )
    return dict(zip(tables, published_dfs, strict=True))


def append_all(
    tables: Mapping[str, DataFrame], lake_root: str, batch: Batch | None
) -> None:
    """Append to the tables at ``<lake_root>/<name>`` concurrently."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        lambda name: LakeTable(spark, f"{lake_root}/{name}").append(
            tables[name], batch
        ),
        tables,
    )


def replace_table(rows: DataFrame, name: str, location: str | None = None) -> None:
    """Write ``rows`` and register them as ``name``. The catalog is updated only after the write completes."""
    spark = rows.sparkSession
    PlainTable(spark, location or new_scratch_path(spark, name)).replace(rows).register(
        name
    )
