"""Small-file compaction for tables with frequent appends."""

from __future__ import annotations

import math
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.frames import create_literal_df, row_hash, union_by_name
from carelake.quality.checks import ChecksFailed
from carelake.sources.lake import PartitionWriteStats, LakeTable
from carelake.workspace import concurrent_output_writers

TARGET_FILE_BYTES = 256 * 1024 * 1024
_PARTITIONS_PER_VERSION = 64


def compact(table: LakeTable, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact small files and return ``files_before`` and ``files_after`` for each partition.

    Writes whose files are already well sized are skipped, and nothing is shuffled or sorted. New files
    replace the old only after their rows are verified. Partitions are committed in batches, so an interrupted
    run keeps its progress and the table stays readable.
    """

    def get_target_file_count(folders: list[PartitionWriteStats]) -> int:
        return math.ceil(sum(folder.size for folder in folders) / target_file_bytes)

    empty_df = table.read(partitions=[])
    folders_before = table.folders_by_partition()
    undersized = (
        [
            folder
            for folder in folders
            if folder.size < folder.files * target_file_bytes / 2
        ]
        for folders in folders_before.values()
    )
    fragmented = [
        folders
        for folders in undersized
        if _files(folders) > get_target_file_count(folders) > 0
    ]
    for batch in batched(fragmented, _PARTITIONS_PER_VERSION):
        # Include the empty DataFrame because a union of only single-partition inputs would run as one task.
        compacted = union_by_name(
            [
                empty_df,
                *(
                    table.read_folders(folders).coalesce(get_target_file_count(folders))
                    for folders in batch
                ),
            ]
        )
        old_folders = [folder for folders in batch for folder in folders]
        with concurrent_output_writers(table.spark):
            table.replace_folders(
                compacted,
                old_folders,
                audit=partial(require_same_rows, table.read_folders(old_folders)),
            )

    folders_after = table.folders_by_partition()
    file_counts = [
        (name, _files(folders), _files(folders_after.get(name, [])))
        for name, folders in folders_before.items()
    ]
    report = create_literal_df(
        table.spark, file_counts, "_partition string, files_before int, files_after int"
    )
    if column := table.latest().partition_by:
        report = report.select(
            F.col("_partition").cast(empty_df.schema[column].dataType).alias(column),
            "*",
        )
    return report.drop("_partition")


def require_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Raise ``ChecksFailed`` unless both DataFrames have the same row count and the same sum of row hashes."""
    checksum = F.sum(row_hash(old).cast("decimal(28,0)"))
    fingerprints = union_by_name(
        df.agg(F.count("*").alias("rows"), checksum.alias("hash")) for df in (old, new)
    )
    expected, actual = fingerprints.collect()
    if expected != actual:
        raise ChecksFailed(
            f"The rewritten rows differ from the old: {expected} and {actual}"
        )


def _files(folders: list[PartitionWriteStats]) -> int:
    return sum(folder.files for folder in folders)
