"""Per-line document counts, persisted across batches as tiered sorted runs of line hashes (an LSM tree)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.files import FileSystem

_RUN_SCHEMA = "hash binary, documents bigint"


class Run(NamedTuple):
    """A sorted run of counts for ``batches`` consecutive batches. A level-k run covers ``fanout ** k`` batches."""

    first_batch: int
    batches: int

    @property
    def next_batch(self) -> int:
        return self.first_batch + self.batches


class LineRunStore:
    """A directory of runs, each a Parquet table of ``(hash, documents)`` whose files are sorted by hash.

    Each batch adds a run at level 0, and ``fanout`` runs at one level are compacted into one run at the next. After
    n batches there are O(log n) runs to read, and each count has been rewritten about log n times. Runs are committed
    atomically, so an interrupted job can safely replay its batches. Counts are exact up to ``min_documents``, which
    must not change for a given directory. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int = 10, fanout: int = 4
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._min_documents = min_documents
        self._fanout = fanout
        self._files.make_folder(folder)

    def live_runs(self) -> list[Run]:
        """Return the runs that have not been compacted into a larger run, oldest first."""
        live: list[Run] = []
        for run in sorted(
            self._all_runs(), key=lambda run: (run.first_batch, -run.batches)
        ):
            if not live or run.first_batch >= live[-1].next_batch:
                live.append(run)
        return live

    def retired_folders(self) -> list[str]:
        """Return the paths of runs superseded by compaction, which a retention job may delete."""
        return [
            self._path(run)
            for run in sorted(set(self._all_runs()) - set(self.live_runs()))
        ]

    def add(self, batch_id: int, counts: DataFrame) -> None:
        """Add a batch of ``(hash, documents)`` counts. Batch ids start at 0; a replayed batch is ignored.

        A sort-merge anti-join drops hashes that have already reached ``min_documents`` in an existing run.
        """
        live = self.live_runs()
        next_batch_id = live[-1].next_batch if live else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {batch_id} was offered before batch {next_batch_id}"
            )
        if batch_id == next_batch_id:
            frequent = self._read(live).where(F.col("documents") >= self._min_documents)
            # Reference the count so Spark cannot push the join below the aggregation, where hot keys would skew it.
            is_frequent = (counts["hash"] == frequent["hash"]) & (
                counts["documents"] > 0
            )
            self._write(
                Run(batch_id, 1),
                counts.join(frequent.hint("merge"), is_frequent, "anti"),
            )
        self._compact()

    def repeated(self) -> DataFrame:
        """Return the hashes that occur in at least ``min_documents`` documents across all batches so far."""
        return (
            self._merge(self.live_runs())
            .where(F.col("documents") >= self._min_documents)
            .select("hash")
        )

    def _compact(self) -> None:
        while True:
            live = self.live_runs()
            lowest_level = [run for run in live if run.batches <= live[-1].batches]
            if len(lowest_level) < self._fanout:
                return
            to_merge = live[live.index(lowest_level[0]) :]
            self._write(
                Run(to_merge[0].first_batch, sum(run.batches for run in to_merge)),
                self._merge(to_merge),
            )

    def _merge(self, runs: Iterable[Run]) -> DataFrame:
        return (
            self._read(runs).groupBy("hash").agg(F.sum("documents").alias("documents"))
        )

    def _read(self, runs: Iterable[Run]) -> DataFrame:
        return self._spark.read.schema(_RUN_SCHEMA).parquet(*map(self._path, runs))

    def _write(self, run: Run, counts: DataFrame) -> None:
        staging_path = f"{self._folder}/draft-{uuid.uuid4().hex}"
        counts.sortWithinPartitions("hash").write.parquet(staging_path)
        self._files.rename(staging_path, self._path(run))

    def _all_runs(self) -> list[Run]:
        matches = (
            re.fullmatch(r"run-(\d+)-(\d+)", name)
            for name in self._files.subfolders(self._folder)
        )
        return [Run(int(match[1]), int(match[2])) for match in matches if match]

    def _path(self, run: Run) -> str:
        return f"{self._folder}/run-{run.first_batch}-{run.batches}"
