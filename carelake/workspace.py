"""Job utilities for shared storage, checkpointing, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.sources.files import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

_OPEN_FILES_PER_TASK = 8


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="carelake-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and collect a small aggregate metric during the write, avoiding a second pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, metric.alias("measured"))),
        observation.get["measured"],
    )


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result with its row count."""
    return checkpoint_with_metric(rows, F.count("*"))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory, allowing column pruning on later reads."""
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``rows`` in ``num_buckets`` buckets by ``key``, so grouping or joining on it needs no shuffle.

    Spark only gets bucketing metadata from the catalog. The catalog entry is dropped once resolved; the files remain.
    """
    spark = rows.sparkSession
    table_name = f"step_{uuid.uuid4().hex}"
    scratch_path = new_scratch_path(spark, "step")
    path = FileSystem(spark, scratch_path).qualified(scratch_path)
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize ``rows`` as Parquet and collect small aggregate metrics during the write.

    Use this for iterative self-joins. A checkpoint inherits Spark's size estimate and joins multiply estimates,
    so query planning hangs after about fifteen iterations. A Parquet table reports its actual size.
    """
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(metrics))]
    materialized_df = stored(
        rows.observe(
            observation, *(metric.alias(name) for metric, name in zip(metrics, names))
        )
    )
    return materialized_df, *(observation.get[name] for name in names)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, delete shuffle files when each action ends instead of waiting for garbage collection."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


@contextmanager
def releasing_broadcast(shared: Broadcast) -> Iterator[None]:
    """Destroy a broadcast on exit to free each node's on-disk copy. Materialize all dependent results inside the context."""
    try:
        yield
    finally:
        shared.destroy()


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, let each task write to several output partitions at once, sorting only past the open file limit.

    By default, a task buffers all its rows to sort them by partition, even if they all belong to the same one.
    """
    return settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES_PER_TASK}
    )


def sort_based_aggregation(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, use sort aggregation instead of hash aggregation for input already sorted by the grouping keys."""
    return settings(spark, {"spark.sql.execution.replaceHashWithSortAgg": True})


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run one independent job per item concurrently, so small jobs can use cores that large ones leave idle.

    All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
