"""Helpers for reading feeds as streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.sources.files import FileSystem
from carelake.sources.lake import Batch
from carelake.sources.tables import SCHEMAS

BatchHandler = Callable[[DataFrame, Batch], None]

MAX_FILE_AGE_SETTING = "spark.carelake.maxFileAge"

# RocksDB keeps state on disk instead of the heap; changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_max_file_age(spark: SparkSession) -> str:
    """Return the maximum age of files to read, relative to the newest file. Spark tracks all file names in that range.

    Spark's default of one week would silently skip a backfill of old files, so ours is effectively unlimited.
    """
    return spark.conf.get(MAX_FILE_AGE_SETTING, "36500d")


def read_feed(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge=get_max_file_age(spark)
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    folder: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` per micro-batch, at the interval ``every`` (e.g. ``1 minute``) or, if unset, until caught up.

    After a failure, Spark replays the last batch with the same batch ID. Handlers pass that ID to the
    lake tables, which skip writes that are already committed, giving exactly-once semantics.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, Batch("stream", batch_id))
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def read_batch_file_paths(spark: SparkSession, folder: str, batch: Batch) -> DataFrame:
    """Read the ``path`` of each file in a batch from the checkpoint's source log. Assumes a single-source stream."""
    log_path = f"{folder}/checkpoint/sources/0/{batch.number}"
    log_path = (
        log_path
        if FileSystem(spark, folder).exists(log_path)
        else f"{log_path}.compact"
    )
    files = (
        spark.read.schema("path string, batchId bigint")
        .json(log_path)
        .where(F.col("batchId") == batch.number)
    )
    decoded_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return files.select(F.regexp_replace(decoded_path, ":///", ":/").alias("path"))


def start_stateful(
    aggregated_df: DataFrame, handler: BatchHandler, folder: str, every: str | None
) -> StreamingQuery:
    """Start a streaming aggregation in update mode. ``handler`` receives the updated groups and must consume them all.

    State is updated only as those rows are consumed. The number of state partitions is fixed to
    ``spark.default.parallelism`` when the query first starts.
    """
    spark = aggregated_df.sparkSession
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _settings(spark, _STATE_SETTINGS | shuffle_settings):
        return start(aggregated_df, handler, folder, every, "update")


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them on start, so they can be restored right after."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
