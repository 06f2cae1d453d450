"""Ingest patient CSV files as they arrive in a landing directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.ingest.deliveries import validate_files, to_lake_rows
from carelake.ingest.patients import LAKE_SCHEMA
from carelake.operators.frames import union_by_name
from carelake.sources.csv_documents import explode_records
from carelake.sources.lake import Batch, LakeTable, append_all
from carelake.streaming.feeds import read_batch_file_paths, get_max_file_age, start
from carelake.workspace import cached

MAX_BATCH_BYTES = 8 * 1024**3
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def ingest_arrivals(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    every: str | None = None,
    get_file_name: Callable[[Column], Column] = base_name,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Append each new file's rows to ``<folder>/patients`` exactly once, or record the file in ``refused_files``.

    Any error in quoting, header, records or birth dates rejects the entire file. Move files into ``landing_dir``
    only when fully written, each with a unique name. ``get_file_name`` derives the ``file_name`` column
    from a file's path. A backlog is processed in batches of ``max_batch_bytes``.
    """
    LakeTable(spark, f"{folder}/patients").create(f"{LAKE_SCHEMA}, file_name string")
    LakeTable(spark, f"{folder}/refused_files").create(
        "path string, file_name string, status string"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        decoded_files = batch_df.select(
            "path", F.make_valid_utf8(F.col("content").cast("string")).alias("csv_text")
        )
        file_name = get_file_name(F.col("path")).alias("file_name")
        with cached(
            validate_files(decoded_files.select("*", file_name))
        ) as validated_files:
            # A zero-byte file still triggers a batch, but Spark returns no row for it.
            empty_files = read_batch_file_paths(spark, folder, batch).join(
                validated_files, "path", "anti"
            )
            file_statuses = union_by_name(
                [
                    validated_files,
                    empty_files.select(
                        "path", file_name, F.lit("empty").alias("status")
                    ),
                ]
            )
            outputs = {
                "patients": to_lake_rows(
                    explode_records(validated_files.where("status = 'ok'")),
                    ["file_name"],
                ),
                "refused_files": file_statuses.where("status <> 'ok'").select(
                    "path", "file_name", "status"
                ),
            }
            append_all(outputs, folder, batch)

    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    file_stream = reader.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=get_max_file_age(spark)
    ).load(landing_dir)
    return start(file_stream, process_batch, folder, every)
