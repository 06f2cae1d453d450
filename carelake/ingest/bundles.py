"""Load a directory of bundle files into a raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.fhir.bundles import RAW_JSON
from carelake.sources.lake import open_table
from carelake.workspace import settings

_FILE_OPEN_COST_BYTES = 16 * 1024


def read_bundle_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recursively read ``.json`` files as one raw bundle row each, preserving the bytes even if the JSON is invalid.

    ``bundle_id`` is the file name if it is numeric, otherwise a hash of the file path.
    """
    files = spark.read.text(
        source_dir, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    numeric_id = F.regexp_extract("_metadata.file_name", r"^(-?[0-9]+)\.json$", 1)
    return files.select(
        F.coalesce(
            numeric_id.try_cast("bigint"), F.xxhash64("_metadata.file_path")
        ).alias("bundle_id"),
        F.lit(None).cast("string").alias("sender"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias(RAW_JSON),
    )


def load_bundle_files(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Overwrite the raw bundle table at ``target`` from ``source_dir`` and return each bundle's size and SHA-256."""
    # By default Spark packs only a few small files into each partition, which would carry the small-files problem
    # into the table. Coalescing would cause skew: files are sorted by size, so one task would get all the largest.
    with settings(spark, {"spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES}):
        loaded_df = (
            open_table(spark, target)
            .replace(read_bundle_files(spark, source_dir))
            .read()
        )
    return loaded_df.select(
        "bundle_id",
        F.octet_length(RAW_JSON).cast("bigint").alias("size_bytes"),
        F.sha2(RAW_JSON, 256).alias("digest"),
    )
