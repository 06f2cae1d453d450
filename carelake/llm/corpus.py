"""Corpus table schemas, readers and column expressions shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import ColumnOrName
from carelake.operators.frames import first_per_key
from carelake.operators.skew import Dimension, lookup_join
from carelake.sources.files import FileSystem

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_TASK_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it is too small for Spark to split across the cores."""
    docs = read_corpus(spark, data_dir, "documents")
    path = f"{data_dir}/documents.parquet"
    num_partitions = -(-FileSystem(spark, path).size(path) // _MIN_TASK_BYTES)
    return (
        docs.repartition(num_partitions, "doc_id")
        if 1 < num_partitions <= spark.sparkContext.defaultParallelism
        else docs
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a limit is already configured.

    The default batch size is 64 MB, and both the JVM and each Python worker keep off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def null_to_empty(text: ColumnOrName = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: ColumnOrName = "text") -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def remove_whitespace(text: ColumnOrName = "text") -> Column:
    text = null_to_empty(text)
    for char in WHITESPACE:
        text = F.replace(text, F.lit(char))
    return text


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Folds are stable as the corpus grows; null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded`` and deduplicate the rest by id. Rows with null ids are all kept."""
    remaining = lookup_join(
        docs, Dimension.of(excluded.select("doc_id")), ["doc_id"], "anti"
    )
    duplicate_ids = Dimension.of(
        docs.groupBy("doc_id")
        .count()
        .where("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    if duplicate_ids.size:
        content_order = [F.xxhash64("text"), F.xxhash64(F.struct("*").cast("string"))]
        deduplicated = first_per_key(
            lookup_join(remaining, duplicate_ids, ["doc_id"], "semi"),
            ["doc_id"],
            content_order,
        )
        remaining = lookup_join(remaining, duplicate_ids, ["doc_id"], "anti").union(
            deduplicated
        )
    return remaining.select(*(f"`{name}`" for name in docs.columns))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for the documents in a hash-based sample of up to ``max_examples`` labelled ids.

    Labels other than 0 and 1, labels with a null id and conflicting labels are ignored.
    ``docs`` is deduplicated by id, keeping the text with the lowest hash.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return first_per_key(examples, ["doc_id"], [F.xxhash64("text")]).selectExpr(
        "bigint(doc_id)", "text", "int(label)"
    )
