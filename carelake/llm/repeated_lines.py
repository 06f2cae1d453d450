"""Remove boilerplate lines that appear in many documents, such as menus, notices and footers.

Texts are split on line feeds, and a null or empty text is one empty line. Lines are compared by a 128-bit hash
after trimming whitespace and lowercasing ASCII letters. Blank lines are always kept.
A document is identified by its nullable ID and its text, so duplicate rows count once and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.corpus import WHITESPACE, lower_ascii, null_to_empty
from carelake.llm.line_runs import LineRunStore
from carelake.operators.frames import unique_name
from carelake.operators.skew import Dimension, lookup_join
from carelake.workspace import new_scratch_path, stored


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Remove every occurrence of the lines that appear in at least ``min_documents`` documents.

    Overwrites ``text`` and adds or overwrites ``n_lines`` (original line count) and ``n_dropped`` (lines removed).
    All rows and other columns are preserved, and empty input gives empty output. Line hashes are added to the run
    store in ``batches`` batches, which limits the size of each aggregation without affecting the result.
    """
    spark = docs.sparkSession
    scratch_dir = new_scratch_path(docs.sparkSession, "lines")
    hashed = _hash_lines(docs).withColumn(
        "batch", F.pmod(F.hash("document"), F.lit(batches))
    )
    hashed.write.partitionBy("batch").parquet(f"{scratch_dir}/hashes")
    line_hashes = spark.read.schema(hashed.schema).parquet(f"{scratch_dir}/hashes")

    run_store = LineRunStore(spark, f"{scratch_dir}/runs", min_documents, fanout)
    for batch_id in range(batches):
        run_store.add(
            batch_id,
            _count_documents_per_line(line_hashes.where(F.col("batch") == batch_id)),
        )
    return _remove_lines(docs, line_hashes, run_store.repeated())


def clean_batch(run_store: LineRunStore, batch_id: int, docs: DataFrame) -> DataFrame:
    """Add new documents to ``run_store`` and clean them: the incremental version of ``drop_repeated_lines``.

    A line is dropped if its document count across this and earlier batches reaches the threshold. Replaying the
    latest batch is idempotent, so this is safe to use in a streaming ``foreachBatch``.
    """
    line_hashes = stored(_hash_lines(docs))
    run_store.add(batch_id, _count_documents_per_line(line_hashes))
    return _remove_lines(docs, line_hashes, run_store.repeated())


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _lines() -> Column:
    return F.split(null_to_empty(), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    return (
        docs.select(_document_key().alias("document"), "text")
        .select("document", F.posexplode(_lines()).alias("number", "line"))
        .where(F.col("line").rlike(r"\S"))
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .select("document", "number", F.unhex(F.md5(lower_ascii("line"))).alias("hash"))
    )


def _count_documents_per_line(line_hashes: DataFrame) -> DataFrame:
    return line_hashes.groupBy("hash").agg(
        F.count_distinct("document").alias("documents")
    )


def _remove_lines(
    docs: DataFrame, line_hashes: DataFrame, repeated_hashes: DataFrame
) -> DataFrame:
    """Join only the line numbers to drop back to the documents, then rebuild each text within its row."""
    doc_key_col, line_numbers_col, lines_col = map(
        unique_name, ("document", "numbers", "lines")
    )
    lines_to_drop = (
        lookup_join(line_hashes, Dimension.of(repeated_hashes), ["hash"], "semi")
        .groupBy(F.col("document").alias(doc_key_col))
        .agg(F.collect_set("number").alias(line_numbers_col))
    )
    drop_indices = F.coalesce(line_numbers_col, F.array())
    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), drop_indices
    )
    output_cols = {
        "text": F.array_join(
            F.transform(keep_indices, lambda index: F.col(lines_col)[index]), "\n"
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.size(drop_indices).cast("long"),
    }
    return (
        lookup_join(
            docs.withColumn(doc_key_col, _document_key()),
            Dimension.large(lines_to_drop),
            [doc_key_col],
        )
        .withColumn(lines_col, _lines())
        .withColumns(output_cols)
        .drop(doc_key_col, line_numbers_col, lines_col)
    )
