"""Exact deduplication: group documents by a 128-bit hash and compare bytes only when hashes match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import ColumnOrName
from carelake.llm.corpus import null_to_empty, exclude_documents
from carelake.operators.frames import unique_name
from carelake.operators.skew import Dimension, lookup_join
from carelake.workspace import materialize_with_metrics


def find_exact_duplicates(
    docs: DataFrame,
    content: ColumnOrName = "text",
    preference: Column | None = None,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for each row; ``digest`` is the SHA-256 of ``content``.

    Among rows with equal content, the one with the lowest ``preference`` is kept, with ties broken by smallest id.
    Hash matches are always verified, so the result does not depend on ``hash_bytes``. Each group is aggregated
    map-side before the shuffle, regardless of its size.

    Null content is treated as empty, and null ids sort last. Repeated rows count as duplicates and get the same
    result because they have the same id. Other columns are ignored. Empty input produces empty output.
    """
    rank = F.struct(
        F.lit(0) if preference is None else preference, F.isnull("doc_id"), "doc_id"
    )
    id_hash_col = unique_name("id")
    docs = docs.withColumn(id_hash_col, F.xxhash64("doc_id"))

    def hash_content(df: DataFrame) -> DataFrame:
        return (
            df.select(
                id_hash_col,
                "doc_id",
                rank.alias("rank"),
                null_to_empty(content).alias("content"),
            )
            .withColumn("digest", F.unhex(F.sha2("content", 256)))
            .withColumn("hash", F.substring("digest", 1, hash_bytes))
        )

    hash_index, row_count = materialize_with_metrics(
        hash_content(docs).drop("rank", "content"), F.count("*")
    )
    duplicate_hashes = Dimension.of(
        hash_index.groupBy("hash").count().where("count > 1")
    )
    candidate_ids = Dimension.of(
        lookup_join(hash_index, duplicate_hashes, ["hash"], "semi", size=row_count)
        .select(id_hash_col)
        .distinct()
    )
    candidates = hash_content(
        lookup_join(
            docs, candidate_ids, [id_hash_col], "inner", like=hash_index, size=row_count
        )
    )

    groups = candidates.groupBy("hash", "content").agg(
        F.min("rank")["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    groups_by_hash = Dimension.of(
        groups.groupBy("hash").agg(
            F.min("keep_id").alias("keep_id"),
            F.min("group_size").alias("group_size"),
            F.count("*").alias("contents"),
        )
    )
    results = _select_dedup_results(
        lookup_join(hash_index, groups_by_hash, ["hash"], size=row_count).where(
            "coalesce(contents, 1) = 1"
        )
    )

    collisions = groups_by_hash.rows.where("contents > 1").select("hash")
    if collisions.isEmpty():
        return results
    colliding_docs = lookup_join(candidates, Dimension.of(collisions), ["hash"], "semi")
    return results.union(
        _select_dedup_results(
            lookup_join(
                colliding_docs, groups.join(collisions, "hash"), ["hash", "content"]
            )
        )
    )


def drop_exact_duplicates(docs: DataFrame, content: ColumnOrName = "text") -> DataFrame:
    """Return one full row for each id that ``find_exact_duplicates`` keeps, plus all rows with a null id."""
    results = (
        find_exact_duplicates(docs, content)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    return exclude_documents(docs, results.where("NOT kept"))


def _select_dedup_results(joined: DataFrame) -> DataFrame:
    """Select the output columns, treating a row with no matching group as a group of one."""
    return joined.withColumn(
        "keep_id", F.expr("if(group_size IS NULL, doc_id, keep_id)")
    ).selectExpr(
        "doc_id",
        "keep_id",
        "coalesce(group_size, 1) AS group_size",
        "doc_id <=> keep_id AS kept",
        "digest",
    )
