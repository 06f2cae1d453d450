"""Exact top-k search by inner product. Vectors are hashed into shards of bounded size, each with its own M-tree."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import ColumnOrName
from carelake.llm.m_tree import NO_SCORE, MTree
from carelake.operators.frames import top_per_key
from carelake.workspace import stored, materialize_with_metrics

_ENTRY_SCHEMA = """
    shard bigint, page bigint, vec_id bigint, vector array<bigint>,
    parent_distance double, radius double, child bigint"""
_MATCH_COLUMNS = ["query_id", "vec_id", "score"]


def quantize(embedding: ColumnOrName, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null, infinite and NaN components become null."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index whose entries are stored as a table in the shared folder.

    Both the indexed rows and the queries are ``(vec_id, vector)`` with integer components. A row is dropped if
    its id, its vector or a component is null, or if the vector's norm is so large that scores could overflow 64 bits.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are ignored, and an empty input on either side produces no matches.
    """

    entries: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 32_768, page_size: int = 64
    ) -> VectorIndex:
        if page_size < 2:
            raise ValueError("page_size must be at least 2")
        vectors, num_vectors = _prepare_vectors(vectors)
        num_shards = max(
            -(-num_vectors // shard_rows),
            vectors.sparkSession.sparkContext.defaultParallelism,
        )

        def build_tree(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            tree = MTree.build(
                rows["vec_id"].to_numpy(), *_to_matrices(rows["vector"]), page_size
            )
            vector = pa.array(list(tree.vector), pa.list_(pa.int64()))
            return pa.table(
                {
                    "shard": pa.repeat(rows["shard"][0], len(vector)),
                    **vars(tree),
                    "vector": vector,
                }
            )

        sharded = vectors.withColumn("shard", _hash_partition_id(num_shards)).groupBy(
            "shard"
        )
        return cls(stored(sharded.applyInArrow(build_tree, _ENTRY_SCHEMA)), num_shards)

    def top_k(
        self,
        queries: DataFrame,
        k: int = 5,
        skip_own: bool = True,
        block_rows: int = 8_192,
    ) -> DataFrame:
        """Return each query's top ``k`` matches by inner product as ``(query_id, rank, vec_id, score)``.

        Ties are broken by the smaller id. ``skip_own`` excludes the row with the query's own id. Each task searches
        one shard for one block of about ``block_rows`` queries, so neither side has to fit in memory in full.
        """
        queries, num_queries = _prepare_vectors(queries)
        num_blocks = max(-(-num_queries // block_rows), 1)

        def search_shard(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (entries.num_rows and query_block.num_rows):
                return pa.table(dict.fromkeys(_MATCH_COLUMNS, pa.array([], pa.int64())))
            entries, query_ids = (
                entries.sort_by("page"),
                query_block["vec_id"].to_numpy(),
            )
            vectors, query_vectors = _to_matrices(
                entries["vector"], query_block["vector"]
            )
            columns = {
                field.name: entries[field.name].to_numpy()
                for field in fields(MTree)
                if field.name != "vector"
            }
            results, _ = MTree(vector=vectors, **columns).search(
                query_vectors, k, query_ids if skip_own else None
            )
            has_match = results.scores != NO_SCORE
            match_query_ids = query_ids.repeat(has_match.sum(axis=1))
            return pa.table(
                [match_query_ids, results.ids[has_match], results.scores[has_match]],
                _MATCH_COLUMNS,
            )

        trees = self.entries.withColumn(
            "block", _explode_partition_ids(num_blocks)
        ).groupBy("shard", "block")
        replicated_queries = queries.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(self.shards))
        matches = trees.cogroup(
            replicated_queries.groupBy("shard", "block")
        ).applyInArrow(
            search_shard, ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
        )
        top_matches = top_per_key(
            matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_matches.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return materialize_with_metrics(
        vectors.where(F.isnotnull("vec_id") & (squared_norm < 9e18))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("vector").cast("array<bigint>").alias("vector")),
        F.count("*"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    positions = np.arange(max(column_lengths.max() for column_lengths in lengths))
    matrices = [np.zeros((len(column), len(positions)), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths, strict=True):
        matrix[positions < length[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices
