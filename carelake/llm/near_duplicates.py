"""Near-duplicate detection: cluster documents into connected components by the similarity of their shingle sets.

Documents with identical sets are collapsed into one node. An LSH forest generates candidate pairs, and each pair is
verified against the full sets. Candidates are processed in three passes, skipping pairs that are already in the same
cluster, so a group of n near duplicates needs only a small multiple of n comparisons:

1. two of each node's neighbours in the forest;
2. the remaining neighbours and, for overflow (``crowded``) nodes, their hub nodes;
3. any other pairs of overflow nodes that an exact filter cannot prune.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import crowds
from carelake.llm.corpus import limit_arrow_batch_size, exclude_documents
from carelake.llm.lsh_forest import LshForest
from carelake.llm.texts import RaggedArray, TextBuffer, chunks, build_shingle_sets
from carelake.operators.frames import first_per_key
from carelake.operators.graph import connected_components
from carelake.operators.skew import Dimension, lookup_join
from carelake.workspace import stored, materialize_with_metrics


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.

    A shingle is ``words`` consecutive words, split on ASCII whitespace with A-Z lowercased. Shingles are compared by
    64-bit hash. A text with fewer words has one shingle, and a text with no words has none.
    """

    words: int = 5
    min_percent: int = 80

    def sets(self, texts: pa.Array) -> RaggedArray:
        return build_shingle_sets(
            TextBuffer.of(texts).lowered().word_hashes(), self.words
        )

    def links(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        left_sets = self.sets(left)
        right_sets = self.sets(right)
        overlap = np.array(
            [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(left_sets, right_sets, strict=True)
            ]
        )
        return 100 * overlap >= self.min_percent * (
            left_sets.sizes + right_sets.sizes - overlap
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each document.

    ``component_id`` is the smallest id in the cluster, and only that document is marked as ``kept``.

    Text that is null or has no words matches nothing. Rows with the same id count as one document, using the text
    with the lowest hash. Rows with a null id are skipped. Other columns are ignored; empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    rows = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    sketches = first_per_key(
        _compute_sketches(rows, similarity, forest), ["doc_id"], ["text_hash"]
    )
    sketches, num_docs = materialize_with_metrics(sketches, F.count("*"))
    nodes = stored(first_per_key(sketches.where("size > 0"), ["set_hash"], ["doc_id"]))
    candidates = stored(
        forest.neighbours(
            nodes.withColumnRenamed("doc_id", "node"), similarity.min_percent
        )
    )

    candidate_nodes = nodes.join(
        candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(),
        "doc_id",
        "semi",
    )
    candidate_nodes = Dimension.of(candidate_nodes.select("doc_id", "text_hash"))
    texts = lookup_join(
        rows,
        candidate_nodes,
        ["doc_id", "text_hash"],
        "semi",
        like=sketches,
        size=num_docs,
    )
    texts = texts.selectExpr("doc_id AS node", "text").dropDuplicates(["node"])
    labels = _cluster_duplicates(Dimension.large(texts), candidates, similarity)

    component_ids = Dimension.of(
        labels.groupBy("label").agg(F.min("node").alias("component_id"))
    )
    node_components = lookup_join(labels, component_ids, ["label"]).selectExpr(
        "node AS doc_id", "component_id"
    )
    component_expr = "coalesce(component_id, doc_id) AS component_id"
    set_components = nodes.join(node_components, "doc_id", "left").selectExpr(
        "set_hash", component_expr
    )
    return (
        lookup_join(
            sketches, Dimension.large(set_components), ["set_hash"], size=num_docs
        )
        .selectExpr("doc_id", "size AS n_shingles", component_expr)
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster, plus all rows with a null id. All columns are preserved."""
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity, forest).where("NOT kept")
    )


def _compute_sketches(
    rows: DataFrame, similarity: SimilarityConfig, forest: LshForest
) -> DataFrame:
    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = similarity.sets(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "size": sets.sizes,
                    "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "signature": forest.signatures(sets).to_arrow(),
                }
            )

    schema = "doc_id bigint, text_hash bigint, size bigint, set_hash binary, signature array<bigint>"
    return rows.mapInArrow(sketch_partition, schema)


def _cluster_duplicates(
    texts: Dimension, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster the nodes in ``texts`` using the forest's candidate pairs and return ``(node, label)``."""
    clusters = _DuplicateClusters(texts, similarity)
    neighbours = candidates.where("a < b")
    clusters.unite(_select_candidate_pairs(neighbours))

    overflow_nodes = Dimension.of(
        candidates.where("a = b").selectExpr("a AS node", "true AS crowded")
    )
    prefix_index = crowds.build_prefix_index(
        clusters.sets_of(overflow_nodes), similarity.min_percent
    )
    for side in "ab":
        neighbours = lookup_join(
            neighbours,
            overflow_nodes.pick(f"node AS {side}", f"crowded AS crowded_{side}"),
            [side],
            like=candidates,
        )
    non_overflow_pairs = neighbours.where(
        "crowded_a IS NULL OR crowded_b IS NULL"
    ).select("a", "b")
    clusters.unite(
        non_overflow_pairs.union(
            crowds.generate_hub_pairs(prefix_index, similarity.min_percent)
        )
    )

    clusters.unite(
        crowds.generate_remaining_pairs(
            lookup_join(prefix_index, clusters.labels, ["node"]), similarity.min_percent
        )
    )
    return clusters.labels.rows


def _select_candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Select each node's closest neighbour (the likeliest match) and a random one (to connect clusters)."""
    ranks = (F.col("digits"), F.xxhash64("a", "b"))
    closest_pair, random_pair = (
        F.max(F.struct(rank.alias("rank"), "a", "b")) for rank in ranks
    )
    return (
        neighbours.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.array(closest_pair, random_pair).alias("picks"))
        .select(F.inline("picks"))
        .select("a", "b")
    )


class _DuplicateClusters:
    """Tracks cluster labels for ``(node, text)`` rows, merging clusters as matches are verified."""

    def __init__(self, texts: Dimension, similarity: SimilarityConfig):
        self._texts, self._similarity = texts, similarity
        self.labels = Dimension.of(texts.rows.selectExpr("node", "node AS label"))

    def unite(self, candidates: DataFrame) -> None:
        """Compare the pairs ``(a, b)`` that span two clusters, and merge the clusters of those that match."""
        pairs, num_pairs = materialize_with_metrics(candidates.distinct(), F.count("*"))
        if not num_pairs:
            return
        cross_cluster_pairs = _join_pair_endpoints(
            pairs, self.labels, "label", pairs, num_pairs
        ).where("label_a <> label_b")
        edges = _confirmed(
            _join_pair_endpoints(
                cross_cluster_pairs, self._texts, "text", pairs, num_pairs
            ),
            self._similarity,
        )
        merged_labels = Dimension.of(
            connected_components(edges).toDF("label", "merged")
        )
        relabelled = lookup_join(
            self.labels.rows, merged_labels, ["label"], size=self.labels.size
        )
        self.labels = Dimension.of(
            relabelled.selectExpr("node", "coalesce(merged, label) AS label")
        )

    def sets_of(self, nodes: Dimension) -> DataFrame:
        """Return ``(node, label, shingles)`` for the given nodes."""
        similarity = self._similarity

        def shingle_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                yield chunk.drop_columns("text").append_column(
                    "shingles", similarity.sets(chunk["text"]).to_arrow()
                )

        texts, size = self._texts.rows, self._texts.size
        selected = lookup_join(
            lookup_join(texts, nodes, ["node"], "semi", size=size),
            self.labels,
            ["node"],
            like=texts,
            size=size,
        )
        return stored(
            selected.mapInArrow(
                shingle_partition, "node bigint, label bigint, shingles array<bigint>"
            )
        )


def _join_pair_endpoints(
    pairs: DataFrame, nodes: Dimension, column: str, like: DataFrame, size: int
) -> DataFrame:
    for side in "ab":
        pairs = lookup_join(
            pairs,
            nodes.pick(f"node AS {side}", f"{column} AS {column}_{side}"),
            [side],
            "inner",
            like,
            size,
        )
    return pairs


def _confirmed(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, columns=("text_a", "text_b")):
            yield chunk.select(["a", "b"]).filter(
                similarity.links(chunk["text_a"], chunk["text_b"])
            )

    cluster_pairs = pairs.selectExpr("label_a AS a", "label_b AS b", "text_a", "text_b")
    return cluster_pairs.mapInArrow(verify_partition, "a bigint, b bigint")
