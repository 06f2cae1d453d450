"""Reports that each run one operator on a directory of corpus tables. Large outputs are replaced by digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.corpus import (
    in_fold,
    null_to_empty,
    read_corpus,
    read_documents,
    remove_whitespace,
)
from carelake.llm.exact_duplicates import find_exact_duplicates
from carelake.llm.language_model import LanguageModel
from carelake.llm.mixing import DataMixture, weights_by_position
from carelake.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from carelake.llm.packing import SequenceLimits, pack_examples, pack_conversations
from carelake.llm.quality import fit_quality_model, quality_score
from carelake.llm.repeated_lines import drop_repeated_lines
from carelake.llm.toxicity import fit_on_labels, predict_toxicity
from carelake.llm.vector_search import VectorIndex, quantize

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    return compute_piece_checksums(pack_examples(read_documents(spark, data_dir)))


def packed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack whole conversations like ``packed_documents``, with at most 16 pieces and 1,280 assistant loss tokens per sequence."""
    turns = read_corpus(spark, data_dir, "conversations")
    return compute_piece_checksums(
        pack_conversations(
            turns, SequenceLimits(tokens=2048, segments=16, loss_tokens=1280)
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights 5, 2, 1, 5, ... and a budget of 150% of the corpus."""
    report = DataMixture(
        read_documents(spark, data_dir), weights_by_position(SOURCE_WEIGHTS)
    ).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking those whose four-word shingles have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words=4)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and mark the longest in each group as kept."""
    groups = find_exact_duplicates(
        read_documents(spark, data_dir),
        remove_whitespace(),
        preference=-F.length(null_to_empty()),
    )
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained on 90% of the corpus and a unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(10, 0)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding by quantized inner product, excluding itself."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return VectorIndex.build(vectors).top_k(vectors.where("vec_id % 50 = 0"), k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a fifth of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_quality_model(
        docs, read_labels(spark, data_dir, "quality").where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", _meets_threshold(MIN_QUALITY))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_on_labels(docs, read_labels(spark, data_dir, "toxic").where(~held_out))
    tagged = docs.select("doc_id", predict_toxicity(model).alias("found")).select(
        "doc_id", "found.*"
    )
    predicted = _meets_threshold(MIN_TOXICITY).alias("predicted")
    return tagged.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "spans"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return each document's line counts and cleaned text digest."""
    cleaned = drop_repeated_lines(read_documents(spark, data_dir), min_documents=10)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def read_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", F.col(kind).alias("label")
    )


def compute_piece_checksums(pieces: DataFrame) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = [
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "example_id",
    ]
    return pieces.select("doc_id", "start", "length", checksum, *placement_cols)


def _meets_threshold(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int")
