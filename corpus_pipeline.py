"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the full
output of the previous stage. All stages except the last preserve their input columns. Empty input produces empty
output; see each stage's operator for how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.corpus import WORD_PATTERN, read_documents
from carelake.llm.mixing import DataMixture, weights_by_position
from carelake.llm.near_duplicates import drop_near_duplicates
from carelake.llm.packing import pack_examples
from carelake.llm.quality import fit_quality_model, quality_score
from carelake.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, read_labels
from carelake.llm.repeated_lines import drop_repeated_lines
from carelake.workspace import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if none are labelled."""
    model = fit_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    return docs.where(quality_score(model) >= MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents left with no words as a result."""
    cleaned_df = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned_df.where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
    ).select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times so each source reaches its share of a budget of 150% of the input word count."""
    return DataMixture(docs, weights_by_position(SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return pack_examples(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
