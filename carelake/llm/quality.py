"""Text quality classifier: an additive model over language-agnostic, document-level features."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import ColumnOrName
from carelake.llm.additive_model import AdditiveModel
from carelake.llm.corpus import sample_labelled_documents, limit_arrow_batch_size
from carelake.llm.texts import (
    RaggedArray,
    TextBuffer,
    chunks,
    apply_in_chunks,
    build_shingle_sets,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "beyond_ascii": bytes(range(0x80, 0x100)),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "other_punctuation": b"\"'()-:;",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}


def compute_text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Return the features by name, in the order the model's terms index them. All values are finite for any text."""
    texts = TextBuffer.of(column)
    text_sizes = np.diff(texts.bounds)
    starts, stops = texts.word_spans()
    words = texts.by_text(starts, texts.lowered().hashes(starts, stops))
    word_lengths = stops - starts
    word_counts = np.maximum(words.sizes, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return (
            RaggedArray(values.astype(np.int64), words.bounds).reduce(np.add)
            / word_counts
        )

    is_repeat = np.zeros(len(starts) + 1, bool)
    is_repeat[1:-1] = words.values[1:] == words.values[:-1]
    is_repeat[words.bounds] = False
    bin_indices = np.repeat(np.arange(len(text_sizes)) * 256, text_sizes) + texts.data
    byte_frequencies = (
        np.bincount(bin_indices, minlength=len(text_sizes) * 256).reshape(-1, 256)
        / text_sizes[:, None]
    )
    return {
        "words": words.sizes,
        "mean_word_bytes": mean_per_word(word_lengths),
        "short_words": mean_per_word(word_lengths <= 3),
        "long_words": mean_per_word(word_lengths >= 20),
        "stuttered_words": mean_per_word(is_repeat[:-1]),
        "distinct_words": words.distinct().sizes / word_counts,
        "distinct_triples": build_shingle_sets(words, 3).sizes
        / np.maximum(word_counts - 2, 1),
    } | {
        name: byte_frequencies[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> AdditiveModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``), where 1 means high quality.

    The model is fitted on a deterministic sample of at most ``max_examples`` labelled documents. Their features
    are collected to the driver, but their text is not. See ``sample_labelled_documents`` for label edge cases.
    If there are no labels, every score is 0.5.
    """

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield chunk.select(["doc_id", "label"]).append_column(
                "features", pa.array(list(_build_feature_matrix(chunk["text"])))
            )

    limit_arrow_batch_size(docs.sparkSession)
    sample = sample_labelled_documents(docs, labels, max_examples)
    features = sample.mapInArrow(
        extract_features, "doc_id bigint, label int, features array<double>"
    )
    examples = features.toArrow().sort_by("doc_id")
    return AdditiveModel.fit(
        np.array(list(examples["features"].to_numpy())), examples["label"].to_numpy()
    )


def quality_score(model: AdditiveModel, text: ColumnOrName = "text") -> Column:
    """Return the probability that a text is high quality, based only on its full content. Null is treated as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            lambda chunk: pa.array(model.probabilities(_build_feature_matrix(chunk))),
            texts,
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the score.
    return score.asNondeterministic()(text)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))
