"""Toxicity classifier: a conditional random field (CRF) tags toxic tokens, and its marginals give the document score.

The CRF is trained on token-level tags. When only document-level labels are available, tags are derived from cues:
the words and word stems that distinguish toxic documents from clean ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import ColumnOrName
from carelake.llm.additive_model import sigmoid
from carelake.llm.chain_crf import FEATURE_SLOTS, ChainCrf, TokenSequences
from carelake.llm.corpus import (
    sample_labelled_documents,
    null_to_empty,
    limit_arrow_batch_size,
)
from carelake.llm.texts import (
    HASH_MULTIPLIER,
    RaggedArray,
    TextBuffer,
    chunks,
    apply_in_chunks,
    build_shingle_sets,
    find_true_runs,
)
from carelake.operators.frames import create_literal_df
from carelake.workspace import stored

_IS_TOKEN_BYTE = np.isin(
    np.arange(256),
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)],
)
_STEM_BYTES = (3, 5, 7)
_TRAINING_BATCH_BYTES = 128 * 1024
# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
_CUE_LIFT = 20
_SKETCH_SHINGLES = 16
# Marginals below this threshold are excluded from the sum, so length alone cannot make a text score as toxic.
_SUSPECT_THRESHOLD = 0.1
_NEWTON_STEPS, _RIDGE = 20, 0.1


@dataclass(frozen=True)
class Tokens:
    """Runs of alphanumeric and non-ASCII characters. ``forms`` holds the hashes of each full token, then its stems."""

    texts: TextBuffer
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    forms: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Tokens:
        texts = TextBuffer.of(column).lowered()
        starts, stops = find_true_runs(_IS_TOKEN_BYTE[texts.data])
        form_ends = [
            stops,
            *(np.minimum(stops, starts + length) for length in _STEM_BYTES),
        ]
        forms = np.array(
            [
                texts.hashes(starts, end) + np.uint64(form_idx)
                for form_idx, end in enumerate(form_ends)
            ]
        )
        return cls(texts, starts, stops, np.searchsorted(starts, texts.bounds), forms)

    def chains(self) -> TokenSequences:
        """Build hashed CRF features from each token's forms and its bigrams with the previous and next tokens."""
        word = self.forms[0]
        has_previous = TokenSequences(self.forms, self.bounds).continues
        prev_word = np.roll(word, 1) * has_previous
        next_word = np.roll(word * has_previous, -1)
        features = (
            np.vstack([self.forms, 3 * word + prev_word, 5 * word + next_word])
            * HASH_MULTIPLIER
        )
        return TokenSequences(
            ((features >> 32) & (FEATURE_SLOTS - 1)).astype(np.int32), self.bounds
        )

    def offsets(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the buffer to character offsets within each text."""
        continuation_bytes = np.flatnonzero(self.texts.data & 0xC0 == 0x80)
        text_starts = self.texts.bounds[
            np.searchsorted(self.texts.bounds, byte_offsets, side="right") - 1
        ]
        return (
            byte_offsets
            - text_starts
            - np.searchsorted(continuation_bytes, byte_offsets)
            + np.searchsorted(continuation_bytes, text_starts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF (``field``) and the logistic regression weights that map the sum and density of its marginals to a score."""

    field: ChainCrf
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenSequences, np.ndarray]],
        is_toxic: Sequence[bool],
    ) -> ToxicityModel:
        """Fit the CRF on the token tags, then the calibration weights on the document-level ``is_toxic`` labels."""
        crf = ChainCrf.fit(batches)
        if not any(tags.any() for _, tags in batches):
            return cls(crf, np.array([crf.bias, 0, 0]))
        features = np.vstack(
            [
                _build_score_features(
                    RaggedArray(crf.marginals(sequences)[0], sequences.bounds)
                )
                for sequences, _ in batches
            ]
        )
        weights = np.zeros(features.shape[1])
        for _ in range(_NEWTON_STEPS):
            probabilities = sigmoid(features @ weights)
            hessian = (
                features.T * probabilities * (1 - probabilities)
            ) @ features + _RIDGE * np.identity(len(weights))
            weights += np.linalg.solve(
                hessian, features.T @ (is_toxic - probabilities) - _RIDGE * weights
            )
        return cls(crf, weights)

    def tag(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens.of(texts)
        sequences = tokens.chains()
        marginals = RaggedArray(self.field.marginals(sequences)[0], tokens.bounds)
        scores = sigmoid(_build_score_features(marginals) @ self.calibration) * (
            marginals.sizes > 0
        )

        in_span = marginals.values >= 0.5
        continues_span = in_span & np.roll(in_span, 1) & sequences.continues
        starts = tokens.starts[in_span & ~continues_span]
        stops = tokens.stops[in_span & ~np.roll(continues_span, -1)]
        spans = pa.StructArray.from_arrays(
            [tokens.offsets(starts), tokens.offsets(stops)], ["start", "stop"]
        )
        spans_by_text = pa.ListArray.from_arrays(
            np.searchsorted(starts, tokens.texts.bounds).astype(np.int32), spans
        )
        return pa.StructArray.from_arrays([scores, spans_by_text], ["score", "spans"])


def fit_on_spans(
    examples: DataFrame, max_examples: int = 6_000, max_bytes: int = 16 * 1024 * 1024
) -> ToxicityModel:
    """Train on ``text`` and its toxic ``spans``, an array of ``(start, stop)`` character offsets; null means no spans.

    The CRF is fitted on a deterministic sample of whole texts, limited to ``max_examples`` and ``max_bytes`` in total.
    """
    sample = (
        examples.select("text", "spans")
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
    )
    batches, is_toxic = [], []
    for chunk in _collect_training_batches(sample, max_bytes):
        tokens = Tokens.of(chunk["text"])
        tags = RaggedArray(np.zeros(len(tokens.starts), bool), tokens.bounds)
        starts, stops = (
            RaggedArray(tokens.offsets(byte_offsets), tokens.bounds)
            for byte_offsets in (tokens.starts, tokens.stops)
        )
        for in_span, start, stop, spans in zip(
            tags, starts, stops, chunk["spans"].to_pylist(), strict=True
        ):
            for span in spans or ():
                in_span[
                    np.searchsorted(
                        stop, span["start"], side="right"
                    ) : np.searchsorted(start, span["stop"])
                ] = True
            is_toxic.append(in_span.any())
        batches.append((tokens.chains(), tags.values))
    return ToxicityModel.fit(batches, is_toxic)


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_bytes: int = 16 * 1024 * 1024,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    The CRF is fitted on a deterministic sample of whole texts, limited to half of ``max_examples`` per class and
    ``max_bytes`` in total. See ``sample_labelled_documents`` for label edge cases. If no cues are found, for example
    with no labels or only one class, the model classifies no text as toxic.
    """
    toxic_docs, clean_docs = (
        sample_labelled_documents(
            docs, labels.where(F.col("label") == label), max_examples // 2
        )
        for label in (1, 0)
    )
    sample = _collect_training_batches(
        toxic_docs.union(clean_docs).select("text", "label").distinct(), max_bytes
    )
    cues, batches = _find_toxic_cues(sample), []
    for chunk in sample:
        tokens = Tokens.of(chunk["text"])
        in_toxic_text = np.repeat(
            chunk["label"].to_numpy() == 1, np.diff(tokens.bounds)
        )
        batches.append(
            (tokens.chains(), np.isin(tokens.forms, cues).any(axis=0) & in_toxic_text)
        )
    return ToxicityModel.fit(
        batches,
        [label == 1 for chunk in sample for label in chunk["label"].to_pylist()],
    )


def predict_toxicity(model: ToxicityModel, text: ColumnOrName = "text") -> Column:
    """Return a struct of the text's ``score`` (0 to 1) and toxic ``spans``, as ``(start, stop)`` character offsets.

    A span is a run of tokens with marginals of at least 0.5. The score is the probability that the text is toxic
    given its marginals, and depends only on that text's full content. Null texts and texts with no tokens score 0.
    """

    @F.arrow_udf("score double, spans array<struct<start: bigint, stop: bigint>>")
    def tag(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(model.tag, texts)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the result.
    return tag.asNondeterministic()(text)


def _build_score_features(marginals: RaggedArray) -> np.ndarray:
    """Return one row per text: an intercept, and log1p of the expected toxic token count, in total and per 100 tokens.

    The rate is smoothed by adding 100 tokens to each length, so one borderline word cannot flag a very short text.
    """
    expected_counts = np.maximum(
        marginals.where(marginals.values >= _SUSPECT_THRESHOLD).reduce(np.add),
        marginals.reduce(np.maximum),
    )
    smoothed_rates = 100 * expected_counts / (marginals.sizes + 100)
    return np.column_stack(
        [
            np.ones_like(expected_counts),
            np.log1p(expected_counts),
            np.log1p(smoothed_rates),
        ]
    )


def _collect_training_batches(
    sample: DataFrame, max_bytes: int
) -> list[pa.RecordBatch]:
    """Collect the rows whose text fits in ``max_bytes``, in content hash order. ``sample`` must have a bounded row count."""
    limit_arrow_batch_size(sample.sparkSession)
    sample = stored(
        sample.withColumn("draw", F.xxhash64(F.lit("order"), *sample.columns))
    )
    selected_hashes = []
    for row_hash, size in sorted(
        sample.groupBy("draw").agg(F.sum(F.octet_length(null_to_empty()))).collect()
    ):
        if size <= max_bytes:
            selected_hashes.append([row_hash])
            max_bytes -= size
    selected_rows = sample.join(
        F.broadcast(
            create_literal_df(sample.sparkSession, selected_hashes, "draw bigint")
        ),
        "draw",
        "semi",
    )
    return list(
        chunks(
            selected_rows.toArrow().sort_by("draw").combine_chunks().to_batches(),
            _TRAINING_BATCH_BYTES,
        )
    )


def _find_toxic_cues(sample: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Return the token forms that are significantly overrepresented in toxic texts.

    A text is skipped as a near duplicate if at least half of its bottom-k shingle sketch has already been seen.
    Otherwise every rare word in a heavily duplicated toxic text would qualify as a cue.
    """
    forms_by_label: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    seen_shingles: set[int] = set()
    for chunk in sample:
        tokens = Tokens.of(chunk["text"])
        distinct_forms = RaggedArray(
            tokens.forms.T.ravel(), tokens.bounds * len(tokens.forms)
        ).distinct()
        trigrams = build_shingle_sets(RaggedArray(tokens.forms[0], tokens.bounds), 3)
        for label, forms, shingles in zip(
            chunk["label"].to_pylist(), distinct_forms, trigrams, strict=True
        ):
            sketch = set(shingles[:_SKETCH_SHINGLES].tolist())
            if len(sketch & seen_shingles) < len(sketch) / 2:
                forms_by_label[label].append(forms)
            seen_shingles |= sketch
    clean_forms, toxic_forms = forms_by_label
    return (
        _find_overrepresented_forms(toxic_forms, clean_forms)
        if toxic_forms and clean_forms
        else np.empty(0, np.uint64)
    )


def _find_overrepresented_forms(
    toxic_forms: Sequence[np.ndarray], clean_forms: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the forms that pass a likelihood-ratio test with multiple-testing correction, most significant first."""
    forms, toxic_counts = np.unique(np.concatenate(toxic_forms), return_counts=True)
    sorted_clean = np.sort(np.concatenate(clean_forms))
    clean_counts = np.searchsorted(sorted_clean, forms, side="right") - np.searchsorted(
        sorted_clean, forms
    )
    expected = toxic_counts.sum() / (toxic_counts.sum() + len(sorted_clean))
    observed = toxic_counts / (toxic_counts + clean_counts)
    log_likelihood_ratio = toxic_counts * np.log(
        observed / expected
    ) + clean_counts * np.log(np.maximum(1 - observed, 1e-12) / (1 - expected))
    has_min_lift = toxic_counts / expected >= _CUE_LIFT * clean_counts / (1 - expected)
    significant = np.flatnonzero(
        has_min_lift
        & (toxic_counts > 1)
        & (log_likelihood_ratio >= np.log1p(np.count_nonzero(toxic_counts > 1)))
    )
    return forms[
        significant[np.argsort(-log_likelihood_ratio[significant], kind="stable")]
    ]
