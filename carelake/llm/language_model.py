"""Score texts with a context-mixing language model trained on the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.context_mixing import Mixer, SegmentBatch
from carelake.llm.context_table import ContextTable
from carelake.llm.corpus import limit_arrow_batch_size
from carelake.llm.texts import TextBuffer
from carelake.llm.vocabulary import TOKEN_STATS_SCHEMA, Vocabulary
from carelake.workspace import releasing_broadcast, eager_shuffle_cleanup

_WEIGHT_UNIT = 2.0**-20


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    contexts: ContextTable
    mixer: Mixer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_common_cells: int = 2_000_000,
        max_common_tokens: int = 1_000_000,
    ) -> LanguageModel:
        """Fit the model on byte and word counts from ``text``. Nulls are treated as empty; duplicate rows all count.

        Each context has its own counts, regardless of corpus size. The two limits bound per-task memory and do not
        affect scores. The mixer is pretrained with one pass over the distinct texts, then adapts online to each text
        it scores. If ``docs`` is empty, every byte costs eight bits.
        """
        limit_arrow_batch_size(docs.sparkSession)
        with eager_shuffle_cleanup(docs.sparkSession):
            vocabulary = Vocabulary.of(docs, max_common_tokens)
            contexts = ContextTable.of(docs, max_common_cells)
            return cls(
                vocabulary, contexts, _train_mixer(docs.select("text"), contexts)
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each ``(doc_id, text)`` row, including those with null or duplicate ids. Other columns are ignored.

        ``score`` is the log10 probability of the lowercased words and the end-of-text marker, and ``bits_per_byte``
        expresses it as a code length. ``base_score`` is the score under the unigram model, whose vocabulary covers
        ``n_known`` of the ``n_tokens``. A null or empty text is scored as just the end-of-text marker. A text's scores
        are independent of the other rows.
        """
        # Workers cache broadcasts across tasks, which avoids rebuilding the common word index for each task.
        common_bc = docs.sparkSession.sparkContext.broadcast(self.vocabulary.common)
        mixer = self.mixer

        def score_shard(
            shard: pa.Table, predictions: Iterator[tuple[SegmentBatch, np.ndarray]]
        ) -> pa.Table:
            bits, byte_counts = np.zeros((2, len(shard)))
            for batch, odds in predictions:
                np.add.at(bits, batch.text_numbers, mixer.bits(batch, odds))
                np.add.at(byte_counts, batch.text_numbers, batch.lengths)
            scores = {
                "score": -bits * math.log10(2),
                "bits_per_byte": bits / byte_counts,
            }
            token_stats = common_bc.value.tally(
                TextBuffer.of(shard["text"].combine_chunks()).lowered()
            )
            return pa.table(
                {
                    "doc_id": shard["doc_id"],
                    "copies": shard["copies"],
                    **scores,
                    **token_stats,
                }
            )

        schema = f"doc_id bigint, copies bigint, score double, bits_per_byte double, {TOKEN_STATS_SCHEMA}"
        with releasing_broadcast(common_bc):
            partial_scores = self.contexts.read(
                docs.selectExpr("bigint(doc_id)", "text"), score_shard, schema
            )
        scored = self.vocabulary.finish(partial_scores)
        return scored.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ).drop("copy", "copies")


def _train_mixer(texts: DataFrame, contexts: ContextTable) -> Mixer:
    """Train one mixer per shard of distinct texts, then average the weights by bit count and sum the outcomes."""
    untrained = Mixer.untrained()

    def train_shard(
        shard: pa.Table, predictions: Iterator[tuple[SegmentBatch, np.ndarray]]
    ) -> pa.Table:
        mixer = untrained
        for batch, odds in predictions:
            mixer = mixer.after_reading(batch, odds)
        outcomes = mixer.outcomes.ravel()
        weights = np.zeros_like(outcomes)
        weights[: mixer.weights.size] = np.rint(mixer.weights.ravel() / _WEIGHT_UNIT)
        params = pa.table(
            {
                "place": np.arange(len(outcomes)),
                "weight": weights * outcomes.sum(),
                "outcome": outcomes,
            }
        )
        return params.filter((weights != 0) | (outcomes != 0))

    # Integer sums are deterministic regardless of aggregation order.
    sums = (
        contexts.read(
            texts,
            train_shard,
            "place bigint, weight bigint, outcome bigint",
            leave_one_out=True,
        )
        .groupBy("place")
        .agg(
            F.sum(F.col("weight").cast("decimal(38,0)")).cast("double"),
            F.sum("outcome"),
        )
        .toArrow()
    )
    if not sums.num_rows:
        return untrained
    indices, *totals = (column.to_numpy() for column in sums.columns)
    weights = np.zeros(untrained.outcomes.size)
    outcomes = np.zeros(untrained.outcomes.size, np.int64)
    weights[indices], outcomes[indices] = totals
    mean_weights = (
        weights[: untrained.weights.size] * _WEIGHT_UNIT / outcomes.sum()
    ).astype(np.float32)
    return Mixer(
        mean_weights.reshape(untrained.weights.shape),
        outcomes.reshape(untrained.outcomes.shape),
    )
