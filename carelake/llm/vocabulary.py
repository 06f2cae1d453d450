"""Corpus-wide token counts, and the unigram score used as a baseline for language models.

A text is tokenized into ASCII-lowercased words followed by one end token. Tokens are compared by 64-bit hash.
The counts stay in a DataFrame, so they can be of any size. Tasks hold only the most frequent tokens in memory,
and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.texts import RaggedArray, TextBuffer, chunks
from carelake.operators.skew import lookup_join
from carelake.workspace import materialize_with_metrics

SMOOTHING = 0.1
TOKEN_STATS_SCHEMA = "n_tokens bigint, n_known bigint, gain double, rare array<bigint>"
_END_TOKEN = 0
_CHUNKS_PER_COUNT_BATCH = 16
_BUCKET_BITS = 13


def hash_tokens(texts: TextBuffer) -> RaggedArray:
    words = texts.word_hashes()
    hashes = np.insert(words.values.view(np.int64), words.bounds[1:], _END_TOKEN)
    return RaggedArray(hashes, words.bounds + np.arange(len(words.bounds)))


def _bucket_token_counts(tokens: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Pack sorted tokens and their counts into one row per hash range, which is cheaper to shuffle than one per token."""
    buckets, offsets = np.unique(tokens >> (64 - _BUCKET_BITS), return_index=True)
    list_arrays = (
        RaggedArray(values, np.append(offsets, len(tokens))).to_arrow()
        for values in (tokens, counts)
    )
    return pa.record_batch([buckets, *list_arrays], ["bucket", "token", "count"])


@dataclass(frozen=True)
class CommonTokens:
    """The most frequent tokens, each with its gain: the log10 ratio of its probability to an unknown token's."""

    tokens: pd.Index
    gains: np.ndarray

    def tally(self, texts: TextBuffer) -> dict[str, np.ndarray | pa.Array]:
        """Compute the ``TOKEN_STATS_SCHEMA`` columns for each text, aggregating common tokens and listing the rest."""
        tokens = hash_tokens(texts)
        indices = self.tokens.get_indexer(tokens.values)
        common = RaggedArray(indices, tokens.bounds).where(indices >= 0)
        return {
            "n_tokens": tokens.sizes,
            "n_known": common.sizes,
            "gain": RaggedArray(self.gains[common.values], common.bounds).reduce(
                np.add
            ),
            "rare": tokens.where(indices < 0).to_arrow(),
        }


@dataclass(frozen=True)
class Vocabulary:
    """Token frequencies for a corpus.

    ``counts`` holds ``(token, count)`` rows that sum to ``total``. ``common`` holds the tokens that occur
    at least ``common_from`` times.
    """

    counts: DataFrame
    total: int
    distinct: int
    common: CommonTokens
    common_from: int

    @classmethod
    def of(cls, docs: DataFrame, max_common: int) -> Vocabulary:
        """Count all tokens in ``text``. ``max_common`` caps the tokens held in task memory and does not affect scores."""

        def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = (
                hash_tokens(TextBuffer.of(chunk["text"]).lowered()).values
                for chunk in chunks(batches)
            )
            for hash_batch in batched(hashes, _CHUNKS_PER_COUNT_BATCH):
                yield _bucket_token_counts(
                    *np.unique(np.concatenate(hash_batch), return_counts=True)
                )

        token_counts = (
            docs.select("text")
            .mapInArrow(
                count_tokens, "bucket bigint, token array<bigint>, count array<bigint>"
            )
            .repartition("bucket")
            .select("bucket", F.inline(F.arrays_zip("token", "count")))
            .groupBy("bucket", "token")
            .agg(F.sum("count").alias("count"))
            .drop("bucket")
        )
        counts, total, num_distinct = materialize_with_metrics(
            token_counts, F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        )

        min_common_count, num_common = 1, num_distinct
        for bit_length, num_tokens in sorted(
            counts.groupBy(F.length(F.bin("count"))).count().collect()
        ):
            if num_common > max_common:
                min_common_count = 2**bit_length
                num_common = num_common - num_tokens
        common_counts = counts.where(F.col("count") >= min_common_count).toArrow()
        common = CommonTokens(
            pd.Index(common_counts["token"].to_numpy()),
            np.log10(common_counts["count"].to_numpy() / SMOOTHING + 1),
        )
        return cls(counts, total, num_distinct, common, min_common_count)

    def finish(self, token_stats: DataFrame) -> DataFrame:
        """Look up the rare tokens of ``TOKEN_STATS_SCHEMA`` rows and return ``n_tokens``, ``n_known`` and ``base_score``.

        The score sums ``log10((count + 0.1) / (total + 0.1 * (distinct + 1)))`` over all of a row's tokens.
        """
        with_row_ids = token_stats.withColumn("row", F.monotonically_increasing_id())
        token_stats, num_rare = materialize_with_metrics(
            with_row_ids, F.coalesce(F.sum(F.size("rare")), F.lit(0))
        )
        rare_tokens = token_stats.select("row", F.explode("rare").alias("token"))
        # Use decimals so that the sum does not depend on aggregation order.
        gain = F.log10(F.col("count") / SMOOTHING + 1).cast("decimal(18,15)")
        rare_stats = (
            lookup_join(
                rare_tokens,
                self.counts.where(F.col("count") < self.common_from),
                ["token"],
                "inner",
                size=num_rare,
            )
            .groupBy("row", "count")
            .agg(F.count("*").alias("uses"))
            .groupBy("row")
            .agg(
                F.sum("uses").alias("rare_known"),
                F.sum(gain * F.col("uses")).cast("double").alias("rare_gain"),
            )
        )
        unknown_log_prob = math.log10(
            SMOOTHING / (self.total + SMOOTHING * (self.distinct + 1))
        )
        return (
            token_stats.join(rare_stats, "row", "left")
            .withColumn("n_known", F.expr("n_known + coalesce(rare_known, 0)"))
            .withColumn(
                "base_score",
                unknown_log_prob * F.col("n_tokens")
                + F.expr("gain + coalesce(rare_gain, 0)"),
            )
            .drop("row", "gain", "rare", "rare_known", "rare_gain")
        )
