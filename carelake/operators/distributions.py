"""Value distributions: relative frequencies, histograms and exact quantiles."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import bin_start
from carelake.operators.frames import known, share_of_total
from carelake.operators.ordered import OrderedGroups, total
from carelake.workspace import checkpoint_with_count, checkpoint_with_metric

# Candidate bin widths follow the 1-2-5 series: 1, 2, 5, 10, 20, 50 and so on.
_BIN_WIDTHS = [digit * 10**power for power in range(18) for digit in (1, 2, 5)]


def compute_distribution(
    df: DataFrame, column: str, weight_col: str | None = None
) -> DataFrame:
    """Return the count ``n`` and ``share`` of each value, including null, optionally weighted by ``weight_col``."""
    counts = df.groupBy(column).agg(_weighted_count(weight_col).alias("n"))
    return counts.withColumn("share", share_of_total(counts, "n"))


def compute_histogram(
    df: DataFrame, column: str, max_bins: int = 20, weight_col: str | None = None
) -> DataFrame:
    """Return the count ``n`` of integer values in each non-empty bin ``[bin_start, bin_end)``.

    Bins are aligned to multiples of the smallest candidate width that covers all values in at most ``max_bins`` bins.
    """
    if max_bins < 2:
        raise ValueError(
            "Values on both sides of zero never share a bin, so max_bins must be at least 2"
        )
    counts = (
        known(df, column)
        .groupBy(F.col(column).cast("bigint").alias("value"))
        .agg(_weighted_count(weight_col).alias("n"))
    )
    counts, bounds = checkpoint_with_metric(
        counts, F.array(F.min("value"), F.max("value"))
    )
    min_value, max_value = (bound or 0 for bound in bounds)
    width = next(
        width
        for width in _BIN_WIDTHS
        if max_value // width - min_value // width < max_bins
    )
    start = bin_start("value", width)
    return counts.groupBy(
        start.alias("bin_start"), (start + width).alias("bin_end")
    ).agg(F.sum("n").alias("n"))


def rank_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each key's distinct values with cumulative counts, for use with ``exact_quantile``.

    ``occurrences`` is the value's row count, ``at_or_below`` is the key's cumulative non-null count up to
    and including the value, and ``known`` is the key's total non-null count. Unlike ``percentile``, this
    does not need to hold all of a key's values in a single task.
    """
    counts, row_count = checkpoint_with_count(
        df.groupBy(*keys, value).agg(F.count("*").alias("occurrences"))
    )
    groups = OrderedGroups(counts, keys, [value], row_count)
    non_null_count = F.when(F.isnotnull(value), F.col("occurrences")).otherwise(0)
    ranked = groups.after(
        groups.before(counts, below=total(non_null_count)), above=total(non_null_count)
    )
    cumulative_count = F.col("below") + non_null_count
    return ranked.select(
        *keys,
        value,
        "occurrences",
        cumulative_count.alias("at_or_below"),
        (cumulative_count + F.col("above")).alias("known"),
    )


def exact_quantile(value: str, quantile: Fraction) -> Column:
    """Aggregate the output of ``rank_values`` to the value at 1-based rank ``ceil(quantile * known)``."""
    reaches_quantile = (
        F.col("at_or_below") * quantile.denominator
        >= F.col("known") * quantile.numerator
    )
    return F.min(F.when(reaches_quantile, F.col(value)))


def _weighted_count(weight_col: str | None) -> Column:
    return F.sum(weight_col) if weight_col else F.count("*")
