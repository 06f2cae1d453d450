"""Exact search for edges between clusters of shingle sets that are too dense for neighbour search to find them all.

Dense regions come from large groups of near duplicates and from documents that share a long passage. This module
implements prefix filtering with a positional filter (Xiao, Wang, Lin and Yu, 2008). Shingles are ordered globally,
rarest first. If s is the first shingle that two sets share, their overlap cannot exceed the number of shingles that
either set has from s onward. This bound is the set's ``rest`` at s. It prunes passages too short to meet the
similarity threshold without generating pairs for their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.skew import Dimension, lookup_join
from carelake.workspace import stored


def build_prefix_index(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return ``(node, size, shingle, rest)`` for each shingle that could be the first shared by a cross-cluster match.

    ``shingle_sets`` has columns ``(node, label, shingles)``. Shingles that occur in only one cluster are dropped, as
    they cannot be shared across clusters.
    """
    exploded = shingle_sets.select(
        "node", "label", F.size("shingles").cast("long").alias("size"), "shingles"
    ).select("node", "label", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        exploded.groupBy("shingle")
        .agg(
            F.count("*").alias("sets"),
            (F.min("label") < F.max("label")).alias("across_classes"),
        )
        .where("across_classes")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("sets"), "shingle")
    return stored(
        lookup_join(exploded, Dimension.of(shared_shingles), ["shingle"], "inner")
        .select(
            "node",
            "size",
            "shingle",
            F.row_number().over(frequency_window).cast("long").alias("rest"),
        )
        .where(100 * F.col("rest") >= min_percent * F.col("size"))
    )


def generate_hub_pairs(prefix_index: DataFrame, min_percent: int) -> DataFrame:
    """Pair each set with the hub of each of its prefix shingles: the set with the largest positional filter margin.

    In a group of edited copies the hub is the original, so these few pairs connect almost all of the group.
    """
    margin = (100 + min_percent) * F.col("rest") - min_percent * F.col("size")
    hub_candidate = F.struct(margin.alias("promise"), "node", "size", "rest")
    hubs = prefix_index.groupBy("shingle").agg(F.max(hub_candidate).alias("other"))
    return _select_candidate_pairs(
        lookup_join(prefix_index, Dimension.of(hubs), ["shingle"], "inner"), min_percent
    )


def generate_remaining_pairs(prefix_index: DataFrame, min_percent: int) -> DataFrame:
    """Return every pair of sets with different ``label`` values that could meet the similarity threshold.

    Each set is first checked against every other cluster's best-case bounds for a shingle, and only then joined to
    that cluster's members. Sets in the same cluster are never paired.
    """
    entry = F.struct("node", "size", "rest")
    smaller_set_prefixes = prefix_index.where(
        _meets_jaccard_threshold(F.col("rest"), 2 * F.col("size"), min_percent)
    )
    other_entries = smaller_set_prefixes.select(
        "shingle", F.col("label").alias("other_label"), entry.alias("other")
    )
    best_case = F.struct(
        F.min("other.size").alias("size"), F.max("other.rest").alias("rest")
    )
    cluster_bounds = stored(
        other_entries.groupBy("shingle", "other_label").agg(best_case.alias("other"))
    )
    candidates = prefix_index.join(cluster_bounds, "shingle").where(
        "label <> other_label AND other.size <= size"
    )
    candidates = candidates.where(_passes_positional_filter(min_percent)).drop("other")
    return _select_candidate_pairs(
        candidates.join(other_entries, ["shingle", "other_label"]).where(
            "other.size <= size"
        ),
        min_percent,
    )


def _meets_jaccard_threshold(
    overlap: Column, combined_size: Column, min_percent: int
) -> Column:
    return 100 * overlap >= min_percent * (combined_size - overlap)


def _passes_positional_filter(min_percent: int) -> Column:
    return _meets_jaccard_threshold(
        F.least("rest", "other.rest"), F.col("size") + F.col("other.size"), min_percent
    )


def _select_candidate_pairs(joined: DataFrame, min_percent: int) -> DataFrame:
    return joined.where(_passes_positional_filter(min_percent)).selectExpr(
        "least(node, other.node) AS a", "greatest(node, other.node) AS b"
    )
