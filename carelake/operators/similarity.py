"""Similarity searches that join on signatures instead of comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.frames import (
    repartition_across_cores,
    union_by_name,
    top_per_key,
)
from carelake.operators.skew import Dimension, lookup_join, many_to_many_join
from carelake.workspace import checkpoint, checkpoint_with_count

MAX_EDITS = 2
SUBSET_SPAN = 6
_SEGMENTS = 5
_TEXTS_PER_SIGNATURE = 32

# Edit layouts: the two edited segments, the length increase, and how far the first edit shifts the text between them.
_AS_SHORTER = [
    (first, second, 0, 0) for first, second in combinations(range(_SEGMENTS), 2)
]
_AS_LONGER = [
    (first, second, growth, shift)
    for first, second, _, _ in _AS_SHORTER
    for growth in range(MAX_EDITS + 1)
    for shift in (range(growth - 1, 2) if second > first + 1 else [0])
]


def find_similar_texts(
    rows: DataFrame, blocking_keys: Sequence[str], text: str, owner: str
) -> DataFrame:
    """Return owner pairs ``a < b`` with texts in the same block within two edits, and their minimum ``distance``.

    The search is exact. When a text is split into five segments, two edits leave at least three intact, and these
    appear in the other text at nearly the same positions (Li, Deng, Wang and Feng, 2011). Only distinct texts
    that share such a signature are compared. In oversized buckets, such as those caused by a long common prefix,
    the remaining text is split again until the bucket is small or all its texts are within the edit threshold.
    """
    owner_texts, row_count = checkpoint_with_count(
        rows.select(*blocking_keys, text, owner)
        .toDF(*blocking_keys, "text", "owner")
        .distinct()
    )
    multi_row_blocks = (
        owner_texts.groupBy(*blocking_keys).count().where("count > 1").drop("count")
    )
    texts = lookup_join(
        owner_texts.drop("owner"),
        multi_row_blocks,
        blocking_keys,
        "inner",
        size=row_count,
    ).distinct()
    matches = (
        union_by_name(
            _generate_candidate_pairs(
                checkpoint(repartition_across_cores(texts, "text", *blocking_keys)),
                blocking_keys,
            )
        )
        .withColumn("distance", F.levenshtein("shorter", "longer", MAX_EDITS))
        .where("distance >= 0")
        .distinct()
    )
    for text_col, owner_col in (("shorter", "one"), ("longer", "other")):
        matches = many_to_many_join(
            matches,
            owner_texts.toDF(*blocking_keys, text_col, owner_col),
            [*blocking_keys, text_col],
        )
    return (
        matches.where("one <> other")
        .groupBy(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .agg(F.min("distance").alias("distance"))
    )


def _generate_candidate_pairs(
    texts: DataFrame, blocking_keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the candidate ``(shorter, longer)`` text pairs from each round of segmentation."""
    join_keys = ["signature", *blocking_keys]
    pair_cols = [*blocking_keys, "shorter", "longer"]
    initial_df = texts.withColumn("signature", F.xxhash64(*blocking_keys)).selectExpr(
        "*", "text AS rest", "int(NULL) AS grown"
    )
    shorter, longer = (
        initial_df.withColumnRenamed("text", side) for side in ("shorter", "longer")
    )
    while True:
        shorter, longer = _extend_signatures(shorter, _AS_SHORTER), _extend_signatures(
            longer, _AS_LONGER
        )
        bucket_sizes = shorter.groupBy(
            "signature", (F.length("rest") > MAX_EDITS).alias("divisible")
        ).count()
        hot_signatures = Dimension.of(
            bucket_sizes.where(F.col("count") > _TEXTS_PER_SIGNATURE).drop("count")
        )
        yield lookup_join(shorter, hot_signatures, ["signature"], "anti").join(
            longer.hint("merge"), join_keys
        ).select(*pair_cols)
        if not hot_signatures.size:
            return
        sides = (
            lookup_join(side, hot_signatures, ["signature"], "inner")
            for side in (shorter, longer)
        )
        sides = [
            checkpoint(repartition_across_cores(side, "signature", "rest"))
            for side in sides
        ]
        yield many_to_many_join(
            *(side.where("NOT divisible") for side in sides), join_keys
        ).select(*pair_cols)
        shorter, longer = (side.where("divisible").drop("divisible") for side in sides)


def _extend_signatures(
    texts: DataFrame, layouts: list[tuple[int, int, int, int]]
) -> DataFrame:
    """For each layout, hash the intact parts of ``rest`` into ``signature`` and keep only the two edited segments.

    Segment boundaries are those of a text ``growth`` characters shorter. Later rounds reuse the first round's growth.
    """
    base_length = "(length(rest) - growth)"
    boundaries = [
        ("0", "0"),
        ("first", "0"),
        ("first + 1", "shift"),
        ("second", "shift"),
        ("second + 1", "growth"),
    ]
    offsets = [
        f"(int({base_length} * ({segment}) div {_SEGMENTS}) + {shift})"
        for segment, shift in boundaries
    ]
    spans = list(pairwise([*offsets, "length(rest)"]))
    prefix, first_edited, middle, second_edited, suffix = (
        f"substr(rest, {a} + 1, {b} - {a})" for a, b in spans
    )
    layout_structs = ", ".join(f"struct{layout}" for layout in layouts)
    return (
        texts.selectExpr(
            "*", f"inline(array({layout_structs})) AS (first, second, growth, shift)"
        )
        .where("growth = coalesce(grown, growth)")
        .where(
            " AND ".join([f"{base_length} >= 0", *(f"{a} <= {b}" for a, b in spans)])
        )
        .withColumns(
            {
                "signature": F.expr(
                    f"xxhash64(signature, first, second, {base_length}, {prefix}, {middle}, {suffix})"
                ),
                "rest": F.expr(f"concat({first_edited}, {second_edited})"),
                "grown": F.col("growth"),
            }
        )
        .select(*texts.columns)
    )


def find_nearest_sets(
    sets: DataFrame, num_neighbours: int, span: int = SUBSET_SPAN
) -> DataFrame:
    """Return the top matches of each ``(owner, items)`` by Jaccard ``similarity``, as ``neighbour`` and ``place``.

    Among all sets that contain a given overlap, the smallest are the most similar. Each set is therefore indexed
    by its subsets, and only the smallest few sets per subset are kept as candidates. This is exact among sets
    of up to ``span`` items. A larger set is indexed by the subsets of each chunk of ``span`` consecutive items,
    which keeps the cost linear but may miss a neighbour. Each increment of ``span`` can double the cost.
    ``items`` must be sorted and distinct.
    """
    candidate_limit = num_neighbours + 1
    hashes = F.transform("items", lambda item: F.xxhash64(item))
    sets, row_count = checkpoint_with_count(sets.select("owner", hashes.alias("items")))
    # When many owners have an identical set, only a few are needed as candidate neighbours.
    representatives = checkpoint(
        repartition_across_cores(
            top_per_key(sets, ["items"], ["owner"], candidate_limit), "owner"
        )
    )
    subset_index = representatives.withColumn(
        "subset", F.explode(_subset_hashes("items", span))
    )
    candidates = (
        top_per_key(
            subset_index, ["subset"], [F.size("items"), "owner"], candidate_limit
        )
        .groupBy("subset")
        .agg(
            F.expr(
                "collect_list(struct(owner AS neighbour, items AS theirs)) AS candidates"
            )
        )
        .where(F.size("candidates") > 1)
    )
    top_matches = (
        lookup_join(subset_index.where("place = 1"), candidates, ["subset"], "inner")
        .select("owner", "items", F.inline("candidates"))
        .withColumn("shared", F.size(F.array_intersect("items", "theirs")))
        .selectExpr(
            "owner",
            "items",
            "-shared / (size(items) + size(theirs) - shared) AS remoteness",
            "neighbour",
        )
        .withColumn(
            "rank",
            F.dense_rank().over(
                Window.partitionBy("owner").orderBy("remoteness", "neighbour")
            ),
        )
        .where(F.col("rank") <= candidate_limit)
        .groupBy("items")
        .agg(
            F.sort_array(F.collect_set(F.struct("remoteness", "neighbour"))).alias(
                "best"
            )
        )
    )
    neighbours = F.slice(
        F.filter("best", lambda candidate: candidate["neighbour"] != F.col("owner")),
        1,
        num_neighbours,
    )
    return (
        lookup_join(sets, top_matches, ["items"], "inner", size=row_count)
        .select("owner", F.posexplode(neighbours).alias("index", "found"))
        .selectExpr(
            "owner",
            "found.neighbour",
            "index + 1 AS place",
            "-found.remoteness AS similarity",
        )
    )


def _subset_hashes(hashes_col: str, span: int) -> Column:
    """Return XOR hashes of the full set and of every non-empty subset of each chunk of ``span`` items."""
    empty_hash = F.lit(0).cast("bigint")
    set_size = F.size(hashes_col)

    def extend_subsets(subsets: Column, item: Column) -> Column:
        return F.concat(
            subsets, F.transform(subsets, lambda subset: subset.bitwiseXOR(item))
        )

    def hash_chunk_subsets(start: Column) -> Column:
        chunk = F.slice(
            hashes_col, F.greatest(F.least(start, set_size - span + 1), F.lit(1)), span
        )
        return F.aggregate(chunk, F.array(empty_hash), extend_subsets)

    full_set_hash = F.aggregate(
        hashes_col, empty_hash, lambda acc, item: acc.bitwiseXOR(item)
    )
    starts = F.sequence(F.lit(1), F.greatest(set_size, F.lit(1)), F.lit(span))
    return F.array_remove(
        F.array_union(
            F.flatten(F.transform(starts, hash_chunk_subsets)), F.array(full_set_hash)
        ),
        empty_hash,
    )
